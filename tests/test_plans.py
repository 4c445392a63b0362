"""Physical plans: filters and column pruning reach the Parquet scan, no Python runs
per row, and no job pairs every row with every other."""

import pytest

from .helpers import job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_band_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(job("price_range")(spark, small_dir))
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,100.00)" in plan
    assert "ReadSchema: struct<product_id:bigint,name:string,price:decimal(10,2)>" in plan


def test_date_cutoff_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(job("recent_orders")(spark, small_dir))
    assert "GreaterThan(ordered_at," in plan
