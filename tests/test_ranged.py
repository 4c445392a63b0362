"""Tables in key ranges: changes write only what they touch, and all tables of a change or none."""

import pytest
from pyspark.sql import functions as F

from commerce_spark.sources.extracts import Extracts
from commerce_spark.sources.ranged import RangedTables
from tests.helpers import row_set


@pytest.fixture
def tables(spark, odd_dir):
    return RangedTables.of_extracts(spark, odd_dir, "shop_orders", "order_items", "customers", least_keys=100)


def test_ranges_hold_the_extract(spark, odd_dir, tables):
    assert len(tables.tables["shop_orders"].paths) > 5
    for name in tables.tables:
        assert row_set(tables.read(name).collect()) == row_set(Extracts(spark, odd_dir).table(name).collect())
    again = RangedTables.of_extracts(spark, odd_dir, "shop_orders", "order_items", "customers", least_keys=100)
    assert again.tables == tables.tables


def test_untouched_ranges_stay(spark, tables):
    gone = tables.read("shop_orders").where("order_id BETWEEN 310 AND 330")
    after = tables.without({name: (gone, "order_id") for name in ("shop_orders", "order_items")})
    for name in ("shop_orders", "order_items"):
        before, now = tables.tables[name].paths, after.tables[name].paths
        assert {n for n in before if before[n] != now.get(n)} == {3}
        assert row_set(after.read(name).collect()) == row_set(
            tables.read(name).where(~F.coalesce(F.col("order_id").between(310, 330), F.lit(False))).collect())
    assert after.tables["customers"] == tables.tables["customers"]
    assert RangedTables.stored(tables.store).tables == after.tables


def test_a_range_may_lose_all_its_rows(spark, tables):
    after = tables.without({"shop_orders": (tables.read("shop_orders"), "order_id")})
    assert after.read("shop_orders").count() == tables.read("shop_orders").where("order_id IS NULL").count()
    assert RangedTables.stored(tables.store).tables == after.tables


def test_a_stop_between_two_tables_shows_neither(tables):
    tables.publish()
    rows = tables.read("shop_orders").where("order_id = 5")
    stop = lambda t: t.withColumn("quantity", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        tables.change({"shop_orders": (rows, lambda t: t.where("order_id != 5")), "order_items": (rows, stop)})
    assert RangedTables.stored(tables.store).tables == tables.tables
