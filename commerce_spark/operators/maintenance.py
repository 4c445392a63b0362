"""Bulk changes to the store's tables: deletes with cascades and restrictions,
archiving, total recomputation and de-duplicating loads.

Each function returns new DataFrames; nothing is changed in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import dec
from .common import lines_per_order
from .tables import restrict_delete


def _cutoff(as_of: str, days: int):
    return F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(days))


def empty_cancelled(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Cancelled orders that have no lines."""
    return shop_orders.where(F.col("status") == "cancelled").join(order_items.select("order_id"), "order_id", "left_anti")


def old_cancelled(shop_orders: DataFrame, as_of: str = "2027-01-01 00:00:00", days: int = 365) -> DataFrame:
    """Orders cancelled more than ``days`` before ``as_of``."""
    return shop_orders.where((F.col("status") == "cancelled") & (F.col("ordered_at") < _cutoff(as_of, days)))


def restrict_delete_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Inactive products, each deleted unless an order line still names it."""
    cand = products.where(F.col("active") == F.lit(False)).select("product_id")
    return restrict_delete(products, "product_id", cand,
                           {"order_items": (order_items, "product_id")})


def archive_delivered(shop_orders: DataFrame, as_of: str = "2027-01-01",
                      days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Split orders into (archived, live): delivered before midnight of as_of - days."""
    cutoff = F.to_timestamp_ntz(F.date_sub(F.to_date(F.lit(as_of)), days))
    old = F.coalesce((F.col("status") == "delivered") & (F.col("ordered_at") < cutoff), F.lit(False))
    return shop_orders.where(old), shop_orders.where(~old)


def recompute_order_totals(shop_orders: DataFrame, order_items: DataFrame,
                           zero_empty: bool = True) -> DataFrame:
    """Every order with its stored and recomputed total and whether it was stale."""
    sums = lines_per_order(order_items).select("order_id", "lines_total")
    fallback = dec("0.00") if zero_empty else F.col("total")
    return (shop_orders.join(sums, "order_id", "left")
            .withColumn("new_total", F.coalesce("lines_total", fallback).cast("decimal(20,2)"))
            .withColumn("old_total", F.col("total"))
            .withColumn("changed", F.col("new_total") != F.col("old_total")))


def new_rows_by_key(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing``, one per key."""
    return (incoming.dropDuplicates([key])
            .join(existing.select(key), key, "left_anti"))
