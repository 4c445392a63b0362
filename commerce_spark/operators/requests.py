"""Per-request checks against the stored extracts (each request judged alone)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_requests(shop_requests: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per request_id (redelivered copies are exact), optionally of one kind."""
    reqs = shop_requests if kind is None else shop_requests.where(F.col("kind") == kind)
    return reqs.dropDuplicates(["request_id"])


def stock_availability(shop_requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each line-addition request: does the stored stock cover the quantity?"""
    adds = distinct_requests(shop_requests, "add_item").select("request_id", "product_id",
                                                               "quantity")
    return (adds.join(products.select("product_id", "stock"), "product_id", "left")
            .select("request_id", "product_id", "quantity",
                    (F.col("stock") >= F.col("quantity")).alias("has_stock")))


def validate_stock(shop_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Line additions for known products whose quantity exceeds the stored stock."""
    adds = distinct_requests(shop_requests, "add_item").select("request_id", "product_id",
                                                               "quantity")
    return (adds.join(products.select("product_id", "stock"), "product_id")
            .where(F.col("quantity") > F.col("stock"))
            .select("request_id", "product_id", "quantity", "stock"))


def decrement_stock(shop_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Stock after subtracting all valid line-addition quantities, per product."""
    adds = (distinct_requests(shop_requests, "add_item")
            .where(F.col("quantity") >= 1)
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    return (adds.join(products.select("product_id", F.col("stock").alias("stock_before")),
                      "product_id")
            .select("product_id", F.col("units").cast("bigint").alias("units"), "stock_before",
                    (F.col("stock_before") - F.col("units")).cast("bigint").alias("stock_after"))
            .withColumn("negative", F.col("stock_after") < 0))


def protect_cancelled(shop_orders: DataFrame, shop_requests: DataFrame) -> DataFrame:
    """Status requests judged alone against the stored status: leaving 'cancelled' is refused."""
    reqs = distinct_requests(shop_requests, "status").select("request_id", "order_id",
                                                             "new_status")
    orders = shop_orders.select("order_id", F.col("status").alias("old_status"))
    leaving = (F.col("old_status") == "cancelled") & \
        ~F.coalesce(F.col("new_status") == "cancelled", F.lit(False))
    return (reqs.join(orders, "order_id")
            .select("request_id", "order_id", "old_status", "new_status",
                    (~F.coalesce(leaving, F.lit(False))).alias("allowed")))
