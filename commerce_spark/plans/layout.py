"""Physical layouts that let range and flag filters skip data, and the named
reporting views analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ..operators import orders as O
from ..operators import products as P
from ..operators import sales as S
from ..sources.clustering import along_curve
from ..sources.extracts import SCHEMAS, Extracts
from ..sources.store import TableStore


def clustered_product_layout(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Publish products along a curve through price, listing date and category, so that each file holds a small
    box of all three, and orders by ordered_at. Parquet's minima and maxima then let a filter on any of them
    skip most files. ``files`` fixes the number of product files; by default their size decides."""
    x = Extracts(spark, data_dir)
    store = TableStore(spark, data_dir)
    products = store.publish(along_curve(x.products, ["price", "created_at", "category_id"], files), "products_clustered")
    store.publish(x.shop_orders.repartitionByRange("ordered_at", "order_id"), "orders_clustered",
                  sort_within=["ordered_at"])
    return products


def hot_subset_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish products split by a sellable flag and orders by a pending flag
    (directory partitions), and return the sellable products read back: the
    partition filter reads no file of the other flag value."""
    x = Extracts(spark, data_dir)
    store = TableStore(spark, data_dir)
    sellable = F.coalesce((F.col("active") == F.lit(True)) & (F.col("stock") > 0), F.lit(False))
    store.publish(x.products.withColumn("sellable", sellable), "products_by_sellable",
                  partition_by=["sellable"])
    store.publish(x.shop_orders.withColumn("pending", F.coalesce(F.col("status") == "pending",
                                                                 F.lit(False))),
                  "orders_by_pending", partition_by=["pending"])
    schema = StructType(SCHEMAS["products"].fields + [StructField("sellable", BooleanType())])
    written = spark.read.schema(schema).parquet(
        store.latest_path("products_by_sellable"))
    return (written.where(F.col("sellable"))
            .select("product_id", "name", "price", "stock", "category_id", "sellable"))


def reporting_view_definitions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven reporting views as DataFrames, keyed by view name."""
    x = Extracts(spark, data_dir)
    return {
        "simple_orders": x.shop_orders.select("order_id", "customer_id", "ordered_at", "total",
                                              "status"),
        "customer_stats": O.customer_stats(x.customers, x.shop_orders),
        "category_sales": S.category_sales(x.categories, x.products, x.order_items),
        "order_summary": O.order_summary(x.shop_orders, x.customers, x.order_items),
        "order_product_list": O.order_product_list(x.shop_orders, x.customers, x.order_items,
                                                   x.products),
        "available_products": P.available_products(x.products, x.categories),
        "sold_out_products": P.sold_out_products(x.products, x.categories),
    }


def register_reporting_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace the seven views in the session catalog."""
    views = reporting_view_definitions(spark, data_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def drop_reporting_views(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.catalog.dropTempView(name)


def reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and one more, order_summary cut down to a status, replace the seven, query each by
    name, then drop them all. Returns one row per view with its
    column count and row count as read through the view."""
    names = register_reporting_views(spark, data_dir)
    spark.table("order_summary").where(F.col("status") == "pending") \
        .createOrReplaceTempView("order_summary_pending")
    register_reporting_views(spark, data_dir)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view_name"),
                     F.lit(len(spark.table(n).columns)).cast("int").alias("columns"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    drop_reporting_views(spark, names + ["order_summary_pending"])
    return out
