"""Declared schemas of the shop's Parquet extracts and a reader that applies them.

Reading with a declared schema (never an inferred one) keeps column types stable
across files and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "categories": _schema(("category_id", LongType()), ("name", StringType()),
                          ("description", StringType())),
    "customers": _schema(("customer_id", LongType()), ("name", StringType()),
                         ("email", StringType()), ("phone", StringType()),
                         ("registered_at", TimestampNTZType())),
    "addresses": _schema(("address_id", LongType()), ("customer_id", LongType()),
                         ("street", StringType()), ("city", StringType()),
                         ("postal_code", StringType()), ("is_primary", BooleanType()),
                         ("created_at", TimestampNTZType())),
    "products": _schema(("product_id", LongType()), ("name", StringType()),
                        ("description", StringType()), ("price", MONEY),
                        ("stock", IntegerType()), ("category_id", LongType()),
                        ("created_at", TimestampNTZType()), ("active", BooleanType())),
    "shop_orders": _schema(("order_id", LongType()), ("customer_id", LongType()),
                           ("address_id", LongType()), ("ordered_at", TimestampNTZType()),
                           ("total", MONEY), ("status", StringType())),
    "order_items": _schema(("item_id", LongType()), ("order_id", LongType()),
                           ("product_id", LongType()), ("quantity", IntegerType()),
                           ("unit_price", MONEY), ("subtotal", MONEY)),
    "reviews": _schema(("review_id", LongType()), ("product_id", LongType()),
                       ("customer_id", LongType()), ("rating", IntegerType()),
                       ("comment", StringType()), ("reviewed_at", TimestampNTZType())),
    "shop_requests": _schema(("request_id", LongType()), ("kind", StringType()),
                             ("order_id", LongType()), ("product_id", LongType()),
                             ("to_product_id", LongType()), ("item_id", LongType()),
                             ("quantity", IntegerType()), ("new_status", StringType()),
                             ("new_price", MONEY), ("new_total", MONEY),
                             ("requested_at", TimestampNTZType()),
                             ("received_at", TimestampNTZType())),
    "product_attributes": _schema(("product_id", LongType()), ("attribute", StringType()),
                                  ("value", StringType())),
    "catalog_docs": _schema(("product_id", LongType()), ("doc", StringType())),
    "flat_products": _schema(("product_id", LongType()), ("name", StringType()),
                             ("description", StringType()), ("price", MONEY),
                             ("stock", IntegerType()), ("category_id", LongType()),
                             ("category_name", StringType()),
                             ("created_at", TimestampNTZType()), ("active", BooleanType())),
    "wide_orders": _schema(
        ("order_id", LongType()), ("customer_name", StringType()),
        ("customer_email", StringType()), ("customer_phone", StringType()),
        ("customer_address", StringType()), ("customer_city", StringType()),
        ("customer_postal_code", StringType()),
        *[f for n in (1, 2, 3) for f in (
            (f"product{n}_name", StringType()), (f"product{n}_description", StringType()),
            (f"product{n}_price", MONEY), (f"product{n}_quantity", IntegerType()))],
        ("ordered_at", TimestampNTZType()), ("total", MONEY), ("status", StringType())),
}

# Later deliveries of the two exports as plain text: all columns but the id are strings.
for _export in ("flat_products", "wide_orders"):
    _id, *_others = SCHEMAS[_export].fields
    SCHEMAS[f"{_export}_text"] = _schema((_id.name, _id.dataType), *[(f.name, StringType()) for f in _others])

# The five order statuses the store accepts.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]


def extract_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(base_dir, name))


class Extracts:
    """Lazy access to every extract of one folder: ``Extracts(spark, d).products``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_extract(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.base_dir, name)
