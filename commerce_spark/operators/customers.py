"""Customer upkeep: merging double registrations and registering customers of the older export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower
from .common import dense_ids


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of every customer whose email another one with a lower id holds,
    letter case aside."""
    keyed = customers.where("email IS NOT NULL AND customer_id IS NOT NULL").select("customer_id", lower(F.col("email")).alias("key"))
    kept = keyed.groupBy("key").agg(F.min("customer_id").alias("kept_id"), F.max("customer_id").alias("_last")) \
        .where("kept_id != _last").drop("_last")
    return keyed.join(kept, "key").where("customer_id != kept_id").groupBy("customer_id").agg(F.min("kept_id").alias("kept_id"))


def passed_on(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """Rows that refer to customers, those of removed customers under the kept one."""
    return rows.join(removed, "customer_id", "left") \
        .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*rows.columns)


def merge_report(removed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per removed customer, how many rows of each table passed on to the kept one."""
    report = removed
    for name, rows in tables.items():
        counts = rows.join(removed.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias(name))
        report = report.join(counts, "customer_id", "left")
    return report.select("customer_id", "kept_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in tables])


def export_customers(wide_orders: DataFrame) -> DataFrame:
    """One row per email of the wide export, letter case aside, as its earliest order gives it."""
    details = ["customer_email", "customer_name", "customer_phone", "customer_address", "customer_city", "customer_postal_code"]
    first = F.min(F.struct(F.col("ordered_at").isNull().alias("undated"), "ordered_at", "order_id", *details))
    return wide_orders.where("customer_email IS NOT NULL").groupBy(lower(F.col("customer_email")).alias("key")) \
        .agg(first.alias("first")).select("key", *[F.col(f"first.{name}").alias(name.removeprefix("customer_")) for name in details]) \
        .withColumnRenamed("address", "street")


def register_customers(candidates: DataFrame, customers: DataFrame, addresses: DataFrame,
                       registered: DataFrame, as_of: str) -> DataFrame:
    """Registrations for candidates whose email neither ``customers`` nor earlier ``registered``
    ones hold, under ids above all others. Without street or city there is no address."""
    known = customers.select("email").unionByName(registered.select("email")).where("email IS NOT NULL").select(lower(F.col("email")).alias("key"))
    new = dense_ids(candidates.where("name IS NOT NULL").join(known, "key", "left_anti"), ["key"], "number")

    def last(table: DataFrame, name: str):
        ids = table.select(name).unionByName(registered.select(name))
        return ids.select(F.coalesce(F.max(name), F.lit(0))).scalar()

    has_address = F.col("street").isNotNull() & F.col("city").isNotNull()
    return new.select(
        (last(customers, "customer_id") + F.col("number")).alias("customer_id"), "email", "name", "phone",
        F.lit(as_of).cast("timestamp_ntz").alias("registered_at"),
        F.when(has_address, last(addresses, "address_id") + F.col("number")).alias("address_id"),
        *[F.when(has_address, F.col(name)).alias(name) for name in ("street", "city", "postal_code")])
