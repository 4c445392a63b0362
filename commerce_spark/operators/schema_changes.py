"""Changes to the schema of stored tables, each refused while rows break its rule.

Parquet has no column lengths or unique rules; both are kept in the columns' metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import add_column

PHONE_LENGTH = 30


def _with_rule(table: DataFrame, column: str, rule: dict) -> DataFrame:
    return table.withMetadata(column, {**table.schema[column].metadata, **rule})


def evolve_store_schema(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[tuple]]:
    """Products gain a discount and unique names, orders gain notes, phones may be longer.

    Returns the tables and, per change, (step, table_name, column_name, row_count, violations,
    applied). Changed tables pass through unchanged."""
    products = _with_rule(add_column(tables["products"], "discount", "decimal(5,2)", F.lit("0.00")), "discount", {"min": 0, "max": 100})
    orders = add_column(tables["shop_orders"], "notes", "string")
    customers = tables["customers"]
    phones = customers.agg(F.count("*"), F.count_if(F.length("phone") > PHONE_LENGTH)).first()
    names = tables["products"].groupBy("name").count() \
        .agg(F.coalesce(F.sum("count"), F.lit(0)),
             F.coalesce(F.sum(F.when(F.col("name").isNotNull() & (F.col("count") > 1), F.col("count"))), F.lit(0))).first()
    if not phones[1]:
        customers = _with_rule(customers, "phone", {"max_length": PHONE_LENGTH})
    if not names[1]:
        products = _with_rule(products, "name", {"unique": True})
    report = [(1, "products", "discount", names[0], 0, True),
              (2, "shop_orders", "notes", orders.count(), 0, True),
              (3, "customers", "phone", *phones, not phones[1]),
              (4, "products", "name", *names, not names[1])]
    return {"products": products, "shop_orders": orders, "customers": customers}, report
