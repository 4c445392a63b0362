"""Jobs that change the store's tables: each publishes new versions and returns its report, so the
extracts are never modified. Deletes write only the key ranges that hold deleted rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..operators.tables import update_through_view
from ..sources.extracts import SCHEMAS, Extracts
from ..sources.ranged import KEYS, RangedTables
from ..sources.store import TableStore


def delete_empty_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled orders that have no lines; return the remaining orders."""
    tables = RangedTables.of_extracts(spark, data_dir, "shop_orders", "order_items")
    gone = M.empty_cancelled(tables.read("shop_orders"), tables.read("order_items"))
    return tables.without({"shop_orders": (gone, "order_id")}).read("shop_orders")


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete old cancelled orders with their lines; report per table."""
    tables = RangedTables.of_extracts(spark, data_dir, "shop_orders", "order_items")
    gone = M.old_cancelled(tables.read("shop_orders")).checkpoint()
    after = tables.without({name: (gone, "order_id") for name in ("shop_orders", "order_items")})
    return _report(tables, after, "shop_orders", "order_items").withColumnRenamed("removed", "deleted")


def _report(before: RangedTables, after: RangedTables, *names: str) -> DataFrame:
    """Removed and remaining rows of each table, as Parquet's own row counts tell them."""
    counts = [(name, before.read(name).count(), after.read(name).count()) for name in names]
    return before.store.spark.createDataFrame([(name, b - a, a) for name, b, a in counts],
                                              "table_name string, removed bigint, remaining bigint")


def restrict_delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced inactive products with their attributes and reviews."""
    tables = RangedTables.of_extracts(spark, data_dir, "products", "product_attributes", "reviews")
    judged = M.restrict_delete_products(tables.read("products"), Extracts(spark, data_dir).order_items).checkpoint()
    gone = judged.where("deleted")
    tables.without({name: (gone, "product_id") for name in tables.tables})
    return judged


def purge_customers(spark: SparkSession, data_dir: str,
                    emails=("ventas@orvalle.example",)) -> DataFrame:
    """Remove customers by exact email with their lines, orders, addresses and reviews;
    report removed and remaining rows per table."""
    names = ("order_items", "reviews", "shop_orders", "addresses", "customers")
    tables = RangedTables.of_extracts(spark, data_dir, *names)
    who = tables.read("customers").where(F.col("email").isin(list(emails)))
    orders = tables.read("shop_orders").join(who.select("customer_id"), "customer_id", "left_semi")
    after = tables.without({"order_items": (orders, "order_id"), **{name: (who, "customer_id") for name in names[1:]}})
    return _report(tables, after, *names)


def archive_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish delivered orders older than 90 days before 2027-01-01 as an archive and the
    rest as the live table; return the archived orders."""
    x = Extracts(spark, data_dir)
    archived, live = M.archive_delivered(x.shop_orders)
    written = TableStore(spark, data_dir).publish_together({"archive": archived, "shop_orders": live}, "archived")
    return written["archive"].select("order_id", "customer_id", "ordered_at", "total", "status")


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total from its distinct lines (0.00 without lines), publish
    the orders and report stale totals."""
    x = Extracts(spark, data_dir)
    judged = M.recompute_order_totals(x.shop_orders, x.order_items).checkpoint()
    TableStore(spark, data_dir).publish(
        judged.select("order_id", "customer_id", "address_id", "ordered_at",
                      F.col("new_total").alias("total"), "status"), "shop_orders")
    return judged.select("order_id", "old_total", "new_total", "changed")


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append lines whose item_id is not yet in the keyed line table; rerunning or
    restarting appends nothing twice. Returns the table read back."""
    x = Extracts(spark, data_dir)
    store = TableStore(spark, data_dir)
    schema = SCHEMAS["order_items"]
    existing = store.read_appended("order_lines", schema)
    new = M.new_rows_by_key(x.order_items, existing, "item_id")
    store.append(new, "order_lines")
    return store.read_appended("order_lines", schema)


#: Views whose rows are single rows of one table, so that edits of the view can change that table.
VIEW_TABLES = {"simple_orders": ("shop_orders", ["order_id", "customer_id", "ordered_at", "total", "status"])}


def edit_view(tables: RangedTables, view: str, where: Column, values: Mapping[str, Column]) -> tuple[RangedTables, DataFrame]:
    """Set columns in the rows of a view that meet a condition, by changing its table. Returns the new version of
    the tables and the changed rows as the view shows them.

    A view whose rows stand for no single rows of a table, and a column that the view lacks, are refused."""
    if view not in VIEW_TABLES:
        raise ValueError(f"rows of {view} do not stand for single rows of one table")
    name, columns = VIEW_TABLES[view]
    edit = lambda rows: update_through_view(rows, columns, KEYS[name], where, values)
    hit = edit(tables.read(name).where(where)).select(*columns).checkpoint()
    return tables.change({name: (hit, edit)}), hit


def edit_through_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move all pending orders to processing through the simple order view; return them as the view now shows them."""
    tables = RangedTables.of_extracts(spark, data_dir, "shop_orders")
    return edit_view(tables, "simple_orders", F.col("status") == "pending", {"status": F.lit("processing")})[1]
