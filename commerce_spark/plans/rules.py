"""Jobs that apply the request feed to the store. Each publishes the tables it
changes plus a table of refused requests, and returns its decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rules as RU
from ..operators.common import distinct_lines
from ..operators.order_changes import apply_order_changes, audit_trail
from ..operators.stock_ledger import stock_ledger as book_stock
from ..sources.extracts import SCHEMAS, Extracts
from ..sources.store import TableStore


def _rejects(decisions: DataFrame) -> DataFrame:
    return decisions.where(~F.col("accepted"))


def ingest_request_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid requests not yet in the request table and quarantine invalid ones;
    a rerun or restart appends no request twice."""
    x = Extracts(spark, data_dir)
    judged = RU.ingest_request_feed(x.shop_requests).checkpoint()
    store = TableStore(spark, data_dir)
    schema = SCHEMAS["shop_requests"]
    for name, part in (("requests", judged.where("valid")),
                       ("request_quarantine", judged.where(~F.col("valid")))):
        existing = store.read_appended(name, part.drop("valid", "reason").schema
                                       if name == "requests" else part.schema)
        cols = list(schema.names) if name == "requests" else part.columns
        new = part.select(*cols).join(existing.select("request_id"), "request_id", "left_anti")
        store.append(new, name)
    return judged.select("request_id", "kind", "requested_at", "received_at", "valid", "reason")


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status requests in feed order ('cancelled' is final; only the five statuses
    are valid); publish orders and rejects; return one decision per request."""
    x = Extracts(spark, data_dir)
    decisions, orders = RU.apply_status_changes(x.shop_orders, x.shop_requests)
    decisions = decisions.checkpoint()
    store = TableStore(spark, data_dir)
    store.publish(orders, "shop_orders")
    store.publish(_rejects(decisions), "rejected_status_requests")
    return decisions


def add_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-addition requests in feed order (open order, active product, stock that
    refused requests leave untouched); publish added lines, lowered stock, recomputed
    totals and rejects; return one decision per request. A rerun stores no line twice."""
    x = Extracts(spark, data_dir)
    store = TableStore(spark, data_dir)
    stored = store.read_appended("added_order_items", "request_id bigint, item_id bigint")
    out = RU.add_order_items(x.shop_orders, x.products, x.order_items, x.shop_requests, stored)
    decisions = out["decisions"].checkpoint()
    store.append(out["lines"].join(stored, "request_id", "left_anti"), "added_order_items")
    store.publish_together({"products": out["products"], "shop_orders": out["orders"], "rejected": _rejects(decisions)}, "after_additions")
    return decisions


def cancel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cancellations (not delivered, not already cancelled), restocking each
    cancelled order's lines; publish orders, products and rejects; return one decision per
    request."""
    x = Extracts(spark, data_dir)
    out = RU.cancel_orders(x.shop_orders, x.order_items, x.products, x.shop_requests)
    decisions = out["decisions"].checkpoint()
    TableStore(spark, data_dir).publish_together(
        {"shop_orders": out["orders"], "products": out["products"], "rejected": _rejects(decisions)}, "after_cancellations")
    return decisions


def remove_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line removals (first request per line), restocking and recomputing totals;
    publish lines, products and orders; return decisions with the order total after each."""
    x = Extracts(spark, data_dir)
    out = RU.remove_order_items(x.order_items, x.shop_orders, x.products, x.shop_requests)
    decisions = out["decisions"].checkpoint()
    TableStore(spark, data_dir).publish_together(
        {"order_items": out["lines"], "products": out["products"], "shop_orders": out["orders"], "rejected": _rejects(decisions)}, "after_removals")
    return decisions


def price_drop_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply price changes in feed order, refusing prices below half the current price;
    publish products and rejects; return one decision per request."""
    x = Extracts(spark, data_dir)
    decisions, products = RU.price_drop_guard(x.products, x.shop_requests)
    decisions = decisions.checkpoint()
    store = TableStore(spark, data_dir)
    store.publish(products, "products")
    store.publish(_rejects(decisions), "rejected_price_requests")
    return decisions


def transfer_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock transfers in feed order, both legs or neither; publish products and
    rejects; return decisions."""
    x = Extracts(spark, data_dir)
    decisions, products = RU.transfer_stock(x.products, x.shop_requests)
    store = TableStore(spark, data_dir)
    store.publish(products, "products")
    store.publish(_rejects(decisions), "rejected_transfers")
    return decisions


def audit_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the audit rows not yet logged and publish orders with final values."""
    x = Extracts(spark, data_dir)
    log, orders = RU.audit_order_changes(x.shop_orders, x.shop_requests)
    log = log.checkpoint()
    store = TableStore(spark, data_dir)
    existing = store.read_appended("order_audit", log.schema)
    store.append(log.join(existing.select("request_id"), "request_id", "left_anti"), "order_audit")
    store.publish(orders, "shop_orders")
    return log


def order_audit_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit trail of what status, order_update and cancel requests, applied together in feed
    order, changed; appends the rows not yet logged."""
    x = Extracts(spark, data_dir)
    decisions, _ = apply_order_changes(x.shop_orders, x.shop_requests)
    log = audit_trail(decisions).checkpoint()
    store = TableStore(spark, data_dir)
    logged = store.read_appended("order_audit_by_kind", log.schema).select("request_id")
    store.append(log.join(logged, "request_id", "left_anti").select(*log.columns), "order_audit_by_kind")
    return log


def apply_request_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole request job: publishes the final orders, lines and products, one audit trail of
    order changes and one reject table; returns every request's decision.

    Invalid requests are refused first. Each other request is judged in feed order by the rule of
    its kind:

    * Status changes, order updates and cancellations see the order as earlier requests of all
      three kinds left it, and lines are added only to orders that are open at that point.
    * Additions draw on the stored stock at stored prices. What removals and cancellations give
      back is in stock after the batch, each line once.
    * Orders whose lines change get the sum of their lines as total.
    * Price changes and transfers come last, as no other rule looks at them."""
    x = Extracts(spark, data_dir)
    judged = RU.ingest_request_feed(x.shop_requests).checkpoint()
    valid = x.shop_requests.join(judged.where("valid").select("request_id"), "request_id",
                                 "left_semi")
    columns = ["request_id", "kind", "accepted", "reason"]
    changes, orders = apply_order_changes(x.shop_orders, valid, watched=("add_item",))
    changes, orders = changes.checkpoint(), orders.checkpoint()
    decisions = judged.where(~F.col("valid")).withColumn("accepted", F.lit(False)).select(*columns) \
        .unionByName(changes.where("kind != 'add_item'").select(*columns))

    def decided(part: DataFrame, kind: str) -> DataFrame:
        return decisions.unionByName(part.withColumn("kind", F.lit(kind)).select(*columns).checkpoint())

    status_at = changes.where("kind = 'add_item'").select("request_id", F.col("old_status").alias("status"))
    out = RU.add_order_items(orders, x.products, x.order_items, valid, status_at=status_at)
    decisions = decided(out["decisions"], "add_item")
    lines = x.order_items.unionByName(out["lines"].drop("request_id")).checkpoint()
    orders, products = out["orders"].checkpoint(), out["products"].checkpoint()

    out = RU.remove_order_items(lines, orders, products, valid)
    decisions = decided(out["decisions"], "remove_item")
    lines, orders = out["lines"].checkpoint(), out["orders"].checkpoint()
    cancelled = changes.where("accepted AND kind = 'cancel'").select("order_id").distinct()
    returned = distinct_lines(lines.join(cancelled, "order_id", "left_semi"))
    products = RU.restocked(out["products"], returned).checkpoint()

    prices, products = RU.price_drop_guard(products, valid)
    decisions = decided(prices, "price")
    transfers, products = RU.transfer_stock(products.checkpoint(), valid)
    decisions = decided(transfers, "transfer")

    TableStore(spark, data_dir).publish_together({
        "shop_orders": orders, "order_items": lines, "products": products,
        "order_audit": audit_trail(changes), "rejected_requests": _rejects(decisions)}, "feed")
    return decisions


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book every stock movement of the feed with the balance it leaves. Appends the requests not yet booked to the
    ledger table, so a rerun books none twice, and publishes the products with their final stock."""
    x = Extracts(spark, data_dir)
    ledger = book_stock(x.products, x.shop_orders, x.order_items, x.shop_requests).checkpoint()
    store = TableStore(spark, data_dir)
    booked = store.read_appended("stock_ledger", ledger.schema).select("request_id")
    store.append(ledger.join(booked, "request_id", "left_anti").select(*ledger.columns), "stock_ledger")
    moved = ledger.groupBy("product_id").agg(F.sum("change").alias("moved"))
    store.publish(x.products.join(moved, "product_id", "left").withColumn("stock", (F.col("stock") + F.coalesce("moved", F.lit(0))).cast("int"))
                  .select(*x.products.columns), "products_after_feed")
    return ledger
