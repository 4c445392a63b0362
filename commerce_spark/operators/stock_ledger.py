"""Every stock movement of the request feed, with requests of all kinds applied together in feed order.

What a request may take depends on the stock that earlier ones left, and through transfers and cancelled
additions on the stock of other products too. So the decisions are a fixed point: each pass decides the
requests of every product in feed order, given what the pass before handed over from other products. A
decision is final once all that it depends on are, so passes end after as many steps as the longest chain
of products that pass stock on has, whatever the number of requests.

A product's movements are read by one task, in order and as a stream, since each decides over the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import distinct_lines
from .order_changes import apply_order_changes
from .requests import distinct_requests
from .rules import OPEN_STATUSES

_DECIDED = "request_id long, product_id long, asked boolean, accepted boolean, change long, balance long"


def _returned_lines(cancels: DataFrame, removals: DataFrame, lines: DataFrame) -> DataFrame:
    """What removals and cancellations give back of stored lines: request_id, product_id, units. A cancellation
    returns the lines that were not removed before it."""
    removed = removals.select("item_id", F.col("request_id").alias("removed_by"))
    own = lines.join(removed, "item_id", "left")
    by_cancel = own.join(cancels, "order_id").where("removed_by IS NULL OR removed_by > request_id")
    by_removal = own.where("removed_by IS NOT NULL").withColumn("request_id", F.col("removed_by"))
    columns = ["request_id", "product_id", F.col("quantity").cast("long").alias("units")]
    return by_cancel.select(*columns).unionByName(by_removal.select(*columns))


def _decide(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's movements in feed order: ``units`` come for certain, and ``asked`` units are taken if the
    stock covers them (``kept`` of these stay with the product). Unknown stock covers everything."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stock = None, None
        for batch in batches:
            out = []
            for product, request, units, asked, kept, stored in zip(*(c.to_pylist() for c in batch.columns)):
                if product != current:
                    current, stock = product, stored
                accepted = asked is not None and (stock is None or stock >= asked)
                change = units + (kept - asked if accepted else 0)
                stock = None if stock is None else stock + change
                out.append((request, product, asked is not None, accepted, change, stock))
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, kinds)],
                                             ["request_id", "product_id", "asked", "accepted", "change", "balance"])

    merged = movements.groupBy("product_id", "request_id").agg(F.sum("units").alias("units"), F.max("asked").alias("asked"), F.sum("kept").alias("kept"))
    return merged.join(products.select("product_id", F.col("stock").cast("long").alias("stored")), "product_id") \
        .repartition("product_id").sortWithinPartitions("product_id", "request_id") \
        .select("product_id", "request_id", "units", "asked", "kept", "stored").mapInArrow(run, _DECIDED).checkpoint()


def stock_ledger(products: DataFrame, shop_orders: DataFrame, order_items: DataFrame, shop_requests: DataFrame) -> DataFrame:
    """One row per accepted request and product whose stock it moves: request_id, kind, product_id, change, and the
    balance after it (null if the stock is unknown).

    Additions need an order that is open when they come; transferred and returned units are available to
    the next request. Removals name stored lines only, and work once for each."""
    requests = distinct_requests(shop_requests).select("request_id", "kind", "order_id", "product_id", "to_product_id", "item_id", "quantity").checkpoint()
    changes = apply_order_changes(shop_orders, shop_requests, watched=("add_item",))[0].checkpoint()
    cancels = changes.where("kind = 'cancel' AND accepted").select("order_id", "request_id").checkpoint()
    open_then = changes.where((F.col("kind") == "add_item") & F.col("old_status").isin(OPEN_STATUSES)).select("request_id")
    removals = requests.where("kind = 'remove_item'").groupBy("item_id").agg(F.min("request_id").alias("request_id"))
    known = products.select("product_id")

    takes = requests.where("quantity >= 1").withColumn("asked", F.col("quantity").cast("long"))
    additions = takes.where("kind = 'add_item'").join(open_then, "request_id", "left_semi") \
        .join(products.where("active").select("product_id"), "product_id", "left_semi").checkpoint()
    transfers = takes.where("kind = 'transfer'").join(known, "product_id", "left_semi") \
        .join(known.withColumnRenamed("product_id", "to_product_id"), "to_product_id", "left_semi").checkpoint()

    nothing, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    kept = F.when(F.col("to_product_id") == F.col("product_id"), F.col("asked")).otherwise(zero)
    fixed = _returned_lines(cancels, removals, distinct_lines(order_items)) \
        .select("product_id", "request_id", "units", nothing.alias("asked"), zero.alias("kept")) \
        .unionByName(additions.unionByName(transfers).select("product_id", "request_id", zero.alias("units"), "asked", F.coalesce(kept, zero).alias("kept"))) \
        .checkpoint()
    # What an accepted request brings to other products or later requests.
    brings = transfers.where("to_product_id != product_id").select(
        F.col("request_id").alias("source"), "request_id", F.col("to_product_id").alias("product_id"), F.col("asked").alias("units")) \
        .unionByName(additions.select(F.col("request_id").alias("source"), "order_id", "product_id", F.col("asked").alias("units"))
                     .join(cancels, "order_id").where("request_id > source").select("source", "request_id", "product_id", "units")).checkpoint()

    accepted = None
    while True:
        brought = brings if accepted is None else brings.join(accepted, "source", "left_semi")
        decided = _decide(fixed.unionByName(brought.select("product_id", "request_id", "units", nothing.alias("asked"), zero.alias("kept"))), products)
        now = decided.where("asked AND accepted").select(F.col("request_id").alias("source"))
        if accepted is not None and accepted.count() == now.count() and now.join(accepted, "source", "left_anti").isEmpty():
            break
        accepted = now
    return decided.where("change != 0").join(requests.select("request_id", "kind"), "request_id") \
        .select("request_id", "kind", "product_id", "change", "balance")
