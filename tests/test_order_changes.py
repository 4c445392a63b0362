"""Requests of all kinds on the same orders, against a replay of one request after another."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from commerce_spark.operators.order_changes import apply_order_changes, audit_trail
from commerce_spark.plans import rules
from commerce_spark.sources.extracts import SCHEMAS, Extracts
from commerce_spark.sources.store import TableStore

from . import replay


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equal_to_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    x = Extracts(spark, folder)
    expected, state = replay.order_changes(*[pd.read_parquet(f"{folder}/{n}.parquet") for n in ("shop_orders", "shop_requests")])
    decisions, orders = apply_order_changes(x.shop_orders, x.shop_requests)
    got = {r.request_id: (r.reason, r.old_status, r.new_status, r.old_total, r.new_total) for r in decisions.collect()}
    assert got == expected
    assert {r.order_id: (r.status, r.total) for r in orders.collect()} == state
    logged = {r.request_id for r in audit_trail(decisions).collect()}
    assert logged == {k for k, (reason, s0, s1, t0, t1) in expected.items() if reason is None
                      and (None not in (s0, s1) and s0 != s1 or None not in (t0, t1) and t0 != t1)}


def _requests(spark, *rows):
    names = SCHEMAS["shop_requests"].names
    return spark.createDataFrame([tuple(dict(r, request_id=i).get(n) for n in names) for i, r in enumerate(rows, 1)],
                                 SCHEMAS["shop_requests"])


def test_a_cancelled_order_is_not_shipped_later(spark, small_dir):
    order = Extracts(spark, small_dir).shop_orders.where("status = 'pending'").first().order_id
    feed = _requests(spark, {"kind": "cancel", "order_id": order}, {"kind": "status", "order_id": order, "new_status": "shipped"},
                     {"kind": "add_item", "order_id": order, "product_id": 1, "quantity": 1})
    decisions, _ = apply_order_changes(Extracts(spark, small_dir).shop_orders, feed, watched=("add_item",))
    rows = {r.request_id: r for r in decisions.collect()}
    assert [rows[i].reason for i in (1, 2)] == [None, "already_cancelled"] and rows[3].old_status == "cancelled"


def test_feed_publishes_tables_that_agree(spark, small_dir):
    decisions = rules.apply_request_feed(spark, small_dir)
    store = TableStore(spark, small_dir)
    assert store.read("feed", "rejected_requests").count() == decisions.where("NOT accepted").count()
    assert decisions.where("kind = 'order_update' AND NOT accepted").count() > 0
    orders, lines = store.read("feed", "shop_orders"), store.read("feed", "order_items")
    before = Extracts(spark, small_dir)
    added = lines.join(before.order_items, "item_id", "left_anti").select("order_id").distinct()
    totals = lines.dropDuplicates(["item_id"]).groupBy("order_id").agg(F.sum("subtotal").alias("lines"))
    assert added.count() > 0 and orders.join(added, "order_id").join(totals, "order_id").where("total != lines").isEmpty()
    assert orders.count() == before.shop_orders.count()
