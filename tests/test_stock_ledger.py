"""Stock movements of the whole feed, against a replay of one request after another."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from commerce_spark.operators.stock_ledger import stock_ledger
from commerce_spark.plans import rules
from commerce_spark.sources.extracts import SCHEMAS, Extracts
from commerce_spark.sources.store import TableStore

from . import replay

TABLES = ("products", "shop_orders", "order_items", "shop_requests")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_equal_to_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = replay.stock_movements(*[pd.read_parquet(f"{folder}/{name}.parquet") for name in TABLES])
    found = rules.stock_ledger(spark, folder)
    assert {(r.request_id, r.product_id): (r.change, r.balance) for r in found.collect()} == expected
    assert found.count() == len(expected) > 50
    rules.stock_ledger(spark, folder)
    store = TableStore(spark, folder)
    assert store.read_appended("stock_ledger", found.schema).count() == len(expected)
    last = found.groupBy("product_id").agg(F.max_by("balance", "request_id").alias("balance"))
    assert store.read("products_after_feed").join(last, "product_id").where("stock != balance").isEmpty()


def test_stock_is_passed_on_along_a_chain(spark):
    # Made-up feed: 5 units move through 9 products, each transfer needing the one before; then they are sold, returned and sold again.
    def table(name, rows):
        return spark.createDataFrame([tuple(r.get(n) for n in SCHEMAS[name].names) for r in rows], SCHEMAS[name])

    products = [{"product_id": i, "stock": 5 if i == 1 else 0, "active": True} for i in range(1, 10)]
    orders = [{"order_id": i, "status": "pending"} for i in (1, 2)]
    feed = [{"kind": "transfer", "product_id": i, "to_product_id": i + 1, "quantity": 5} for i in range(1, 9)]
    feed += [{"kind": "transfer", "product_id": 9, "to_product_id": 9, "quantity": 5}, {"kind": "add_item", "order_id": 1, "product_id": 9, "quantity": 4},
             {"kind": "add_item", "order_id": 2, "product_id": 9, "quantity": 4}, {"kind": "cancel", "order_id": 1},
             {"kind": "add_item", "order_id": 2, "product_id": 9, "quantity": 4}]
    frames = [table("products", products), table("shop_orders", orders), table("order_items", []),
              table("shop_requests", [r | {"request_id": i} for i, r in enumerate(feed, 1)])]
    found = {(r.request_id, r.product_id): (r.change, r.balance) for r in stock_ledger(*frames).collect()}
    assert found == {(i, i): (-5, 0) for i in range(1, 9)} | {(i, i + 1): (5, 5) for i in range(1, 9)} | {
        (10, 9): (-4, 1), (12, 9): (4, 5), (13, 9): (-4, 1)}
