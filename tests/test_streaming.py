"""Streams over a feed whose files arrive out of order, with redelivered copies and a
stop and restart in between, end equal to the batch jobs over the whole feed."""

import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commerce_spark.operators import rules as RU
from commerce_spark.sources.extracts import SCHEMAS, Extracts
from commerce_spark.streaming import feed as FD

from .helpers import row_set


def _arrow_schema():
    import pyarrow as pa
    types = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
             "decimal(10,2)": pa.decimal128(10, 2), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in SCHEMAS["shop_requests"]])


@pytest.fixture(scope="module")
def staged_feed(small_dir):
    """Split the request extract into shuffled files plus late redelivered copies."""
    reqs = pd.read_parquet(f"{small_dir}/shop_requests.parquet")
    rng = np.random.default_rng(7)
    part = rng.integers(0, 4, len(reqs))
    copies = reqs.sample(frac=0.05, random_state=3)
    files = [reqs[part == i] for i in range(4)] + [copies]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = _arrow_schema()

    def write(i):
        table = pa.Table.from_pandas(files[i], schema=schema, preserve_index=False)
        pq.write_table(table, f"{folder}/shop_requests_{i:03d}.parquet")
    return folder, write, len(files)


def _run_in_two_steps(staged, run):
    folder, write, n = staged
    for i in range(0, n // 2):
        write(i)
    run(f"{folder}/shop_requests*.parquet")
    for i in range(n // 2, n):
        write(i)
    return run(f"{folder}/shop_requests*.parquet")


def test_request_ingest_stream_equals_batch(spark, small_dir, staged_feed):
    got = _run_in_two_steps(staged_feed, lambda p: FD.stream_request_ingest(spark, p, 1))
    batch = RU.ingest_request_feed(Extracts(spark, small_dir).shop_requests).select(*got.columns)
    assert row_set(got.collect()) == row_set(batch.collect())
    assert got.count() == got.select("request_id").distinct().count()


def test_audit_stream_equals_batch(spark, small_dir, staged_feed):
    x = Extracts(spark, small_dir)
    got = _run_in_two_steps(staged_feed,
                            lambda p: FD.stream_audit_log(spark, p, x.shop_orders, 1))
    log, _ = RU.audit_order_changes(x.shop_orders, x.shop_requests)
    assert row_set(got.collect()) == row_set(log.select(*got.columns).collect())


def test_stock_level_stream_equals_definition(spark, small_dir, staged_feed, monkeypatch):
    monkeypatch.setattr(FD, "FOLD_EVERY", 2)
    x = Extracts(spark, small_dir)
    got = _run_in_two_steps(staged_feed, lambda p: FD.stream_stock_levels(
        spark, p, x.products, x.order_items, 1))
    reqs = pd.read_parquet(f"{small_dir}/shop_requests.parquet").drop_duplicates("request_id")
    products = pd.read_parquet(f"{small_dir}/products.parquet").set_index("product_id")
    lines = pd.read_parquet(f"{small_dir}/order_items.parquet").drop_duplicates("item_id") \
        .set_index("item_id")
    delta, touched = {}, set()
    for r in reqs.sort_values("request_id").itertuples():
        if r.kind == "add_item" and r.product_id in products.index and pd.notna(r.quantity) \
                and r.quantity >= 1:
            delta[r.product_id] = delta.get(r.product_id, 0) - int(r.quantity)
            touched.add(r.product_id)
    for item in reqs[reqs.kind == "remove_item"].item_id.dropna().unique():
        if item in lines.index:
            pid = lines.loc[item, "product_id"]
            if pid in products.index:
                delta[pid] = delta.get(pid, 0) + int(lines.loc[item, "quantity"])
                touched.add(pid)
    expected = {}
    for pid in touched:
        stock = products.loc[pid, "stock"]
        expected[int(pid)] = None if pd.isna(stock) else int(stock) + delta[pid]
    assert {r.product_id: r.level for r in got.collect()} == expected


def test_stock_level_batches_write_touched_products_only(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{folder}/shop_requests*.parquet"
    products = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 40)], "product_id long, stock int")
    lines = spark.createDataFrame([(7, 1, 1, 3)], "item_id long, order_id long, product_id long, quantity int")
    empty = {f.name: None for f in SCHEMAS["shop_requests"]}
    # requests made up for the test: one file, hence one micro-batch, a run
    runs = [[{"kind": "add_item", "product_id": p, "quantity": 2} for p in (1, 2, 3)],
            [{"kind": "remove_item", "item_id": 7}], [{"kind": "add_item", "product_id": 9, "quantity": 1}]]
    expected = [{1: 8, 2: 18, 3: None}, {1: 11, 2: 18, 3: None}, {1: 11, 2: 18, 3: None}]
    for i, (requests, levels) in enumerate(zip(runs, expected)):
        rows = [empty | {"request_id": 10 * i + j} | r for j, r in enumerate(requests)]
        pq.write_table(pa.Table.from_pylist(rows, schema=_arrow_schema()), f"{folder}/shop_requests_{i}.parquet")
        got = FD.stream_stock_levels(spark, feed, products, lines).collect()
        assert len(got) == len(levels) and {r.product_id: r.level for r in got} == levels
    changes = FD.TableStore(spark, feed).read_appended(f"{FD._stream_name('stock_levels', feed)}/level_changes", FD.LEVELS)
    touched = changes.groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in touched] == [3, 1]


def test_status_stream_equals_batch(spark, small_dir, staged_feed):
    x = Extracts(spark, small_dir)
    got = _run_in_two_steps(staged_feed,
                            lambda p: FD.stream_status_changes(spark, p, x.shop_orders, 1))
    batch, _ = RU.apply_status_changes(x.shop_orders, x.shop_requests)
    assert row_set(got.collect()) == row_set(batch.select(*got.columns).collect())


def test_status_batches_decide_all_requests_of_touched_orders(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{folder}/shop_requests*.parquet"
    orders = spark.createDataFrame([(1, "pending"), (2, "pending")], "order_id long, status string")
    judged, rule = [], RU.apply_status_changes
    monkeypatch.setattr(RU, "apply_status_changes", lambda o, r: judged.append(r.count()) or rule(o, r))
    empty = {f.name: None for f in SCHEMAS["shop_requests"]} | {"kind": "status"}
    # requests made up for the test: the second file brings an earlier cancellation of the first order
    runs = [[(5, 1, "shipped"), (6, 2, "lost"), (7, None, "shipped")], [(4, 1, "cancelled")]]
    for i, requests in enumerate(runs):
        rows = [empty | {"request_id": r, "order_id": o, "new_status": s} for r, o, s in requests]
        pq.write_table(pa.Table.from_pylist(rows, schema=_arrow_schema()), f"{folder}/shop_requests_{i}.parquet")
        got = FD.stream_status_changes(spark, feed, orders)
    assert {r.request_id: (r.reason, r.status_after) for r in got.collect()} == {
        4: (None, "cancelled"), 5: ("already_cancelled", "cancelled"), 6: ("invalid_status", "pending"), 7: ("unknown_order", None)}
    assert judged == [3, 2]
