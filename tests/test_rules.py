"""Feed-order rules against a one-request-at-a-time replay in plain Python."""

from decimal import Decimal

import pandas as pd
import pytest

from commerce_spark.operators import rules as RU
from commerce_spark.sources.extracts import SCHEMAS, Extracts

from . import replay


def _frames(data_dir):
    return tuple(pd.read_parquet(f"{data_dir}/{n}.parquet")
                 for n in ("shop_orders", "products", "shop_requests"))


@pytest.mark.parametrize("which,block_bits", [("small_dir", 16), ("odd_dir", 16),
                                              ("small_dir", 2), ("odd_dir", 3)])
def test_rules_equal_sequential_replay(spark, request, monkeypatch, which, block_bits):
    """Also with tiny blocks, so running values and price chains cross many blocks."""
    from commerce_spark.operators import sequence
    monkeypatch.setattr(sequence, "BLOCK_BITS", block_bits)
    d = request.getfixturevalue(which)
    x = Extracts(spark, d)
    orders, products, reqs = _frames(d)

    dec, _ = RU.apply_status_changes(x.shop_orders, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason, r.status_after) for r in dec.collect()}
    assert got == replay.status_changes(orders, reqs)

    out = RU.add_order_items(x.shop_orders, x.products, x.order_items, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason, r.stock_after) for r in out["decisions"].collect()}
    assert got == replay.add_items(orders, products, reqs)

    dec, _ = RU.transfer_stock(x.products, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason) for r in dec.collect()}
    assert got == replay.transfers(products, reqs)

    dec, _ = RU.price_drop_guard(x.products, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason, r.price_after) for r in dec.collect()}
    assert got == replay.prices(products, reqs)

    items = pd.read_parquet(f"{d}/order_items.parquet")
    out = RU.cancel_orders(x.shop_orders, x.order_items, x.products, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason, r.units_restocked)
           for r in out["decisions"].collect()}
    assert got == replay.cancels(orders, items, products, reqs)

    out = RU.remove_order_items(x.order_items, x.shop_orders, x.products, x.shop_requests)
    got = {r.request_id: (r.accepted, r.reason, r.order_id, r.order_total_after)
           for r in out["decisions"].collect()}
    assert got == replay.removals(orders, items, reqs)

    log, _ = RU.audit_order_changes(x.shop_orders, x.shop_requests)
    got = {r.request_id: (r.old_status, r.new_status, r.old_total, r.new_total) for r in log.collect()}
    q = Decimal("0.01")
    exp = {k: (a, b, None if c is None else Decimal(str(c)).quantize(q),
               None if e is None else Decimal(str(e)).quantize(q))
           for k, (a, b, c, e) in replay.audit(orders, reqs).items()}
    assert got == exp


def _requests(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(SCHEMAS["shop_requests"].names)
        base.update(r)
        base.setdefault("requested_at", None)
        full.append(tuple(base[n] for n in SCHEMAS["shop_requests"].names))
    return spark.createDataFrame(full, SCHEMAS["shop_requests"])


def test_refused_request_uses_no_stock(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame([(1, 1, None, t, Decimal("0.00"), "pending")], SCHEMAS["shop_orders"])
    products = spark.createDataFrame([(7, "SSD", None, Decimal("10.00"), 5, 4, t, True),
                                      (8, "Hub", None, Decimal("3.00"), None, 4, t, True)],
                                     SCHEMAS["products"])
    items = spark.createDataFrame([], SCHEMAS["order_items"])
    reqs = _requests(spark, [
        {"request_id": 1, "kind": "add_item", "order_id": 1, "product_id": 7, "quantity": 4,
         "requested_at": t, "received_at": t},
        {"request_id": 2, "kind": "add_item", "order_id": 1, "product_id": 7, "quantity": 3,
         "requested_at": t, "received_at": t},
        {"request_id": 3, "kind": "add_item", "order_id": 1, "product_id": 7, "quantity": 1,
         "requested_at": t, "received_at": t},
        # a redelivered copy of request 3 counts once
        {"request_id": 3, "kind": "add_item", "order_id": 1, "product_id": 7, "quantity": 1,
         "requested_at": t, "received_at": t},
        {"request_id": 4, "kind": "add_item", "order_id": 1, "product_id": 8, "quantity": 0,
         "requested_at": t, "received_at": t},
        {"request_id": 5, "kind": "add_item", "order_id": 1, "product_id": 8, "quantity": 50,
         "requested_at": t, "received_at": t},
    ])
    out = RU.add_order_items(orders, products, items, reqs)
    got = {r.request_id: (r.accepted, r.reason, r.stock_after)
           for r in out["decisions"].collect()}
    assert got == {1: (True, None, 1), 2: (False, "short_stock", 1), 3: (True, None, 0),
                   4: (False, "bad_quantity", None), 5: (True, None, None)}
    total = out["orders"].collect()[0]["total"]
    assert total == Decimal("200.00")
