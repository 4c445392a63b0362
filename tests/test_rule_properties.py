"""Property tests: random request sequences, tiny blocks, parallel rules equal the
one-at-a-time replay."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commerce_spark.operators import rules as RU
from commerce_spark.sources.extracts import SCHEMAS

from . import replay

T = dt.datetime(2025, 1, 1)
NAMES = SCHEMAS["shop_requests"].names


def _request_rows(kind, items):
    rows = []
    for i, (pid, qty, price) in enumerate(items, start=1):
        r = dict.fromkeys(NAMES)
        r.update(request_id=i, kind=kind, product_id=pid, to_product_id=3 - pid if pid in (1, 2) else 1,
                 quantity=qty, new_price=price, order_id=1, requested_at=T, received_at=T)
        rows.append(tuple(r[n] for n in NAMES))
    return rows


def _products(stock_1, stock_2):
    return [(1, "A", None, Decimal("100.00"), stock_1, 1, T, True),
            (2, "B", None, Decimal("7.50"), stock_2, 1, T, True)]


price = st.one_of(st.none(), st.decimals(min_value=-1, max_value=400, places=2))
items = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(-1, 6), price),
                 min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(items=items, stock_1=st.one_of(st.none(), st.integers(-2, 12)), block_bits=st.sampled_from([0, 1, 2, 5]))
def test_price_and_transfer_chains(spark, items, stock_1, block_bits):
    from commerce_spark.operators import sequence
    old = sequence.BLOCK_BITS
    sequence.BLOCK_BITS = block_bits
    try:
        products = spark.createDataFrame(_products(stock_1, 4), SCHEMAS["products"])
        price_reqs = spark.createDataFrame(_request_rows("price", items), SCHEMAS["shop_requests"])
        transfer_reqs = spark.createDataFrame(_request_rows("transfer", items), SCHEMAS["shop_requests"])
        products_pd = products.toPandas()

        dec, _ = RU.price_drop_guard(products, price_reqs)
        got = {r.request_id: (r.accepted, r.reason, r.price_after) for r in dec.collect()}
        assert got == replay.prices(products_pd, price_reqs.toPandas())

        dec, _ = RU.transfer_stock(products, transfer_reqs)
        got = {r.request_id: (r.accepted, r.reason) for r in dec.collect()}
        assert got == replay.transfers(products_pd, transfer_reqs.toPandas())
    finally:
        sequence.BLOCK_BITS = old
