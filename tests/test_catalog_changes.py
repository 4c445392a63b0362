"""Jobs that read or change chosen fields of catalog documents, against plain readings of the same data."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commerce_spark.operators import documents as D
from commerce_spark.plans import catalog, changes, rules
from commerce_spark.sources.extracts import Extracts
from commerce_spark.sources.ranged import RangedTables
from commerce_spark.sources.store import TableStore


class Number(str):
    """A JSON number as written."""


def read_documents(x):
    docs = {r.product_id: json.loads(r.doc, parse_float=Number, parse_int=Number) for r in x.catalog_docs.collect()}
    return {i: d for i, d in docs.items() if isinstance(d, dict)}


def text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fields_of_products_on_open_orders(spark, request, folder):
    x = Extracts(spark, folder := request.getfixturevalue(folder))
    still_open = {r.order_id for r in x.shop_orders.collect() if r.status not in (None, "cancelled", "delivered")}
    wanted = {r.product_id for r in x.order_items.collect() if r.order_id in still_open}
    expected = {}
    for i, doc in read_documents(x).items():
        if i in wanted:
            specs = doc.get("specs")
            expected[i] = {f: text(doc[f]) for f in ("name", "category", "price") if f in doc}
            if isinstance(specs, dict) and "ram_gb" in specs:
                expected[i]["specs.ram_gb"] = text(specs["ram_gb"])
    found = catalog.open_order_sheets(spark, folder).collect()
    assert len(found) == len(expected) > 0 and {r.product_id: r.fields for r in found} == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_documents_follow_sales_and_prices(spark, request, folder):
    x = Extracts(spark, folder := request.getfixturevalue(folder))
    asked = {r.request_id: r for r in x.shop_requests.collect()}
    units, price = defaultdict(int), {}
    for r in rules.add_order_items(spark, folder).where("accepted").collect():
        units[r.product_id] += asked[r.request_id].quantity
    for r in rules.price_drop_guard(spark, folder).where("accepted").orderBy("request_id").collect():
        price[r.product_id] = asked[r.request_id].new_price
    before, report = read_documents(x), {r.product_id: tuple(r)[1:] for r in catalog.update_catalog_docs(spark, folder).collect()}
    after = {r.product_id: json.loads(r.doc, parse_float=Number, parse_int=Number)
             for r in TableStore(spark, folder).read("sold_catalog_docs").collect()}
    assert len(after) == x.catalog_docs.count() and set(report) == {i for i in before if i in units or i in price}
    for i, doc in before.items():
        expected = dict(doc)
        if units[i] and isinstance(doc.get("stock", Number(0)), Number):
            expected["stock"] = Number(int(doc.get("stock", 0)) - units[i])
        if i in price:
            expected["price"] = price[i]
        changed = after[i]
        assert {k: Decimal(v) if k == "price" and v else v for k, v in changed.items()} == \
            {k: Decimal(v) if k == "price" and v else v for k, v in expected.items()}
        if i in report:
            stock = expected.get("stock")
            assert report[i][0] == units[i] and report[i][1] == (int(stock) if isinstance(stock, Number) else None)


def test_odd_stocks(spark):
    # Made-up documents: no stock, no number, JSON null, an array in place of a document.
    docs = spark.createDataFrame([(1, '{"a":1.50}'), (2, '{"stock":"7"}'), (3, '{"stock":null}'), (4, "[1]"), (5, '{"stock":2,"price":1}'), (6, "{}")],
                                 "product_id long, doc string")
    asked = spark.createDataFrame([(1, 3, None), (2, 1, None), (3, 1, 2), (4, 1, None), (5, 9, None), (6, 0, 5), (7, 1, None)],
                                  "product_id long, units long, new_price int").withColumn("new_price", F.col("new_price").cast("decimal(10,2)"))
    written, report = D.apply_sales_and_prices(docs, asked)
    texts = {r.product_id: r.doc for r in written.collect()}
    assert json.loads(texts[1])["stock"] == -3 and '"a":1.50' in texts[1] and texts[4] == "[1]"
    assert {r.product_id: (r.stock, r.price, r.stock_refused) for r in report.collect()} == {
        1: (-3, None, False), 2: (None, None, True), 3: (None, Decimal(2), True), 5: (-7, Decimal(1), False), 6: (None, Decimal(5), False)}


def test_edits_through_a_view(spark, odd_dir):
    tables = RangedTables.of_extracts(spark, odd_dir, "shop_orders", least_keys=100)
    where = F.col("status") == "pending"
    edited, rows = changes.edit_view(tables, "simple_orders", where, {"status": F.lit("processing")})
    assert rows.count() == tables.read("shop_orders").where(where).count() > 0
    assert edited.read("shop_orders").select("order_id", "address_id").exceptAll(tables.read("shop_orders").select("order_id", "address_id")).isEmpty()
    again, rows = changes.edit_view(edited, "simple_orders", where, {"status": F.lit("processing")})
    assert rows.isEmpty() and again.tables == edited.tables
    for view, column in (("order_summary", "status"), ("simple_orders", "address_id")):
        with pytest.raises(ValueError):
            changes.edit_view(tables, view, where, {column: F.lit("processing")})
    assert RangedTables.stored(tables.store).tables == edited.tables
