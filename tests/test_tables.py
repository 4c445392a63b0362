"""General table and collection operations on small rows built here, with odd rows
(nulls, repeated keys, ties)."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commerce_spark.operators import documents as D
from commerce_spark.operators import tables as T


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "ana", 3, None), (1, "ana", 1, "x"), (2, "bo", None, "y"), (2, "bo", 2, "z"),
         (3, None, 5, None)], "k long, name string, n int, tag string")


def test_first_per_key_takes_whole_rows(people):
    got = {r.k: (r.n, r.tag) for r in T.first_per_key(
        people, ["k"], [F.col("n").isNull(), F.col("n")]).collect()}
    assert got == {1: (1, "x"), 2: (2, "z"), 3: (5, None)}


def test_assign_keys_continue_after_current_maximum(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = {r.name: r.id for r in T.assign_keys(rows, ["name"], "id", start=10).collect()}
    assert got == {"a": 11, "b": 12, "c": 13}


def test_insert_returning_fills_defaults_but_keeps_explicit_nulls(spark):
    table = spark.createDataFrame([(5, "a", True, 1)], "id long, name string, active boolean, stock int")
    rows = spark.createDataFrame([("b", None), ("c", 7)], "name string, stock int")
    got = T.insert_returning(table, rows, "id", ["name"], {"active": F.lit(True)})
    assert got.columns == table.columns
    assert sorted(tuple(r) for r in got.collect()) == [(6, "b", True, None), (7, "c", True, 7)]


def test_update_delete_and_schema_changes(people):
    up = T.update_where(people, F.col("n") > 2, {"tag": F.concat(F.col("name"), F.lit("!"))})
    assert sorted((r.k, r.n, r.tag) for r in up.collect() if r.n and r.n > 2) == [(1, 3, "ana!"), (3, 5, None)]
    kept = T.delete_where(people, F.col("n") > 2)
    assert kept.count() == 3  # the null n row stays
    added = T.add_column(people, "flag", "boolean", F.lit(False))
    assert added.where("flag").count() == 0 and T.add_column(added, "flag", "int").columns == added.columns
    with pytest.raises(ValueError):
        T.add_column(added, "flag", "int", if_not_exists=False)
    assert dict(T.alter_column_type(people, "n", "bigint").dtypes)["n"] == "bigint"
    with pytest.raises(ValueError):
        T.update_through_view(people, ["k", "name"], "k", F.lit(True), {"tag": F.lit("t")})


def test_cascade_and_restrict(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    lines = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (12, 2)], "item_id long, order_id long")
    doomed = spark.createDataFrame([(1,), (9,)], "order_id long")
    out = T.cascade_delete(orders, "order_id", doomed, {"lines": (lines, "order_id")})
    assert sorted(r.order_id for r in out["parents"].collect()) == [2, 3]
    assert sorted(r.item_id for r in out["lines"].collect()) == [12, 12]
    judged = {r.order_id: (r.deleted, r.reason) for r in T.restrict_delete(
        orders, "order_id", spark.createDataFrame([(1,), (3,)], "order_id long"),
        {"lines": (lines, "order_id")}).collect()}
    assert judged == {1: (False, "referenced_by_lines"), 3: (True, None)}


def _docs(spark):
    # made-up catalog documents for the test, including a non-object and a missing field
    raw = [(1, '{"_id":1,"name":"Teclado K","category":"Peripherals","price":10.5,"stock":3,'
               '"specs":{"switch_type":"red","rgb":true}}'),
           (2, '{"_id":2,"name":"Laptop L","category":"Laptops","price":900,"active":true,'
               '"specs":{"ram_gb":16}}'),
           (3, '[1, 2]')]
    return spark.createDataFrame(raw, "product_id long, doc string")


def test_collection_operations(spark):
    docs = _docs(spark)
    found = D.doc_find(docs, F.col("price_num") < 100, ["product_id", "name"])
    assert [tuple(r) for r in found.collect()] == [(1, "Teclado K")]
    assert D.doc_find_one(docs).first().product_id == 1
    assert D.doc_count(docs, D.doc_exists(F.col("v"), "$.active")).first().documents == 1
    proj = {r.product_id: r.specs_ram_gb for r in D.doc_project(docs, ["specs.ram_gb"]).collect()}
    assert proj == {1: None, 2: "16", 3: None}
    more = D.doc_insert(docs, spark.createDataFrame([(4, '{"_id":4}')], "product_id long, doc string"))
    assert more.count() == 4
    with pytest.raises(ValueError):
        D.doc_insert(docs, spark.createDataFrame([(2, '{"_id":2}')], "product_id long, doc string"))

    updated = D.doc_update_one(docs, F.col("category") == "Peripherals",
                               top={"name": F.lit("Teclado K2")}, specs={"backlit": F.lit(True)},
                               inc={"stock": F.lit(2)})
    doc1 = json.loads({r.product_id: r.doc for r in updated.collect()}[1])
    assert doc1["name"] == "Teclado K2" and doc1["specs"] == {"switch_type": "red", "rgb": True,
                                                               "backlit": True}
    assert Decimal(str(doc1["stock"])) == 5 and doc1["price"] == 10.5
    unchanged = {r.product_id: r.doc for r in updated.collect()}
    assert unchanged[2] == {r.product_id: r.doc for r in docs.collect()}[2]
    assert sorted(r.product_id for r in D.doc_delete_one(docs, F.col("price_num") > 0).collect()) == [2, 3]
    ids = spark.createDataFrame([(2,), (5,)], "product_id long")
    assert [r.product_id for r in D.doc_in(docs, ids).collect()] == [2]
