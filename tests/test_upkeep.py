"""Jobs that keep customers, catalog and schema in order: a second run finds nothing to do."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commerce_spark.operators import catalog as C
from commerce_spark.operators import customers as CU
from commerce_spark.operators.documents import set_fields
from commerce_spark.plans import catalog, customers, sql_functions
from commerce_spark.sources.extracts import Extracts
from commerce_spark.sources.store import TableStore


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_customers_leave_no_duplicates(spark, request, which):
    folder = request.getfixturevalue(which)
    removed = customers.merge_duplicate_customers(spark, folder)
    assert removed.count() > 0
    x, store = Extracts(spark, folder), TableStore(spark, folder)
    assert CU.duplicate_customers(store.read("merged_customers", "customers")).isEmpty()
    for name in ("shop_orders", "addresses", "reviews"):
        rows = store.read("merged_customers", name)
        assert rows.count() == x.table(name).count() and rows.columns == x.table(name).columns
        assert rows.join(removed, "customer_id", "left_semi").isEmpty()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_export_customers_are_registered_once(spark, request, which):
    folder = request.getfixturevalue(which)
    first = customers.register_export_customers(spark, folder).collect()
    assert sorted(first, key=str) == sorted(customers.register_export_customers(spark, folder).collect(), key=str)
    x = Extracts(spark, folder)
    orders = {}
    for r in x.wide_orders.where("customer_email IS NOT NULL").collect():
        orders.setdefault(r.customer_email.lower(), []).append(r)
    known = {r.email.lower() for r in x.customers.where("email IS NOT NULL").collect()}
    expected = set()
    for email, rows in orders.items():
        r = min(rows, key=lambda r: (r.ordered_at is None, r.ordered_at and r.ordered_at.isoformat(), r.order_id))
        if email not in known and r.customer_name is not None:
            place = (r.customer_address, r.customer_city)
            expected.add((r.customer_email, r.customer_name, r.customer_phone, *(place if None not in place else (None, None))))
    assert {(r.email, r.name, r.phone, r.street, r.city) for r in first} == expected and len(first) == len(expected)
    assert min(r.customer_id for r in first) > x.customers.agg(F.max("customer_id")).first()[0]
    assert len({r.customer_id for r in first}) == len(first)
    assert all((r.address_id is None) == (r.street is None) for r in first)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_synchronized_catalog_stays_as_it_is(spark, request, which):
    folder = request.getfixturevalue(which)
    actions = {r.action for r in catalog.sync_catalog(spark, folder).collect()}
    assert {"inserted", "updated", "unchanged"} <= actions
    x = Extracts(spark, folder)
    again = C.sync_catalog(x.products, x.categories, x.product_attributes, TableStore(spark, folder).read("catalog_docs"))
    assert again.where("action != 'unchanged'").collect() == []


def test_an_update_keeps_other_fields_as_written(spark):
    doc = '{"price":9,"n":1.50,"t":"a \\"1.50\\" é","specs":{"w":1e2,"list":[1.0,"2"],"none":null}}'
    changed = spark.createDataFrame([(doc,)], "doc string").select(
        set_fields(F.col("doc"), top={"price": F.lit("2.15").cast("decimal(10,2)")}).alias("doc")).first().doc
    read = lambda text: json.loads(text, parse_float=str)
    assert read(changed) == read(doc) | {"price": "2.15"}


def test_functions_answer_any_statement(spark, small_dir):
    sql_functions.register_functions(spark, small_dir)
    row = spark.sql("""SELECT discounted_price(100.00, 20) AS less, discounted_price(NULL, 20) AS unknown, category_name(99) AS none,
                              customer_order_count(NULL) AS orders, customer_total_spend(-1) AS spend, customer_segment(-1) AS segment""").first()
    assert tuple(row) == (Decimal("80.00"), None, None, 0, Decimal("0.00"), "New")
    with pytest.raises(Exception, match="discount percentage"):
        spark.sql("SELECT discounted_price(10, 101)").collect()
    spark.sql("DROP TEMPORARY FUNCTION customer_segment")
    assert spark.sql("SHOW USER FUNCTIONS LIKE 'customer_segment'").isEmpty()
