"""What jobs leave in the shared folder: whole versions, nothing twice, clean rows that are clean."""

import uuid

import pytest
from pyspark.sql import functions as F
from commerce_spark.plans import migration, rules
from commerce_spark.sources.extracts import Extracts
from commerce_spark.sources.store import TableStore


def test_added_lines_are_stored_once(spark, small_dir):
    accepted = rules.add_order_items(spark, small_dir).where("accepted").count()
    first = TableStore(spark, small_dir).read_appended("added_order_items", "request_id bigint, item_id bigint").collect()
    rules.add_order_items(spark, small_dir)
    again = TableStore(spark, small_dir).read_appended("added_order_items", "request_id bigint, item_id bigint").collect()
    assert sorted(first) == sorted(again) and len(first) == accepted
    assert len({r.item_id for r in again}) == accepted
    known = Extracts(spark, small_dir).order_items.agg(F.max("item_id")).first()[0]
    assert min(r.item_id for r in again) > known


def test_a_stop_between_two_parts_shows_neither(spark):
    store = TableStore(spark, uuid.uuid4().hex)
    one, two = spark.range(1), spark.range(2)
    store.publish_together({"a": one, "b": one}, "both")
    with pytest.raises(Exception, match="stopped"):
        store.publish_together({"a": two, "b": two.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))}, "both")
    assert [store.read("both", part).count() for part in "ab"] == [1, 1]


def test_order_intake_publishes_accepted_bundles(spark, small_dir):
    judged = migration.atomic_order_intake(spark, small_dir)
    store = TableStore(spark, small_dir)
    orders = store.read("intake", "orders")
    assert orders.count() == judged.where("accepted").count()
    assert store.read("intake", "order_items").join(orders, "order_id", "left_anti").isEmpty()
