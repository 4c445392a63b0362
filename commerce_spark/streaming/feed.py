"""Structured Streaming jobs over the request feed.

The feed is a folder (or glob) of Parquet files read with the declared schema.
Redelivered requests are dropped by Spark's stateful ``dropDuplicates`` on
request_id: the state store remembers every id (copies may arrive much later, so
no watermark may expire them) and is checkpointed with the stream. Every job
then uses ``foreachBatch`` and makes each micro-batch idempotent, so a batch
replayed after a stop or an executor loss changes nothing twice:

* appends are keyed by the micro-batch id and skipped when already committed;
* derived tables are recomputed for the keys a batch touches and published as
  new generations tagged with the batch id, and readers take the latest one;
* the requests of each order and the stock changes of each product live in
  streaming aggregations, checkpointed with the stream.

Results are independent of arrival order: late files and redelivered copies give
the same final tables as the batch jobs over the whole feed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rules as RU
from ..operators.common import distinct_lines
from ..sources.extracts import SCHEMAS
from ..sources.store import TableStore



def read_feed(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["shop_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path)


def _stream_name(job: str, feed_path: str) -> str:
    return f"streams/{job}-{hashlib.sha1(feed_path.encode()).hexdigest()[:10]}"


def _run(spark: SparkSession, job: str, feed_path: str, handle, files_per_batch=None,
         dedupe_key=None) -> TableStore:
    """Process everything available in the feed, then stop; progress is kept in the
    stream's checkpoint so the next run resumes after the last committed batch.

    Requests are deduplicated on request_id, or on ``dedupe_key`` when given."""
    store = TableStore(spark, feed_path)
    name = _stream_name(job, feed_path)
    feed = read_feed(spark, feed_path, files_per_batch)
    if dedupe_key is None:
        feed = feed.dropDuplicates(["request_id"])
    else:
        feed = feed.withColumn("_dedupe", dedupe_key).dropDuplicates(["_dedupe"]).drop("_dedupe")
    query = (feed
             .writeStream
             .option("checkpointLocation", store.path(f"{name}/checkpoint"))
             .foreachBatch(lambda batch, epoch: handle(store, name, batch, epoch))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


# request ingest -----------------------------------------------------------------
def stream_request_ingest(spark: SparkSession, feed_path: str, files_per_batch=None) -> DataFrame:
    """Append valid requests to the request table and invalid ones to quarantine as
    files arrive; returns both read back, one row per distinct request_id."""
    def handle(store, name, batch, epoch):
        judged = RU.ingest_request_feed(batch).checkpoint()
        store.append(judged.where("valid"), f"{name}/requests", epoch)
        store.append(judged.where(~F.col("valid")), f"{name}/quarantine", epoch)

    store = _run(spark, "request_ingest", feed_path, handle, files_per_batch)
    name = _stream_name("request_ingest", feed_path)
    schema = RU.ingest_request_feed(spark.createDataFrame([], SCHEMAS["shop_requests"])).schema
    out = (store.read_appended(f"{name}/requests", schema)
           .unionByName(store.read_appended(f"{name}/quarantine", schema)))
    return out.select("request_id", "kind", "requested_at", "received_at", "valid", "reason")


# outcomes by order ----------------------------------------------------------------
def _outcomes_by_order(spark: SparkSession, job: str, feed_path: str, kind: str, columns: list[str], rule,
                       schema: str, files_per_batch=None) -> DataFrame:
    """Keep the outcomes of a rule for requests of one kind current; returns each order's latest ones.

    A streaming aggregation keeps the requests of every order in state (update mode). Each
    micro-batch applies ``rule`` to all requests of the orders it touches and appends the outcomes
    as these orders' newest generation, so a late, earlier request corrects what followed it. A row
    without request_id stands for an order without outcomes."""
    store = TableStore(spark, feed_path)
    name = _stream_name(job, feed_path)
    by_order = (read_feed(spark, feed_path, files_per_batch)
                .where(F.col("kind") == kind)
                .groupBy("order_id").agg(F.collect_set(F.struct("request_id", *columns)).alias("requests")))

    def handle(batch, epoch):
        touched = batch.checkpoint()
        requests = touched.select("order_id", F.explode("requests").alias("r")).select(
            "order_id", "r.*", F.lit(kind).alias("kind"))
        outcomes = rule(requests).unionByName(touched.select("order_id"), allowMissingColumns=True)
        store.append(outcomes.withColumn("_gen", F.lit(epoch).cast("bigint")), f"{name}/generations", epoch)

    query = (by_order.writeStream.outputMode("update")
             .option("checkpointLocation", store.path(f"{name}/checkpoint"))
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    gens = store.read_appended(f"{name}/generations", schema + ", _gen bigint")
    latest = gens.groupBy("order_id").agg(F.max("_gen").alias("_latest"))
    return gens.where(F.col("request_id").isNotNull()).join(
        latest, gens["order_id"].eqNullSafe(latest["order_id"]) & (gens["_gen"] == latest["_latest"]), "left_semi")


AUDIT_SCHEMA = ("order_id bigint, request_id bigint, old_status string, new_status string, "
                "old_total decimal(10,2), new_total decimal(10,2), changed_at timestamp_ntz")


def stream_audit_log(spark: SparkSession, feed_path: str, shop_orders: DataFrame,
                     files_per_batch=None) -> DataFrame:
    """Keep the order audit log current as order updates arrive, equal to the batch rule over
    the whole feed."""
    return _outcomes_by_order(
        spark, "audit_log", feed_path, "order_update", ["new_status", "new_total", "requested_at"],
        lambda requests: RU.audit_order_changes(shop_orders, requests)[0], AUDIT_SCHEMA, files_per_batch) \
        .select("request_id", "order_id", "old_status", "new_status", "old_total", "new_total", "changed_at")


# stock levels -------------------------------------------------------------------
LEVELS = "product_id bigint, level bigint, batch bigint"
#: Micro-batches after which a running stream folds their levels into the level table.
FOLD_EVERY = 100


def stock_event_key():
    """Which requests count once: a line removal once per item (its first request),
    every other request once per request_id (redelivered copies share it)."""
    return (F.when(F.col("kind") == "remove_item",
                   F.concat(F.lit("item:"), F.col("item_id").cast("string")))
            .otherwise(F.concat(F.lit("request:"), F.col("request_id").cast("string"))))


def stream_stock_levels(spark: SparkSession, feed_path: str, products: DataFrame,
                        order_items: DataFrame, files_per_batch=None) -> DataFrame:
    """Maintain running stock per product: valid line additions lower it, the first
    removal request of an existing line raises it by the line's quantity.

    One stateful ``dropDuplicates`` keeps exactly the events that count; a stream-static
    join gives each event its product and signed quantity; a streaming aggregation keeps
    each product's running change in state (update mode). A micro-batch writes the levels
    of the products it touches and nothing else. These are folded into the level table,
    one current row per product, now and then and when the run ends; only micro-batches
    newer than the table are read for that. Levels are whole values, so a repeated
    micro-batch changes nothing."""
    store = TableStore(spark, feed_path)
    name = _stream_name("stock_levels", feed_path)
    lines = distinct_lines(order_items).select(
        "item_id", F.col("product_id").alias("_line_product"), F.col("quantity").alias("_line_qty"))
    stock = products.select("product_id", F.col("stock").cast("bigint").alias("_stock"))
    events = (read_feed(spark, feed_path, files_per_batch)
              .withColumn("_dedupe", stock_event_key()).dropDuplicates(["_dedupe"])
              .join(lines, "item_id", "left"))
    add = (F.col("kind") == "add_item") & (F.col("quantity") >= 1)
    remove = F.col("kind") == "remove_item"
    changes = (events.select(
        F.when(add, F.col("product_id")).when(remove, F.col("_line_product")).alias("product_id"),
        F.when(add, -F.col("quantity").cast("bigint")).when(remove, F.col("_line_qty").cast("bigint"))
        .alias("d"))
        .where(F.col("product_id").isNotNull())
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id").agg(F.sum("d").alias("_change")))

    table, recent = f"{name}/levels", f"{name}/level_changes"

    def current_levels():
        return store.read(table) if store.exists(table) else spark.createDataFrame([], LEVELS)

    def fold():
        levels = current_levels()
        last = levels.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        newer = store.read_appended(recent, LEVELS, after=last)
        if not newer.isEmpty():
            store.publish(levels.unionByName(newer).groupBy("product_id").agg(
                F.max_by("level", "batch").alias("level"), F.max("batch").alias("batch")), table)

    def handle(batch, epoch):
        store.append(batch.join(stock, "product_id").select(
            "product_id", (F.col("_stock") + F.col("_change")).alias("level"),
            F.lit(epoch).cast("bigint").alias("batch")), recent, epoch)
        if epoch % FOLD_EVERY == FOLD_EVERY - 1:
            fold()

    query = (changes.writeStream.outputMode("update")
             .option("checkpointLocation", store.path(f"{name}/checkpoint"))
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    fold()
    return current_levels().select("product_id", "level")


# status changes -------------------------------------------------------------------
STATUS_DECISIONS = ("order_id bigint, request_id bigint, accepted boolean, reason string, "
                    "status_after string")


def stream_status_changes(spark: SparkSession, feed_path: str, shop_orders: DataFrame,
                          files_per_batch=None) -> DataFrame:
    """Decide status requests as they arrive, equal to the batch rule over the whole
    feed: 'cancelled' is final and only the five statuses are valid."""
    return _outcomes_by_order(
        spark, "status_changes", feed_path, "status", ["new_status"],
        lambda requests: RU.apply_status_changes(shop_orders, requests)[0], STATUS_DECISIONS, files_per_batch) \
        .dropDuplicates(["request_id"]).select("request_id", "order_id", "accepted", "reason", "status_after")
