"""Order changes of every kind, applied together in feed order.

Whether an order may change depends on what earlier requests made of it, whatever their kind. An
order has few requests, so they are gathered and folded one by one over its status and total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.extracts import ORDER_STATUSES
from .requests import distinct_requests

CHANGING_KINDS = ["status", "order_update", "cancel"]
_LOG = ("array<struct<request_id:bigint,kind:string,reason:string,old_status:string,new_status:string,"
        "old_total:decimal(10,2),new_total:decimal(10,2),changed_at:timestamp_ntz>>")


def _refusal(status: Column, request: Column) -> Column:
    """Why an order in the given status refuses a request; null if it does not."""
    unknown = ~F.coalesce(request["new_status"].isin(*ORDER_STATUSES), F.lit(False))
    return (F.when((status == "cancelled") & request["kind"].isin("status", "cancel"), "already_cancelled")
            .when((request["kind"] == "cancel") & (status == "delivered"), "delivered")
            .when((request["kind"] == "status") & unknown, "invalid_status")
            .when((request["kind"] == "order_update") & request["new_status"].isNotNull() & unknown, "invalid_status"))


def _applied(order: Column, request: Column, reason: Column) -> Column:
    """The order (status, total, log) after a request."""
    kind = request["kind"]
    status = (F.when(reason.isNotNull(), order["status"])
              .when(kind == "cancel", F.lit("cancelled"))
              .when(kind.isin("status", "order_update"), F.coalesce(request["new_status"], order["status"]))
              .otherwise(order["status"]))
    total = F.when(reason.isNull() & (kind == "order_update"), F.coalesce(request["new_total"], order["total"])) \
        .otherwise(order["total"])
    entry = F.struct(request["request_id"], kind, reason, order["status"], status, order["total"], total,
                     request["requested_at"])
    return F.struct(status.alias("status"), total.alias("total"),
                    F.concat(order["log"], F.array(entry).cast(_LOG)).alias("log"))


def apply_order_changes(shop_orders: DataFrame, shop_requests: DataFrame,
                        watched: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Decisions for status, order_update and cancel requests, and the orders as these leave them.

    A decision has the order's status and total before and after the request (null for unknown
    orders). Requests of ``watched`` kinds change nothing but get a row too, which tells the
    order's state when they came."""
    kinds = [*CHANGING_KINDS, *watched]
    requests = distinct_requests(shop_requests.where(F.col("kind").isin(*kinds))).select(
        "request_id", "order_id", "kind", "new_status", "new_total", "requested_at")
    orders = shop_orders.select("order_id", "status", "total", F.lit(True).alias("known")).dropDuplicates(["order_id"])
    judged = requests.join(orders, "order_id", "left")
    start = F.struct(F.col("status"), F.col("total"), F.array().cast(_LOG).alias("log"))
    folded = (judged.where("known").groupBy("order_id", "status", "total")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "request_id", "kind", "new_status", "new_total", "requested_at"))).alias("requests"))
              .select("order_id", F.aggregate("requests", start, lambda order, request: F.transform(
                  F.array(_refusal(order["status"], request)),
                  lambda reason: _applied(order, request, reason))[0]).alias("order")).checkpoint())
    decisions = folded.select("order_id", F.explode("order.log").alias("entry")).select("order_id", "entry.*")
    unknown = judged.where("known IS NULL").select(
        "order_id", "request_id", "kind", F.lit("unknown_order").alias("reason"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("old_status", "string"), ("new_status", "string"),
            ("old_total", "decimal(10,2)"), ("new_total", "decimal(10,2)"))],
        F.col("requested_at").alias("changed_at"))
    decisions = decisions.unionByName(unknown).withColumn("accepted", F.col("reason").isNull())
    after = folded.select("order_id", "order")
    changed = shop_orders.join(after, "order_id", "left")
    for name in ("status", "total"):
        changed = changed.withColumn(name, F.when(F.col("order").isNotNull(), F.col(f"order.{name}")).otherwise(F.col(name)))
    return decisions, changed.select(*shop_orders.columns)


def audit_trail(decisions: DataFrame) -> DataFrame:
    """The accepted requests that moved an order to another status or total."""
    return decisions.where("accepted AND (old_status != new_status OR old_total != new_total)").select(
        "request_id", "kind", "order_id", "old_status", "new_status", "old_total", "new_total", "changed_at")
