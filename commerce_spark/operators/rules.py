"""Business rules applied to a batch of change requests in feed (request_id) order.

Each rule returns one decision row per distinct request plus the data it changes.
Rules whose outcome depends on earlier decisions are written as closed forms over
per-key running values (see ``sequence``), so they run as ordinary parallel
aggregates, joins and bounded windows:

* status changes: 'cancelled' is absorbing, so a request is refused exactly when
  the stored status or an earlier valid request is 'cancelled';
* stock consumption (line additions, transfers): greedy acceptance rounds;
* order updates and line removals: running "last value" and running sums;
* price changes: each accepted price moves the threshold for the next; blocks
  of requests are summarized as step functions of the entering price, composed
  per product, then replayed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.extracts import ORDER_STATUSES
from .common import dense_ids, distinct_lines, lines_per_order
from .requests import distinct_requests
from .sequence import greedy_accept, prefix_sum, running_last

OPEN_STATUSES = ["pending", "processing"]

# Required fields per request kind.
REQUIRED_FIELDS = {
    "status": ["order_id", "new_status"],
    "add_item": ["order_id", "product_id", "quantity"],
    "cancel": ["order_id"],
    "remove_item": ["item_id"],
    "price": ["product_id", "new_price"],
    "transfer": ["product_id", "to_product_id", "quantity"],
    "order_update": ["order_id"],
}


def ingest_request_feed(shop_requests: DataFrame) -> DataFrame:
    """One row per distinct request: valid, or the reason it is quarantined."""
    reqs = distinct_requests(shop_requests)
    missing = F.lit(False)
    for kind, fields in REQUIRED_FIELDS.items():
        lacks = F.lit(False)
        for f in fields:
            lacks = lacks | F.col(f).isNull()
        if kind == "order_update":
            lacks = lacks | (F.col("new_status").isNull() & F.col("new_total").isNull())
        missing = F.when(F.col("kind") == kind, lacks).otherwise(missing)
    reason = (F.when(~F.coalesce(F.col("kind").isin(*REQUIRED_FIELDS), F.lit(False)), "unknown_kind")
              .when(missing, "missing_field"))
    return reqs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def _valid_status(col):
    return F.coalesce(col.isin(*ORDER_STATUSES), F.lit(False))


def apply_status_changes(shop_orders: DataFrame, shop_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions for status requests and the orders with their final status."""
    reqs = distinct_requests(shop_requests, "status").select("request_id", "order_id", "new_status")
    orders = shop_orders.select("order_id", F.col("status").alias("_stored"),
                                F.lit(True).alias("_known"))
    r = (reqs.join(orders, "order_id", "left")
         .withColumn("_known", F.coalesce("_known", F.lit(False)))
         .withColumn("_valid", _valid_status(F.col("new_status")))
         .withColumn("_vstatus", F.when(F.col("_valid"), F.col("new_status"))))
    first_cancel = (r.where(F.col("_known") & (F.col("_vstatus") == "cancelled"))
                    .groupBy("order_id").agg(F.min("request_id").alias("_fc")))
    known = running_last(r.where("_known").join(first_cancel, "order_id", "left"),
                         "order_id", "request_id", "_vstatus", "_last", inclusive=True)
    unknown = (r.where(~F.col("_known")).withColumn("_fc", F.lit(None).cast("bigint"))
               .withColumn("_last", F.lit(None).cast("string")))
    r = known.unionByName(unknown)
    stored_cancelled = F.coalesce(F.col("_stored") == "cancelled", F.lit(False))
    cancelled_before = F.coalesce(F.col("_fc") < F.col("request_id"), F.lit(False))
    reason = (F.when(~F.col("_known"), "unknown_order")
              .when(stored_cancelled | cancelled_before, "already_cancelled")
              .when(~F.col("_valid"), "invalid_status"))
    after = (F.when(~F.col("_known"), F.lit(None).cast("string"))
             .when(stored_cancelled | F.coalesce(F.col("_fc") <= F.col("request_id"), F.lit(False)),
                   "cancelled")
             .otherwise(F.coalesce("_last", "_stored")))
    decisions = r.select("request_id", "order_id", reason.isNull().alias("accepted"),
                         reason.alias("reason"), after.alias("status_after"))
    final = (r.where("_known").groupBy("order_id")
             .agg(F.min("_fc").alias("_fc"), F.max_by("_vstatus", F.when(
                 F.col("_vstatus").isNotNull(), F.col("request_id"))).alias("_lastv")))
    new_orders = (shop_orders.join(final, "order_id", "left")
                  .withColumn("status", F.when(F.col("status") == "cancelled", F.col("status"))
                              .when(F.col("_fc").isNotNull(), F.lit("cancelled"))
                              .otherwise(F.coalesce("_lastv", "status")))
                  .select(*shop_orders.columns))
    return decisions, new_orders


def add_order_items(shop_orders: DataFrame, products: DataFrame, order_items: DataFrame,
                    shop_requests: DataFrame, stored_lines: DataFrame | None = None,
                    status_at: DataFrame | None = None) -> dict[str, DataFrame]:
    """Line additions: decisions, new lines, products with lowered stock, orders
    with recomputed totals.

    ``stored_lines`` (request_id, item_id) names lines that an earlier run has stored: they keep
    their ids, and other lines are numbered after them. ``status_at`` (request_id, status) gives
    the order's status when each request came, where it is not the stored one."""
    reqs = distinct_requests(shop_requests, "add_item").select("request_id", "order_id",
                                                               "product_id", "quantity")
    orders = shop_orders.select("order_id", F.col("status").alias("_ostatus"),
                                F.lit(True).alias("_oknown"))
    prods = products.select("product_id", F.col("price").alias("_price"),
                            F.col("stock").alias("_stock"), F.col("active").alias("_active"),
                            F.lit(True).alias("_pknown"))
    pre = (F.when(F.col("_oknown").isNull(), "unknown_order")
           .when(~F.coalesce(F.col("_ostatus").isin(*OPEN_STATUSES), F.lit(False)), "order_not_open")
           .when(F.col("_pknown").isNull() | ~F.coalesce(F.col("_active"), F.lit(False)),
                 "unknown_or_inactive_product"))
    known = reqs.join(orders, "order_id", "left")
    if status_at is not None:
        known = known.drop("_ostatus").join(status_at.withColumnRenamed("status", "_ostatus"), "request_id", "left")
    r = (known.join(prods, "product_id", "left")
         .withColumn("_pre", pre).checkpoint())
    q = F.col("quantity")
    cands = r.where(F.col("_pre").isNull() & (q >= 1) & F.col("_stock").isNotNull())
    budgets = prods.join(cands.select("product_id").distinct(), "product_id", "left_semi")
    acc = greedy_accept(cands, budgets, "product_id", "request_id", "quantity", "_stock") \
        .withColumn("_acc", F.lit(True))
    r = r.join(acc, ["product_id", "request_id"], "left")
    accepted = (F.col("_pre").isNull() & F.coalesce(q >= 1, F.lit(False))
                & (F.col("_stock").isNull() | F.col("_acc").isNotNull()))
    reason = F.coalesce(F.col("_pre"), F.when(accepted, F.lit(None).cast("string"))
                        .when(q >= 1, "short_stock").when(q.isNull(), "bad_quantity")
                        .when(F.col("_stock") < q, "short_stock").otherwise("bad_quantity"))
    r = r.withColumn("accepted", accepted).withColumn("reason", reason).checkpoint()
    used = F.when(F.col("accepted"), q).otherwise(F.lit(0))
    known = prefix_sum(r.where(F.col("_pknown").isNotNull()).withColumn("_used", used),
                       "product_id", "request_id", "_used", "_cum")
    unknown = (r.where(F.col("_pknown").isNull()).withColumn("_used", used)
               .withColumn("_cum", F.lit(None).cast("bigint")))
    r = known.unionByName(unknown)
    decisions = r.select("request_id", "order_id", "product_id", "accepted", "reason",
                         F.when(F.col("accepted"), F.col("_price")).alias("unit_price"),
                         (F.col("_stock") - F.col("_cum")).cast("int").alias("stock_after"))
    item_ids = order_items.select("item_id")
    if stored_lines is not None:
        item_ids = item_ids.unionByName(stored_lines.select("item_id"))
    base_item = item_ids.select(F.coalesce(F.max("item_id"), F.lit(0))).scalar()
    added = dense_ids(r.where("accepted").select("request_id", "order_id", "product_id",
                                                 "quantity", F.col("_price").alias("unit_price")),
                      ["request_id"], "_n").withColumn("item_id", base_item + F.col("_n"))
    if stored_lines is not None:
        stored = stored_lines.select("request_id", F.col("item_id").alias("_stored_id"))
        added = added.join(stored, "request_id", "left").withColumn("item_id", F.coalesce("_stored_id", "item_id"))
    new_lines = (added
                 .select("request_id", "item_id", "order_id", "product_id",
                         "quantity", "unit_price",
                         (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)")
                         .alias("subtotal")))
    used_units = r.where("accepted").groupBy("product_id").agg(F.sum("quantity").alias("_u"))
    new_products = (products.join(used_units, "product_id", "left")
                    .withColumn("stock", (F.col("stock") - F.coalesce("_u", F.lit(0))).cast("int"))
                    .select(*products.columns))
    touched = new_lines.select("order_id").distinct()
    all_lines = order_items.unionByName(new_lines.drop("request_id")).join(touched, "order_id", "left_semi")
    totals = lines_per_order(all_lines).select("order_id", "lines_total")
    new_orders = (shop_orders.join(totals, "order_id", "left")
                  .withColumn("total", F.coalesce(F.col("lines_total"), F.col("total"))
                              .cast("decimal(10,2)"))
                  .select(*shop_orders.columns))
    return {"decisions": decisions, "lines": new_lines, "products": new_products,
            "orders": new_orders}


def restocked(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products with the quantities of ``lines`` back in stock; unknown stock stays unknown."""
    back = lines.groupBy("product_id").agg(F.sum("quantity").alias("_back"))
    return (products.join(back, "product_id", "left")
            .withColumn("stock", (F.col("stock") + F.coalesce("_back", F.lit(0))).cast("int"))
            .select(*products.columns))


def cancel_orders(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame,
                  shop_requests: DataFrame) -> dict[str, DataFrame]:
    """Cancellations: decisions, orders with new statuses, products restocked.

    Lines of unknown products restock nothing and do not count as restocked units."""
    reqs = distinct_requests(shop_requests, "cancel").select("request_id", "order_id")
    orders = shop_orders.select("order_id", F.col("status").alias("_stored"),
                                F.lit(True).alias("_known"))
    r = reqs.join(orders, "order_id", "left")
    delivered = F.coalesce(F.col("_stored") == "delivered", F.lit(False))
    was_cancelled = F.coalesce(F.col("_stored") == "cancelled", F.lit(False))
    eligible = F.col("_known").isNotNull() & ~delivered & ~was_cancelled
    first = r.where(eligible).groupBy("order_id").agg(F.min("request_id").alias("_first"))
    r = r.join(first, "order_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_order").when(delivered, "delivered")
              .when(was_cancelled | (F.col("request_id") != F.col("_first")), "already_cancelled"))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).checkpoint()
    cancelled = r.where("accepted").select("order_id")
    lines = distinct_lines(order_items.join(cancelled, "order_id", "left_semi")) \
        .join(products.select("product_id"), "product_id", "left_semi")
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("_units"))
    decisions = (r.join(units, "order_id", "left")
                 .select("request_id", "order_id", "accepted", "reason",
                         F.when(F.col("accepted"), F.coalesce("_units", F.lit(0)))
                         .cast("bigint").alias("units_restocked")))
    new_orders = (shop_orders.join(cancelled.withColumn("_c", F.lit(True)), "order_id", "left")
                  .withColumn("status", F.when(F.col("_c").isNotNull(), F.lit("cancelled"))
                              .otherwise(F.col("status")))
                  .select(*shop_orders.columns))
    return {"decisions": decisions, "orders": new_orders, "products": restocked(products, lines)}


def remove_order_items(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                       shop_requests: DataFrame) -> dict[str, DataFrame]:
    """Line removals: decisions with the order total after each, remaining lines,
    restocked products and orders with recomputed totals."""
    reqs = distinct_requests(shop_requests, "remove_item").select("request_id", "item_id")
    lines = distinct_lines(order_items).select(
        "item_id", F.col("order_id").alias("_order"), "product_id", "quantity", "subtotal")
    r = reqs.join(lines, "item_id", "left")
    first = (r.where(F.col("_order").isNotNull()).groupBy("item_id")
             .agg(F.min("request_id").alias("_first")))
    r = (r.join(first, "item_id", "left")
         .withColumn("accepted", F.coalesce(F.col("request_id") == F.col("_first"), F.lit(False)))
         .checkpoint())
    acc = r.where("accepted")
    known_orders = shop_orders.select(F.col("order_id").alias("_order"))
    changed = order_items.join(acc.select(F.col("_order").alias("order_id")), "order_id", "left_semi")
    full = lines_per_order(changed).select(F.col("order_id").alias("_order"), "lines_total")
    acc = (prefix_sum(acc, "_order", "request_id", "subtotal", "_removed")
           .join(known_orders, "_order", "left_semi")
           .join(full, "_order")
           .select("request_id", (F.col("lines_total") - F.col("_removed")).cast("decimal(20,2)")
                   .alias("order_total_after")))
    decisions = (r.join(acc, "request_id", "left")
                 .select("request_id", "item_id",
                         F.when(F.col("accepted"), F.col("_order")).alias("order_id"), "accepted",
                         F.when(~F.col("accepted"), F.lit("unknown_item")).alias("reason"),
                         "order_total_after"))
    removed = r.where("accepted").select("item_id", F.col("_order").alias("order_id"),
                                         "product_id", "quantity")
    remaining_lines = order_items.join(removed.select("item_id"), "item_id", "left_anti")
    new_products = restocked(products, removed)
    touched = removed.select("order_id").distinct()
    totals = (lines_per_order(remaining_lines.join(touched, "order_id", "left_semi"))
              .select("order_id", "lines_total"))
    new_orders = (shop_orders.join(touched.withColumn("_t", F.lit(True)), "order_id", "left")
                  .join(totals, "order_id", "left")
                  .withColumn("total", F.when(F.col("_t").isNotNull(),
                                              F.coalesce("lines_total", F.lit(0)))
                              .otherwise(F.col("total")).cast("decimal(10,2)"))
                  .select(*shop_orders.columns))
    return {"decisions": decisions, "lines": remaining_lines, "products": new_products,
            "orders": new_orders}


def price_drop_guard(products: DataFrame, shop_requests: DataFrame,
                     block_bits: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Price changes in feed order, refusing prices below half the current price.

    Returns (decisions, products with final prices).

    Each accepted price becomes the reference for the next, so the decisions form a
    chain. It is evaluated in parallel in three steps, none of which holds more than
    one block (2**block_bits consecutive request ids, by default the block size of
    ``sequence``) of one product's requests:

    1. per (product, block): the block's effect as a step function of the entering
       price. A block is entered with price c; its first accepted request is the first
       valid one with 2 x new >= c, and from there the rest of the block is fixed. So
       the effect is given by the prefix records of 2 x new (thresholds) and the final
       price reached from each record;
    2. per product: compose the block summaries in order to get each block's
       entering price (a binary search per block);
    3. per (product, block): replay the block from its entering price.
    """
    from . import sequence
    block_bits = max(sequence.BLOCK_BITS - 2, 0) if block_bits is None else block_bits
    summary_schema = "product_id bigint, _blk bigint, thresholds array<bigint>, finals array<bigint>"
    entry_schema = "product_id bigint, _blk bigint, _enter bigint"
    decision_schema = "request_id bigint, accepted boolean, reason string, _after_c bigint"

    # Each pass streams one partition sorted by its group key, so per-group state is
    # at most one block and no per-group DataFrame is built.
    def summarize(batches):
        import bisect

        import pandas as pd

        def summary(key, values):
            finals = [0] * len(values)
            stack, neg = [], []  # strict records of the suffix, nearest on top
            for j in range(len(values) - 1, -1, -1):
                # first later value v with 2 v >= values[j]: nearest stacked record that large
                k = bisect.bisect_right(neg, -values[j] / 2) - 1
                finals[j] = finals[stack[k]] if k >= 0 else values[j]
                while stack and values[stack[-1]] <= values[j]:
                    stack.pop()
                    neg.pop()
                stack.append(j)
                neg.append(-values[j])
            thresholds, reached, best = [], [], None
            for j, v in enumerate(values):
                if best is None or 2 * v > best:
                    best = 2 * v
                    thresholds.append(2 * v)
                    reached.append(finals[j])
            return (key[0], key[1], thresholds, reached)

        key, values = None, []
        for pdf in batches:
            out = []
            for p, b, new in zip(pdf["product_id"], pdf["_blk"], pdf["_new_c"]):
                if (p, b) != key:
                    if key is not None:
                        out.append(summary(key, values))
                    key, values = (p, b), []
                if not pd.isna(new) and new > 0:
                    values.append(int(new))
            if out:
                yield pd.DataFrame(out, columns=["product_id", "_blk", "thresholds", "finals"])
        if key is not None:
            yield pd.DataFrame([summary(key, values)],
                               columns=["product_id", "_blk", "thresholds", "finals"])

    def compose(batches):
        import bisect

        import pandas as pd
        pid, c = None, None
        for pdf in batches:
            enters = []
            for p, stored, thresholds, finals in zip(pdf["product_id"], pdf["_stored_c"],
                                                     pdf["thresholds"], pdf["finals"]):
                if p != pid:
                    pid, c = p, int(stored)
                enters.append(c)
                k = bisect.bisect_left(list(thresholds), c)
                if k < len(thresholds):
                    c = int(finals[k])
            yield pd.DataFrame({"product_id": pdf["product_id"], "_blk": pdf["_blk"],
                                "_enter": enters})

    def replay(batches):
        import pandas as pd
        key, current = None, None
        for pdf in batches:
            accepted, reasons, after = [], [], []
            for p, b, enter, new in zip(pdf["product_id"], pdf["_blk"], pdf["_enter"],
                                        pdf["_new_c"]):
                if (p, b) != key:
                    key, current = (p, b), int(enter)
                if pd.isna(new) or new <= 0:
                    accepted.append(False)
                    reasons.append("bad_price")
                elif 2 * new < current:
                    accepted.append(False)
                    reasons.append("price_drop_too_large")
                else:
                    accepted.append(True)
                    reasons.append(None)
                    current = int(new)
                after.append(current)
            yield pd.DataFrame({"request_id": pdf["request_id"], "accepted": accepted,
                                "reason": reasons, "_after_c": after})

    reqs = distinct_requests(shop_requests, "price").select("request_id", "product_id",
                                                            "new_price")
    prods = products.select("product_id", (F.col("price") * 100).cast("bigint").alias("_stored_c"))
    known = (reqs.join(prods, "product_id")
             .select("product_id", "request_id", "_stored_c",
                     (F.col("new_price") * 100).cast("bigint").alias("_new_c"),
                     F.shiftright(F.col("request_id"), block_bits).alias("_blk"))
             .checkpoint())
    summaries = (known.select("product_id", "_blk", "request_id", "_new_c")
                 .repartition("product_id", "_blk")
                 .sortWithinPartitions("product_id", "_blk", "request_id")
                 .mapInPandas(summarize, summary_schema))
    entries = (summaries.join(prods, "product_id")
               .repartition("product_id")
               .sortWithinPartitions("product_id", "_blk")
               .mapInPandas(compose, entry_schema))
    decided = (known.join(entries, ["product_id", "_blk"])
               .select("product_id", "_blk", "request_id", "_new_c", "_enter")
               .repartition("product_id", "_blk")
               .sortWithinPartitions("product_id", "_blk", "request_id")
               .mapInPandas(replay, decision_schema)
               .join(known.select("request_id", "product_id"), "request_id")
               .checkpoint())
    unknown = (reqs.join(prods, "product_id", "left_anti")
               .select("request_id", "product_id", F.lit(False).alias("accepted"),
                       F.lit("unknown_product").alias("reason"),
                       F.lit(None).cast("bigint").alias("_after_c")))
    decisions = decided.unionByName(unknown).select(
        "request_id", "product_id", "accepted", "reason",
        (F.col("_after_c") / 100).cast("decimal(10,2)").alias("price_after"))
    final = (decided.where("accepted").groupBy("product_id")
             .agg(F.max_by("_after_c", "request_id").alias("_final")))
    new_products = (products.join(final, "product_id", "left")
                    .withColumn("price", F.coalesce((F.col("_final") / 100).cast("decimal(10,2)"),
                                                    F.col("price")))
                    .select(*products.columns))
    return decisions, new_products


def transfer_stock(products: DataFrame, shop_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock transfers, both legs or neither: (decisions, products with final stock).

    Debits draw on each source's stored stock in feed order; credits land after the
    batch, so they never cover a debit."""
    reqs = distinct_requests(shop_requests, "transfer").select(
        "request_id", F.col("product_id").alias("source_id"),
        F.col("to_product_id").alias("target_id"), "quantity")
    src = products.select(F.col("product_id").alias("source_id"), F.col("stock").alias("_stock"),
                          F.lit(True).alias("_sknown"))
    tgt = products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_tknown"))
    q = F.col("quantity")
    pre = (F.when(F.col("_sknown").isNull(), "unknown_source")
           .when(F.col("_tknown").isNull(), "unknown_target")
           .when(q.isNull() | (q < 1), "bad_quantity"))
    r = (reqs.join(src, "source_id", "left").join(tgt, "target_id", "left")
         .withColumn("_pre", pre).checkpoint())
    cands = r.where(F.col("_pre").isNull() & F.col("_stock").isNotNull())
    budgets = src.join(cands.select("source_id").distinct(), "source_id", "left_semi")
    acc = greedy_accept(cands, budgets, "source_id", "request_id", "quantity", "_stock") \
        .withColumn("_acc", F.lit(True))
    r = r.join(acc, ["source_id", "request_id"], "left")
    accepted = F.col("_pre").isNull() & (F.col("_stock").isNull() | F.col("_acc").isNotNull())
    reason = F.coalesce(F.col("_pre"), F.when(~accepted, F.lit("insufficient_stock")))
    decisions = r.select("request_id", "source_id", "target_id", "quantity",
                         accepted.alias("accepted"), reason.alias("reason")).checkpoint()
    ok = decisions.where("accepted")
    moves = (ok.select(F.col("source_id").alias("product_id"), (-q).alias("d"))
             .unionByName(ok.select(F.col("target_id").alias("product_id"), q.alias("d")))
             .groupBy("product_id").agg(F.sum("d").alias("_d")))
    new_products = (products.join(moves, "product_id", "left")
                    .withColumn("stock", (F.col("stock") + F.coalesce("_d", F.lit(0))).cast("int"))
                    .select(*products.columns))
    return decisions, new_products


def audit_order_changes(shop_orders: DataFrame, shop_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order updates in feed order: (audit log rows, orders with final status and total).

    The state before a request is the last non-null value set by earlier applied
    requests of the same order, else the stored value."""
    reqs = distinct_requests(shop_requests, "order_update").select(
        "request_id", "order_id", "new_status", "new_total", "requested_at")
    orders = shop_orders.select("order_id", F.col("status").alias("_s0"), F.col("total").alias("_t0"))
    applied = (reqs.join(orders, "order_id")
               .where(F.col("new_status").isNull() | _valid_status(F.col("new_status"))))
    a = running_last(applied, "order_id", "request_id", "new_status", "_ps")
    a = running_last(a, "order_id", "request_id", "new_total", "_pt")
    old_s = F.coalesce("_ps", "_s0")
    old_t = F.coalesce("_pt", "_t0")
    a = a.select("request_id", "order_id", old_s.alias("old_status"),
                 F.coalesce("new_status", old_s).alias("new_status"),
                 old_t.cast("decimal(10,2)").alias("old_total"),
                 F.coalesce("new_total", old_t).cast("decimal(10,2)").alias("new_total"),
                 F.col("requested_at").alias("changed_at"))
    changed = (F.coalesce(F.col("old_status") != F.col("new_status"), F.lit(False))
               | F.coalesce(F.col("old_total") != F.col("new_total"), F.lit(False)))
    log = a.where(changed)
    final = (applied.groupBy("order_id")
             .agg(F.max_by("new_status", F.when(F.col("new_status").isNotNull(), F.col("request_id")))
                  .alias("_fs"),
                  F.max_by("new_total", F.when(F.col("new_total").isNotNull(), F.col("request_id")))
                  .alias("_ft")))
    new_orders = (shop_orders.join(final, "order_id", "left")
                  .withColumn("status", F.coalesce("_fs", "status"))
                  .withColumn("total", F.coalesce("_ft", "total"))
                  .select(*shop_orders.columns))
    return log, new_orders
