"""Ordered computations per key that stay parallel when one key is hot.

Running sums and "last value so far" are split into blocks of the ordering key:
each block is summarized by an ordinary aggregate (combined map-side), the block
summaries are carried forward per key (one row per block, so even a key holding a
third of all rows contributes only rows/block_size summaries), and the within-block
pass runs on windows of at most one block. No window partition grows with a key's
total row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16  # 65,536 consecutive ordering values per block


def _blocked(df: DataFrame, order: str, bits: int | None) -> DataFrame:
    return df.withColumn("_blk", F.shiftright(F.col(order), BLOCK_BITS if bits is None else bits))


def prefix_sum(df: DataFrame, key: str, order: str, value: str, out: str,
               inclusive: bool = True, bits: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``key`` up to this row
    in ``order`` (``order`` is a unique, non-negative long per key)."""
    d = _blocked(df, order, bits)
    sums = d.groupBy(key, "_blk").agg(F.sum(value).alias("_bs"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "_blk", F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_boff"))
    end = 0 if inclusive else -1
    inner = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return (d.withColumn("_in", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(offsets, [key, "_blk"])
            .withColumn(out, F.col("_boff") + F.col("_in"))
            .drop("_blk", "_boff", "_in"))


def running_last(df: DataFrame, key: str, order: str, value: str, out: str,
                 inclusive: bool = False, bits: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same ``key`` before this row
    (or up to and including it when ``inclusive``), in ``order``; null if none."""
    d = _blocked(df, order, bits)
    block_last = (d.where(F.col(value).isNotNull()).groupBy(key, "_blk")
                  .agg(F.max_by(value, order).alias("_bl")))
    blocks = d.select(key, "_blk").distinct().join(block_last, [key, "_blk"], "left")
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(key, "_blk", F.last("_bl", ignorenulls=True).over(before).alias("_carry"))
    end = 0 if inclusive else -1
    inner = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    return (d.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
            .join(carry, [key, "_blk"])
            .withColumn(out, F.coalesce("_in", "_carry"))
            .drop("_blk", "_in", "_carry"))


def greedy_accept(candidates: DataFrame, budgets: DataFrame, key: str, order: str, qty: str,
                  budget: str) -> DataFrame:
    """Requests taken in ``order`` per key, each accepted when its quantity fits the
    key's remaining budget (a refused request uses nothing): budget 5 and requests
    4, 3, 1 accept 4 and 1. Returns the accepted (key, order) pairs.

    Candidates must have quantity >= 1. Each round accepts, in one parallel pass,
    the longest prefix of the remaining fitting requests whose running sum stays
    within the budget; the first request past it is refused and the next round
    starts after it with the smaller budget. Requests larger than the remaining
    budget can never fit later, so each round only looks at smaller ones and the
    refused quantity strictly decreases from round to round. Keys whose total demand
    fits their budget skip the rounds entirely."""
    budget_by_key = budgets.select(key, F.col(budget).cast("bigint").alias("_r")) \
        .where(F.col("_r").isNotNull())
    # Keys whose whole demand fits accept every request without any ordering work.
    demand = candidates.groupBy(key).agg(F.sum(qty).alias("_demand"))
    fits = demand.join(budget_by_key, key).where(F.col("_demand") <= F.col("_r")).select(key)
    accepted = [candidates.join(fits, key, "left_semi").select(key, order)]
    cands = candidates.select(key, order, qty).join(fits, key, "left_anti").checkpoint()
    state = (budget_by_key.join(cands.select(key).distinct(), key, "left_semi")
             .select(key, F.lit(-1).cast("bigint").alias("_p"), "_r"))
    while True:
        c = (cands.join(state, key)
             .where((F.col(order) > F.col("_p")) & (F.col(qty) <= F.col("_r"))))
        c = prefix_sum(c, key, order, qty, "_s").checkpoint()
        accepted.append(c.where(F.col("_s") <= F.col("_r")).select(key, order))
        state = (c.where(F.col("_s") > F.col("_r"))
                 .groupBy(key)
                 .agg(F.min(F.struct(F.col(order).alias("p"),
                                     (F.col("_r") - F.col("_s") + F.col(qty)).alias("r"))).alias("f"))
                 .select(key, F.col("f.p").alias("_p"), F.col("f.r").cast("bigint").alias("_r"))
                 .checkpoint())
        if state.isEmpty():
            break
    out = accepted[0]
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out
