"""Small building blocks shared by operators: de-duplicated lines, ranked top-k, sizes of tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts or groups at once.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks to deal the rows of the largest table to. Adaptive execution alone merges shuffled
    partitions by their compressed size, so keys that compress well take gigabytes in one task."""
    return max(table.count() for table in tables) // ROWS_PER_TASK + 1


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """One row per item_id: redelivered lines are exact copies, so any copy will do."""
    return order_items.dropDuplicates(["item_id"])


def lines_per_order(order_items: DataFrame) -> DataFrame:
    """Per order_id: distinct line count and subtotal sum over distinct item_id.

    Shuffles once on order_id; the de-duplication runs inside that partitioning
    (an item_id belongs to one order), so it adds no second shuffle."""
    return (order_items.select("order_id", "item_id", "subtotal")
            .repartition("order_id")
            .dropDuplicates(["order_id", "item_id"])
            .groupBy("order_id")
            .agg(F.count("item_id").alias("item_count"),
                 F.sum("subtotal").alias("lines_total")))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` (which must end with a unique key), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merge, never a full sort;
    the numbering window then runs over at most k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def status_is(col: Column, *values: str) -> Column:
    """Exact status match; a null status matches nothing."""
    return F.coalesce(col.isin(*values), F.lit(False))


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Number the rows of ``df`` 1, 2, 3, ... in ascending order of ``order_cols``
    (which must be unique per row), without funnelling rows through one task.

    Rows are range-partitioned on the key and numbered inside each partition; the
    per-partition counts (one row per partition) give each partition its offset.
    The numbered rows are checkpointed so both uses see the same partitioning."""
    ranged = (df.repartitionByRange(*order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))).checkpoint()
    counts = numbered.groupBy("_pid").agg(F.max("_rn").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_off"))
