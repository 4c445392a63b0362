"""Deal documents into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a 64-bit key: the upper half comes from the text, so equal texts stand
together, the lower half from the row, so even a text that fills many shards can be cut. A
sample weighted by size gives the boundaries of many ranges of similar weight, and a range
that came out too heavy is subdivided by its rows' keys. Running totals of bytes, first over
ranges, then within each, then place every row, so shards differ by about one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Ranges per shard, and the expected number of sampled keys for each range.
RANGES, SAMPLES = 64, 8


def shard_documents(docs: DataFrame, shards: int = SHARDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size (UTF-8 bytes of the text plus 1), text_crc32,
    shard, slot (gapless from 0 within the shard), and the columns named in ``carry``.

    Null and empty texts have size 1 and checksum 0. Repeated rows each get a slot. With fewer
    rows than shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    extra = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    row = F.xxhash64(F.lit(7), "doc_id", F.monotonically_increasing_id())
    rows = docs.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 32), 32).bitwiseOR(F.shiftrightunsigned(row, 32)).alias("key"),
        *extra).checkpoint()

    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES
    chance = F.col("size") * (ranges * SAMPLES / max(1, total))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(11), "key"), F.lit(1 << 30)) / float(1 << 30) < chance) \
        .select("key").orderBy("key").toPandas()["key"].tolist()
    splitters = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    # Binary search of the key among the splitters, padded to a power of two.
    steps = len(splitters).bit_length()
    bounds = F.lit(splitters + [(1 << 63) - 1] * ((1 << steps) - len(splitters)))
    step = lambda at, width: F.when(F.element_at(F.col("splitters"), at + width) <= F.col("key"), at + width).otherwise(at)
    widths = F.lit([1 << i for i in reversed(range(steps))]) if steps else F.expr("array(cast(0 as int))").cast("array<int>")
    place = F.aggregate(widths, F.lit(0), step) if steps else F.lit(0)
    ranged = rows.withColumn("splitters", bounds).withColumn("range", place).drop("splitters")

    heavy = ranged.groupBy("range").agg(F.sum("size").alias("weight")) \
        .select("range", F.ceil(F.col("weight") / F.lit(2 * max(1, total) / ranges)).alias("parts"))
    ranged = ranged.join(F.broadcast(heavy), "range").withColumn("part", F.pmod("key", "parts")).drop("parts")

    group = ["range", "part"]
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranged.groupBy(*group).agg(F.sum("size").alias("weight")) \
        .select(*group, F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*group).orderBy("key", "doc_id")
    passed = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = ranged.withColumn("passed", passed).join(F.broadcast(starts), group) \
        .withColumn("shard", F.floor((F.col("offset") + F.col("passed")) * shards / F.lit(max(1, total))).cast("int"))
    placed = placed.withColumn("row", F.row_number().over(Window.partitionBy(*group, "shard").orderBy("key", "doc_id")))

    counts = placed.groupBy("shard", *group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", *group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return placed.join(F.broadcast(first), ["shard", *group]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row") - 1).cast("long").alias("slot"),
        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)])
