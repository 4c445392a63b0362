"""Group documents whose word n-gram sets overlap, as a blocked sparse matrix product.

The document by n-gram incidence matrix is multiplied with its transpose only where the result
can reach the threshold:

* Equal n-gram sets become one row of the matrix.
* A row keeps the columns of its prefix. With all columns in one fixed order, common ones last,
  two rows that are similar enough share a column within the first n - ceil(t n) + 1 of each, and d + 1
  columns if both prefixes are longer by d. So each row may drop the d columns that most rows have, by
  exact counts: the rarest column that two similar rows share stays in both.
* Overlap counts over these columns pick one partner for each row. These pairs are verified on
  whole n-gram sets, and give most of the groups.
* What is left to multiply are blocks (columns) that hold rows of several groups. Every pair across
  groups is bounded by the sizes of both rows, the places of the column in them, and a parity
  sketch (each n-gram flips one of at least 2 n bits, so differing bits bound the difference from below;
  first the sketch is folded to 256 bits, which turns most pairs away within the join).
  Pairs that pass are verified as well.

So no link that joins two groups is lost, and no pairs are made within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_spark.llm import hashing
from commerce_spark.llm.components import larger_members

#: Documents that tell which n-grams are common. This sets the order of columns, hence speed, never the result.
ORDER_SAMPLE = 16000
ORDER_SIZE = 1 << 16
FILTER_BITS = 24
#: Columns before a shared one that tell whether its pair was made already. More make fewer repeats, never other results.
COLUMNS_BEFORE = 8
_LEAST_BITS = 1024


def _prefix(n, percent: int):
    """Length of the prefix for a set of n, without spare columns. For numbers and Spark columns alike."""
    return n - _least_overlap(n, percent) + 1


def _least_overlap(n, percent: int):
    return ((percent * n + 99) / 100).cast("long") if isinstance(n, Column) else (percent * n + 99) // 100


def _ngram_sets(data: np.ndarray, bounds: np.ndarray, n: int, common: np.ndarray):
    """The distinct n-grams of each text in the order of columns: text index, column."""
    empty = np.empty(0, np.int64), np.empty(0, np.uint64)
    if not len(data):
        return empty
    texts, words = hashing.word_hashes(data, bounds, hashing.NOT_SPACE)
    if not len(words):
        return empty
    grams = hashing.ngram_hashes(words, n)
    whole = np.flatnonzero(texts[:len(grams)] == texts[n - 1:][:len(grams)])
    of, grams = [texts[whole]], [grams[whole]]
    counts = np.bincount(texts, minlength=len(bounds) - 1)
    for few in range(1, n):  # a text of fewer words is one n-gram
        at = np.flatnonzero(counts == few)
        first = (np.cumsum(counts) - counts)[at]
        gram = np.full(len(at), few, np.uint64)
        for j in range(few):
            gram = hashing.mix(gram + words[first + j])
        of.append(at)
        grams.append(gram)
    of, grams = np.concatenate(of), np.concatenate(grams) >> np.uint64(1)
    if len(common):
        place = np.minimum(np.searchsorted(common["gram"], grams), len(common) - 1)
        grams = np.where(common["gram"][place] == grams, common["rank"][place], grams)
    order = np.lexsort((grams, of))
    of, grams = of[order], grams[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (grams[1:] != grams[:-1])
    return of[new], grams[new]


def _set_keys(of: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16 bytes that identify each text's n-gram set."""
    sums = [np.add.reduceat(hashing.mix(grams ^ np.uint64(seed)), starts) for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return np.stack(sums, axis=1).view("V16")[:, 0]


def _binary(keys: np.ndarray, width: int) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(width), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())


def common_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """The most frequent n-grams of a sample of documents, with their places at the end of the order."""
    share = min(1.0, ORDER_SAMPLE / max(1, docs.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in hashing.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(_ngram_sets(data, bounds, n, np.empty(0))[1].view(np.int64))], ["gram"])

    top = docs.select(F.col("text").cast("string")).sample(share, seed=1).mapInArrow(run, "gram long") \
        .groupBy("gram").count().where("count > 2").orderBy(F.desc("count"), "gram").limit(ORDER_SIZE).toPandas()
    found = np.zeros(len(top), [("gram", np.uint64), ("rank", np.uint64)])
    found["gram"] = top["gram"].to_numpy()
    found["rank"] = np.uint64((1 << 64) - 1) - np.arange(len(top), dtype=np.uint64)
    return np.sort(found, order="gram")


def set_signatures(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_shingles, node (identifies the n-gram set; null if empty), prefix and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in hashing.blocks(batch.column("text")):
                size = len(bounds) - 1
                of, grams = _ngram_sets(data, bounds, n, common)
                counts = np.bincount(of, minlength=size)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)
                rows = np.full(size, -1)
                rows[full] = np.arange(len(full))
                take = pa.array(rows, mask=rows < 0)
                keys = _set_keys(of, grams, starts[full]) if len(full) else np.empty(0, "V16")
                width = _LEAST_BITS << np.ceil(np.log2(np.maximum(1, 2 * counts / _LEAST_BITS))).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(width)])
                flips = ends[of] + (hashing.mix(grams) & (width[of] - 1).astype(np.uint64)).astype(np.int64)
                sketch = np.packbits(np.bincount(flips, minlength=ends[-1]).astype(np.uint8) & 1, bitorder="little")
                length = np.where(counts > 0, np.minimum(counts, _prefix(counts, percent) * 3 // 2), 0)
                prefix = np.arange(len(of)) - starts[of] < length[of]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, size), pa.array(counts.astype(np.int64)),
                    _binary(keys, 16).take(take),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), grams[prefix].view(np.int64)),
                    pa.ListArray.from_arrays((ends // 64).astype(np.int32), sketch.view(np.int64))],
                    ["doc_id", "n_shingles", "node", "prefix", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, node binary, prefix array<long>, sketch array<long>")


def ngram_sets_of(docs: DataFrame, nodes: DataFrame, n: int, common: np.ndarray) -> DataFrame:
    """Whole n-gram sets, once each: node, shingles. A bit table of fixed size keeps most texts but
    those of the given nodes from leaving their task."""
    position = F.conv(F.hex(F.substring("node", 1, 3)), 16, 10).cast("int").alias("position")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[nodes.select(position).distinct().toPandas()["position"].to_numpy()] = True
    known = np.packbits(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for _, data, bounds in hashing.blocks(batch.column("text")):
                of, grams = _ngram_sets(data, bounds, n, common)
                if not len(of):
                    continue
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                ends = np.append(starts[1:], len(of))
                keys = np.ascontiguousarray(_set_keys(of, grams, starts))
                top = keys.view(np.uint8).reshape(-1, 16).astype(np.int64)
                at = (top[:, 0] << 16) | (top[:, 1] << 8) | top[:, 2]
                wanted = []
                for i in np.flatnonzero((known[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1):
                    if (key := keys[i].tobytes()) not in seen:
                        seen.add(key)
                        wanted.append(i)
                if wanted:
                    sizes = (ends - starts)[wanted]
                    yield pa.RecordBatch.from_arrays([
                        _binary(keys[wanted], 16),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                                 np.concatenate([grams[starts[i]:ends[i]] for i in wanted]).view(np.int64))],
                        ["node", "shingles"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "node binary, shingles array<long>") \
        .dropDuplicates(["node"])


def _rare_columns(columns: DataFrame, percent: int) -> DataFrame:
    """The columns of each row but the most common ones, as many as the row and any similar one have to spare."""
    spare = F.floor(_prefix(_least_overlap(F.col("n_shingles"), percent), percent) / 2)
    common_first = Window.partitionBy("id").orderBy(F.desc("n"), "gram")
    return columns.withColumn("common", F.row_number().over(common_first)).where(F.col("common") > spare).drop("common", "n")


def _folded(sketch: str, length: Column) -> Column:
    """A sketch of ``length`` words from one as long or twice as long."""
    longer = F.zip_with(F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > length, longer).otherwise(F.col(sketch))


def _differing_bits(a: str, b: str) -> Column:
    length = F.least(F.size(a), F.size(b))
    return F.aggregate(F.zip_with(_folded(a, length), _folded(b, length), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, bits: total + bits)


def _bounded(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sizes and sketches allow, with the number of differing bits."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("node").alias(f"node_{side}"),
                                       F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        .withColumn("total", F.col("n_a") + F.col("n_b")) \
        .withColumn("differing", _differing_bits("sketch_a", "sketch_b")) \
        .where((100 + percent) * F.col("differing") <= (100 - percent) * F.col("total")) \
        .select("a", "b", "node_a", "node_b", "total", "differing").checkpoint()


def _similar(pairs: DataFrame, docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Of bounded pairs, those whose whole n-gram sets are similar enough."""
    # Written first: the joins can then split a set that very many others are compared with.
    whole = ngram_sets_of(docs, pairs.select(F.col("node_a").alias("node")).union(pairs.select("node_b")), n, common).checkpoint()
    for side in "ab":
        pairs = pairs.join(whole.select(F.col("node").alias(f"node_{side}"), F.col("shingles").alias(f"set_{side}")), f"node_{side}")
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * overlap >= percent * (F.col("total") - overlap)).select("a", "b")


def _grouped(rows: DataFrame, groups: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with the group of the given column as ``name``; what ``groups`` does not list is its own group."""
    own = groups.select(F.col("node").alias(column), F.col("component").alias("_group"))
    return rows.join(own, column, "left").withColumn(name, F.coalesce("_group", column)).drop("_group")


def _mixed_blocks(columns: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of columns that hold rows of several groups, with the largest of these and its last row."""
    columns = _grouped(columns, groups, "id", "component")
    blocks = columns.groupBy("gram", "component").agg(F.count("*").alias("n"), F.max("id").alias("last")).groupBy("gram").agg(
        F.max_by(F.struct(F.col("component").alias("largest"), "last"), F.struct("n", "component")).alias("top"),
        F.count("*").alias("n")).where("n > 1").select("gram", "top.*")
    return columns.join(blocks, "gram").checkpoint()


def _across_groups(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups in one block that sizes, places and folded sketches allow; few come twice."""
    quarters = [F.aggregate(F.filter("sketch", lambda _, i: i % 4 == part), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)).alias(f"bits_{part}")
                for part in range(4)]
    # A pair is made in the first column that both share, and again only where none of the few before is shared.
    before = F.collect_list("gram").over(Window.partitionBy("id").orderBy("gram").rowsBetween(-COLUMNS_BEFORE, -1))
    mixed = mixed.withColumn("before", before).join(sets.select("id", *quarters), "id")
    one, two = mixed.where("component != largest").alias("x"), mixed.alias("y")
    # The column need not be the first that both share, so as many may come before it.
    bound = F.expr("least(x.n_shingles - x.place, y.n_shingles - y.place) + least(x.place, y.place)")
    total = F.expr("x.n_shingles + y.n_shingles")
    differing = F.expr(" + ".join(f"bit_count(x.bits_{part} ^ y.bits_{part})" for part in range(4)))
    return one.join(two, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                    & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
                    & ((100 + percent) * bound >= percent * total)
                    & ((100 + percent) * differing <= (100 - percent) * total)
                    & ~F.arrays_overlap("x.before", "y.before")) \
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after adding links (a, b) between their members."""
    wider = larger_members(_grouped(_grouped(links, groups, "a", "a"), groups, "b", "b"))
    return _grouped(groups, wider, "component", "component").unionByName(wider).checkpoint()


def ngram_jaccard_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id
    reachable over links of Jaccard similarity >= percent / 100 (percent: 50 to 100).

    Words are runs of non-space characters, A-Z lower-cased; a text with fewer than n words is one
    n-gram. Null and empty texts link with nothing and are their own group. Repeated rows each get
    a row. A document without an id takes the group's smallest id, or null if nobody has one.
    """
    common = common_ngrams(docs, n)
    signatures = set_signatures(docs, n, percent, common)
    sets = signatures.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"),
        F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch")).checkpoint() \
        .withColumn("id", F.monotonically_increasing_id())

    columns = sets.select("id", "n_shingles", F.posexplode("prefix").alias("place", "gram"))
    # Over a window, so that the columns move once. Most of them have one row and end here.
    column = Window.partitionBy("gram")
    shared = columns.withColumns({"anchor": F.min("id").over(column), "n": F.count("*").over(column)}).where("n > 1")
    columns = _rare_columns(shared, percent).checkpoint()
    nearest = columns.where("id != anchor").groupBy("id", "anchor").count() \
        .groupBy("id").agg(F.max_by("anchor", F.struct("count", "anchor")).alias("a")).withColumnRenamed("id", "b")
    groups = larger_members(_similar(_bounded(nearest, sets, percent), docs, n, percent, common))

    # Rows that missed the group of their column's first row may be near to its last one.
    mixed = _mixed_blocks(columns.drop("anchor"), groups)
    last = _bounded(mixed.where("component != largest").select(F.col("id").alias("a"), F.col("last").alias("b")).distinct(), sets, percent)
    nearest = last.groupBy("a").agg(F.min(F.struct("differing", *[c for c in last.columns if c not in ("a", "differing")])).alias("pair")) \
        .select("a", "pair.*").select(last.columns).checkpoint()
    groups = _merged(groups, _similar(nearest, docs, n, percent, common))

    mixed = _mixed_blocks(mixed.drop("component", "largest", "last"), groups)
    close = _bounded(_across_groups(mixed, sets, percent).distinct(), sets, percent)
    # The closest pair of two groups mostly joins them, which spares the others; then all that is left.
    for closest in (True, False):
        pairs = _grouped(_grouped(close, groups, "a", "group_a"), groups, "b", "group_b").where("group_a != group_b")
        if closest:
            pair = F.struct("differing", *close.columns[:-1])
            pairs = pairs.groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b")) \
                .agg(F.min(pair).alias("pair")).select("pair.*")
        pairs = pairs.select(close.columns).checkpoint()
        if pairs.isEmpty():
            break
        groups = _merged(groups, _similar(pairs, docs, n, percent, common))

    component = _grouped(sets.select("id", "node", "least"), groups, "id", "group")
    least = component.groupBy("group").agg(F.min("least").alias("component_id"))
    ids = component.join(least, "group").select("node", "component_id")
    # Made again rather than kept: prefixes and sketches would take as much disk as those in ``sets``.
    signatures = signatures.select("doc_id", "n_shingles", "node").checkpoint()
    alone = signatures.where("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signatures.join(ids, "node") \
        .select("doc_id", "n_shingles", "component_id").unionByName(alone)


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Of rows that repeat the kept doc_id, one of each text stays. Documents without an id stay
    unless another document of their group has one."""
    ids = ngram_jaccard_groups(docs, n, percent)
    kept = F.count_if(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept")
    others = ids.groupBy("doc_id").agg(kept).where("kept != 1").checkpoint()

    # Most documents stay. A bit table of fixed size tells them from the others, so that their texts need not move.
    place = F.xxhash64("doc_id").bitwiseAND((1 << FILTER_BITS) - 1)
    others = others.withColumns({"word": F.floor(place / 64), "bit": (place % 64).cast("int")})
    table = others.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")) \
        .withColumns({"word": F.floor(place / 64), "bit": (place % 64).cast("int")}) \
        .join(F.broadcast(table), "word", "left").withColumn("listed", F.expr("coalesce(bit_get(bits, bit), 0) = 1"))
    found = rows.where("listed").select("row", "doc_id").alias("x") \
        .join(others.select("doc_id", "kept").alias("y"), F.expr("x.doc_id <=> y.doc_id"), "left")
    return rows.where("NOT listed").select("row.*") \
        .unionByName(found.where("kept IS NULL").select("row.*")) \
        .unionByName(found.where("kept > 1").select("row.*").dropDuplicates(["doc_id", "text"]))
