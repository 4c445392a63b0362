"""Find passages of benchmark items in documents by winnowed fingerprints.

A passage is a window of ``window`` consecutive words of an item; an item with fewer words
is one passage of its own length. Of the word k-grams inside each window only the smallest
hash is its fingerprint, so a text yields few of them, and equal windows of two texts always
yield the same one. Documents keep only windows whose fingerprint may occur in an item,
judged by a bit table of fixed size; a join on fingerprint and window hash then confirms
them, and overlapping windows extend to the full shared span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_spark.llm import hashing

WINDOW_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 24

_WINDOWS = "fingerprint long, passage long, start long, length long"


def window_fingerprints(words: np.ndarray, texts: np.ndarray, window: int, gram: int):
    """Of every full window within one text: its first word, its fingerprint and its hash."""
    passages = hashing.ngram_hashes(words, window)
    grams = hashing.ngram_hashes(words, gram)
    fingerprints = grams[:len(passages)].copy()
    for j in range(1, window - gram + 1):
        np.minimum(fingerprints, grams[j:j + len(passages)], out=fingerprints)
    starts = np.flatnonzero(texts[:len(passages)] == texts[window - 1:][:len(passages)])
    return starts, fingerprints[starts], passages[starts]


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Each passage of each item text: fingerprint, passage, length, and ``content``, the same for
    items with the same words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in hashing.blocks(batch.column("text")):
                words, texts = np.empty(0, np.uint64), np.empty(0, np.int64)
                if len(data):
                    texts, words = hashing.word_hashes(data, bounds, hashing.ALPHANUMERIC)
                for i in range(len(bounds) - 1):
                    own = words[texts == i]
                    if not len(own):
                        continue
                    size = min(window, len(own))
                    _, prints, passages = window_fingerprints(own, np.zeros(len(own)), size, min(gram, size))
                    n = len(passages)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column("item_id")[first + i].as_py()] * n, pa.int64()),
                        pa.array(np.full(n, hashing.signed(hashing.ngram_hashes(own, len(own)))[0])),
                        pa.array(hashing.signed(prints)), pa.array(hashing.signed(passages)),
                        pa.array(np.full(n, size))], ["item_id", "content", "fingerprint", "passage", "length"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "item_id long, content long, fingerprint long, passage long, length long")


def fingerprint_filter(passages: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit table of the fingerprints; at most 2**bits positions reach the driver."""
    top = F.shiftrightunsigned("fingerprint", 64 - bits).cast("int").alias("position")
    return hashing.bit_filter(passages.select(top).distinct().toPandas()["position"].to_numpy(), bits)


def candidate_windows(docs: DataFrame, known: np.ndarray, short: list[int], bits: int = FILTER_BITS,
                      window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """One row per document (start -1, length = its number of words) and one per window whose
    fingerprint may be known. ``short`` are the lengths of items shorter than a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in hashing.blocks(batch.column("text")):
                n = len(bounds) - 1
                words, texts = np.empty(0, np.uint64), np.empty(0, np.int64)
                if len(data):
                    texts, words = hashing.word_hashes(data, bounds, hashing.ALPHANUMERIC)
                counts = np.bincount(texts, minlength=n)
                began = np.cumsum(counts) - counts
                rows = [(np.arange(n), np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.full(n, -1), counts)]
                for size in (window, *short):
                    if len(words) < size:
                        continue
                    starts, prints, passages = window_fingerprints(words, texts, size, min(gram, size))
                    hit = hashing.may_contain(known, bits, prints)
                    starts = starts[hit]
                    rows.append((texts[starts], prints[hit], passages[hit], starts - began[texts[starts]],
                                 np.full(len(starts), size)))
                of, prints, passages, starts, lengths = map(np.concatenate, zip(*rows))
                own = batch.slice(first, n).take(pa.array(of))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_row"), own.column("doc_id"), own.column("text_key"),
                     pa.array(hashing.signed(prints)), pa.array(hashing.signed(passages)),
                     pa.array(starts.astype(np.int64)), pa.array(lengths.astype(np.int64))],
                    ["doc_row", "doc_id", "text_key", "fingerprint", "passage", "start", "length"])

    return docs.select(F.monotonically_increasing_id().alias("doc_row"), F.col("doc_id").cast("long"),
                       F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"doc_row long, doc_id long, text_key long, {_WINDOWS}")


def covered_words(windows: str) -> F.Column:
    """Number of positions inside any of the (start, length) windows of an array column."""
    return F.aggregate(
        F.array_sort(windows), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, w: F.struct(
            F.greatest(seen["end"], w["start"] + w["length"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), w["start"] + w["length"] - F.greatest(seen["end"], w["start"]))).alias("n")),
        lambda seen: seen["n"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                            gram: int = GRAM_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, text_key, n_words, n_hit (words inside a
    passage of any item), n_items, items_sha256 (of the sorted item ids) and contaminated.

    Null and empty texts have no words and are clean. Items without words match nothing;
    repeated items count once per item_id, and items without an id still mark words. Repeated
    documents each get a row. Other columns of either table are ignored.
    """
    passages = item_windows(items, window, gram).checkpoint()
    known = fingerprint_filter(passages)
    short = [r[0] for r in passages.where(F.col("length") < window).select("length").distinct().collect()]
    texts = passages.groupBy("fingerprint", "passage", "length").agg(F.collect_set("content").alias("contents"))
    members = passages.groupBy("content").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")) \
        .withColumn("found", F.lit(True))

    rows = candidate_windows(docs, known, sorted(short), window=window, gram=gram)
    # A document's own row finds no partner; its random key spreads these rows over the tasks.
    own = F.col("start") < 0
    rows = rows.withColumn("fingerprint", F.when(own, F.xxhash64("doc_row")).otherwise(F.col("fingerprint"))) \
        .withColumn("searched", F.when(own, -1).otherwise(F.col("length")))
    hits = rows.join(texts.withColumnRenamed("length", "searched"), ["fingerprint", "passage", "searched"], "left") \
        .groupBy("doc_row").agg(
            F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"),
            F.max(F.when(own, F.col("length"))).alias("n_words"),
            F.collect_set(F.when(F.col("contents").isNotNull(), F.struct("start", "length"))).alias("windows"),
            F.collect_set("contents").alias("contents")) \
        .select("doc_row", "doc_id", "text_key", "n_words", covered_words("windows").alias("n_hit"),
                F.explode_outer(F.array_distinct(F.flatten("contents"))).alias("content"))
    found = F.col("content").isNotNull()
    return hits.withColumn("content", F.coalesce("content", "doc_row")).withColumn("found", found) \
        .join(members, ["content", "found"], "left") \
        .groupBy("doc_row").agg(
            F.first("doc_id").alias("doc_id"), F.first("text_key").alias("text_key"),
            F.first("n_words").alias("n_words"), F.first("n_hit").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")) \
        .select("doc_id", "text_key", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                (F.col("n_hit") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text holds no passage of any item. Null and empty
    texts stay, and so does each of repeated clean rows."""
    hit = find_benchmark_passages(docs, items).where("contaminated").select("text_key").distinct()
    return docs.alias("doc").join(hit.alias("hit"), F.xxhash64(F.col("doc.text")) == F.col("hit.text_key"), "left_anti")
