"""Group words of a collection that are spelled nearly alike.

Two words that differ by one inserted, deleted or replaced character have nearly the same letters: as
binary vectors over (letter, its how-manieth in the word), they differ in one place or two. The places
are dealt into parts, and a signature is what a word has in all parts but as many as can differ. So two
near words have a signature in common, and an equi-join finds them all. As one half of each near pair is
spelled alike as well, a signature also holds the first or the last half of the word, which keeps words of
just the same letters apart. Joined pairs are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A near word that is so many times as frequent is the form that a word is a variant of.
FORM_TIMES = 5
#: Parts that the letters are dealt into, for words of equal length (which differ in two places) and others (in one).
EQUAL_PARTS, OTHER_PARTS = 4, 2
_HELD_WORDS = 100_000


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of ``docs`` (text) and how often they occur: word, n.

    A word is a run of at least ``least_letters`` of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case. Null texts have no words, and repeated rows count each time. Other columns are ignored."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:  # bytes.lower() changes A-Z alone
                    total.update(runs.findall(text.as_py().lower().decode(errors="replace")))
                if len(total) > _HELD_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    return docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _digests(word: str, parts: int, differing: int) -> list[int]:
    """A number for what the word has in each choice of parts that leaves out ``differing`` of them."""
    seen: Counter[str] = Counter()
    held = [0] * parts
    for letter in word:
        seen[letter] += 1
        place = zlib.crc32(f"{letter}{seen[letter]}".encode())
        held[place % parts] += (place | 1) * 0x9E3779B97F4A7C15  # a sum, so the order of letters does not matter
    return [hash((kept, *(held[i] for i in kept))) for kept in combinations(range(parts), parts - differing)]


def _signatures(word: str) -> Iterator[tuple[int, int]]:
    """Keys that the word shares with each near one. Roles: 0 joins 0 (equal length), 1 (the shorter) joins 2."""
    equal, other = _digests(word, EQUAL_PARTS, 2), _digests(word, OTHER_PARTS, 1)
    for role, shorter, digests in ((0, len(word) - 1, equal), (1, len(word), other), (2, len(word) - 1, other)):
        half = (shorter + 1) // 2  # of all letters but the differing one, as many are alike at one end
        for end, letters in enumerate((word[:half], word[len(word) - half:])):
            place = zlib.crc32(letters.encode()) << 2 | end << 1
            for digest in digests:
                yield role, hash((shorter, place, digest))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n; each word once) that differ by one letter: a, n_a, b, n_b, each pair once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = [(i, *s) for i, word in enumerate(part.column(0).to_pylist()) for s in _signatures(word)]
                rows = pa.array([f[0] for f in found], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), pa.array([f[1] for f in found], pa.int32()),
                                                  pa.array([f[2] for f in found], pa.int64())], ["word", "n", "role", "signature"])

    signed = words.select("word", "n").mapInArrow(run, "word string, n long, role int, signature long")
    one, two = signed.where("role < 2").alias("x"), signed.where("role != 1").alias("y")
    return one.join(two, (F.col("x.signature") == F.col("y.signature")) & F.expr(
        "(x.role = 0 AND y.role = 0 AND x.word < y.word OR x.role = 1 AND y.role = 2) AND levenshtein(x.word, y.word, 1) = 1")) \
        .select(F.col("x.word").alias("a"), F.col("x.n").alias("n_a"), F.col("y.word").alias("b"), F.col("y.n").alias("n_b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where each chain of forms (word, form) ends: word, root. Chains halve with each pass."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; each word once): word, form, root, n, n_near, form_n.

    n_near counts its near words, those that differ by one letter. Its form is the most frequent of them
    (of equal ones the first in the order of code points), if that is at least ``FORM_TIMES`` as frequent,
    and null otherwise. root is where the forms of forms end: the word itself if it has no form."""
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")) \
        .unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    most = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    is_form = -F.col("most.less") >= FORM_TIMES * F.col("n")
    found = words.join(most, "word", "left").select(
        "word", F.when(is_form, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("most.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
