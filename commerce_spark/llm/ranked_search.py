"""Rank documents for many queries with an index whose documents are grouped by length.

A term's part in a score depends only on its count in the document, tf, and on the document's length
normaliser m. So documents of equal m form a stratum. Within it, postings are sorted by term and tf, and
the impact of each (term, tf) is worked out once for all its documents. The largest impact of each term
also bounds what any document of the stratum can score: strata are visited by descending bound, and those
that cannot reach the best documents found so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from commerce_spark.llm import hashing

#: Queries are answered in blocks of about so many bytes, so what goes to every task has a bound.
QUERY_BYTES = 1 << 21
#: Texts are split into words, and scores added up, in blocks of about this size.
_TEXT_BYTES, _SCORES = 1 << 18, 1 << 20
_FILTER_BITS = 20
_NO_ID = (1 << 63) - 1


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Of runs of texts: index of the first, their number, and text index and hash of each word."""
    for first, data, bounds in hashing.blocks(texts, _TEXT_BYTES):
        of, words = hashing.word_hashes(data, bounds, hashing.ALPHANUMERIC) if len(data) else (np.empty(0, np.int64), np.empty(0, np.uint64))
        yield first, len(bounds) - 1, of, words


def _counted(of: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (text, term) pairs and how often each occurs."""
    pairs, counts = np.unique(of * size + terms, return_counts=True)
    return pairs // size, pairs % size, counts


class Queries:
    """The terms of a block of queries: sorted hashes, and by term which queries have it how often."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        found = [(first + of, words) for first, _, of, words in _terms(pa.array(texts, pa.string()))]
        of, words = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64))
        self.terms, terms = np.unique(words, return_inverse=True)
        query, term, times = _counted(of, terms, max(1, len(self.terms)))
        order = np.argsort(term, kind="stable")
        self.term, self.query, self.times = term[order], query[order], times[order]


def index_documents(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document that has a term at all: doc_id, n (all its terms, with repeats), and the places in
    ``terms`` (sorted hashes) of those it holds, with their counts."""
    flags = hashing.bit_filter((terms >> np.uint64(64 - _FILTER_BITS)).astype(np.int64), _FILTER_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, of, words in _terms(batch.column(1)):
                maybe = np.flatnonzero(hashing.may_contain(flags, _FILTER_BITS, words))
                at = np.minimum(np.searchsorted(terms, words[maybe]), len(terms) - 1)
                hit = terms[at] == words[maybe]
                text, term, counts = _counted(of[maybe[hit]], at[hit], max(1, len(terms)))
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))]).astype(np.int32)
                n = np.bincount(of, minlength=size)
                found = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, size), pa.array(n.astype(np.int64)),
                    pa.ListArray.from_arrays(ends, term.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["doc_id", "n", "terms", "counts"])
                yield found.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class _Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = self.score = self.doc = np.empty(0, np.int64)
        self.least = np.zeros(queries, np.int64)  # what a document must reach

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[place < self.k], query[place < self.k]
        self.query, self.score, self.doc = query, score[order], doc[order]
        full = np.flatnonzero(place[place < self.k] == self.k - 1)
        self.least[query[full]] = self.score[full]


def _expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of places: which run each belongs to, and the places."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[run]


def _search_strata(m: np.ndarray, docs: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                   weights: np.ndarray, queries: Queries, best: _Best) -> None:
    """Add what the given documents, sorted by m, contribute to the best of each query."""
    stratum = np.cumsum(np.diff(m, prepend=m[:1]) != 0)
    first_doc = np.searchsorted(stratum, np.arange(stratum[-1] + 2))
    doc = np.repeat(np.arange(len(m)), np.diff(ends))
    order = np.lexsort((counts, terms, stratum[doc]))
    doc, terms, counts = doc[order], terms[order].astype(np.int64), counts[order].astype(np.int64)
    of = stratum[doc]
    new = np.ones(len(of) + 1, bool)
    new[1:-1] = (np.diff(of) != 0) | (np.diff(terms) != 0) | (np.diff(counts) != 0)
    runs = np.flatnonzero(new)
    starts = runs[:-1]
    impact = weights[terms[starts]] * (1_000_000_000 * counts[starts] // (1000 * counts[starts] + 12 * m[doc[starts]]))

    # The last run of a term in a stratum has its largest tf, so its largest impact.
    last = np.flatnonzero(np.append((np.diff(of[starts]) != 0) | (np.diff(terms[starts]) != 0), True)) if len(starts) else starts
    begin = np.searchsorted(queries.term, np.arange(len(weights) + 1))
    run, pair = _expand(begin[terms[starts[last]]], np.diff(begin)[terms[starts[last]]])
    bound = np.zeros((stratum[-1] + 1, len(best.least)), np.int64)
    np.add.at(bound, (of[starts[last]][run], queries.query[pair]), impact[last][run] * queries.times[pair])

    impact = np.repeat(impact, np.diff(runs))
    first_posting = np.searchsorted(of, np.arange(stratum[-1] + 2))
    for s in np.argsort(-bound.max(axis=1)):
        live = np.flatnonzero((bound[s] > 0) & (bound[s] >= best.least))
        if not len(live):
            continue
        column = np.full(len(best.least), -1)
        column[live] = np.arange(len(live))
        wanted = np.flatnonzero(column[queries.query] >= 0)
        begin = np.searchsorted(queries.term[wanted], np.arange(len(weights) + 1))
        postings = np.arange(first_posting[s], first_posting[s + 1])
        sizes = np.diff(begin)[terms[postings]]
        docs_at_once = max(1, _SCORES // max(len(live), int(sizes.sum()) // (first_doc[s + 1] - first_doc[s]) + 1))
        for low in range(first_doc[s], first_doc[s + 1], docs_at_once):
            high = min(low + docs_at_once, first_doc[s + 1])
            inside = (doc[postings] >= low) & (doc[postings] < high) & (sizes > 0)
            part = postings[inside]
            run, pair = _expand(begin[terms[part]], sizes[inside])
            pair = wanted[pair]
            scores = np.zeros((len(live), high - low), np.int64)
            np.add.at(scores, (column[queries.query[pair]], doc[part][run] - low), impact[part][run] * queries.times[pair])
            query, at = np.nonzero((scores > 0) & (scores >= best.least[live][:, None]))
            if len(query):
                best.add(live[query], scores[query, at], docs[low + at])


def _search_block(docs: DataFrame, queries: Queries, schema: str, id_type: pa.DataType, k: int) -> DataFrame:
    index = index_documents(docs, queries.terms).checkpoint()
    size, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.terms), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a query term
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    strata = index.where("size(terms) > 0").withColumn(  # the product may need more than 64 bits
        "m", F.expr(f"75 + CAST(25 * n AS DECIMAL(20,0)) * {size} div {max(1, length)}"))
    strata = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m").select("m", "doc_id", "terms", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.ids), k)
        for batch in batches:
            if batch.num_rows:
                m, ids, terms, counts = batch.columns
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())])
                _search_strata(m.to_numpy(), pc.fill_null(ids, _NO_ID).to_numpy(), ends, terms.flatten().to_numpy(),
                               counts.flatten().to_numpy(), weights, queries, best)
        yield pa.RecordBatch.from_arrays([pa.array([queries.ids[i] for i in best.query], id_type), pa.array(best.doc, mask=best.doc == _NO_ID),
                                          pa.array(best.score)], ["item_id", "doc_id", "score"])

    return strata.mapInArrow(run, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. Only scores
    above 0 are returned, equal ones by ascending doc_id, documents without an id last. Null and
    empty texts have no terms: as documents they are never found nor counted, as queries they find nothing.
    Repeated documents are all ranked. Queries with the same item_id count as one with all their distinct texts.
    Other columns are ignored.
    """
    kind = queries.schema["item_id"].dataType
    schema = f"item_id {kind.simpleString()}, doc_id long, score long"
    texts = queries.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set(F.col("text").cast("string")))).alias("text"))
    found, ids, block, held = docs.sparkSession.createDataFrame([], schema), [], [], 0

    def answer() -> DataFrame:
        return found.unionByName(_search_block(docs, Queries(ids, block), schema, to_arrow_type(kind), k))

    for row in texts.toLocalIterator():
        ids, block, held = [*ids, row.item_id], [*block, row.text], held + len(row.text)
        if held >= QUERY_BYTES:
            found, ids, block, held = answer(), [], [], 0
    found = answer() if held else found
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
