import math
import re
from collections import Counter

import pytest

from commerce_spark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    """Scores of every document for every item, one by one."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    size, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * size // length
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_equals_scores_of_every_document(spark, size):
    from tests.conftest import data_root
    docs, items = (spark.read.parquet(f"{data_root()}/{size}/{name}.parquet") for name in ("documents", "benchmark"))
    found = ranked_search.search(docs, items).collect()
    assert sorted(tuple(r) for r in found) == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])


@pytest.mark.parametrize("query_bytes", [1 << 21, 30])
def test_odd_rows_ties_and_blocks_of_queries(spark, prose, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs = [(n, prose(n % 30, 1 + n % 40)) for n in range(200)] + [(3, prose(3, 4)), (300, None), (301, ""), (302, "?!"), (None, prose(5, 6)),
                                                                   (303, prose(9, 100_000)), (304, "ÄÖ ka KA Ka _ka-ka")]
    items = [(f"q{n}", prose(n, 12) + " KA ka") for n in range(8)] + [("none", None), ("empty", ""), ("unknown", "zzz"), ("long", prose(2, 5000))]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, m int").repartition(5)
    found = ranked_search.search(frame, spark.createDataFrame(items, "item_id string, text string"), k=7).collect()
    assert sorted(tuple(r) for r in found) == expected(docs, items, k=7)


def test_items_with_one_id_are_one_query_and_tables_may_be_empty(spark):
    docs = spark.createDataFrame([(1, "red apple"), (2, "green pear"), (3, "stone")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "apple"), (1, "pear"), (1, "pear")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
