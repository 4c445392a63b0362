import random
import zlib
from collections import Counter, defaultdict

import pytest

from commerce_spark.llm.sharding import shard_documents


def check(rows, docs, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs)
    slots, load = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(shards))
    return load


@pytest.mark.parametrize("hot", [False, True])
def test_shards_are_even_and_gapless(spark, prose, hot):
    r = random.Random(3)
    docs = [(i, "the same text" if hot and i % 3 else prose(i, r.randint(1, 60))) for i in range(3000)]
    docs += [(None, None), (7, ""), (7, ""), (5, "é" * 9)] + [(1, "one row again")] * 800
    frame = spark.createDataFrame([(*d, "a", "b") for d in docs], "doc_id long, text string, size string, shard string").repartition(3)
    load = check(shard_documents(frame).collect(), docs, 16)
    largest = max(len((t or "").encode()) for _, t in docs) + 1
    assert len(load) == 16 and max(load.values()) - min(load.values()) <= 2 * largest


def test_few_rows(spark):
    for docs in ([], [(1, "x")], [(1, "x"), (2, None)]):
        frame = spark.createDataFrame(docs, "doc_id long, text string")
        got = shard_documents(frame, carry=("text",))
        check(got.collect(), docs, 16)
        assert got.columns[-1] == "text"
