import hashlib
import re

from commerce_spark.llm.decontamination import find_benchmark_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    if item_id is not None:
                        found.add(str(item_id))
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), sha, bool(hit)))
    return sorted(out, key=repr)


def test_equals_brute_force(spark, prose):
    long_item, other = prose(1, 40), prose(2, 25)
    items = [(1, long_item), (2, other), (10, long_item), (10, long_item), (3, "ka lo"), (4, "Quix 77"), (5, ""),
             (6, None), (None, prose(3, 12)), (7, prose(4, 9)), (8, " ".join(long_item.split()[5:30]))]
    part = long_item.split()
    docs = [(0, prose(10, 300)), (1, prose(11, 50) + " " + long_item.upper().replace("É", "é") + "! " + prose(12, 9)),
            (2, " ".join(part[3:12])), (3, " ".join(part[3:13])), (4, "-".join(part[20:] + other.split())),
            (5, None), (6, ""), (7, "... !!"), (None, prose(3, 12)), (8, "x quix, 77 y"), (8, "x quix, 77 y"),
            (9, prose(4, 9)), (11, "ka " * 400 + "lo"), (12, prose(13, 4000) + "\n" + other), (13, "77")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, length int")
    bench = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string")
    got = find_benchmark_passages(frame, bench).drop("text_key").collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(docs, items)
    kept = remove_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted((r[0] for r in kept.collect()), key=repr) == sorted(
        (r[0] for r in brute_force(docs, items) if not r[-1]), key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(none, items).count() == 0
    docs = spark.createDataFrame([(1, "ka lo")], "doc_id long, text string")
    assert find_benchmark_passages(docs, items).first().n_words == 2
