import random

from pyspark.sql import functions as F

from commerce_spark.llm import ngram_join
from commerce_spark.llm.components import connected_components
from commerce_spark.llm.ngram_join import keep_one_per_group, ngram_jaccard_groups


def shingles(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_force(docs, n, percent):
    sets = [shingles(t, n) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, docs):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(docs, sets, group)), key=repr)


def edited(text, r, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[r.randrange(len(words))] = r.choice(["xa", "xb", "xc", "xd"])
    return " ".join(words)


def corpus(prose):
    r = random.Random(5)
    common = prose(99, 60)
    texts = [None, "", "  \n", "one", "ONE", "one two", " "]
    for seed in range(12):
        base = prose(seed, r.choice([8, 40, 120, 400]))
        texts += [base, base.upper() if seed % 2 else base] + [edited(base, r, r.randrange(9)) for _ in range(8)]
    texts += [common + " " + prose(200 + i, r.randint(3, 30)) for i in range(25)]
    chain = prose(50, 150)
    for _ in range(15):  # each is near the one before, the ends are not near each other
        texts.append(chain := edited(chain, r, 2))
    r.shuffle(texts)
    docs = list(enumerate(texts))
    return docs + [docs[20], (None, texts[20]), (None, "lonely text"), (3, "the same id again")]


def test_equals_brute_force(spark, prose):
    docs = corpus(prose)
    frame = spark.createDataFrame([(*d, 0, 1, 2) for d in docs], "doc_id long, text string, component_id int, kept_id int, id int").repartition(5)
    for n, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, ngram_jaccard_groups(frame, n, percent).collect()), key=repr)
        assert got == brute_force(docs, n, percent)
    kept = keep_one_per_group(frame, 5, 80)
    expected = {d for d, _, c in brute_force(docs, 5, 80) if d == c}
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == expected


def test_groups_of_near_misses_make_few_pairs(spark, prose, monkeypatch):
    # 12 groups of 40 texts that share half of their words: far below the threshold, and unknown to the order of columns.
    monkeypatch.setattr(ngram_join, "ORDER_SAMPLE", 1)
    made = []
    across = ngram_join._across_groups
    monkeypatch.setattr(ngram_join, "_across_groups", lambda *a: made.append(across(*a).checkpoint()) or made[0])
    texts = [f"{prose(1000 + 100 * group + i, 60)} {prose(group, 80)} {prose(9000 + 100 * group + i, 60)}" for group in range(12) for i in range(40)]
    found = ngram_jaccard_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert found.where("doc_id = component_id").count() == len(texts)
    assert made[0].count() < len(texts)


def test_near_misses_that_share_most_ngrams_are_paired_about_once(spark, prose, monkeypatch):
    # 60 edits of one text, most pairs of them short of the threshold: each pair shares some 50 kept n-grams.
    made = []
    across = ngram_join._across_groups
    monkeypatch.setattr(ngram_join, "_across_groups", lambda *a: made.append(across(*a).checkpoint()) or made[0])
    r, base = random.Random(3), prose(7, 400)
    docs = [(i, edited(base, r, r.randrange(10, 14))) for i in range(60)]
    found = ngram_jaccard_groups(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, 5, 80)
    pairs = made[0].distinct().count()
    assert pairs > 100 and made[0].count() < 1.5 * pairs


def test_documents_that_stay_do_not_move(spark, prose):
    texts = [prose(i, 40) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:20])), "doc_id long, text string").repartition(7, "text") \
        .withColumn("home", F.spark_partition_id()).checkpoint()
    kept = keep_one_per_group(docs, 5, 80).withColumn("found_in", F.spark_partition_id()).collect()
    assert sorted(r.doc_id for r in kept) == list(range(200))
    assert sum(r.home == r.found_in for r in kept) > 190


def test_repeated_and_missing_ids_keep_their_rows(spark, prose):
    one, two, three = (prose(i, 40) for i in range(3))
    docs = [(1, one), (1, one), (1, two), (2, one), (3, three), (None, three), (None, prose(9, 40))]
    kept = keep_one_per_group(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, one), (1, two), (3, three), (None, three), (None, docs[-1][1])], key=repr)


def test_empty_table(spark):
    assert ngram_jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_random_graph(spark):
    r = random.Random(1)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 460)]
    label = list(range(500))
    for a, b in edges:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {x: label[x] for a, b in edges if a != b for x in (a, b)}
