import random

from commerce_spark.llm import spelling_variants as S


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_finds_every_pair_that_differs_by_one_letter(spark):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.randint(6, 8))) for _ in range(1500)}  # few letters, so very many near pairs and anagrams
    words |= {"x" * 30_000, "x" * 30_001, "abcdefgh", "bacdefgh"}
    rows = [(w, r.randint(5, 500)) for w in sorted(words)]
    found = S.near_words(spark.createDataFrame(rows, "word string, n long")).collect()
    expected = {frozenset((a, b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and near(a, b)}
    assert len(found) == len(expected) and {frozenset((p.a, p.b)) for p in found} == expected


def test_forms_and_roots(spark):
    # Made-up counts: a chain of forms, equally frequent near words, one that is not frequent enough, and one alone.
    rows = [("colours", 1000), ("colour", 200), ("colur!", 5), ("colouur", 30), ("coluuur", 6), ("gaoler", 60), ("gaolir", 60), ("gaolr", 5),
            ("gaolor", 12), ("lonely", 7)]
    found = {r.word: tuple(r)[1:] for r in S.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found["colour"] == ("colours", "colours", 200, 2, 1000)
    assert found["colouur"] == ("colour", "colours", 30, 2, 200)
    assert found["coluuur"] == ("colouur", "colours", 6, 1, 30)
    assert found["gaolor"] == ("gaoler", "gaoler", 12, 3, 60)
    assert found["gaoler"] == (None, "gaoler", 60, 3, None)
    assert found["lonely"] == (None, "lonely", 7, 0, None)
    assert len(found) == len(rows)


def test_counts_words_of_odd_texts(spark):
    texts = ["Straße STRASSE strasse", None, "", "¡Ñandúes! ñandúes", "a" * 100_000, "short naïvely_naïvely", "naïvelyαnaïvely"]
    docs = spark.createDataFrame([(t, "n", 1) for t in texts + texts[:1]], "text string, word string, n int").repartition(3)
    found = {r.word: r.n for r in S.count_words(docs, least_count=2).collect()}
    assert found == {"straße": 2, "strasse": 4, "naïvely": 4}
    assert S.group_variants(S.count_words(docs.limit(0))).count() == 0
