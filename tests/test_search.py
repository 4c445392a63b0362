"""Search: folding rules, and posting tables that answer exactly what the scans find."""

import pytest
from pyspark.sql import functions as F

from commerce_spark.functions.text import normalize_word, normalized_words
from commerce_spark.operators import search as SE
from commerce_spark.sources.extracts import Extracts


def test_word_normalization(spark):
    words = ["Laptops", "PORTÁTILES", "Ratón", "niño", "mouses", "ssd", "gas", "Año", "café"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(
        normalize_word(F.col("w")).alias("n")).collect()
    assert [r.n for r in got] == ["laptop", "portatil", "raton", "nino", "mous", "ssd", "gas",
                                  "ano", "cafe"]


def test_words_are_letter_and_digit_runs(spark):
    row = spark.range(1).select(normalized_words(F.lit("Router X-20, 4K·HDR; ¡Ñandú!")).alias("w")).first()
    assert row.w == ["router", "x", "20", "4k", "hdr", "nandu"]


@pytest.mark.parametrize("term", ["laptop", "Laptops", "portátil", "ssd", "ab", ""])
def test_posting_tables_answer_like_the_scans(spark, small_dir, term):
    products = Extracts(spark, small_dir).products
    terms = SE.term_postings(products)
    if term:
        scan = {r.product_id for r in SE.fulltext_search(products, term).collect()}
        via_index = {r.product_id for r in SE.search_terms(terms, products, term).collect()}
        assert scan == via_index
    grams = SE.trigram_postings(products)
    scan = {r.product_id for r in SE.substring_search(products, term).collect()}
    for counts in (None, SE.trigram_counts(grams)):
        via_index = {r.product_id for r in SE.search_substring_indexed(grams, products, term, counts).collect()}
        assert scan == via_index


def test_search_reads_postings_of_rare_trigrams_only(spark):
    names = ["laptop xq9", "laptop", "lapiz", "laptop xq", "tablet"]
    products = spark.createDataFrame([(i, n, None, None) for i, n in enumerate(names)],
                                     "product_id long, name string, description string, price decimal(10,2)")
    grams = SE.trigram_postings(products)
    counts = SE.trigram_counts(grams)
    assert SE.rarest_trigrams(counts, "Laptop XQ9") == ["xq9", " xq"]
    assert SE.rarest_trigrams(counts, "laptop!", most=1) == ["op!"]
    rare = grams.where("trigram IN ('xq9', ' xq')")  # the others are not needed
    assert [r.product_id for r in SE.search_substring_indexed(rare, products, "laptop xq9", counts).collect()] == [0]
    assert SE.search_substring_indexed(grams, products, "laptop!", counts).isEmpty()


def test_substring_case_and_null_description(spark):
    products = spark.createDataFrame(
        [(1, "Laptop Pro", None), (2, "Mouse", "para laptop"), (3, "Portátil", "sin nada"),
         (4, "Cable", None)], "product_id long, name string, description string"
    ).withColumn("price", F.lit(1).cast("decimal(10,2)"))
    ci = {r.product_id for r in SE.substring_search(products, "LAPTOP").collect()}
    cs = {r.product_id for r in SE.substring_search(products, "laptop", True).collect()}
    accents = {r.product_id for r in SE.substring_search(products, "portatil").collect()}
    assert ci == {1, 2} and cs == {2} and accents == set()
    assert {r.product_id for r in SE.substring_search(products, "").collect()} == {1, 2, 3, 4}


def _normalize(word):
    import unicodedata
    w = "".join(c for c in unicodedata.normalize("NFD", word.lower()) if not unicodedata.combining(c))
    if len(w) > 4 and w.endswith("es"):
        return w[:-2]
    if len(w) > 3 and w.endswith("s"):
        return w[:-1]
    return w


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("term", ["laptop", "Ratón", "ssd", "portátiles", "monitor"])
def test_fulltext_matches_plain_python(spark, request, which, term):
    import re

    import pandas as pd
    d = request.getfixturevalue(which)
    products = pd.read_parquet(f"{d}/products.parquet")
    target = _normalize(term)
    expected = set()
    for pid, name, desc in zip(products.product_id, products.name, products.description):
        if desc is None or name is None:
            continue
        words = re.findall(r"[^\W_]+", f"{name} {desc}")
        if any(_normalize(w) == target for w in words):
            expected.add(int(pid))
    got = {r.product_id for r in SE.fulltext_search(Extracts(spark, d).products, term).collect()}
    assert got == expected


def test_lower_case_keeps_one_character_for_each(spark):
    from commerce_spark.operators.search import substring_search
    rows = [(1, "Mapa de İstanbul", None, None), (2, "ΟΔΟΣ 5", None, None), (3, "otro", None, None)]
    products = spark.createDataFrame(rows, "product_id long, name string, description string, price decimal(10,2)")
    assert [r.product_id for r in substring_search(products, "istanbul").collect()] == [1]
    assert [r.product_id for r in substring_search(products, "οδοσ").collect()] == [2]
