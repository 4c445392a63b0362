"""Product search: substring scans, whole-word search, and the posting tables that
answer both without scanning every product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import folded_text, lower, normalize_word, normalized_words, trigrams


def substring_search(products: DataFrame, term: str = "laptop",
                     case_sensitive: bool = False) -> DataFrame:
    """Products whose name or description contains the term (null description never
    matches); case-insensitive by lower-casing both sides."""
    def fold(c):
        return c if case_sensitive else lower(c)
    t = F.lit(term) if case_sensitive else lower(F.lit(term))
    hit = (F.coalesce(fold(F.col("name")).contains(t), F.lit(False))
           | F.coalesce(fold(F.col("description")).contains(t), F.lit(False)))
    return products.where(hit).select("product_id", "name", "price")


def _document_text():
    return F.concat(F.col("name"), F.lit(" "), F.col("description"))


def fulltext_search(products: DataFrame, term: str = "laptop") -> DataFrame:
    """Whole-word match of the normalized term in name + ' ' + description.

    A matching word starts with the normalized term, so the folded text must
    contain it; that cheap check runs first and skips the word split for most rows."""
    target = normalize_word(F.lit(term))
    maybe = folded_text(_document_text()).contains(target)
    words = normalized_words(_document_text())
    hit = F.coalesce(maybe & F.array_contains(words, target), F.lit(False))
    return (products.where(F.col("description").isNotNull() & hit)
            .select("product_id", "name", "price"))


def term_postings(products: DataFrame) -> DataFrame:
    """Distinct (normalized word, product) pairs of products with a description."""
    return (products.where(F.col("description").isNotNull())
            .select("product_id", F.explode(F.array_distinct(normalized_words(_document_text())))
                    .alias("term"))
            .select("term", "product_id"))


def search_terms(postings: DataFrame, products: DataFrame, term: str = "laptop") -> DataFrame:
    """fulltext_search answered from the posting table: one lookup, then the products."""
    hits = postings.where(F.col("term") == normalize_word(F.lit(term))).select("product_id")
    return products.join(hits, "product_id", "left_semi").select("product_id", "name", "price")


def trigram_postings(products: DataFrame) -> DataFrame:
    """Distinct (trigram, product) pairs of lower-cased name and description."""
    grams = F.array_union(trigrams(lower(F.col("name"))),
                          F.coalesce(trigrams(lower(F.col("description"))),
                                     F.array().cast("array<string>")))
    return (products.select("product_id", F.explode(F.array_distinct(grams)).alias("trigram"))
            .select("trigram", "product_id"))


def trigram_counts(postings: DataFrame) -> DataFrame:
    """How many products hold each trigram."""
    return postings.groupBy("trigram").agg(F.count(F.lit(1)).alias("products"))


def rarest_trigrams(counts: DataFrame, term: str, most: int = 2) -> list[str]:
    """The trigrams of the term that the fewest products hold, rarest first. One that no
    product holds comes before all others: the term then occurs nowhere."""
    grams = _term_trigrams(term)
    found = {r.trigram: r.products for r in counts.where(F.col("trigram").isin(grams)).collect()}
    return sorted(grams, key=lambda gram: (found.get(gram, 0), gram))[:most]


def _term_trigrams(term: str) -> list[str]:
    needle = term.replace("İ", "i").replace("Σ", "σ").lower()
    return sorted({needle[i:i + 3] for i in range(len(needle) - 2)})


def search_substring_indexed(postings: DataFrame, products: DataFrame, term: str = "laptop",
                             counts: DataFrame | None = None) -> DataFrame:
    """Case-insensitive substring search: candidates from the postings, rechecked against
    the text. With ``counts`` only the postings of the term's rarest trigrams are read,
    else those of all its trigrams. Terms under three characters fall back to the scan."""
    grams = _term_trigrams(term)
    if not grams:
        return substring_search(products, term, case_sensitive=False)
    if counts is not None:
        grams = rarest_trigrams(counts, term)
    cand = (postings.where(F.col("trigram").isin(grams))
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(grams)).select("product_id"))
    return substring_search(products.join(cand, "product_id", "left_semi"), term,
                            case_sensitive=False)
