"""Search jobs and the posting tables that serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search as SE
from ..sources.extracts import Extracts
from ..sources.store import TableStore


def substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name or description contains 'laptop', case-insensitively."""
    return SE.substring_search(Extracts(spark, data_dir).products)


def fulltext_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word search for 'laptop' in product name and description (case, accents and
    plurals folded)."""
    return SE.fulltext_search(Extracts(spark, data_dir).products)


def build_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the word -> product posting table, range-partitioned and sorted by
    term so a lookup reads only the row groups whose term range holds the word."""
    postings = SE.term_postings(Extracts(spark, data_dir).products)
    return TableStore(spark, data_dir).publish(postings.repartitionByRange("term", "product_id"), "term_index",
                                     sort_within=["term", "product_id"])


def build_trigram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trigram -> product posting table, laid out by trigram, and how many
    products hold each trigram, so that a search can begin with the rarest."""
    store = TableStore(spark, data_dir)
    postings = SE.trigram_postings(Extracts(spark, data_dir).products)
    stored = store.publish(postings.repartitionByRange("trigram", "product_id"), "trigram_index",
                           sort_within=["trigram", "product_id"])
    store.publish(SE.trigram_counts(stored), "trigram_counts", sort_within=["trigram"])
    return stored


def search_by_term_index(spark: SparkSession, data_dir: str, term: str = "laptop") -> DataFrame:
    """Whole-word search served by the stored posting table (built first if absent or
    older than the products)."""
    store = TableStore(spark, data_dir)
    postings = store.read("term_index") if store.is_current("term_index", f"{data_dir}/products.parquet") \
        else build_term_index(spark, data_dir)
    return SE.search_terms(postings, Extracts(spark, data_dir).products, term)


def search_by_trigram_index(spark: SparkSession, data_dir: str, term: str = "laptop") -> DataFrame:
    """Substring search served by the stored postings of the term's rarest trigrams plus a
    recheck (the tables are built first if absent or older than the products)."""
    store = TableStore(spark, data_dir)
    source = f"{data_dir}/products.parquet"
    if not all(store.is_current(table, source) for table in ("trigram_index", "trigram_counts")):
        build_trigram_index(spark, data_dir)
    return SE.search_substring_indexed(store.read("trigram_index"), Extracts(spark, data_dir).products, term,
                                       store.read("trigram_counts"))
