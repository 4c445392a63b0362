"""The operators applied to a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_spark.llm import (decontamination, embedding_dedup, language, main_text, ngram_join, personal_data,
                                ranked_search, secrets, sharding, tokens, toxicity, web_archives)
from commerce_spark.session import storage_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    return decontamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.ngram_jaccard_groups(_table(spark, folder, "documents"), n=3, percent=90)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials: counts by pattern, a digest of these spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_text(known), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for each document, with shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(4, 2))
    model = language.fit_languages(docs.where("NOT held_out"))
    return language.predict_languages(docs, *model, keep=("doc_id", "held_out"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document, and whether they decode to the very same text."""
    return tokens.encode_checked(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _held_out(3, 1))
    grammar = toxicity.learn_grammar(toxicity.labelled_documents(docs.where("NOT held_out"), _table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs.select("doc_id", "held_out", "text"), *grammar).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of what its form gives away, and all spans."""
    kinds = F.lit(list(personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank, kind: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")
    return personal_data.find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *[count(rank, kind) for rank, kind in enumerate(personal_data.KINDS)],
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("spans", "revealed"))).alias("spans"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label that are nearly alike."""
    return embedding_dedup.group_embeddings(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written as WARC records in ZIP packages and read back: size and digest of each payload,
    and which pages only refer to another with the same payload."""
    packages = web_archives.write_packages(_table(spark, folder, "pages"), f"{storage_root(spark)}/web-archives-{uuid.uuid4().hex}")
    return web_archives.read_packages(packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by the terms they share."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)
