"""Clean a collection of documents for training: each stage reads what the one before has kept.

    from corpus_pipeline import run
    run(spark, "/path/to/tables")   # documents, labels and benchmark as Parquet

Between stages the documents are written to the shared folder in spark.checkpoint.dir and read
again, so a failure never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from commerce_spark.llm import decontamination, ngram_join, personal_data, tokens, toxicity
from commerce_spark.session import storage_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the grammar, learned from the labels, does not call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grammar = toxicity.learn_grammar(toxicity.labelled_documents(docs, labels))
    return toxicity.remove_toxic(docs, *grammar)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.keep_one_per_group(docs, n=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the check that they decode to the same text."""
    return tokens.encode_checked(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
