"""Prepare a corpus for training: filter, deduplicate, redact, and pack documents.

Each stage is a function of (spark, docs, root) that works on what the stage before it kept.
All stages but the last return the columns of ``documents``; the last gives each text its place in a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billfold.llm import jaccard_join, packing, secret_tagging, toxicity, window_dedup
from billfold.operators.graph import ensure_checkpoint_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return window_dedup.remove_repeated_passages(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secret_tagging.redact_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs, keep=["text"])


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
