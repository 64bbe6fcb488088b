"""Corpus preparation: from raw documents to token sequences in training order.

Each stage takes (spark, docs, sf_dir), works on all rows that the stage before kept, and returns them as a
DataFrame. ``run`` writes each result to the shared folder, from where the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import without_leaks
from ledgerline.llm.mixing import cyclic_weights, mixed_documents
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.quality import fit_quality, good_documents
from ledgerline.llm.shared import saved
from ledgerline.llm.token_counts import MODEL
from ledgerline.llm.training_order import write_training_order
from ledgerline.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, rejects."""
    return good_documents(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs, cyclic_weights(3, 1, 2))


def write_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token sequences in training order to the shared folder; returns their index."""
    return write_training_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL), scratch_path(spark, "corpus"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("training_order", write_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the index of the written sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
