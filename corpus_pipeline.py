"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept, written as Parquet and read
again, so a lost executor costs no more than tasks of the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from requestflow.llm.decontamination import drop_contaminated
from requestflow.llm.near_duplicates import drop_near_duplicates
from requestflow.llm.packing import pack_documents
from requestflow.llm.quality_classifier import keep_good_texts
from requestflow.llm.secrets import mask_secrets
from requestflow.session import checkpoint_root, new_run_dir
from requestflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    return keep_good_texts(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    checkpoint_root(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold phrases of ``benchmark``."""
    checkpoint_root(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    checkpoint_root(spark)
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    checkpoint_root(spark)
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns what the last one does."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
