"""The corpus tables, and the folder settings that several jobs share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents``: one row per document with ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """``benchmark``: test passages with ``item_id`` and ``text``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``labels``: human judgements of some documents, by ``doc_id``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
