"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes what the one before kept, and is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookprep.llm.decontaminate import drop_contaminated
from bookprep.llm.near_duplicates import drop_near_duplicates
from bookprep.llm.packing import pack_documents
from bookprep.llm.repeated_passages import cut_repeated_passages
from bookprep.llm.tables import read_benchmark, read_documents, read_labels, tokenizer_file
from bookprep.llm.text_quality import fit_quality_model, keep_good
from bookprep.session import new_run_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly poor."""
    return keep_good(docs, fit_quality_model(docs, read_labels(spark, folder)))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar five-word runs."""
    return drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand in the corpus more than once."""
    return cut_repeated_passages(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half of a benchmark passage or more."""
    return drop_contaminated(docs, read_benchmark(spark, folder))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    out, docs = new_run_dir(spark, "corpus"), read_documents(spark, folder)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
