"""Find benchmark passages in documents, also when their parts stand in another order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.encoding import slices
from bookprep.llm.key_filter import key_filter, may_hold
from bookprep.llm.tables import read_benchmark, read_documents
from bookprep.llm.words import MARKS, run_hashes, word_hashes
from bookprep.session import new_run_dir

#: Words that the shortest match has.
LEAST_WORDS = 5


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> int:
    """Greedy string tiling: how many words of ``item`` are covered by matches with ``text``.

    Again and again the longest match of words not yet covered is marked in both, down to
    ``least`` words. Rolling hashes of ``least`` words name the places where matches begin.
    """
    ours, theirs = run_hashes(item, least), run_hashes(text, least)
    order = np.argsort(ours, kind="stable")
    there = np.flatnonzero(np.isin(theirs, ours))
    low = np.searchsorted(ours[order], theirs[there], side="left")
    many = np.searchsorted(ours[order], theirs[there], side="right") - low
    j = np.repeat(there, many)
    i = order[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(len(j))]
    order = np.lexsort((i, j - i))
    i, j = i[order], j[order]
    covered = 0
    while len(i):
        # Matches that go on along the same diagonal form one longer match.
        breaks = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)])
        runs = np.diff(np.r_[breaks, len(i)])
        longest = int(np.argmax(runs))
        a, b, length = i[breaks[longest]], j[breaks[longest]], runs[longest] + least - 1
        covered += int(length)
        apart = ((i + least <= a) | (i >= a + length)) & ((j + least <= b) | (j >= b + length))
        i, j = i[apart], j[apart]
    return covered


def _word_rows(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Per text its word hashes and distinct word-run hashes; with a filter, only the runs that
    pass it, and only texts that have any."""
    for batch in batches:
        for first, texts in slices(batch["text"], 1 << 20):
            words, rows = word_hashes(texts, MARKS)
            seeds = run_hashes(words, LEAST_WORDS)
            passed = np.ones(len(seeds), bool) if bitmap is None else may_hold(bitmap, seeds)
            at = np.flatnonzero(passed)
            kept, word_lists, seed_lists = [], [], []
            for n in np.unique(np.searchsorted(rows, at, side="right") - 1):
                own = at[np.searchsorted(at, rows[n]) : np.searchsorted(at, rows[n + 1] - LEAST_WORDS, side="right")]
                if len(own):
                    kept.append(first + n)
                    word_lists.append(words[rows[n] : rows[n + 1]].tobytes())
                    seed_lists.append(np.unique(seeds[own]).view(np.int64))
            yield pa.record_batch(
                [batch[0].take(pa.array(kept, pa.int64())), pa.array(word_lists, pa.binary()), pa.array(seed_lists, pa.list_(pa.int64()))],
                ["key", "words", "seeds"],
            )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, item_words, covered_words, coverage``.

    Words are compared without case and ASCII punctuation. An item counts as held if matches of
    five words or more cover at least ``least_coverage`` of its words, in whatever order they
    stand. Items and texts of fewer than five words (NULL: none) match nothing. Repeated
    documents each give their rows; equal texts are compared once.
    """
    spark = docs.sparkSession
    id_type, item_type = (df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (benchmark, "item_id")))
    columns = "words binary, seeds array<long>"
    folder = new_run_dir(spark, "decontamination")
    benchmark.select("item_id", "text").mapInArrow(_word_rows, f"key {item_type}, {columns}").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items").withColumnsRenamed({"key": "item_id", "words": "item"})
    item_seeds = items.select("item_id", "item", F.explode("seeds").alias("seed"))
    bitmap = spark.sparkContext.broadcast(key_filter(item_seeds.select("seed")))
    docs.select("doc_id", "text").mapInArrow(
        lambda batches: _word_rows(batches, bitmap.value), f"key {id_type}, {columns}"
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts").withColumn("same", F.sha2("words", 256))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_words, covered = [], []
            for item, text in zip(batch["item"], batch["words"], strict=True):
                ours, theirs = (np.frombuffer(x.as_buffer(), np.uint64) for x in (item, text))
                item_words.append(len(ours))
                covered.append(tile(ours, theirs))
            yield pa.record_batch(
                [batch["same"], batch["item_id"], pa.array(item_words, pa.int64()), pa.array(covered, pa.int64())],
                ["same", "item_id", "item_words", "covered_words"],
            )

    distinct = texts.groupBy("same").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"))
    pairs = distinct.select("same", F.explode("seeds").alias("seed")).join(item_seeds, "seed").select("same", "item_id", "item").distinct()
    covered = (
        pairs.join(distinct.select("same", "words"), "same")
        .mapInArrow(compare, f"same string, item_id {item_type}, item_words long, covered_words long")
        .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
        .where(F.col("coverage") >= least_coverage)
    )
    return texts.select(F.col("key").alias("doc_id"), "same").join(covered, "same").drop("same")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    found = find_benchmark_passages(docs.select(key.alias("doc_id"), "text"), benchmark, least_coverage)
    whole = docs.select(key.alias("key"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    return whole.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a passage of the benchmark, with the passage's item."""
    return find_benchmark_passages(read_documents(spark, folder), read_benchmark(spark, folder))
