"""Pack tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.llm.encoding import slices, word_encoder
from bookprep.llm.tables import read_documents, tokenizer_file
from bookprep.session import new_run_dir

#: Pieces of one length are numbered in so many groups side by side.
GROUPS = 64
#: At most so many third lengths are tried for a pattern's first two.
THIRDS = 48


def fit_patterns(histogram: np.ndarray, rounds: int = 400) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of one to three lengths that fill a sequence, with whole repeat counts.

    ``histogram[n]`` is the number of pieces of length ``n``; its last index is the sequence
    length. Repeat counts are fitted to the histogram by non-negative least squares, rounded
    down, and held to the pieces that there are.
    """
    size = len(histogram) - 1
    present = np.flatnonzero(histogram)
    common = present[np.argsort(-histogram[present], kind="stable")][:THIRDS]
    patterns = {tuple(sorted((int(n), size - int(n)))) for n in present if n < size and histogram[size - n]}
    patterns |= {
        tuple(sorted((int(a), int(b), size - int(a) - int(b))))
        for a in present for b in common if a + b < size and histogram[size - a - b]
    }
    ordered = sorted(patterns)
    if not ordered:
        return []
    lengths = np.array([[*p, *[0] * (3 - len(p))] for p in ordered])
    target = histogram.astype(float)
    target[0] = 0
    # Projected gradient steps with momentum; each step is scaled by how many patterns use a length.
    uses = np.bincount(lengths.ravel(), minlength=size + 1).astype(float)
    step = 1 / np.maximum(uses[lengths] * (lengths > 0), 0).sum(axis=1)
    repeats = ahead = np.zeros(len(ordered))
    for turn in range(rounds):
        made = np.bincount(lengths.ravel(), weights=np.repeat(ahead, 3), minlength=size + 1)
        left = target - made
        left[0] = 0
        new = np.maximum(0, ahead + step * left[lengths].sum(axis=1))
        ahead = np.maximum(0, new + turn / (turn + 3) * (new - repeats))
        repeats = new
    rest, fitted = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable"):
        pattern = ordered[index]
        many = min(int(repeats[index] + 1e-6), *(int(rest[n]) // pattern.count(n) for n in pattern))
        if many:
            fitted.append((pattern, many))
            for n in pattern:
                rest[n] -= many
    return fitted


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces, longest first, each into the fullest sequence that has room.

    Equal sequences are handled together, so the work depends on the number of lengths.
    """
    size = len(histogram) - 1
    open_groups: list[tuple[int, tuple[int, ...], int]] = []  # (room, pattern, sequences)
    done = []
    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(open_groups, (length,))
            if at < len(open_groups):
                room, pattern, many = open_groups.pop(at)
                if many > left:
                    insort(open_groups, (room, pattern, many - left))
            else:
                fits = size // length
                room, pattern, many = size, (), left // fits or 1
                if left >= fits:
                    pattern, room = (length,) * (fits - 1), size - length * (fits - 1)
                    left -= many * (fits - 1)
            used = min(many, left)
            left -= used
            group = (room - length, (*pattern, length), used)
            if group[0]:
                insort(open_groups, group)
            else:
                done.append(group[1:])
    return done + [(pattern, many) for _, pattern, many in open_groups]


def plan_sequences(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(length, first, end, sequence, offset): pieces number ``first`` to ``end - 1`` of a length
    go to successive sequences from ``sequence`` on, each at ``offset``."""
    fitted = fit_patterns(histogram)
    rest = histogram.copy()
    for pattern, many in fitted:
        for length in pattern:
            rest[length] -= many
    used, sequence, plan = np.zeros(len(histogram), np.int64), 0, []
    for pattern, many in fitted + best_fit(rest):
        offset = 0
        for length in pattern:
            first = int(used[length])
            plan.append((length, first, first + many, sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those over ``size`` ids.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are little-endian unsigned 32-bit
    integers. A NULL or empty text gives one piece with the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, texts in slices(batch["text"], 10 << 20):
                ids, counts = encoder(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // size)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(size, counts[row] - start)
                ends = np.r_[0, 4 * np.cumsum(length)].astype(np.int32)
                payload = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                keys = batch["doc_id"].slice(first, len(texts)).take(pa.array(row))
                yield pa.record_batch(
                    [keys, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), payload], names
                )

    names = ["doc_id", "piece", "start", "length", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` from 1 to ``size``.

    ``pieces`` is read more than once and must be a stored table. A piece of ``size`` ids is a
    sequence of its own, with a negative number, and stays where it is read. For the others the
    driver sees only the number of pieces per length, and plans from that. Every row gets a
    place, repeated rows too.
    """
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == size).select(
        "*", (F.lit(-1) - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")
    grouped = pieces.where(F.col("length") < size).withColumn("group", group)
    counts = grouped.groupBy("length", "group").count().orderBy("length", "group").collect()
    histogram, before = np.zeros(size + 1, np.int64), []
    for length, group, many in counts:
        before.append((length, group, int(histogram[length])))
        histogram[length] += many
    numbers = spark.createDataFrame(before, "length long, group int, before long")
    plan = spark.createDataFrame(
        plan_sequences(histogram), "length long, first long, end long, sequence long, offset long"
    )
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    shared = (
        grouped.withColumn("nth", F.row_number().over(order) - F.lit(1))
        .join(F.broadcast(numbers), ["length", "group"])
        .withColumn("nth", F.col("nth") + F.col("before"))
        .join(F.broadcast(plan), "length")
        .where((F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")))
        .select(*pieces.columns, (F.col("sequence") + F.col("nth") - F.col("first")).alias("sequence_id"), "offset")
    )
    return full.unionByName(shared)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``size`` ids.

    Returns a row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``. The
    encoded pieces are stored once in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    stored = new_run_dir(spark, "pieces")
    tokenized_pieces(docs, tokenizer, end_id, size).write.parquet(stored)
    return pack_pieces(spark.read.parquet(stored), size)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids of the word-level BPE tokenizer."""
    packed = pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
