"""Remove every passage of a given length that stands in the corpus more than once.

Long equal strings hold equal anchors: of all short strings in a passage, the one with the least
hash, which is chosen alike wherever the passage stands. A piece of text is all that shares one
anchor. Only pieces whose anchor occurs again can hold a repeat. Equal pieces are counted; those
that merely share an anchor are compared exactly, by building the Burrows-Wheeler order of all
of them together, one column of bytes after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.encoding import slices
from bookprep.llm.key_filter import keep_likely
from bookprep.llm.tables import read_documents
from bookprep.llm.words import prefix_hashes, range_hashes, text_bytes
from bookprep.session import new_run_dir

#: Bytes of text that are searched for anchors at a time.
_STEP = 1 << 20
#: Pieces that are ordered together, at least; groups with one anchor stay together.
_TOGETHER = 8_000
#: Groups of more different pieces than this are counted passage by passage instead.
MOST_PIECES = 100_000
#: Stands beyond the ends of a piece; no UTF-8 text holds this byte.
_NO_BYTE = 255

_KEYS = "key long, check int"
_PIECE = f"{_KEYS}, start long, owned int, lead int, anchor long, content long"


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least value of each window of ``width`` stands; the first of equals."""
    place = np.arange(len(values), dtype=np.uint64)
    ranked = (values & ~np.uint64(2**22 - 1)) | place
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = ranked
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(2**22 - 1)).astype(np.int64)


def find_pieces(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Divide all strings of ``length`` bytes that lie within one text into pieces.

    Returns per piece the text's number, the first string's place in ``data``, the number of
    strings, the anchor's distance from the first place, and hashes of the anchor and the bytes.
    """
    short = length // 3
    width = length - short + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix = prefix_hashes(data)
    places = np.arange(len(data) - short + 1)
    anchors = range_hashes(prefix, places, places + short)
    least = _least_places(anchors, width)
    starts = np.arange(len(least))
    text = np.searchsorted(rows, starts, side="right") - 1
    inside = starts + length <= rows[text + 1]
    starts, least, text = starts[inside], least[inside], text[inside]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    first = np.flatnonzero(np.r_[True, (np.diff(least) != 0) | (np.diff(text) != 0)])
    owned = np.diff(np.r_[first, len(starts)])
    begin, anchor = starts[first], least[first]
    return text[first], begin, owned, anchor - begin, anchors[anchor], range_hashes(prefix, begin, begin + owned + length - 1)


def repeated_starts(pieces: list[bytes], leads: np.ndarray, owned: np.ndarray, length: int) -> np.ndarray:
    """For each piece, which of its strings of ``length`` bytes stand in another piece too.

    Pieces are aligned at their anchors, so equal strings stand in the same columns. From the
    last column to the first, each round puts one more byte before every piece's end part and
    updates two things: the order of the end parts, by a stable sort on the new byte, and the
    length of the common beginning of each with the one before it in that order.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    most = int(leads.max())
    columns = np.full((int((most - leads + sizes).max()), len(pieces)), _NO_BYTE, np.uint8)
    for n, (piece, lead) in enumerate(zip(pieces, leads, strict=True)):
        columns[most - lead : most - lead + len(piece), n] = np.frombuffer(piece, np.uint8)
    found = np.zeros((len(pieces), int(owned.max())), bool)
    order, common = np.arange(len(pieces)), np.zeros(len(pieces) + 1, np.int64)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column, order]
        moved = np.argsort(symbols, kind="stable")
        same = np.flatnonzero(np.diff(symbols[moved]) == 0)
        ranges = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
        shared = np.zeros(len(common), np.int64)
        if len(same):
            # What two end parts share is the least of what neighbours between them shared.
            shared[same + 1] = 1 + np.minimum.reduceat(common, ranges)[::2]
            shared[same + 1] *= symbols[moved[same]] != _NO_BYTE
        order, common = order[moved], shared
        again = order[(common[:-1] >= length) | (common[1:] >= length)]
        at = column - most + leads[again]
        own = (at >= 0) & (at < owned[again])
        found[again[own], at[own]] = True
    return found


def _spans(flags: np.ndarray, start: int, length: int) -> list[tuple[int, int]]:
    """Runs of flagged strings as (first byte, end)."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [(start + int(a), start + int(b) - 1 + length) for a, b in edges.reshape(-1, 2)]


def _span_batch(keys: list, checks: list, spans: list[tuple[int, int]]) -> pa.RecordBatch:
    begin, end = zip(*spans, strict=True) if spans else ((), ())
    columns = [pa.array(keys, pa.int64()), pa.array(checks, pa.int32()), pa.array(begin, pa.int64()), pa.array(end, pa.int64())]
    return pa.record_batch(columns, ["key", "check", "begin", "end"])


def repeated_spans(docs: DataFrame, length: int, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Spans of repeated strings, which may overlap: ``key, check, begin, end`` in bytes.

    ``docs`` has ``key`` and ``check``, two hashes of the row, and ``text``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], _STEP):
                data, rows = text_bytes(texts)
                for offset in range(0, len(data), _STEP):
                    part = data[offset : offset + _STEP + length - 1]
                    text, begin, owned, lead, anchor, content = find_pieces(part, np.clip(rows - offset, 0, len(part)), length)
                    row = pa.array(first + text)
                    start = pa.array(begin + offset - rows[text])
                    numbers = (owned.astype(np.int32), lead.astype(np.int32), anchor.view(np.int64), content.view(np.int64))
                    yield pa.record_batch(
                        [batch["key"].take(row), batch["check"].take(row), start, *map(pa.array, numbers)],
                        ["key", "check", "start", "owned", "lead", "anchor", "content"],
                    )

    docs.mapInArrow(cut, _PIECE).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    # Stored first, so that the join may split an anchor that very many pieces share.
    pieces.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(f"{folder}/anchors")
    pieces.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    same = ["anchor", "content", "owned", "lead"]
    different = candidates.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "check", "start")).alias("one")
    )
    end = F.col("start") + F.col("owned") + F.lit(length - 1)
    whole = candidates.join(different.where("copies > 1").select(*same), same).select(
        "key", "check", F.col("start").alias("begin"), end.alias("end")
    )
    groups = different.groupBy("anchor").agg(F.count("*").alias("pieces")).where("pieces > 1")
    wanted = (
        different.join(groups, "anchor").select("anchor", "owned", "lead", "copies", "pieces", "one.*")
        .groupBy("key", "check").agg(F.collect_list(F.struct("anchor", "start", "owned", "lead", "copies", "pieces")).alias("wanted"))
    )
    texts = keep_likely(docs, "key", wanted.select("key")).join(wanted, ["key", "check"]).withColumn("bytes", F.col("text").cast("binary")).select(
        "key", "check", "bytes", F.inline("wanted")
    )
    # Spark's substring counts a binary value's bytes from one.
    texts.withColumn("bytes", F.substring("bytes", F.col("start").cast("int") + 1, F.col("owned") + F.lit(length - 1))).write.parquet(
        f"{folder}/compared"
    )
    compared = spark.read.parquet(f"{folder}/compared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def ordered(rows: list[tuple]) -> pa.RecordBatch:
            owned, lead = (np.array([row[n] for row in rows], np.int64) for n in (4, 5))
            keys, checks, spans = [], [], []
            for row, flags in zip(rows, repeated_starts([row[6] for row in rows], lead, owned, length), strict=True):
                if row[7] == 1:
                    for span in _spans(flags[: row[4]], row[3], length):
                        keys.append(row[1])
                        checks.append(row[2])
                        spans.append(span)
            return _span_batch(keys, checks, spans)

        names = ("anchor", "key", "check", "start", "owned", "lead", "bytes", "copies")
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in names), strict=True):
                if len(waiting) >= _TOGETHER and row[0] != waiting[-1][0]:
                    yield ordered(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield ordered(waiting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, check, start, owned, piece in zip(
                *(batch[name].to_pylist() for name in ("key", "check", "start", "owned", "bytes")), strict=True
            ):
                prefix, at = prefix_hashes(np.frombuffer(piece, np.uint8)), np.arange(owned)
                hashes = range_hashes(prefix, at, at + length).view(np.int64)
                yield pa.record_batch(
                    [pa.array(hashes), pa.array([key] * owned), pa.array([check] * owned, pa.int32()), pa.array(at + start)],
                    ["passage", "key", "check", "begin"],
                )

    exact = (
        compared.where(F.col("pieces") <= most_pieces).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, f"{_KEYS}, begin long, end long")
    )
    crowded = compared.where(F.col("pieces") > most_pieces).mapInArrow(count, f"passage long, {_KEYS}, begin long")
    repeated = crowded.groupBy("passage").count().where("count > 1").select("passage")
    counted = crowded.join(repeated, "passage").select("key", "check", "begin", (F.col("begin") + F.lit(length)).alias("end"))
    return whole.unionAll(exact).unionAll(counted)


def remove_repeated_passages(docs: DataFrame, length: int = 400, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Take out of each text every byte that lies in a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in another document or in the same
    one, overlaps included. All copies go. Strings are judged on the given texts and never span
    two of them. The table keeps its columns and gets ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the remaining bytes); columns of these names are
    replaced. A NULL text counts as empty. Repeated rows are documents of their own, so texts of
    ``length`` bytes or more that occur twice lose everything.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    columns = [name for name in docs.columns if name.lower() not in added]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        F.xxhash64("doc_id", text).alias("key"), F.hash(text, "doc_id").alias("check"), text.alias("text"),
        F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row"),
    )
    spans = repeated_spans(keyed.select("key", "check", "text"), length, most_pieces)
    by_text = spans.groupBy("key", "check").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))

    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts, spans, strict=True):
            data, begins, ends = value.as_buffer().to_pybytes(), [], []
            for begin, end in ((x["begin"], x["end"]) for x in own.as_py() or ()):
                if ends and begin <= ends[-1]:
                    ends[-1] = max(ends[-1], end)
                else:
                    begins.append(begin)
                    ends.append(end)
            kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True))
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(ends), "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    kept = F.arrow_udf(keep, "n_bytes long, n_removed long, n_spans long, kept binary")
    return keyed.join(by_text, ["key", "check"], "left").select("row", kept("text", "spans").alias("out")).select("row.*", "out.*")


def cut_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """The documents without their repeated passages, in the same columns.

    A character that is cut in part goes as a whole. A column ``n_chars`` follows the new text.
    Texts without a repeat, NULL ones too, stay as they are.
    """
    left = remove_repeated_passages(docs, length)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(_decode("kept"))
    changed = left.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return changed.select(*(F.col(f"`{name}`") for name in docs.columns))


def _decode(column: str) -> Column:
    return F.arrow_udf(
        lambda values: pa.array([value.decode("utf-8", "ignore") for value in values.to_pylist()], pa.string()), "string"
    )(column)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What removing all repeated strings of 400 bytes leaves of each document."""
    left = remove_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
