"""Fingerprints of documents from the phrases of their Lempel-Ziv parse."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.tables import read_documents
from bookprep.llm.words import prefix_hashes, range_hashes
from bookprep.session import new_run_dir

#: Values in a signature; each is kept to its lowest byte.
VALUES = 128
_RANDOM = np.random.default_rng(9)
_FACTORS = _RANDOM.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NONE = np.full(VALUES, 2**32 - 1, np.uint32)


def parse(text: str, phrases: set[str], open_phrase: str = "") -> tuple[list[str], str]:
    """Split a text into the shortest phrases that are new, and add them to ``phrases``.

    Returns the new phrases and the rest, which is a known phrase. ``open_phrase`` is the rest of
    the text before.
    """
    found, phrase = [], open_phrase
    for letter in text:
        phrase += letter
        if phrase not in phrases:
            phrases.add(phrase)
            found.append(phrase)
            phrase = ""
    return found, phrase


def signature(phrases: list[str]) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hashes over the phrases."""
    parts = [phrase.encode("utf-8", "surrogatepass") for phrase in phrases if phrase]
    if not parts:
        return _NONE
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    prefix = prefix_hashes(np.frombuffer(b"".join(parts), np.uint8))
    hashes = (range_hashes(prefix, np.r_[0, ends[:-1]], ends) >> np.uint64(32)).astype(np.uint32)
    least = _NONE
    for first in range(0, len(hashes), 4096):
        mixed = hashes[first : first + 4096, None] * _FACTORS
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=0))
    return least


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """The share of equal values, which estimates the share of phrases in common."""
    return float((one == two).mean())


def compare_edit(text: str, cut: int, tail: str) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a text, and of the text with everything from ``cut`` on replaced.

    The common beginning is parsed once.
    """
    phrases: set[str] = set()
    shared, rest = parse(text[:cut], phrases)
    base, both = signature(shared), []
    for end in (text[cut:], tail):
        new, last = parse(end, phrases, rest)
        phrases.difference_update(new)
        both.append(np.minimum(base, signature([*new, last])))
    return both[0], both[1]


def _edit(text: str, following: str) -> tuple[np.ndarray, np.ndarray, str]:
    """The signatures of a text and of its edited form, and the edited form's SHA-256."""
    many = len(text) // 4
    cut, tail = len(text) - many, following[:many]
    own, edited = compare_edit(text, cut, tail)
    return own, edited, sha256((text[:cut] + tail).encode("utf-8", "surrogatepass")).hexdigest()


_FIELDS = {
    "n_chars": "long", "edited_sha256": "string", "fingerprint": "binary", "edited_fingerprint": "binary",
    "near_edited": "double", "near_next": "double",
    # Only of the first and last text of a task, which wait for their neighbours:
    "end": "long", "text": "string",
}


def _result(doc_id, text: str, edit: tuple[np.ndarray, np.ndarray, str], following: np.ndarray) -> tuple:
    own, edited, digest = edit
    low = [(x & np.uint32(255)).astype(np.uint8).tobytes() for x in (own, edited)]
    return doc_id, len(text), digest, *low, likeness(own, edited), likeness(own, following), None, None


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}
    schema = pa.schema([("doc_id", kind), *((name, types[t]) for name, t in _FIELDS.items())])
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one. The first and last text come out as they are."""
    place, rows = 2 * TaskContext.get().partitionId(), []
    first = last = before = kind = None
    for batch in batches:
        kind = batch["doc_id"].type
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if last is None:
                first = (doc_id, text)
            else:
                edit = _edit(last[1], text)
                if before is not None:
                    rows.append(_result(*before, edit[0]))
                before = (*last, edit)
            last = (doc_id, text)
            if len(rows) >= 2000:
                yield _batch(rows, kind)
                rows = []
    if last is None:
        return
    if before is not None:
        rows.append(_result(*before, compare_edit(last[1], len(last[1]), "")[0]))
    blank = (None,) * 6
    yield _batch([*rows, (first[0], *blank, place, first[1]), (last[0], *blank, place + 1, last[1])], kind)


def _compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the last text of each task with the first of the next; the very last with the
    very first."""

    def compare(last: tuple, following: str) -> pa.RecordBatch:
        signature_after = compare_edit(following, len(following), "")[0]
        return _batch([_result(*last, _edit(last[1], following), signature_after)], kind)

    first = last = kind = None
    for batch in batches:
        kind = batch["doc_id"].type
        for doc_id, end, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "end", "text")), strict=True):
            if end % 2:
                last = (doc_id, text)
            elif last is None:
                first = text
            else:
                yield compare(last, text)
    if last is not None:
        yield compare(last, first)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited form and with its neighbour.

    In the edited form, the last quarter of the characters is replaced by as many from the
    beginning of the next document in order of ``doc_id`` (after the last, the first). Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``:
    the likeness, from 0 to 1, of the text to its edited form and to the next text.

    NULL texts count as empty; empty texts are alike. Equal texts have equal fingerprints.
    Repeated ``doc_id`` stand in order of their texts, missing ones first.
    """
    spark = docs.sparkSession
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} {t}" for n, t in _FIELDS.items())
    folder = new_run_dir(spark, "fingerprints")
    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(_compare_in_order, schema).write.parquet(folder)
    )
    stored = spark.read.schema(schema).parquet(folder)
    # Two rows of each task: few, whatever the number of documents.
    ends = stored.where("end IS NOT NULL").coalesce(1).sortWithinPartitions("end").mapInArrow(_compare_ends, schema)
    return stored.where("end IS NULL").unionAll(ends).select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they hold against an edit."""
    return fingerprint_documents(read_documents(spark, folder))
