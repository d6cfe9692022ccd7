"""Judge the quality of documents by their nearest labelled neighbours in a latent space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.encoding import forget_words, release_memory, slices
from bookprep.llm.tables import read_documents, read_labels
from bookprep.llm.words import text_bytes, word_hashes

#: Labelled documents of each label that a model holds at most.
MOST_PER_LABEL = 1500
#: Dimensions of the latent space.
DIMENSIONS = 48
#: Similarities are raised to this power before neighbours vote.
SHARPNESS = 24

# Character classes: letters in lower case, in upper case, beyond ASCII, digits, space, line
# breaks, and sentence marks and other marks in a few groups.
_CLASSES = np.full(256, 7, np.uint8)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[128:] = 0, 1, 2
_CLASSES[48:58], _CLASSES[32], _CLASSES[9:14] = 3, 4, 5
for _group, _marks in enumerate((b".,", b"!?;:", b"'\"()-", b"|/\\_=<>{}[]", b"#$%&*@^~+"), start=8):
    _CLASSES[list(_marks)] = _group
_KINDS = 13
_REPEATS = 24
FEATURES = _KINDS**3 + 2 * _REPEATS


def style_counts(texts: pa.Array) -> np.ndarray:
    """A row per text with the frequencies of character-class triples, and of how often its
    words and three-word runs occur in it. The text's length has no part in it."""
    data, rows = text_bytes(texts)
    kinds = _CLASSES[data].astype(np.int64)
    triples = kinds[:-2] * _KINDS**2 + kinds[1:-1] * _KINDS + kinds[2:] if len(kinds) > 2 else kinds[:0]
    words, word_rows = word_hashes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for n in range(len(texts)):
        own = triples[rows[n] : max(rows[n], rows[n + 1] - 2)]
        if len(own):
            out[n, : _KINDS**3] = np.sqrt(np.bincount(own, minlength=_KINDS**3) / len(own))
        own = words[word_rows[n] : word_rows[n + 1]]
        for place, runs in enumerate((own, own[:-2] * np.uint64(3) + own[1:-1] * np.uint64(5) + own[2:])):
            if len(runs):
                copies = np.unique(runs, return_counts=True)[1]
                level = np.minimum(_REPEATS - 1, (2 * np.log2(copies)).astype(int))
                share = np.bincount(level, weights=copies, minlength=_REPEATS) / len(runs)
                first = _KINDS**3 + place * _REPEATS
                out[n, first : first + _REPEATS] = np.sqrt(share)
    return out


def strongest_axes(rows: np.ndarray, count: int, rounds: int = 40) -> np.ndarray:
    """The ``count`` strongest right singular vectors of ``rows``, as columns.

    A few more directions than that are turned towards them again and again, which needs no matrix of all
    pairs of features."""
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(rows.shape[1], count + 16)).astype(np.float32))[0]
    for _ in range(rounds):
        axes = np.linalg.qr(rows.T @ (rows @ axes))[0]
    small = rows @ axes
    values, turn = np.linalg.eigh(small.T @ small)
    return axes @ turn[:, np.argsort(-values)[:count]]


class NeighbourModel:
    """Labelled documents as unit vectors in the space of the strongest singular vectors."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.mean = features.mean(axis=0) if len(features) else np.zeros(FEATURES, np.float32)
        self.axes = strongest_axes(features - self.mean, DIMENSIONS)
        self.vectors = self._project(features)
        self.labels = labels.astype(np.float32)
        # Each label has the same weight in all, so that the rarer one can win a vote.
        share = np.bincount(labels, minlength=2) / max(1, len(labels))
        self.weights = (0.5 / np.maximum(share, 1e-9))[labels].astype(np.float32)

    def _project(self, features: np.ndarray) -> np.ndarray:
        projected = (features - self.mean) @ self.axes
        return projected / np.maximum(np.linalg.norm(projected, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The neighbours' votes for label 1, from 0 to 1; without neighbours 0.5."""
        if not len(self.labels):
            return np.full(len(features), 0.5)
        alike = np.maximum(self._project(features) @ self.vectors.T, 1e-3)
        votes = (alike / alike.max(axis=1, keepdims=True)) ** SHARPNESS * self.weights
        return (votes @ self.labels / votes.sum(axis=1)).astype(float)


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourModel:
    """Learn from documents whose ``label`` is 0 or 1.

    Of each label, at most ``MOST_PER_LABEL`` documents are used, chosen by a hash of ``doc_id``.
    Labels without a document or a value are ignored. Without any label the model scores 0.5.
    """
    chosen = [
        labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
        .select("doc_id", F.lit(value).alias("label")).distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_PER_LABEL)
        for value in (0, 1)
    ]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for first, texts in slices(batch["text"], 1 << 20):
                rows = [row.tobytes() for row in style_counts(texts)]
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, len(texts)), batch["label"].slice(first, len(texts)), pa.array(rows, pa.binary())],
                    ["doc_id", "label", "features"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    # At most twice MOST_PER_LABEL ids are broadcast, and as many rows come back.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = known.mapInArrow(describe, f"doc_id {kind}, label int, features binary").orderBy("doc_id", "label").collect()
    features = np.frombuffer(b"".join(row.features for row in rows), np.float32).reshape(-1, FEATURES)
    found = np.array([row.label for row in rows], np.int64)
    del rows
    model = NeighbourModel(features, found)
    del features
    release_memory()
    return model


def score_quality(docs: DataFrame, model: NeighbourModel, name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every document, by its whole text alone.

    Each task compares blocks of documents with all of the model's vectors. NULL texts count as
    empty. Repeated rows get equal scores. A column of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        forget_words()
        parts = [shared.value.score(style_counts(part)) for _, part in slices(texts, 1 << 20)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return docs.withColumn(name, F.arrow_udf(score, "double")("text"))


def keep_good(docs: DataFrame, model: NeighbourModel, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    return score_quality(docs.select("text", row), model).where(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labels.

    Labels of documents with ``held_out`` are kept for measuring the scores. From 0.3 on, a
    document is predicted to be good.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = fit_quality_model(docs, read_labels(spark, folder).where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
