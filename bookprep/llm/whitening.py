"""Whiten embeddings: uncorrelated components of equal variance.

The covariances come from variances alone: that of the sum of two dimensions exceeds the two
dimensions' own variances by twice their covariance. All sums are exact integers, so the result
does not depend on how the rows are partitioned, and no digits are lost for large means.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.vectors import as_matrix, is_finite, read_embeddings
from bookprep.session import new_run_dir

#: Vectors are rounded down to multiples of 1 / STEPS, and shifted to be positive.
STEPS, SHIFT = 64, 1_000_000
#: Eigenvalues below this share of the largest count as zero.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` different vectors: the sum of each dimension, and for each
    component its direction, variance and share of the total variance, largest first."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less the whole part of the mean, and what is left of the mean."""
        whole = [total // self.n for total in self.sums]
        rest = [total - self.n * part for total, part in zip(self.sums, whole, strict=True)]
        return x - np.array(whole, np.int64), np.array(rest, np.int64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The components of each vector; those without variance are NaN."""
        near, rest = self.centred(x)
        varied = self.variances > 0
        scale = np.where(varied, np.sqrt(np.where(varied, self.variances, 1)), np.nan)
        return (near - rest / self.n) @ self.axes / scale

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared distance of each vector from the mean, times ``n`` squared: exact."""
        near, rest = self.centred(x)
        most = self.n * (int(np.abs(near).max(initial=0)) + 1)
        if most**2 * len(self.sums) < 2**63:
            return pa.array(((near * self.n - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        away = near.astype(object) * self.n - rest.astype(object)
        return pa.array([Decimal(int(total)) for total in (away**2).sum(axis=1)], pa.decimal128(38, 0))


def _batch_sums(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dimensions: int, kind: str) -> list:
    """Sums over all vectors of what ``measure`` gives for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), 2048):
                part = measure(as_matrix(batch["x"].slice(first, 2048), dimensions))
                total = part if total is None else total + part
        if total is not None:
            values = [Decimal(int(v)) for v in total] if kind.startswith("decimal") else total
            column = pa.array(values, pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), column], ["place", "total"])

    sums = rows.mapInArrow(add, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    # One row per dimension or pair of dimensions.
    return [row.total for row in sums.orderBy("place").collect()]


def _exact(x: np.ndarray) -> np.ndarray:
    """The same integers, as Python's own where a sum of squares might not fit into 64 bits."""
    return x if np.abs(x).max(initial=0) < 2**24 else x.astype(object)


def rounded(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``, the vector in whole steps. Rows whose vector is NULL, empty or holds entries
    that are NULL or not finite are left out, and so are those beyond 64-bit integers."""
    usable = vectors.where(is_finite(F.col(column)) & (F.array_max(F.transform(column, F.abs)) < 2.0**50))
    return usable.withColumn("x", F.transform(column, lambda c: F.floor(STEPS * c.cast("double")) + SHIFT))


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the different vectors among ``x``; a vector counts once however often it
    occurs. Shorter vectors are filled up with zeros. Without rows there is nothing to learn."""
    n, dimensions = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return None
    sums = [int(total) for total in _batch_sums(rows, lambda x: x.astype(object).sum(axis=0), dimensions, "decimal(38,0)")]
    whole = np.array([total // n for total in sums], np.int64)
    rest = [total % n for total in sums]

    def squares(x: np.ndarray) -> np.ndarray:
        """Sums of squares of each dimension, and of each dimension's sum with a later one."""
        near = _exact(x - whole)
        parts = [(near**2).sum(axis=0)]
        parts += [((near[:, i : i + 1] + near[:, i + 1 :]) ** 2).sum(axis=0) for i in range(dimensions - 1)]
        return np.concatenate(parts).astype(object)

    totals = [int(total) for total in _batch_sums(rows, squares, dimensions, "decimal(38,0)")]
    # n squared times the variance: of whole steps around the whole part of the mean, less what
    # the rest of the mean adds.
    own = [n * total - left**2 for total, left in zip(totals, rest, strict=False)]
    covariance = np.diag([value / n**2 for value in own])
    place = dimensions
    for i in range(dimensions):
        for j in range(i + 1, dimensions):
            both = n * totals[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            place += 1
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values = np.where(values > NO_VARIANCE * max(values.max(), 1e-300), values, 0)[order]
    axes = axes[:, order]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), range(len(order))] < 0, -1, 1)
    total = sum(own) / n**2
    return Whitening(n, sums, axes, values, values / total if total else np.zeros(len(order)))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    varied = np.flatnonzero(model.variances > 0)
    if not len(varied):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)[:, varied]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    totals = np.array(_batch_sums(rows, products, len(model.sums), "double")) / model.n
    mean, square = totals[: len(varied)], totals[len(varied) :].reshape(len(varied), -1)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(len(varied))).max())


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` (the squared distance from the mean times ``n`` squared, exact) and
    the ``whitened`` components of each row with an ``x``."""
    dimensions = len(model.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch["x"], dimensions)
            white = model.whiten(x)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel(), from_pandas=True)
            )
            yield pa.record_batch([batch[key], model.deviations(x), lists], [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "x").mapInArrow(apply, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each, with the share of the
    variance that a component explains and the largest error of the whitened covariance.

    A component without variance has NULL for ``whitened``; ``deviation`` is NULL beyond 64 bits.
    An empty table gives no rows.
    """
    rows = rounded(read_embeddings(spark, folder).select("vec_id", "embedding")).select("vec_id", "x")
    path = f"{new_run_dir(spark, 'whitening')}/different"
    rows.select("x").distinct().write.parquet(path)
    different = spark.read.parquet(path)
    model = fit_whitening(different)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(different, model)).alias("identity_error"),
    )
