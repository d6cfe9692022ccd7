"""Means and co-moments of many columns at once, and the correlations that follow from them.

Each task sums up its own rows as one matrix around their own mean, and the matrices are merged in
pairs. So there is no row per pair of columns, and no digits are lost for large means.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookprep.functions.numbers import finite_or_null

#: The tasks' matrices are merged in so many groups first.
GROUPS = 64
#: What a fit leaves of a column counts as nothing below this share of its variance.
NOTHING_LEFT = 1e-10


@dataclass(frozen=True)
class Moments:
    """Of ``n`` rows: the mean, least and greatest value of each column, and the sums of products of
    two columns' distances from their means."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> Moments:
        """Of a row of ``values`` per observation, one at least."""
        mean = values.mean(axis=0)
        away = values - mean
        return Moments(len(values), mean, values.min(axis=0), values.max(axis=0), away.T @ away)

    def __add__(self, other: Moments) -> Moments:
        n, step = self.n + other.n, other.mean - self.mean
        return Moments(
            n, self.mean + step * (other.n / n), np.minimum(self.low, other.low), np.maximum(self.high, other.high),
            self.products + other.products + np.outer(step, step) * (self.n * other.n / n),
        )

    def correlations(self) -> np.ndarray:
        """Pearson's r of each pair of columns; NaN for a constant column."""
        spread = np.where(self.low < self.high, np.sqrt(np.diag(self.products)), np.nan)
        return np.clip(self.products / np.outer(spread, spread), -1, 1)

    def partial_correlation(self, a: int, b: int) -> float:
        """Pearson's r of what is left of two columns after the best linear fit of each on all other
        columns. NaN if nothing is left of one of them."""
        r = np.nan_to_num(self.correlations())
        others = [c for c in range(len(r)) if c not in (a, b)]
        fitted = r[np.ix_(others, [a, b])]
        left = r[np.ix_([a, b], [a, b])] - fitted.T @ np.linalg.pinv(r[np.ix_(others, others)], rcond=1e-12, hermitian=True) @ fitted
        if min(left[0, 0], left[1, 1]) <= NOTHING_LEFT:
            return np.nan
        return float(np.clip(left[0, 1] / np.sqrt(left[0, 0] * left[1, 1]), -1, 1))


def column_moments(df: DataFrame, columns: Sequence[str], by: Column) -> dict[str, Moments]:
    """The moments of ``columns`` for each value of ``by``, a text that has few values. Rows in which
    ``by`` is NULL or one of the columns is NULL or not finite take no part."""
    names = [f"v{n}" for n in range(len(columns))]
    values = df.select(by.alias("of"), *(finite_or_null(F.col(c)).alias(n) for c, n in zip(columns, names, strict=True))).dropna()
    width = len(columns)
    schema = "of string, part int, n long, mean binary, low binary, high binary, products binary"

    def packed(of: str, part: int, m: Moments) -> pa.RecordBatch:
        arrays = [pa.array([x.tobytes()], pa.binary()) for x in (m.mean, m.low, m.high, m.products)]
        return pa.record_batch([pa.array([of]), pa.array([part], pa.int32()), pa.array([m.n]), *arrays], [f.split()[0] for f in schema.split(", ")])

    def unpacked(rows: pa.Table) -> Iterator[Moments]:
        for row in rows.to_pylist():
            mean, low, high, products = (np.frombuffer(row[name]) for name in ("mean", "low", "high", "products"))
            yield Moments(row["n"], mean, low, high, products.reshape(width, width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found: dict[str, Moments] = {}
        for batch in batches:
            of, matrix = np.array(batch["of"].to_pylist(), object), np.column_stack([batch[name].to_numpy() for name in names])
            for value in set(of.tolist()):
                own = Moments.of(matrix[of == value])
                found[value] = found[value] + own if value in found else own
        for value, own in found.items():
            yield packed(value, TaskContext.get().partitionId() % GROUPS, own)

    def merge(rows: pa.Table) -> pa.Table:
        total = reduce(Moments.__add__, unpacked(rows))
        return pa.Table.from_batches([packed(rows["of"][0].as_py(), rows["part"][0].as_py(), total)])

    # One row per value of ``by`` and group.
    merged = values.mapInArrow(measure, schema).groupBy("of", "part").applyInArrow(merge, schema).orderBy("of", "part").toArrow()
    out: dict[str, Moments] = {}
    for of, own in zip(merged["of"].to_pylist(), unpacked(merged), strict=True):
        out[of] = out[of] + own if of in out else own
    return out
