"""Gradient boosted trees for yes-or-no labels, grown from histograms of binned columns.

Rows are binned once and kept as blocks of small integers. Each level of a tree is one pass that counts
rows and adds up residuals per node, column and bin; only these sums, whose size doesn't depend on the
number of rows, reach Spark's driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
#: A pass over few rows takes no longer than starting its task.
TASK_ROWS = 5 * BLOCK_ROWS
#: Rows from which the borders of the bins are taken.
BORDER_ROWS = 50_000
#: A tree is a list of nodes (column, last bin that goes left, value); node n has the children 2n+1 and 2n+2.
LEAF = -1


def as_numbers(column: pa.Array, shares: dict[str, float] | None) -> np.ndarray:
    """A number column as it is, and each category as its share; the share of "" stands for unknown ones."""
    if shares is None:
        return column.to_numpy(zero_copy_only=False)
    coded = column.dictionary_encode()
    known = np.array([shares.get(f"={value}", shares[""]) for value in coded.dictionary.to_pylist()], dtype=float)
    return known[coded.indices.to_numpy(zero_copy_only=False)]


def binned(columns: list[pa.Array], shares: list[dict[str, float] | None], borders: list[list[float]]) -> np.ndarray:
    """The bin of each value, one row per column."""
    return np.stack([
        np.searchsorted(edges, as_numbers(column, of), side="left").astype(np.uint8)
        for edges, column, of in zip(borders, columns, shares, strict=True)
    ])


def node_of(bins: np.ndarray, tree: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after so many levels; rows stay in a leaf."""
    rows, node = np.arange(bins.shape[1]), np.zeros(bins.shape[1], dtype=np.int64)
    column, last_left = tree[:, 0].astype(np.int64), tree[:, 1].astype(np.int64)
    for _ in range(levels):
        split = column[node]
        below = 2 * node + 1 + (bins[split, rows] > last_left[node])
        node = np.where(split == LEAF, node, below)
    return node


def to_blocks(batches: Iterator[pa.RecordBatch], shares: list[dict[str, float] | None], borders: list[list[float]]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows: their bins, their labels as 1 or -1, and which of them are held back to measure the trees."""
    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        *columns, label, validation = (column.combine_chunks() for column in pa.Table.from_batches(held).columns)
        sign = np.where(label.to_numpy(zero_copy_only=False) > 0.5, 1, -1).astype(np.int8)
        parts = binned(columns, shares, borders), sign, validation.to_numpy(zero_copy_only=False).astype(bool)
        return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "sign", "held"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_ROWS:
            yield block(waiting)
            waiting = []
    if sum(b.num_rows for b in waiting):
        yield block(waiting)


def level_sums(block: tuple, tree: np.ndarray, level: int, width: int, drawn: float, seed: int) -> np.ndarray:
    """Rows and residuals of a block per node of the level, column and bin; then, in two cells more, the loss
    and the number of the rows held back."""
    bins, sign, held, margin = block
    columns, nodes = len(bins), 1 << level
    out = np.zeros(2 * nodes * columns * width + 2)
    if level == 0:
        out[-2:] = 2 * np.logaddexp(0, -2.0 * sign[held] * margin[held]).sum(), held.sum()
    # The same rows are drawn for all levels of a tree.
    chosen = np.flatnonzero((np.random.default_rng([seed, len(sign), int(bins[:, :1000].sum())]).random(len(sign), np.float32) < drawn) & ~held)
    bins, sign, margin = bins[:, chosen], sign[chosen], margin[chosen]
    residual = 4.0 * sign / (1 + np.exp(2.0 * sign * margin))
    node = node_of(bins, tree, level) - (nodes - 1)
    if (node < 0).any():
        growing = node >= 0
        bins, residual, node = bins[:, growing], residual[growing], node[growing]
    sums = out[:-2].reshape(2, columns, nodes * width)
    for at in range(columns):
        cell = node * width + bins[at]
        sums[0, at] = np.bincount(cell, minlength=nodes * width)
        sums[1, at] = np.bincount(cell, residual, minlength=nodes * width)
    return out


def split_level(tree: np.ndarray, sums: np.ndarray, level: int) -> None:
    """Split each node of a level where the squared error falls most, and give both halves their mean."""
    count, total = sums.cumsum(axis=-1)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = total**2 / count + (total[..., -1:] - total) ** 2 / (count[..., -1:] - count)
        gain = np.where((count > 0) & (count < count[..., -1:]), score - total[..., -1:] ** 2 / count[..., -1:], 0)
    for at in range(1 << level):
        column, last_left = np.unravel_index(gain[:, at].argmax(), gain[:, at].shape)
        if gain[column, at, last_left] > 1e-9:
            node, n, s = (1 << level) - 1 + at, count[column, at], total[column, at]
            tree[node, :2] = column, last_left
            tree[2 * node + 1] = LEAF, 0, s[last_left] / n[last_left]
            tree[2 * node + 2] = LEAF, 0, (s[-1] - s[last_left]) / (n[-1] - n[last_left])


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, that of label 1."""

    inputCols = Param(Params._dummy(), "inputCols", "columns of numbers and categories", TypeConverters.toListString)
    shares = Param(Params._dummy(), "shares", "share of label 1 by category, none for numbers", TypeConverters.identity)
    borders = Param(Params._dummy(), "borders", "borders of each column's bins", TypeConverters.identity)
    trees = Param(Params._dummy(), "trees", "trees, with their weight in the values", TypeConverters.identity)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shares, borders = self.getOrDefault("shares"), self.getOrDefault("borders")
        trees = [np.array(tree) for tree in self.getOrDefault("trees")]

        @F.arrow_udf("double")
        def probability(*columns: pa.Array) -> pa.Array:
            bins = binned(list(columns), shares, borders)
            margin = np.zeros(bins.shape[1])
            for tree in trees:
                margin += tree[node_of(bins, tree, len(tree).bit_length() - 1), 2]
            return pa.array(1 / (1 + np.exp(-2 * margin)))

        return dataset.withColumn("probability", probability(*self.getOrDefault("inputCols")))


class BoostedTrees(Estimator):
    """Boosting with the logistic loss. Each category counts as its share of label 1, drawn towards the overall
    share as if ``smoothing`` more rows had that; unknown categories get the overall share. The first tree counts in full, later ones by ``step``. Each tree sees a
    random ``subsampling`` share of the rows. Boosting ends when rows marked in the column ``validation`` no
    longer gain a share of ``tolerance``, after ``max_iter`` trees at most. Inputs must not be NULL."""

    def __init__(
        self, numbers: list[str], categories: list[str], label: str, validation: str, max_iter: int, max_depth: int,
        max_bins: int, subsampling: float, tolerance: float, smoothing: float, seed: int,
        step: float = 0.1,
    ) -> None:
        super().__init__()
        self.numbers, self.categories, self.columns = numbers, categories, [*numbers, *categories]
        self.label, self.validation, self.max_iter, self.max_depth, self.smoothing = label, validation, max_iter, max_depth, smoothing
        self.max_bins, self.subsampling, self.tolerance, self.seed, self.step = max_bins, subsampling, tolerance, seed, step

    def _shares(self, dataset: DataFrame) -> tuple[int, list[dict[str, float] | None]]:
        """The number of rows, and for each column of categories their shares."""
        count, positive = dataset.agg(F.count("*"), F.coalesce(F.sum(self.label), F.lit(0.0))).first()
        overall = positive / max(1, count)
        shares: list[dict[str, float] | None] = [None for _ in self.numbers]
        for category in self.categories:
            groups = dataset.groupBy(category).agg(F.count("*"), F.sum(self.label)).collect()
            shares.append({"": overall} | {f"={v}": (p + self.smoothing * overall) / (n + self.smoothing) for v, n, p in groups})
        return count, shares

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        count, shares = self._shares(dataset)
        sample = dataset.select(*self.columns).sample(min(1.0, BORDER_ROWS / max(1, count)), self.seed).toArrow()
        levels = np.arange(1, self.max_bins) / self.max_bins
        values = [as_numbers(column.combine_chunks(), of) for column, of in zip(sample.columns, shares, strict=True)]
        borders = [np.unique(np.quantile(v, levels, method="lower")).tolist() if len(v) else [] for v in values]
        rows = dataset.select(*self.columns, self.label, self.validation).coalesce(count // TASK_ROWS + 1)
        stored = rows.mapInArrow(lambda batches: to_blocks(batches, shares, borders), "bins binary, sign binary, held binary")

        def block(row) -> tuple:
            sign = np.frombuffer(row.sign, np.int8)
            bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(sign))
            return bins, sign, np.frombuffer(row.held, bool), np.zeros(len(sign), np.float32)

        blocks = stored.rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)
        trees = self._boost(blocks)
        return BoostedTreesModel()._set(inputCols=self.columns, shares=shares, borders=borders, trees=[tree.tolist() for tree in trees])

    def _boost(self, blocks: RDD) -> list[np.ndarray]:
        """Grow the trees. Each row's sum over the trees so far is kept with its block."""
        trees: list[np.ndarray] = []
        best, size = float("inf"), (1 << (self.max_depth + 1)) - 1
        earlier = current = blocks
        while True:
            tree = np.tile([LEAF, 0.0, 0.0], (size, 1))
            for level in range(self.max_depth):
                sums = self._sums(current, tree, level, self.seed + len(trees))
                if earlier is not current:
                    earlier.unpersist()
                    earlier = current
                if level == 0 and trees and sums[-1]:
                    loss = sums[-2] / sums[-1]
                    if best - loss < self.tolerance * max(loss, 0.01):
                        # The last tree was no gain, unless it is the only one.
                        current.unpersist()
                        return trees[:-1] or trees
                    best = loss
                if len(trees) == self.max_iter:
                    current.unpersist()
                    return trees
                split_level(tree, sums[:-2].reshape(2, len(self.columns), 1 << level, self.max_bins), level)
            # The first tree predicts the signs, of which residuals at a margin of 0 are the double.
            tree[:, 2] *= self.step if trees else 0.5
            trees.append(tree)
            earlier, current = current, current.map(with_tree(tree, self.max_depth)).persist(StorageLevel.MEMORY_AND_DISK)

    def _sums(self, blocks: RDD, tree: np.ndarray, level: int, seed: int) -> np.ndarray:
        width, drawn = self.max_bins, self.subsampling
        none = np.zeros(2 * (1 << level) * len(self.columns) * width + 2)
        return blocks.map(lambda block: level_sums(block, tree, level, width, drawn, seed)).treeAggregate(none, np.add, np.add)


def with_tree(tree: np.ndarray, depth: int):
    """Adds a tree's values to the rows of a block."""
    def add(block: tuple) -> tuple:
        bins, sign, held, margin = block
        return bins, sign, held, margin + tree[node_of(bins, tree, depth), 2].astype(np.float32)

    return add
