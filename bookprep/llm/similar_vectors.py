"""Group embeddings by cosine similarity, with every pair of different vectors accounted for.

Vectors are turned to their principal axes. The leading ones hold half of the vectors' energy; for
a pair, the product over them plus the product of what is left of the two lengths is never less
than the cosine. Only pairs for which that bound reaches the threshold are compared in full.

The vectors are stored in order of their first axes. Each task holds some of them and reads the
others past in blocks, leaving out blocks that are too far away along those axes. So no task
holds more than a few blocks, however many vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.components import connected_components
from bookprep.llm.files import read_batches
from bookprep.llm.vectors import as_matrix, is_finite, read_embeddings
from bookprep.session import new_run_dir

#: Vectors compared with one another at a time, and vectors in a file.
BLOCK, FILE_ROWS = 2048, 8192
#: Axes by which the vectors are in order, each in steps of this width.
ORDERED, STEP = 3, 0.16
#: Cosines are rounded to so many digits, so that rounding errors don't break ties.
DIGITS = 12


@dataclass(frozen=True)
class Axes:
    """Principal axes of unit vectors, strongest first, and how many hold half of the energy."""

    matrix: np.ndarray
    leading: int


@dataclass(frozen=True)
class Block:
    """Some vectors: all of each at unit length, and its leading part with the length of the rest."""

    unit: np.ndarray
    lead: np.ndarray
    copies: np.ndarray
    near: np.ndarray

    def part(self, first: int) -> Block:
        cut = slice(first, first + BLOCK)
        return Block(self.unit[cut], self.lead[cut], self.copies[cut], self.near[cut])


def _unit(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    rows = as_matrix(vectors, dimensions)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _block(batch: pa.RecordBatch, axes: Axes) -> Block:
    unit = _unit(batch["vector"], len(axes.matrix))
    turned = unit @ axes.matrix
    rest = np.linalg.norm(turned[:, axes.leading :], axis=1, keepdims=True)
    lead = np.hstack([turned[:, : axes.leading], rest]).astype(np.float32)
    near = batch["near"] if "near" in batch.schema.names else batch["node"]
    return Block(unit, lead, batch["copies"].to_numpy(), near.to_numpy())


def linked(a: Block, b: Block, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``a`` and of ``b`` that form pairs of cosine ``least`` or more."""
    possible = a.lead @ b.lead.T >= least - 1e-5
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    del possible
    pairs = np.nonzero(np.round(a.unit[rows] @ b.unit[columns].T, DIGITS) >= least)
    return rows[pairs[0]], columns[pairs[1]]


def first_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the first row that the links ``a``-``b`` lead to, or itself."""
    first = np.arange(size)
    while True:
        before = first.copy()
        np.minimum.at(first, before[a], before[b])
        np.minimum.at(first, before[b], before[a])
        first = first[first]
        if (first == before).all():
            return first


def principal_axes(vectors: DataFrame, dimensions: int) -> Axes:
    """The axes on which unit vectors have most of their energy, over all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit = _unit(batch["vector"], dimensions)
            total += unit.T @ unit
        yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    # One row per pair of dimensions.
    sums = vectors.select("vector").mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    values, axes = np.linalg.eigh(np.array([row.total for row in sums.orderBy("place").collect()]).reshape(dimensions, -1))
    share = np.cumsum(values[::-1]) / values.sum()
    return Axes(np.ascontiguousarray(axes[:, ::-1]), int(np.searchsorted(share, 0.5)) + 1)


def _store_in_order(vectors: DataFrame, folder: str, axes: Axes, least: float) -> None:
    """Write the vectors in order of their first axes. ``near`` names the first vector of the same
    block to which links lead, so that a crowd of similar vectors needs few links later."""
    places = [f"at{n}" for n in range(ORDERED)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.zeros((len(batch), ORDERED), np.float32)
            turned = _unit(batch["vector"], len(axes.matrix)) @ axes.matrix[:, :ORDERED]
            at[:, : turned.shape[1]] = turned
            yield pa.record_batch([*batch.columns, *map(pa.array, at.T)], [*batch.schema.names, *places])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                block = _block(part, axes)
                near = block.near[first_reachable(len(part), *linked(block, block, least))]
                yield pa.record_batch([*part.columns, pa.array(near)], [*part.schema.names, "near"])

    kinds = "node long, copies long, vector array<double>, " + ", ".join(f"{place} float" for place in places)
    steps = [F.floor(F.col(place) / STEP) for place in places]
    files = 1 + vectors.count() // FILE_ROWS
    ordered = vectors.mapInArrow(locate, kinds).repartitionByRange(files, *steps, "node").sortWithinPartitions(*steps, "node")
    ordered.mapInArrow(gather, f"{kinds}, near long").write.parquet(folder)


def _compare(stored: DataFrame, folder: str, axes: Axes, least: float) -> DataFrame:
    """``node, links, other``: the number of linked rows of each vector that has any, with
    ``other`` NULL, and pairs of linked ``near`` vectors, with ``links`` NULL."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-5
    names = ["node", "copies", "vector", "near", *(f"at{n}" for n in range(ORDERED))]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, links = _block(batch, axes), np.zeros(len(batch), np.int64)
            close = None
            for name in names[-ORDERED:]:
                span = pc.min_max(batch[name]).as_py()
                near = (pc.field(name) >= span["min"] - reach) & (pc.field(name) <= span["max"] + reach)
                close = near if close is None else close & near
            joined = set()
            for others in read_batches(folder, names[:4], close, BLOCK):
                other = _block(others, axes)
                for first in range(0, len(batch), BLOCK):
                    part = own.part(first)
                    rows, columns = linked(part, other, least)
                    if not len(rows):
                        continue
                    links[first : first + BLOCK] += np.bincount(rows, other.copies[columns], len(part.near)).astype(np.int64)
                    a, a_codes = np.unique(part.near, return_inverse=True)
                    b, b_codes = np.unique(other.near, return_inverse=True)
                    met = np.zeros((len(a), len(b)), bool)
                    met[a_codes[rows], b_codes[columns]] = True
                    joined.update((x, y) for x, y in zip(*(side[i].tolist() for side, i in zip((a, b), np.nonzero(met))), strict=True) if x < y)
            # A row is no other vector of its own.
            links -= 1
            some = np.flatnonzero(links)
            ends = np.array(sorted(joined), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(np.r_[batch["node"].to_numpy()[some], ends[:, 0]]),
                 pa.array([*links[some].tolist(), *[None] * len(ends)], pa.int64()),
                 pa.array([*[None] * len(some), *ends[:, 1].tolist()], pa.int64())],
                ["node", "links", "other"],
            )

    return stored.mapInArrow(compare, "node long, links long, other long")


def group_similar(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", least: float = 0.95) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of each row.

    Two rows are linked if the cosine of their vectors is ``least`` or more, a number above 0;
    ``n_links`` counts the other rows that a row is linked with, and ``component_id`` is the least
    key that links lead to. Equal vectors are compared once. Shorter vectors are filled up with
    zeros. Rows without a key, and vectors that are NULL, empty, zero or hold entries that are
    NULL or not finite, are linked with nothing; their component is their own key. An empty table
    gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "similar-vectors")
    usable = is_finite(F.col(column)) & F.exists(column, lambda x: x != 0) & F.col(key).isNotNull()
    rows = vectors.select(key, F.when(usable, F.col(column).cast("array<double>")).alias("vector"))
    different = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count("*").alias("copies"), F.min(key).alias("least"))
    different.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    dimensions = different.agg(F.max(F.size("vector"))).first()[0]
    if dimensions is None:
        return rows.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    nodes = different.select("node", "copies", "vector")
    axes = principal_axes(nodes, dimensions)
    _store_in_order(nodes, f"{folder}/ordered", axes, least)
    stored = spark.read.parquet(f"{folder}/ordered")
    _compare(stored, f"{folder}/ordered", axes, least).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    edges = found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b"))
    edges = edges.unionAll(stored.where("near <> node").select("near", "node"))
    groups = connected_components(edges).join(different.select("node", "least"), "node")
    named = groups.join(groups.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    about = (
        different.join(found.where("other IS NULL").select("node", "links"), "node", "left").join(named, "node", "left")
        .select("vector", F.coalesce("links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    )
    return rows.join(about, "vector", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings of cosine 0.95 or more; one row of each group is ``kept``."""
    groups = group_similar(read_embeddings(spark, folder))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
