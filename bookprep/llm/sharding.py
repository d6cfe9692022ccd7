"""Spread rows over shards with a consistent-hash ring whose shards have a bounded load."""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.llm.tables import read_documents

#: Ring positions. Counts per position and the placement table are bounded by this number.
CELLS = 16_384


def _nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order."""
    return sorted(
        (zlib.crc32(f"shard {shard} node {node}".encode()) % CELLS, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def place_counts(
    counts: dict[int, int], shards: int, virtual_nodes: int, slack: float
) -> list[tuple[int, int, int, int, int]]:
    """Divide the keys at each ring position among shards.

    Returns (position, first, end, shard, slot): keys number ``first`` to ``end - 1`` of that
    position go to ``shard``, the first of them to ``slot``. Every shard first takes keys from
    its own arcs; what a full shard cannot take goes on clockwise to the next one with room.
    """
    total = sum(counts.values())
    if slack:
        room = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes = _nodes(shards, virtual_nodes)
    placed, over = [], []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        stop = min(end, first + room[shard] - used[shard])
        if stop > first:
            placed.append((cell, first, stop, shard, used[shard]))
            used[shard] += stop - first
        return stop

    positions = [position for position, _ in nodes]
    for cell in sorted(counts):
        home = nodes[bisect_left(positions, cell) % len(nodes)][1]
        stop = take(cell, 0, counts[cell], home)
        if stop < counts[cell]:
            over.append((cell, stop, counts[cell]))
    open_nodes = [node for node in nodes if used[node[1]] < room[node[1]]]
    for cell, first, end in over:
        while first < end:
            shard = open_nodes[bisect_left(open_nodes, (cell, -1)) % len(open_nodes)][1]
            first = take(cell, first, end, shard)
            if used[shard] == room[shard]:
                open_nodes = [node for node in open_nodes if node[1] != shard]
    return placed


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to rows.

    The key's hash decides the place on the ring. A shard takes at most ``1 + slack`` times the
    mean number of rows; with no slack, row counts differ by one at most. Adding a shard moves
    only the rows of its new arcs and the overflow.

    Rows whose key is NULL share one place on the ring, as do rows with equal keys; they are
    still spread by the load bound. Columns named ``shard`` and ``slot`` are replaced. An empty
    table stays empty.
    """
    spark = rows.sparkSession
    kept = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    position = F.xxhash64(F.col(key))
    ring = rows.select(
        F.pmod(position, F.lit(CELLS)).cast("int").alias("cell"),
        position.alias("position"),
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"),
    )
    counts = {r["cell"]: r["count"] for r in ring.groupBy("cell").count().collect()}
    placed = _placement_table(spark, place_counts(counts, shards, virtual_nodes, slack))
    order = Window.partitionBy("cell").orderBy("position", F.xxhash64("row"), F.to_json("row"))
    numbered = ring.withColumn("nth", F.row_number().over(order) - F.lit(1))
    return (
        numbered.join(
            F.broadcast(placed),
            (F.col("cell") == F.col("at")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("end")),
        )
        .select("row.*", F.col("to").alias("shard"), (F.col("slot") + F.col("nth") - F.col("first")).alias("slot"))
    )


def _placement_table(spark: SparkSession, placed: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """The placement as rows; it has a row per ring position and a few for each full shard."""
    schema = "array<struct<at:int,first:bigint,end:bigint,to:int,slot:bigint>>"
    names = ("at", "first", "end", "to", "slot")
    text = json.dumps([dict(zip(names, row, strict=True)) for row in placed])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), schema)))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 shards whose row counts differ by one at most.

    ``size`` is the number of UTF-8 bytes of the text plus one; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text).cast("long") + F.lit(1)).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(sizes, "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
