"""Join documents whose sets of word runs are alike, and group them.

Two sets with a Jaccard similarity of at least ``t`` share one of the first ``(1 - t)`` of their
members, in any order that is the same for all sets; here rare members come first. Documents that
share such a member meet in a tile of about equal sizes. There, the differing bits of two
hashed bitmaps bound the sets' overlap from above. The pairs left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.components import connected_components
from bookprep.llm.encoding import slices
from bookprep.llm.key_filter import keep_likely
from bookprep.llm.tables import read_documents
from bookprep.llm.words import WHITE, run_hashes, scramble, word_hashes
from bookprep.session import new_run_dir

#: Counters that tell common from rare word runs. Their number doesn't depend on the corpus.
COUNTERS = 1 << 20
#: Bits of a set's bitmap, and of the second one that larger sets have.
BITS = 512
WIDE_BITS = 16_384
#: Members from which on a set has the second bitmap.
WIDE_FROM = 1000
#: Nodes that are compared with each other at a time, at most about twice as many.
TILE = 4096
_BLOCK = 512


def word_run_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``length`` words; of all its words
    if they are fewer; nothing if it has none."""
    words, rows = word_hashes(texts, WHITE)
    runs = run_hashes(words, length)
    for first, end in zip(rows[:-1], rows[1:], strict=True):
        if end - first >= length:
            yield np.unique(runs[first : end - length + 1])
        else:
            yield scramble(run_hashes(words[first:end], end - first) + np.uint64(end - first)) if end > first else runs[:0]


def bitmap(members: np.ndarray, size: int = BITS) -> np.ndarray:
    """One bit per group of members: whether their number is odd. Two sets differ in at least as
    many members as their bitmaps differ in bits."""
    odd = np.bincount((members % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def may_link(one: np.ndarray, two: np.ndarray, sizes_one: np.ndarray, sizes_two: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can reach a similarity of ``percent``, from sizes and the bitmaps' bound."""
    differ = np.bitwise_count(one ^ two).sum(axis=-1, dtype=np.int64)
    total = sizes_one + sizes_two
    overlap = np.minimum((total - differ) // 2, np.minimum(sizes_one, sizes_two))
    return 100 * overlap >= percent * (total - overlap)


def _common_runs(docs: DataFrame, length: int) -> np.ndarray:
    """About how often each group of word runs occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"], 1 << 20):
                runs = run_hashes(word_hashes(texts, WHITE)[0], length)
                counts += np.bincount((runs % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        # One row per 4096 counters keeps rows small, and their sums spread over tasks.
        blocks = counts.reshape(-1, 4096)
        yield pa.record_batch(
            [pa.array(np.arange(len(blocks))), pa.array([b.astype("<u4").tobytes() for b in blocks])], ["block", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.record_batch(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"]
        )

    rows = docs.select("text").mapInArrow(count, "block long, counts binary").repartition("block").mapInArrow(add, "block long, counts binary")
    out = np.zeros((COUNTERS // 4096, 4096), np.int64)
    for block, counts in rows.collect():
        out[block] += np.frombuffer(counts, np.int64)
    return out.ravel()


def _describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per row of ``key, text``: its set's ``size``, identity ``node``, bitmap and first members."""
    common = docs.sparkSession.sparkContext.broadcast(_common_runs(docs, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], 1 << 20):
                sizes, nodes, maps, wide, firsts = [], [], [], [], []
                for members in word_run_sets(texts, length):
                    size = len(members)
                    sizes.append(size)
                    nodes.append(int(scramble(members * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64)))
                    maps.append(bitmap(members).tobytes())
                    wide.append(bitmap(members, WIDE_BITS).tobytes() if size >= WIDE_FROM else b"")
                    # A partner shares at least percent / 100 of the members, so one of these.
                    keep = size + percent * -size // 100 + 1 if size else 0
                    rank = np.lexsort((members, common.value[(members % np.uint64(COUNTERS)).astype(np.int64)]))
                    firsts.append(members[rank[:keep]].view(np.int64))
                yield pa.record_batch(
                    [batch["key"].slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(maps, pa.binary()), pa.array(wide, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                    ["key", "size", "node", "bits", "wide", "firsts"],
                )

    return docs.select("key", "text").mapInArrow(describe, "key long, size long, node long, bits binary, wide binary, firsts array<long>")


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITS // 64)


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets are alike, by exact intersection."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "word-run-sets")

    def may_be(one: pa.Array, two: pa.Array, size_one: pa.Array, size_two: pa.Array) -> pa.Array:
        out = []
        for x, y, m, n in zip(one.to_pylist(), two.to_pylist(), size_one.to_pylist(), size_two.to_pylist(), strict=True):
            out.append(not x or not y or bool(may_link(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), m, n, percent)))
        return pa.array(out, pa.bool_())

    described = [nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("wide").alias(f"wide_{x}")) for x in "ab"]
    pairs.join(described[0], "a").join(described[1], "b").where(
        F.arrow_udf(may_be, "boolean")("wide_a", "wide_b", "size_a", "size_b")
    ).select("a", "b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(
        nodes.select("node", "key"), "node"
    ).write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"], 1 << 20):
                sets = [own.tobytes() for own in word_run_sets(texts, length)]
                yield pa.record_batch([batch["node"].slice(first, len(texts)), pa.array(sets, pa.binary())], ["node", "members"])

    def alike(one: pa.Array, two: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(one, two, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            overlap = int((both[1:] == both[:-1]).sum())
            out.append(100 * overlap >= percent * (len(both) - overlap))
        return pa.array(out, pa.bool_())

    texts = keep_likely(docs, "key", wanted.select("key")).join(wanted, "key").dropDuplicates(["node"]).select("node", "text")
    texts.mapInArrow(members, "node long, members binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("one")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("members").alias("two")), "b"
    )
    return both.where(F.arrow_udf(alike, "boolean")("one", "two")).select("a", "b")


def _tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Deal the nodes that share a member, ``token``, into tiles of bounded size.

    ``rows`` has ``token, node, component, size, place`` and ``nodes``, how many share the member.
    Up to ``TILE`` nodes are one tile. More are split into blocks by size, with blocks of their own
    for large groups, and every two blocks that can hold a new link are a tile, as ``side`` 0 and 1.
    """
    columns = ["token", "node", "component", "size", "place"]
    # Sets that link are less than one band apart.
    band = F.floor(F.log("size") / F.lit(1.001 * float(np.log(100 / percent))))
    large = rows.where(F.col("nodes") > TILE).select(*columns, band.alias("band"))
    held = large.groupBy("token", "band", "component").agg(F.count("*").alias("held"))
    own = F.col("held") > TILE
    owned = held.where(own).select("token", "band", "component", F.lit(True).alias("own"))
    kinds = held.select("token", "band", own.alias("own"), F.when(own, F.col("component")).otherwise(0).alias("owner"), "held")
    kinds = kinds.groupBy("token", "band", "own", "owner").agg(F.ceil(F.sum("held") / TILE).alias("count"))
    block = F.struct("band", "own", "owner", "number")
    blocks = kinds.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1))).select("token", block.alias("one"))
    tiles = blocks.join(blocks.withColumnRenamed("one", "two"), "token").where(
        "one <= two and two.band <= one.band + 1 and not (one.own and two.own and one.owner = two.owner)"
    ).withColumn("tile", F.xxhash64("one", "two"))
    sides = tiles.select("token", "tile", F.lit(0).alias("side"), F.col("one").alias("block")).unionAll(
        tiles.where("one <> two").select("token", "tile", F.lit(1).alias("side"), F.col("two").alias("block"))
    )
    placed = large.join(owned, ["token", "band", "component"], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    placed = placed.withColumn("owner", F.when(F.col("own"), F.col("component")).otherwise(0)).join(kinds, ["token", "band", "own", "owner"])
    placed = placed.withColumn("number", F.pmod(F.xxhash64("node"), "count")).select(*columns, block.alias("block"))
    small = rows.where(F.col("nodes") <= TILE).select(*columns, F.lit(0).cast("long").alias("tile"), F.lit(0).alias("side"))
    return small.unionAll(placed.join(sides, ["token", "block"]).select(*columns, "tile", "side"))


def _pairs_between_groups(tiles: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of nodes that share a member, are in no common group yet and may link.

    With ``nearest``, each node is paired only with the most similar smaller one that shares the
    member: a number of pairs in proportion to the nodes, which joins most of what belongs together.
    """

    def compare(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        rows = rows.sort_by("size")
        node, group, size, place, side = (rows[name].to_numpy() for name in ("node", "component", "size", "place", "side"))
        bits, rest, whole = _words(rows["bits"]), size - place, not side.any()
        fewest, partner = np.full(len(node), BITS + 1), np.zeros(len(node), np.int64)
        for i in range(0, len(node), _BLOCK):
            one = slice(i, i + _BLOCK)
            last = int(np.searchsorted(size, size[one][-1] * 100 // percent, side="right"))
            for j in range(i, last, _BLOCK):
                two = slice(j, min(j + _BLOCK, last))
                # At the first common member, all others come later in both sets.
                total = size[one, None] + size[None, two]
                near = (100 + percent) * np.minimum(rest[one, None], rest[None, two]) >= percent * total
                x, y = np.nonzero(near & (group[one, None] != group[None, two]) & (whole | (side[one, None] != side[None, two])))
                x, y = x + i, y + j
                x, y = x[x < y], y[x < y]
                keep = may_link(bits[x], bits[y], size[x], size[y], percent)
                x, y = x[keep], y[keep]
                differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
                if not nearest:
                    yield node[x], node[y], differ
                    continue
                order = np.lexsort((differ, y))
                x, y, differ = x[order], y[order], differ[order]
                first = np.flatnonzero(np.r_[True, y[1:] != y[:-1]][: len(y)])
                first = first[differ[first] < fewest[y[first]]]
                fewest[y[first]], partner[y[first]] = differ[first], x[first]
        found = np.flatnonzero(fewest <= BITS)
        yield node[partner[found]], node[found], fewest[found]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def new() -> Iterator[pa.RecordBatch]:
            rows = pa.concat_tables(held)
            for found in compare(rows) if len(rows) > 1 else ():
                if len(found[0]):
                    token = np.full(len(found[0]), rows["token"][0].as_py())
                    yield pa.record_batch([pa.array(x) for x in (token, *found)], ["token", "partner", "node", "differ"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            token, tile = table["token"].to_numpy(), table["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero((token[1:] != token[:-1]) | (tile[1:] != tile[:-1])) + 1), len(token)]
            for first, end in zip(cuts, cuts[1:], strict=False):
                part = table.slice(first, end - first)
                if held and any(held[-1][name][0] != part[name][0] for name in ("token", "tile")):
                    yield from new()
                    held = []
                held.append(part)
        if held:
            yield from new()

    found = tiles.repartition("token", "tile").sortWithinPartitions("token", "tile").mapInArrow(
        pairs, "token long, partner long, node long, differ long"
    )
    if nearest:
        # A node can have a partner in each of its tiles.
        found = found.groupBy("token", "node").agg(F.min(F.struct("differ", "partner"))["partner"].alias("partner"))
    return found.select(F.least("partner", "node").alias("a"), F.greatest("partner", "node").alias("b")).distinct()


def _grouped(keyed: DataFrame, length: int, percent: int) -> DataFrame:
    """``key, doc_id, size, component`` for each row of ``key, doc_id, text``."""
    spark = keyed.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    _describe(keyed, length, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Equal sets are one node from here on.
    sets.where("size > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("size").alias("size"), F.first("bits").alias("bits"), F.first("wide").alias("wide"), F.first("firsts").alias("firsts")
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    members = nodes.select("node", "size", F.posexplode("firsts").alias("place", "token"))
    members.groupBy("token").count().where("count > 1").select("token").write.parquet(f"{folder}/tokens")
    members.join(spark.read.parquet(f"{folder}/tokens"), "token").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # First, each tile's nodes are compared with its least node: that joins most groups of copies.
    # Bands of sizes overlap by half, so that nearly equal sizes always meet.
    level = F.log("size") / F.lit(float(np.log(100 / percent)))
    early = F.lit(100 + percent) * (F.col("size") - F.col("place")) >= F.lit(2 * percent) * F.col("size")
    banded = shared.where(early).withColumn("band", F.explode(F.array(2 * F.floor(level), 2 * F.floor(level + 0.5) + 1)))
    least = banded.groupBy("token", "band").agg(F.min("node").alias("least"))
    least.write.parquet(f"{folder}/least")
    stars = (
        banded.join(spark.read.parquet(f"{folder}/least"), ["token", "band"])
        .where(F.col("node") != F.col("least"))
        .select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    )
    similar = F.arrow_udf(
        lambda one, two, m, n: pa.array(may_link(_words(one), _words(two), m.to_numpy(), n.to_numpy(), percent)), "boolean"
    )
    described = [nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab"]
    likely = stars.join(described[0], "a").join(described[1], "b").where(similar("bits_a", "bits_b", "size_a", "size_b"))
    likely.select("a", "b").write.parquet(f"{folder}/likely")
    _verify(spark.read.parquet(f"{folder}/likely"), nodes, keyed, length, percent).write.parquet(f"{folder}/links/round=0")

    # Then nodes that share a member but no group yet are compared with each other: first with
    # the most similar one, so that few pairs are left for the comparison of all.
    links = spark.read.parquet(f"{folder}/links/round=0")
    for number, nearest in enumerate((True, False), 1):
        placed = shared.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_tokens = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("nodes"))
        placed.join(open_tokens.where("low < high").select("token", "nodes"), "token").write.parquet(f"{folder}/open/{number}")
        tiles = _tiles(spark.read.parquet(f"{folder}/open/{number}"), percent).join(nodes.select("node", "bits"), "node")
        _pairs_between_groups(tiles, percent, nearest).write.parquet(f"{folder}/pairs/{number}")
        pairs = spark.read.parquet(f"{folder}/pairs/{number}")
        _verify(pairs, nodes, keyed, length, percent).write.parquet(f"{folder}/links/round={number}")
        links = links.unionAll(spark.read.parquet(f"{folder}/links/round={number}"))
    groups = connected_components(links)

    rows = sets.select("key", "size", "node").distinct().join(keyed.select("doc_id", "key"), "key").join(groups, "node", "left")
    return rows.select("key", "doc_id", "size", F.coalesce("component", "node").alias("component"))


def near_duplicate_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word runs.

    Words lie between white space and are compared without A-Z's case. Two documents link when
    their sets of ``length``-word runs have a Jaccard similarity of ``percent`` or more. A text
    of fewer words has one run; one without words, or NULL, links with nothing. Returns
    ``doc_id, n_shingles, component_id`` (the least ``doc_id`` of the group) per row. A missing
    ``doc_id`` names a group only if no other is there; rows without words keep their own.
    """
    rows = _grouped(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text"), length, percent)
    names = rows.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least ``doc_id``.

    All columns stay. Documents without words are no duplicates of each other; rows equal in
    ``doc_id`` and text are one document.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    rows = _grouped(docs.select("doc_id", key, "text"), length, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"]
    kept = rows.where("size > 0").groupBy("component").agg(first.alias("key")).select("key")
    kept = kept.unionAll(rows.where("size = 0").select("key")).distinct()
    whole = docs.select(key, F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs have a similarity of 0.85 or more."""
    return near_duplicate_groups(read_documents(spark, folder), length=4, percent=85)
