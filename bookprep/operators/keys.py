"""Keys: dense, repeatable surrogate ids for keyless sources, and id-range lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookprep.operators.profile import fresh_name
from bookprep.operators.schema import quoted

DEFAULT_ID_BUCKETS = 1 << 16


def surrogate_ids(
    df: DataFrame,
    name: str = "booking_id",
    prefix: str = "INN",
    start: int = 50000,
    width: int = 5,
    buckets: int = DEFAULT_ID_BUCKETS,
) -> DataFrame:
    """Append ``name`` = prefix + a counter zero-padded to at least ``width`` digits.

    The counters are exactly ``start`` .. ``start + n - 1`` for the n input rows, which must
    be distinct (deduplicate first). The assignment is a function of the row values alone, so
    the same rows get the same ids however the input is partitioned or re-read after a failure.

    Rows are spread over ``buckets`` hash buckets of the whole row, which keeps buckets even
    however skewed any single column is. Each bucket is numbered by a window sorted on every
    column; bucket sizes (at most ``buckets`` rows, a fixed bound) are turned into running
    offsets and broadcast back. No step sends all rows through one task.
    """
    if name in df.columns:
        raise ValueError(f"{name!r} is already a column")
    cols = [quoted(c) for c in df.columns]
    bucket = fresh_name(df, "__bucket")
    rank = fresh_name(df, "__rank")
    size = fresh_name(df, "__size")
    offset = fresh_name(df, "__offset")
    hashed = df.withColumn(bucket, F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    order = [c.asc_nulls_first() for c in cols]
    ranked = hashed.withColumn(rank, F.row_number().over(Window.partitionBy(bucket).orderBy(*order)))
    sizes = hashed.groupBy(bucket).agg(F.count(F.lit(1)).alias(size))
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    at = fresh_name(df, "__at")
    offsets = sizes.select(F.col(bucket).alias(at), F.coalesce(F.sum(size).over(running), F.lit(0)).alias(offset))
    # A null-safe join adds no filter to one side, so both sides can share one scan and shuffle.
    numbered = ranked.join(F.broadcast(offsets), F.col(bucket).eqNullSafe(F.col(at)))
    counter = F.lit(start) + F.col(offset) + F.col(rank) - F.lit(1)
    return numbered.withColumn(name, F.format_string(f"{prefix}%0{width}d", counter)).drop(
        bucket, rank, offset, at
    )


def number_in_order(df: DataFrame, order: Sequence[Column], path: str, name: str = "number") -> DataFrame:
    """Number the rows 0, 1, 2, ... in the order of ``order``, through a table written to ``path``.

    Ties are broken by the row's hash and then its columns, so the numbers depend on the rows alone.
    The rows are sorted in ranges, and each row is stored with its range and its place there; the
    number of rows in earlier ranges, one figure per range, is then added."""
    spread = [*order, F.xxhash64(*[quoted(c) for c in df.columns]), *[quoted(c).asc_nulls_first() for c in df.columns]]
    place, span = fresh_name(df, "__place"), fresh_name(df, "__range")
    ranges = df.repartitionByRange(*spread).sortWithinPartitions(*spread)
    ranges.withColumns({span: F.spark_partition_id(), place: F.monotonically_increasing_id()}).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(span).count().select(span, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(name))
    in_range = F.col(place).bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(sizes), span).withColumn(name, F.col(name) + in_range).select(*[quoted(c) for c in df.columns], name)


def add_lasting_keys(
    known: DataFrame | None, rows: DataFrame, first: Sequence[str], path: str, name: str = "number", count: int | None = None
) -> DataFrame:
    """Numbers for the rows that ``known`` lacks, following on those it has.

    Rows are the same if they agree in all columns but ``first`` (NULL equals NULL, NaN equals NaN);
    ``first`` tells in which order rows came, and of several the earliest counts; it is empty if all
    came at once. Numbers go by that order, from 0 on, without gaps. ``known`` is what earlier calls
    returned, and ``count`` how many rows it has; without it, they are counted. Only hashes of its rows
    are shuffled, 128 bits of each, so that it can be far larger than ``rows``."""
    columns = [c for c in rows.columns if c not in first]
    if first:
        new = rows.groupBy(*[quoted(c) for c in columns]).agg(F.min(F.struct(*first)).alias("__first"))
        new = new.select(*[quoted(c) for c in columns], "__first.*")
    else:
        new = rows.distinct()
    start = 0
    if known is not None:
        # A hash passes over NULLs, so the places of NULLs are hashed too.
        values, gaps = [quoted(c) for c in columns], [quoted(c).isNull() for c in columns]
        marks = {"__one": F.xxhash64(*gaps, *values), "__two": F.xxhash64(*values, *gaps)}
        held = known.select(*(mark.alias(column) for column, mark in marks.items()))
        new = new.withColumns(marks).join(held, list(marks), "left_anti").drop(*marks)
        start = known.count() if count is None else count
    numbered = number_in_order(new, [F.struct(*first)] if first else [], path, name)
    return numbered.withColumn(name, F.col(name) + F.lit(start))


def id_number(id_col, prefix: str = "INN"):
    """Numeric part of an id such as 'INN00042' (digits after the prefix), as a bigint."""
    return F.regexp_extract(id_col, f"^{prefix}([0-9]+)$", 1).try_cast("bigint")


def id_lineage(df: DataFrame, id_col: str = "id", source_col: str = "source", prefix: str = "INN") -> DataFrame:
    """Per source: row_count, the ids with the smallest and largest numeric part (compared as
    numbers, not text), and colliding_ids, the distinct ids that occur in more than one source.

    Rows are first collapsed to one row per (source, id), so a window over an id never holds
    more rows than there are sources, whatever the skew.
    """
    per_id = df.groupBy(quoted(source_col), quoted(id_col)).agg(F.count(F.lit(1)).alias("__rows"))
    sources_per_id = F.count(F.lit(1)).over(Window.partitionBy(quoted(id_col)))
    per_id = per_id.withColumn("__sources", sources_per_id).withColumn("__num", id_number(F.col(id_col), prefix))
    return per_id.groupBy(quoted(source_col)).agg(
        F.sum("__rows").cast("long").alias("row_count"),
        F.min_by(quoted(id_col), F.col("__num")).alias("first_id"),
        F.max_by(quoted(id_col), F.col("__num")).alias("last_id"),
        F.count_if((F.col("__sources") > 1) & quoted(id_col).isNotNull()).cast("long").alias("colliding_ids"),
    )
