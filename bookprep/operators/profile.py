"""Table profiling: shape, per-column statistics, duplicates, correlation and key discovery.

Every profile is a small typed DataFrame computed by a few wide aggregates on the executors:
no row-level data reaches the driver, and each statistic family costs one pass, not one pass
per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
)

from bookprep.functions.numbers import finite_or_null
from bookprep.functions.text import is_decimal_text
from bookprep.operators.schema import numeric_columns, quoted

PROFILE_COLUMNS = (
    "table_name string, position int, column_name string, data_type string, nullable boolean, "
    "non_null_count bigint, null_count bigint, distinct_count bigint, mean double, "
    "stddev double, min_value string, max_value string"
)


def fresh_name(df: DataFrame, base: str) -> str:
    """A helper column name that is not already in ``df``'s schema."""
    name = base
    while name in df.columns:
        name = "_" + name
    return name


def _as_number(field: StructField) -> Column | None:
    """The values that read as numbers: numeric columns as doubles, decimal-number text."""
    col = quoted(field.name)
    if isinstance(field.dataType, NumericType):
        return col.cast("double")
    if isinstance(field.dataType, StringType):
        return F.when(is_decimal_text(F.trim(col)), F.trim(col).try_cast("double"))
    return None


def _orderable(dt: DataType) -> bool:
    return not isinstance(dt, (MapType, BinaryType)) and not (
        isinstance(dt, ArrayType) and isinstance(dt.elementType, MapType)
    )


def _as_text(value: Column, dt: DataType) -> Column:
    if isinstance(dt, ArrayType):
        return F.to_json(value)
    return value.cast("string")


def _long_form(df: DataFrame) -> DataFrame:
    """One row per (input row, column): ``ci`` (column index), ``isnull``, ``num`` (the value as
    a number, if it reads as one), ``ord`` and ``ordl`` (numeric columns: the value as a double,
    and integer columns as a bigint, for exact extremes) and ``key`` (an equality key: NaN as one value, -0.0 as 0.0, NULL for NULL and
    for map columns; for text it is the text itself, so its extremes are the column's)."""
    entries = []
    for i, field in enumerate(df.schema.fields):
        col = quoted(field.name)
        dt = field.dataType
        number = _as_number(field)
        numeric = isinstance(dt, NumericType)
        integral = isinstance(dt, (IntegerType, LongType, ShortType, ByteType))
        if isinstance(dt, (FloatType, DoubleType)):
            key = F.when(col == 0, F.lit("0.0")).otherwise(col.cast("double").cast("string"))
        elif isinstance(dt, MapType):
            key = F.lit(None).cast("string")
        else:
            key = _as_text(col, dt)
        orderable = _orderable(dt)
        entries.append(
            F.struct(
                F.lit(i).alias("ci"),
                col.isNull().alias("isnull"),
                (number if number is not None else F.lit(None)).cast("double").alias("num"),
                (col.cast("double") if numeric else F.lit(None)).cast("double").alias("ord"),
                (col.cast("long") if integral else F.lit(None)).cast("long").alias("ordl"),
                (key if orderable else F.lit(None).cast("string")).alias("key"),
            )
        )
    return df.select(F.inline(F.array(*entries)))


def _render_extreme(value: Column, exact_int: Column, dt: DataType) -> Column:
    if isinstance(dt, (IntegerType, LongType, ShortType, ByteType)):
        return exact_int.cast("string")
    if isinstance(dt, FloatType):
        return value.cast("float").cast("string")
    return value.cast("string")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, nullability, non-NULL, NULL and exact distinct counts,
    mean and sample standard deviation of the values that read as numbers, and the smallest
    and largest value in the column's own order, written as text.

    NaN and empty text are values, not missing. All NaN count as one distinct value. Boolean,
    date and timestamp columns get no mean; map columns get no distinct count or extremes.

    The table is reshaped to one row per (row, column) and aggregated by column index, so each
    aggregate stays narrow (and compiled) however wide the table is; the distinct counts are a
    second, two-level aggregate whose first level runs partially on the map side.
    """
    fields = df.schema.fields
    long = _long_form(df)
    stats = long.groupBy("ci").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("isnull")).alias("non_null"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("stddev"),
        F.min("ord").alias("lo_num"),
        F.max("ord").alias("hi_num"),
        F.min("ordl").alias("lo_int"),
        F.max("ordl").alias("hi_int"),
    )
    distinct = (
        long.where(F.col("key").isNotNull())
        .select("ci", "key")
        .distinct()
        .groupBy("ci")
        .agg(F.count(F.lit(1)).alias("nd"), F.min("key").alias("lo_txt"), F.max("key").alias("hi_txt"))
    )
    meta = [
        F.struct(
            F.lit(i).alias("ci"),
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.lit(isinstance(f.dataType, MapType)).alias("unordered"),
            F.lit(isinstance(f.dataType, NumericType)).alias("numeric"),
        )
        for i, f in enumerate(fields)
    ]
    spark = df.sparkSession
    columns = spark.range(1).select(F.inline(F.array(*meta)))
    joined = F.broadcast(columns).join(stats, on="ci", how="left").join(F.broadcast(distinct), on="ci", how="left")
    lo = F.coalesce(*[F.when(F.col("ci") == i, _render_extreme(F.col("lo_num"), F.col("lo_int"), f.dataType)) for i, f in enumerate(fields)]) if fields else F.lit(None)
    hi = F.coalesce(*[F.when(F.col("ci") == i, _render_extreme(F.col("hi_num"), F.col("hi_int"), f.dataType)) for i, f in enumerate(fields)]) if fields else F.lit(None)
    return joined.select(
        F.lit(table_name).alias("table_name"),
        "position",
        "column_name",
        "data_type",
        "nullable",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null_count"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("non_null", F.lit(0))).cast("long").alias("null_count"),
        F.when(~F.col("unordered"), F.coalesce("nd", F.lit(0))).cast("long").alias("distinct_count"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.when(F.col("numeric"), lo).otherwise(F.col("lo_txt")).alias("min_value"),
        F.when(F.col("numeric"), hi).otherwise(F.col("hi_txt")).alias("max_value"),
    )


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, row_count (every row, duplicates included) and column_count."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """total_rows, distinct_rows and duplicate_rows (surplus copies: three equal rows are two).

    Rows are grouped on every column, so NULL equals NULL and NaN equals NaN; the partial
    aggregation collapses copies before the shuffle, even when one row repeats millions of times.
    """
    n = fresh_name(df, "__copies")
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(n))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_groups(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each row that occurs more than once, listed once with its number of copies. Every group
    is returned; there is no display cap."""
    if copies_col in df.columns:
        raise ValueError(f"{copies_col!r} is already a column; choose another name")
    return (
        df.groupBy(*[quoted(c) for c in df.columns])
        .agg(F.count(F.lit(1)).alias(copies_col))
        .where(F.col(copies_col) > 1)
    )


def value_counts(df: DataFrame, cols: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Rows per combination of values (NULL is a value)."""
    return df.groupBy(*[quoted(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_col))


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a quick look; not a sample. ``order_by`` makes it repeatable."""
    if order_by:
        df = df.orderBy(*[quoted(c) for c in order_by])
    return df.limit(n)


def correlation_matrix(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson's r for every ordered pair of distinct numeric columns, pair-wise complete.

    For each pair, only rows where both values are non-NULL and finite take part (NaN and
    infinities count as missing); pair_count is their number. r is NULL when fewer than two
    rows remain or a column is constant over them. Each unordered pair is computed once, in a
    single aggregate with co-moment sums (``regr_sxx``, ``regr_syy``, ``regr_sxy``), and then
    listed in both orders. Fewer than two numeric columns give no rows.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    schema = "table_name string, column_a string, column_b string, pair_count bigint, r double"
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], schema)
    values = df.select(*[finite_or_null(quoted(c)).alias(f"v{i}") for i, c in enumerate(cols)])
    pairs = list(combinations(range(len(cols)), 2))
    long = values.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("pair"), F.col(f"v{i}").alias("y"), F.col(f"v{j}").alias("x"))
                    for p, (i, j) in enumerate(pairs)
                ]
            )
        )
    )
    sums = long.groupBy("pair").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxx("y", "x").alias("sxx"),
        *(f(F.when(F.col(other).isNotNull(), F.col(c))).alias(f"{name}_{c}")
          for c, other in (("x", "y"), ("y", "x")) for name, f in (("low", F.min), ("high", F.max))),
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    # Rounding can leave a constant column a tiny variance, so its extremes decide.
    varied = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    r = F.when(varied & (denom > 0), F.least(F.greatest(F.col("sxy") / denom, F.lit(-1.0)), F.lit(1.0)))
    first = F.element_at(F.array(*[F.lit(cols[i]) for i, _ in pairs]), F.col("pair") + 1)
    second = F.element_at(F.array(*[F.lit(cols[j]) for _, j in pairs]), F.col("pair") + 1)
    both = F.array(
        F.struct(first.alias("column_a"), second.alias("column_b")),
        F.struct(second.alias("column_a"), first.alias("column_b")),
    )
    return sums.select(
        F.lit(table_name).alias("table_name"), F.explode(both).alias("names"),
        F.col("n").cast("long").alias("pair_count"), r.alias("r"),
    ).select("table_name", "names.column_a", "names.column_b", "pair_count", "r")


def candidate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Which columns identify a row: uniqueness = distinct non-NULL values / rows (NULL for an
    empty table); is_key when the column has no NULL and as many distinct values as rows.
    Duplicate rows count each time, so a table with exact duplicates has no key column."""
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    rows = fresh_name(df, "__rows")
    aggs = [F.count(F.lit(1)).alias(rows)]
    for i, f in enumerate(fields):
        aggs += [F.count(quoted(f.name)).alias(f"nn{i}"), F.count_distinct(quoted(f.name)).alias(f"nd{i}")]
    stats = df.agg(*aggs)
    total = F.col(rows)
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.when(total > 0, F.col(f"nd{i}") / total).alias("uniqueness"),
            ((F.col(f"nn{i}") == total) & (F.col(f"nd{i}") == total)).alias("is_key"),
        )
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*entries)))


def approx_distinct_profile(df: DataFrame, table_name: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct-value estimates per column (relative standard deviation ``rsd``),
    with the exact row count; one pass, fixed memory per column, for tables too large for
    exact distinct counting. Values are sketched in the long form (one sketch per row, keyed by
    column), where NaN counts once and -0.0 equals 0.0 as in exact counting."""
    fields = df.schema.fields
    sketches = _long_form(df).groupBy("ci").agg(
        F.approx_count_distinct("key", rsd).alias("approx_distinct")
    )
    rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    meta = [
        F.struct(F.lit(i).alias("ci"), F.lit(f.name).alias("column_name")) for i, f in enumerate(fields)
    ]
    columns = df.sparkSession.range(1).select(F.inline(F.array(*meta)))
    return F.broadcast(columns).join(sketches, on="ci", how="left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"),
        rows.cast("long").alias("exact_rows"),
    )


def null_counts(df: DataFrame, group_col: str, groups: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """NULLs per column separately for each listed group value, zero counts included: one row per
    (group, column) with the group's rows and null_count. NaN and empty text are not NULL.
    Groups are fixed up front, so a group without rows still reports 0."""
    g = quoted(group_col)
    aggs = []
    for gi, name in enumerate(groups):
        in_group = g == F.lit(name)
        aggs.append(F.count_if(in_group).alias(f"rows{gi}"))
        aggs += [F.count_if(in_group & quoted(c).isNull()).alias(f"nul{gi}_{ci}") for ci, c in enumerate(cols)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias(group_col),
            F.lit(c).alias("column_name"),
            F.col(f"rows{gi}").cast("long").alias("rows"),
            F.col(f"nul{gi}_{ci}").cast("long").alias("null_count"),
        )
        for gi, name in enumerate(groups)
        for ci, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*entries)))


@dataclass(frozen=True)
class TableProfile:
    """Every profile of one table, as lazy DataFrames: nothing runs until a member is used."""

    columns: DataFrame
    shape: DataFrame
    duplicates: DataFrame
    duplicate_groups: DataFrame
    correlation: DataFrame
    preview: DataFrame


def profile_table(df: DataFrame, table_name: str, preview: int = 5) -> TableProfile:
    """Profile any table: per-column statistics, size, duplicate counts and groups, pair-wise
    correlation of numeric columns, and a few rows to look at."""
    return TableProfile(
        columns=profile_columns(df, table_name),
        shape=profile_shape(df, table_name),
        duplicates=duplicate_summary(df, table_name),
        duplicate_groups=duplicate_groups(df, copies_col=fresh_name(df, "copies")),
        correlation=correlation_matrix(df, table_name),
        preview=preview_rows(df, preview),
    )
