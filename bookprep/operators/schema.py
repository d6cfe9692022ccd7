"""Schema-level operators: projections, renames, alignment, and column-set comparison."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NUMERIC_TYPES = (IntegerType, LongType, FloatType, DoubleType)

_ATOMS = {
    "string": StringType,
    "int": IntegerType,
    "bigint": LongType,
    "float": FloatType,
    "double": DoubleType,
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": TimestampType,
}


def flat_schema(ddl: str) -> StructType:
    """Schema from 'name type, name type, ...' with atomic types; needs no running session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _ATOMS[type_name](), True))
    return StructType(fields)


def quoted(name: str) -> Column:
    """Column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame, types: tuple[type[DataType], ...] = NUMERIC_TYPES) -> list[str]:
    """Names of int, bigint, float and double columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the int, bigint, float and double columns, values unchanged."""
    return df.select(*[quoted(c) for c in numeric_columns(df)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (positions kept). Unknown names raise instead of being ignored."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def add_null_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append typed NULL columns, e.g. ``{"hotel": "string"}``."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in types.items()})


def derive_and_drop(df: DataFrame, exprs: Mapping[str, Column], drop: Iterable[str] = ()) -> DataFrame:
    """Add or replace computed columns, then drop helper or superseded columns."""
    return df.withColumns(dict(exprs)).drop(*drop)


def move_columns_first(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move ``names`` to the front; the other columns keep their order."""
    rest = [c for c in df.columns if c not in names]
    return df.select(*[quoted(c) for c in [*names, *rest]])


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project onto ``schema``'s ordered columns. Absent nullable columns become NULL; a missing
    non-nullable column raises. Types are cast to the target's types."""
    present = set(df.columns)
    required = [f.name for f in schema.fields if not f.nullable and f.name not in present]
    if required:
        raise ValueError(f"missing required columns: {required}")
    cols = [
        (quoted(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def union_sources(sources: Sequence[DataFrame], source_col: str | None = None,
                  names: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by column name; every row of every source is kept.

    Column types are compared before any job runs, so an int column meeting a string column
    raises here, naming the column, instead of failing inside a task. With ``source_col`` each
    row is tagged with its source's name from ``names``.
    """
    first = sources[0]
    for other in sources[1:]:
        if sorted(other.columns) != sorted(first.columns):
            raise ValueError(f"column sets differ: {first.columns} vs {other.columns}")
        left = {f.name: f.dataType for f in first.schema.fields}
        for field in other.schema.fields:
            if left[field.name] != field.dataType:
                raise TypeError(
                    f"column {field.name!r} is {left[field.name].simpleString()} in one source "
                    f"and {field.dataType.simpleString()} in another"
                )
    tagged = list(sources)
    if source_col is not None:
        if names is None or len(names) != len(sources):
            raise ValueError("give one name per source")
        tagged = [df.withColumn(source_col, F.lit(n)) for df, n in zip(sources, names)]
    return reduce(DataFrame.unionByName, tagged)


def profile_schema(df: DataFrame) -> list[tuple[int, str, str, bool]]:
    """(position, column_name, data_type, nullable) per column; metadata only, no job."""
    return [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]


def row_counts(frames: Sequence[DataFrame], aliases: Sequence[str]) -> DataFrame:
    """One row holding the row count of each frame under its alias, in one job.

    Each frame contributes a zero-column scan (Parquet answers it from footers), so an empty
    frame yields 0 rather than a missing row.
    """
    tagged = [
        df.select(*[F.lit(1 if j == i else 0).alias(a) for j, a in enumerate(aliases)])
        for i, df in enumerate(frames)
    ]
    stacked = reduce(DataFrame.unionByName, tagged)
    return stacked.agg(*[F.coalesce(F.sum(a), F.lit(0)).cast("long").alias(a) for a in aliases])


def compare_columns(
    left: DataFrame,
    right: DataFrame,
    ignore_left: Iterable[str] = (),
    ignore_right: Iterable[str] = (),
) -> DataFrame:
    """Compare two tables' column sets case-sensitively.

    One row per column name: presence ('both', 'left_only', 'right_only'), each side's Spark
    SQL type name (NULL where absent) and each side's total row count. The ignore lists drop
    one-sided columns only; a column present on both sides is always listed.
    """
    ltypes = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    rtypes = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    ignore_left, ignore_right = set(ignore_left), set(ignore_right)
    names = list(ltypes) + [n for n in rtypes if n not in ltypes]
    entries = []
    for name in names:
        if name in ltypes and name in rtypes:
            presence = "both"
        elif name in ltypes:
            if name in ignore_left:
                continue
            presence = "left_only"
        else:
            if name in ignore_right:
                continue
            presence = "right_only"
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(presence).alias("presence"),
                F.lit(ltypes.get(name)).cast("string").alias("left_type"),
                F.lit(rtypes.get(name)).cast("string").alias("right_type"),
                F.col("left_rows"),
                F.col("right_rows"),
            )
        )
    counts = row_counts([left, right], ["left_rows", "right_rows"])
    return counts.select(F.inline(F.array(*entries)))
