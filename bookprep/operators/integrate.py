"""Set operations and integration checks: deduplication, reconciliation, constraints, upserts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from bookprep.operators.schema import quoted, row_counts


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL, NaN equals NaN). The aggregation is
    partial on the map side, so a row repeated a million times is collapsed before the shuffle."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if maps:
        raise TypeError(f"map columns cannot be compared for equality: {maps}")
    return df.distinct()


def source_row_counts(frames: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Rows per source and, under source NULL, their total; one job, and an empty source gives
    0 rather than a missing row."""
    aliases = [f"c{i}" for i in range(len(frames))]
    counts = row_counts(frames, aliases)
    entries = [
        F.struct(F.lit(n).cast("string").alias("source"), F.col(a).alias("row_count"))
        for n, a in zip(names, aliases)
    ]
    total = sum((F.col(a) for a in aliases[1:]), F.col(aliases[0]))
    entries.append(F.struct(F.lit(None).cast("string").alias("source"), total.cast("long").alias("row_count")))
    return counts.select(F.inline(F.array(*entries)))


def dedup_audit(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """For each (source, before, after): rows_before, rows_after and rows_removed, in one job."""
    frames, aliases = [], []
    for i, (_, before, after) in enumerate(pairs):
        frames += [before, after]
        aliases += [f"b{i}", f"a{i}"]
    counts = row_counts(frames, aliases)
    entries = [
        F.struct(
            F.lit(name).alias("source"),
            F.col(f"b{i}").alias("rows_before"),
            F.col(f"a{i}").alias("rows_after"),
            (F.col(f"b{i}") - F.col(f"a{i}")).alias("rows_removed"),
        )
        for i, (name, _, _) in enumerate(pairs)
    ]
    return counts.select(F.inline(F.array(*entries)))


def validate_constraints(df: DataFrame, key: str, not_null: Sequence[str]) -> DataFrame:
    """Constraint report: rule 'unique' on ``key`` (violations = rows - distinct non-NULL keys,
    i.e. surplus rows sharing a key plus NULL keys) and rule 'not_null' per required column
    (violations = NULL rows; NaN is not NULL). Rules without violations are listed with 0."""
    aggs = [
        F.count(F.lit(1)).alias("__rows"),
        F.count_distinct(quoted(key)).alias("__keys"),
    ] + [F.count_if(quoted(c).isNull()).alias(f"n{i}") for i, c in enumerate(not_null)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit("unique").alias("rule"),
            F.lit(key).alias("column_name"),
            (F.col("__rows") - F.col("__keys")).cast("long").alias("violations"),
        )
    ] + [
        F.struct(
            F.lit("not_null").alias("rule"),
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("long").alias("violations"),
        )
        for i, c in enumerate(not_null)
    ]
    return stats.select(F.inline(F.array(*entries)))


def flag_violations(report: DataFrame) -> DataFrame:
    """Log a warning for each rule of a :func:`validate_constraints` report that has violations, and return the
    report, now computed. It has one row per rule."""
    rows = report.collect()
    for row in rows:
        if row.violations:
            logging.getLogger(__name__).warning("%s: %s has %d violations", row.rule, row.column_name, row.violations)
    return report.sparkSession.createDataFrame(rows, report.schema)


class ConstraintViolation(RuntimeError):
    """Raised by :func:`enforce_constraints` when a rule has violations."""


def enforce_constraints(report: DataFrame) -> DataFrame:
    """Fail the run when any rule of a :func:`validate_constraints` report has violations.
    The report is tiny (one row per rule), so reading it on the driver is cheap."""
    broken = [r.asDict() for r in report.where(F.col("violations") > 0).collect()]
    if broken:
        raise ConstraintViolation(f"constraint violations: {broken}")
    return report


def keep_one_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """One row per key. With ``prefer`` (columns to maximise, in order) the preferred row wins;
    without it, the smallest row in column order, so equal inputs give equal outputs.

    Implemented as a ``max``/``min`` over a struct of the row, a plain aggregate that is
    partial on the map side: a key holding a third of all rows is reduced before the shuffle
    instead of being sorted in one task, as a ``row_number`` window would.
    """
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[quoted(c) for c in rest]).alias("__row")
    if prefer:
        ranked = F.struct(*[p.alias(f"__p{i}") for i, p in enumerate(prefer)], row)
        chosen = df.groupBy(*[quoted(k) for k in keys]).agg(F.max(ranked).alias("__best"))
        chosen = chosen.select(*[quoted(k) for k in keys], "__best.__row")
    else:
        chosen = df.groupBy(*[quoted(k) for k in keys]).agg(F.min(row).alias("__row"))
    return chosen.select(*[quoted(k) for k in keys], *[F.col("__row")[c].alias(c) for c in rest]).select(
        *[quoted(c) for c in df.columns]
    )


def upsert_by_key(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace the table's rows with the same key; new keys are added.
    Table rows are deduplicated exactly first. Applying the same updates twice gives the same
    result."""
    rows = dedup_exact(table)
    keys = updates.select(quoted(key)).distinct()
    kept = rows.join(keys, on=key, how="left_anti").select(*[quoted(c) for c in table.columns])
    return kept.unionByName(updates.select(*[quoted(c) for c in table.columns]))
