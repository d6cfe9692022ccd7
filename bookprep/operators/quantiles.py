"""Exact nearest-rank and approximate percentiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookprep.operators.schema import quoted


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    probs: Mapping[str, float],
    count_col: str = "n",
    max_col: str | None = None,
) -> DataFrame:
    """Exact nearest-rank percentiles per group: for probability p, the value at position
    ceil(p * n) of the group's ascending non-NULL values, duplicates counted.

    Rows are first reduced to (group, value, count), so each group's window holds its distinct
    values only and a hot group does not pin its raw rows in one task; the cumulative counts
    then locate each rank exactly. ``ceil(p * n)`` is computed in decimal, free of rounding.
    """
    keys = [quoted(c) for c in group_cols]
    counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("__cum", F.sum("__c").over(running)).withColumn("__n", F.sum("__c").over(whole))
    aggs = [F.first("__n").cast("long").alias(count_col)]
    for name, p in probs.items():
        rank = F.ceil(F.col("__n").cast("decimal(38,0)") * F.lit(Decimal(str(p))))
        aggs.append(F.min(F.when(F.col("__cum") >= rank, F.col("__v"))).alias(name))
    if max_col:
        aggs.append(F.max("__v").alias(max_col))
    return cum.groupBy(*keys).agg(*aggs)


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    probs: Mapping[str, float],
    count_col: str = "n",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles per group with Spark's ``percentile_approx`` (a mergeable sketch;
    rank error at most n / ``accuracy``). Each result is a value of the group, and the results
    are non-decreasing in p."""
    keys = [quoted(c) for c in group_cols]
    names = list(probs)
    sketch = F.percentile_approx(value, [float(probs[n]) for n in names], accuracy)
    out = (
        df.where(value.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias(count_col), sketch.alias("__q"))
    )
    return out.select(*keys, count_col, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
