"""A running profile of the delivered bookings, kept so that each run reads only new deliveries.

The profile stores counts and a sketch of the different values for every day of receipts and column.
Sketches of several days merge into that of all their values, so nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.functions.dates import utc_date
from bookprep.operators.schema import quoted
from bookprep.operators.skew import salted_join
from bookprep.plans.sql_feed import FEED_CTE, typed_columns
from bookprep.session import ensure_checkpoint_dir, new_run_dir
from bookprep.sources import feed as fd
from bookprep.sources import tables
from bookprep.sources.versions import VersionedTables

#: Sketches keep 2 to this power registers: a standard error of 0.8 %.
REGISTERS = 14
DELIVERIES, DAYS = "deliveries", "days"


def sketch_columns(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Per group of ``by`` and column: ``column_name``, ``non_null_count``, ``null_count`` and a
    ``sketch`` of its different values, NULL where it has none. One pass; no row per value."""

    def text(name: str) -> Column:
        value = quoted(name)
        return F.when(value == 0, F.lit("0")).otherwise(value.cast("string")) if dict(rows.dtypes)[name] == "double" else value.cast("string")

    measured = rows.groupBy(*by).agg(*(
        F.struct(
            F.lit(name).alias("column_name"), F.count(quoted(name)).alias("non_null_count"),
            F.count_if(quoted(name).isNull()).alias("null_count"), F.hll_sketch_agg(text(name), F.lit(REGISTERS)).alias("sketch"),
        ).alias(f"c{n}") for n, name in enumerate(columns)
    ))
    return measured.select(*by, F.inline(F.array(*(f"c{n}" for n in range(len(columns))))))


def profile_new_deliveries(profile: VersionedTables, feed: DataFrame) -> int:
    """Add the deliveries that the profile lacks, and return their number. The new version is
    visible as a whole; after a stop, run it again."""
    ensure_checkpoint_dir(profile.spark)
    keys = ["file_name", "received_at"]
    new = feed.select(*keys).distinct()
    if profile.numbers():
        new = new.join(profile.read(DELIVERIES), keys, "left_anti")
    new = new.checkpoint()
    draft = profile.draft()
    count = draft.write(DELIVERIES, new, add=True)["rows"]
    if not count:
        return 0
    lines = fd.distinct_feed(salted_join(feed, new, on=keys, spread_by=[F.col("line_no")], how="left_semi")).checkpoint()
    found = []
    for layout in fd.LAYOUTS:
        rows = fd.typed_rows(fd.classify(lines, layout), layout).withColumn("receipt_date", utc_date(F.col("received_at")))
        found.append(sketch_columns(rows, ["receipt_date"], layout.schema.fieldNames()).withColumn("source", F.lit(layout.source)))
    draft.write(DAYS, found[0].unionByName(found[1]), add=True)
    draft.publish()
    return count


def running_profile(profile: VersionedTables) -> DataFrame:
    """The counts after each day of receipts. The windows see one row per day and column."""
    group = ["source", "column_name"]
    days = profile.read(DAYS).groupBy(*group, "receipt_date").agg(
        F.sum("non_null_count").alias("non_null"), F.sum("null_count").alias("nulls"), F.hll_union_agg("sketch").alias("sketch")
    )
    until = Window.partitionBy(*group).orderBy("receipt_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "source", "receipt_date", "column_name", F.sum("non_null").over(until).alias("non_null_count"), F.sum("nulls").over(until).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(until)).alias("approx_distinct"),
    )


def feed_profile_by_day(spark: SparkSession, folder: str, profile_dir: str | None = None) -> DataFrame:
    """The running profile of the delivered feed. With a ``profile_dir``, the profile there is carried
    on with the deliveries that are new since; without one, a new one is begun."""
    profile = VersionedTables(spark, profile_dir or new_run_dir(spark, "feed_profile"))
    profile_new_deliveries(profile, tables.booking_feed(spark, folder))
    if not profile.numbers():
        return spark.createDataFrame(
            [], "source string, receipt_date date, column_name string, non_null_count bigint, null_count bigint, approx_distinct bigint"
        )
    return running_profile(profile)


def _column_sql(layout: fd.Layout, name: str) -> str:
    return f"""
SELECT '{layout.source}' AS source, d.day AS receipt_date, '{name}' AS column_name, count({name}) AS non_null_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
FROM (SELECT DISTINCT day FROM {layout.source}_rows) d JOIN {layout.source}_rows r ON r.day <= d.day GROUP BY d.day"""


#: The same profile with exact counts of different values.
EXACT_FEED_PROFILE_SQL = f"""
WITH {FEED_CTE}, """ + ", ".join(
    f"{layout.source}_rows AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, {typed_columns(layout)} "
    f"FROM {layout.source}_lines WHERE reason IS NULL)" for layout in fd.LAYOUTS
) + " UNION ALL ".join(_column_sql(layout, name) for layout in fd.LAYOUTS for name in layout.schema.fieldNames())
