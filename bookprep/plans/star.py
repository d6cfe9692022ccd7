"""The merged bookings as related tables, ready for import into a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.operators.integrate import ConstraintViolation
from bookprep.operators.keys import number_in_order
from bookprep.plans.merge import merge_bookings
from bookprep.plans.sql_common import MERGED_CTE
from bookprep.session import job_dir, new_run_dir
from bookprep.sources.versions import ROWS, VersionedTables

BOOKINGS = "bookings"
#: The columns that move from the bookings to each table.
DIMENSIONS = {
    "hotels": ["hotel"],
    "countries": ["country"],
    "segments": ["market_segment_type"],
    "guests": ["email"],
    "arrival_dates": ["arrival_year", "arrival_month", "arrival_date_week_number", "arrival_date_day_of_month"],
}


def reference(table: str) -> str:
    """The column of the bookings that refers to a table's ``key``."""
    return f"{table}_key"


def write_star_schema(merged: DataFrame, out: VersionedTables) -> dict[str, dict[str, int]]:
    """Write the merged bookings and the tables they refer to as one version of ``out``. Returns each table's
    counts: its rows, and for the bookings also the NULLs among their references.

    A missing value refers to nothing, but an arrival date is a row of its own whatever parts it lacks.
    Keys are checked before the version becomes current: each is unique, and each reference finds its row."""
    spark, draft = merged.sparkSession, out.draft()
    scratch = new_run_dir(spark, "star")
    merged.write.parquet(f"{scratch}/merged")
    bookings = spark.read.parquet(f"{scratch}/merged")
    rows, expected = bookings, {}
    for table, columns in DIMENSIONS.items():
        values = bookings.select(*columns).distinct()
        filled = F.lit(True) if len(columns) > 1 else F.col(columns[0]).isNotNull()
        draft.write(table, number_in_order(values.where(filled), [], f"{scratch}/{table}", "key"), ["key"])
        expected[table] = bookings.agg(F.count_if(~filled)).first()[0]
        # Renamed, so that a value is found wherever it stands.
        target = draft.read(table).select(F.col("key").alias(reference(table)), *(F.col(c).alias(f"its_{c}") for c in columns))
        same = F.lit(True)
        for column in columns:
            same = same & F.col(column).eqNullSafe(F.col(f"its_{column}"))
        rows = rows.join(target, same, "left").drop(*columns, *(f"its_{c}" for c in columns))
    references = [reference(table) for table in DIMENSIONS]
    counts = {BOOKINGS: draft.write(BOOKINGS, rows, references)}
    for table in DIMENSIONS:
        counts[table] = draft.about[table]["counts"]
        keys = draft.read(table).agg(F.count_distinct("key")).first()[0]
        if keys != counts[table][ROWS] or counts[BOOKINGS][reference(table)] != expected[table]:
            raise ConstraintViolation(f"{table}: a key is repeated, or a booking's reference is not met")
    if counts[BOOKINGS][ROWS] != bookings.count():
        raise ConstraintViolation("bookings were lost or doubled")
    draft.publish()
    return counts


def booking_star_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split the merged bookings into six tables, in place of those of an earlier run, and describe them."""
    out = VersionedTables(spark, out_dir or job_dir(spark, "star_schema", folder))
    counts = write_star_schema(merge_bookings(spark, folder), out)
    rows = [(BOOKINGS, counts[BOOKINGS][ROWS], 0)]
    rows += [(table, counts[table][ROWS], counts[BOOKINGS][reference(table)]) for table in DIMENSIONS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, unreferenced_bookings bigint")


BOOKING_STAR_SCHEMA_SQL = f"""
WITH {MERGED_CTE}
SELECT 'bookings' AS table_name, count(*) AS row_count, 0 AS unreferenced_bookings FROM merged
""" + "".join(
    f"UNION ALL SELECT '{table}', count(DISTINCT {columns[0]}), count(*) - count({columns[0]}) FROM merged\n"
    if len(columns) == 1
    else f"UNION ALL SELECT '{table}', (SELECT count(*) FROM (SELECT DISTINCT {', '.join(columns)} FROM merged)), 0\n"
    for table, columns in DIMENSIONS.items()
)
