"""Profiling jobs: what the raw sources and the merged table hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bookprep.operators import column_sets, profile, schema
from bookprep.plans.merge import merged_with_source
from bookprep.sources import tables

SOURCE_TABLES = (tables.RESERVATIONS, tables.HOTEL)
ALL_TABLES = (tables.RESERVATIONS, tables.HOTEL, tables.FEED)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_table(spark: SparkSession, folder: str, names, fn) -> DataFrame:
    return _union([fn(tables.read_table(spark, folder, n), n) for n in names])


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of both raw sources: type, nullability, counts, distinct values, mean,
    deviation, extremes."""
    return _per_table(spark, folder, SOURCE_TABLES, profile.profile_columns)


def profile_merged(spark: SparkSession, folder: str) -> DataFrame:
    """The same column profile over the merged table."""
    merged = merged_with_source(spark, folder, with_ids=True).drop("source")
    return profile.profile_columns(merged, "merged")


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each raw table."""
    return _per_table(spark, folder, ALL_TABLES, profile.profile_shape)


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, distinct and surplus duplicate rows of each raw table."""
    return _per_table(spark, folder, ALL_TABLES, profile.duplicate_summary)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated row of the hotel extract with its number of copies."""
    return profile.duplicate_groups(tables.hotel_bookings(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns in each raw source."""
    return _per_table(spark, folder, SOURCE_TABLES, profile.correlation_matrix)


def numeric_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Only the numeric columns of the hotel extract; the scan reads just those columns."""
    return schema.select_numeric(tables.hotel_bookings(spark, folder))


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each raw source that identify a row."""
    return _per_table(spark, folder, SOURCE_TABLES, profile.candidate_keys)


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All smallest sets of columns that together identify a row of each raw source."""
    return _per_table(spark, folder, SOURCE_TABLES, column_sets.smallest_keys)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts per column of the three raw tables, in fixed memory."""
    return _per_table(spark, folder, ALL_TABLES, profile.approx_distinct_profile)


def compare_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column sets of the two extracts side by side: common and one-sided columns, types and
    row counts. The key and day columns, which the cleaning renames, are left out of the
    one-sided lists."""
    return schema.compare_columns(
        tables.reservations(spark, folder),
        tables.hotel_bookings(spark, folder),
        ignore_left=("Booking_ID", "arrival_date"),
        ignore_right=("booking_status", "arrival_date_day_of_month"),
    )



def _source_schemas():
    from bookprep.operators.bookings import HOTEL_SCHEMA, RESERVATION_SCHEMA

    return ((tables.RESERVATIONS, RESERVATION_SCHEMA), (tables.HOTEL, HOTEL_SCHEMA))


def _all_columns(schema_) -> str:
    return ", ".join(f'"{c}"' for c in schema_.fieldNames())


PROFILE_SHAPE_SQL = """
SELECT 'guest_reservations' AS table_name, count(*) AS row_count, 10 AS column_count FROM guest_reservations
UNION ALL SELECT 'hotel_bookings', count(*), 13 FROM hotel_bookings
UNION ALL SELECT 'booking_feed', count(*), 4 FROM booking_feed
"""

DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in ("guest_reservations", "hotel_bookings", "booking_feed")
)

DUPLICATE_GROUPS_SQL = "SELECT *, count(*) AS copies FROM hotel_bookings GROUP BY ALL HAVING count(*) > 1"

NUMERIC_PROJECTION_SQL = """
SELECT booking_status, lead_time, arrival_year, arrival_date_week_number, arrival_date_day_of_month,
       stays_in_weekend_nights, stays_in_week_nights, avg_price_per_room
FROM hotel_bookings
"""


def _candidate_keys_sql() -> str:
    parts = []
    for table, sch in _source_schemas():
        for c in sch.fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CASE WHEN count(*) > 0 THEN count(DISTINCT \"{c}\")::DOUBLE / count(*) END AS uniqueness, "
                f"count(\"{c}\") = count(*) AND count(DISTINCT \"{c}\") = count(*) AS is_key FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CANDIDATE_KEYS_SQL = _candidate_keys_sql()


def _correlation_sql() -> str:
    parts = []
    for table, sch in _source_schemas():
        cols = [f.name for f in sch.fields if f.dataType.simpleString() in ("int", "bigint", "float", "double")]
        for a in cols:
            for b in cols:
                if a == b:
                    continue
                fa = f'CASE WHEN isfinite("{a}"::DOUBLE) THEN "{a}"::DOUBLE END'
                fb = f'CASE WHEN isfinite("{b}"::DOUBLE) THEN "{b}"::DOUBLE END'
                parts.append(
                    f"SELECT '{table}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, "
                    f"regr_count({fa}, {fb}) AS pair_count, "
                    f"CASE WHEN regr_sxx({fa}, {fb}) * regr_syy({fa}, {fb}) > 0 THEN "
                    f"regr_sxy({fa}, {fb}) / sqrt(regr_sxx({fa}, {fb}) * regr_syy({fa}, {fb})) END AS r "
                    f"FROM {table}"
                )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def _compare_sql() -> str:
    from bookprep.operators.bookings import HOTEL_SCHEMA, RESERVATION_SCHEMA

    left = {f.name: f.dataType.simpleString() for f in RESERVATION_SCHEMA.fields}
    right = {f.name: f.dataType.simpleString() for f in HOTEL_SCHEMA.fields}
    rows = []
    for name in list(left) + [n for n in right if n not in left]:
        if name in left and name in right:
            presence = "both"
        elif name in left:
            if name in ("Booking_ID", "arrival_date"):
                continue
            presence = "left_only"
        else:
            if name in ("booking_status", "arrival_date_day_of_month"):
                continue
            presence = "right_only"
        lt = f"'{left[name]}'" if name in left else "NULL"
        rt = f"'{right[name]}'" if name in right else "NULL"
        rows.append(f"('{name}', '{presence}', {lt}, {rt})")
    return (
        "SELECT v.*, (SELECT count(*) FROM guest_reservations) AS left_rows, "
        "(SELECT count(*) FROM hotel_bookings) AS right_rows FROM (VALUES "
        + ", ".join(rows)
        + ") v(column_name, presence, left_type, right_type)"
    )


COMPARE_SOURCE_COLUMNS_SQL = _compare_sql()


def _profile_sql(sources, column_sources=None, not_null=()) -> str:
    parts = []
    for table, sch, from_sql in sources:
        for pos, f in enumerate(sch.fields, start=1):
            source_sql = (column_sources or {}).get(f.name, from_sql)
            c = f'"{f.name}"'
            t = f.dataType.simpleString()
            if t in ("int", "bigint", "double", "float"):
                num = f"{c}::DOUBLE"
            elif t == "string":
                num = f"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
            else:
                num = "NULL::DOUBLE"
            lo, hi = f"min({c})::VARCHAR", f"max({c})::VARCHAR"
            parts.append(
                f"SELECT '{table}' AS table_name, {pos} AS position, '{f.name}' AS column_name, "
                f"'{t}' AS data_type, {'false' if f.name in not_null else 'true'} AS nullable, "
                f"count({c}) AS non_null_count, "
                f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                f"avg({num}) AS mean, stddev_samp({num}) AS stddev, {lo} AS min_value, {hi} AS max_value "
                f"FROM {source_sql}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_SOURCES_SQL = _profile_sql([(t, s, t) for t, s in _source_schemas()])


def _profile_merged_sql() -> str:
    from bookprep.operators.bookings import MERGED_COLUMNS
    from bookprep.operators.schema import flat_schema
    from bookprep.plans.merge import _IDS_CTE

    types = {
        "id": "string", "hotel": "string", "market_segment_type": "string", "country": "string",
        "email": "string", "avg_price_per_room": "double", "is_canceled": "boolean",
    }
    merged_schema = flat_schema(", ".join(f"{c} {types.get(c, 'int')}" for c in MERGED_COLUMNS))
    body = _profile_sql(
        [("merged", merged_schema, "merged")], column_sources={"id": "all_ids"}, not_null=("is_canceled",)
    )
    return f"WITH {_IDS_CTE}\n{body}"


PROFILE_MERGED_SQL = _profile_merged_sql()
