"""Cleaning and merging jobs over the two booking extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.operators import bookings as recipe
from bookprep.operators import integrate, keys, profile
from bookprep.plans.sql_common import MERGED_CTE
from bookprep.sources import tables

SOURCE = "source"


def merged_with_source(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Merged bookings with a ``source`` column ('reservations' or 'hotel'). Reports in which
    the generated ids play no part use ``with_ids=False`` and skip the numbering."""
    res, hotel = tables.reservations(spark, folder), tables.hotel_bookings(spark, folder)
    if with_ids:
        return recipe.merge_bookings(res, hotel, source_col=SOURCE)
    return recipe.merge_bookings_without_ids(res, hotel, source_col=SOURCE)


def clean_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Reservation extract in the booking layout with the ISO week, exact duplicates removed."""
    return recipe.clean_reservations(tables.reservations(spark, folder))


def clean_hotel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel extract recoded, deduplicated and numbered from INN50000."""
    return recipe.clean_hotel_bookings(tables.hotel_bookings(spark, folder))


def merge_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts cleaned and stacked into the 14-column merged table."""
    return recipe.merge_bookings(tables.reservations(spark, folder), tables.hotel_bookings(spark, folder))


def cancellation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many bookings were cancelled across both systems: merged rows per is_canceled."""
    merged = merged_with_source(spark, folder)
    return profile.value_counts(merged, ["is_canceled"])


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the merge: rows of each cleaned source and their total (source NULL)."""
    res = recipe.clean_reservations(tables.reservations(spark, folder))
    hotel = recipe.dedup_hotel_bookings(tables.hotel_bookings(spark, folder))
    return integrate.source_row_counts([res, hotel], [recipe.RESERVATIONS_SOURCE, recipe.HOTEL_SOURCE])


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each source had before cleaning, after it, and how many exact duplicates went."""
    res, hotel = tables.reservations(spark, folder), tables.hotel_bookings(spark, folder)
    return integrate.dedup_audit(
        [
            (recipe.RESERVATIONS_SOURCE, res, integrate.dedup_exact(res)),
            (recipe.HOTEL_SOURCE, hotel, recipe.dedup_hotel_bookings(hotel)),
        ]
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the merged table for a quick look (not a sample), with their ids."""
    merged = merged_with_source(spark, folder, with_ids=True).drop(SOURCE)
    return profile.preview_rows(merged, 5)


def id_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's id range in the merged table and the ids both sources use."""
    merged = merged_with_source(spark, folder, with_ids=True)
    return keys.id_lineage(merged, id_col="id", source_col=SOURCE)


REQUIRED_MERGED_COLUMNS = (
    "is_canceled",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "avg_price_per_room",
)


def validate_merged_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table against its documented constraints: unique id, required columns filled. The run is
    flagged by a warning for each broken constraint. Pass the result to
    :func:`bookprep.operators.integrate.enforce_constraints` to fail it."""
    merged = merged_with_source(spark, folder, with_ids=True)
    return integrate.flag_violations(integrate.validate_constraints(merged, "id", REQUIRED_MERGED_COLUMNS))


def null_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs of every merged column, separately for rows from each source."""
    # Generated ids are never NULL, so any text stands for them here.
    generated = F.when(F.col(SOURCE) == recipe.HOTEL_SOURCE, F.lit("")).otherwise(F.col("id"))
    merged = merged_with_source(spark, folder).withColumn("id", generated)
    return profile.null_counts(
        merged, SOURCE, [recipe.RESERVATIONS_SOURCE, recipe.HOTEL_SOURCE], recipe.MERGED_COLUMNS
    )


def dedup_reservations_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One reservation row per Booking_ID; among re-sent versions the smallest row is kept, since
    the extract carries no version or time to prefer one."""
    res = tables.reservations(spark, folder)
    return integrate.keep_one_per_key(res, ["Booking_ID"])


def segment_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Market segments each source uses, with bookings and cancellations, and whether the other
    source uses the same exact text: the categories the merge leaves unreconciled."""
    merged = merged_with_source(spark, folder)
    per = merged.groupBy(SOURCE, "market_segment_type").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if("is_canceled").alias("cancelled")
    )
    sources = F.count(F.lit(1)).over(Window.partitionBy("market_segment_type"))
    return per.withColumn("in_other_source", sources > 1)


CLEAN_RESERVATIONS_SQL = f"""
WITH {MERGED_CTE}
SELECT booking_id, stays_in_weekend_nights, stays_in_week_nights, lead_time, arrival_year, arrival_month,
       arrival_date_day_of_month, market_segment_type, avg_price_per_room, booking_status,
       arrival_date_week_number, hotel, country, email
FROM clean_res
"""

CANCELLATION_DISTRIBUTION_SQL = f"""
WITH {MERGED_CTE}
SELECT is_canceled, count(*) AS row_count FROM merged GROUP BY is_canceled
"""

SOURCE_ROW_COUNTS_SQL = f"""
WITH {MERGED_CTE}
SELECT 'reservations' AS source, (SELECT count(*) FROM clean_res) AS row_count
UNION ALL SELECT 'hotel', (SELECT count(*) FROM clean_hotel)
UNION ALL SELECT NULL, (SELECT count(*) FROM merged)
"""

DEDUP_AUDIT_SQL = f"""
WITH {MERGED_CTE}, c AS (
  SELECT (SELECT count(*) FROM guest_reservations) AS rb, (SELECT count(*) FROM clean_res) AS ra,
         (SELECT count(*) FROM hotel_bookings) AS hb, (SELECT count(*) FROM clean_hotel) AS ha)
SELECT 'reservations' AS source, rb AS rows_before, ra AS rows_after, rb - ra AS rows_removed FROM c
UNION ALL SELECT 'hotel', hb, ha, hb - ha FROM c
"""

SEGMENT_CATALOGUE_SQL = f"""
WITH {MERGED_CTE}, g AS (
  SELECT source, market_segment_type, count(*) AS bookings,
         count(*) FILTER (WHERE is_canceled) AS cancelled
  FROM merged GROUP BY ALL)
SELECT source, market_segment_type, bookings, cancelled,
       count(*) OVER (PARTITION BY market_segment_type) > 1 AS in_other_source
FROM g
"""

# Hotel ids are the fixed set INN<50000 .. 50000+n-1>, whichever row holds which.
_IDS_CTE = f"""
{MERGED_CTE},
hotel_ids AS (
  SELECT 'hotel' AS source, 'INN' || lpad(CAST(50000 + i AS VARCHAR), 5, '0') AS id, 50000 + i AS num
  FROM range((SELECT count(*) FROM clean_hotel)) t(i)),
all_ids AS (
  SELECT source, id, TRY_CAST(substr(id, 4) AS BIGINT) AS num FROM merged WHERE source = 'reservations'
  UNION ALL SELECT source, id, num FROM hotel_ids)"""

ID_LINEAGE_SQL = f"""
WITH {_IDS_CTE},
shared AS (SELECT id FROM all_ids GROUP BY id HAVING count(DISTINCT source) > 1)
SELECT source, count(*) AS row_count, arg_min(id, num) AS first_id, arg_max(id, num) AS last_id,
       (SELECT count(*) FROM shared) AS colliding_ids
FROM all_ids GROUP BY source
"""

VALIDATE_MERGED_CONSTRAINTS_SQL = f"""
WITH {_IDS_CTE}
SELECT 'unique' AS rule, 'id' AS column_name,
       (SELECT count(*) - count(DISTINCT id) FROM all_ids) AS violations
""" + "".join(
    f"UNION ALL SELECT 'not_null', '{c}', (SELECT count(*) FROM merged WHERE {c} IS NULL)\n"
    for c in REQUIRED_MERGED_COLUMNS
)

NULL_COUNTS_BY_SOURCE_SQL = f"""
WITH {MERGED_CTE}, m AS (SELECT * REPLACE (CASE WHEN source = 'hotel' THEN 'x' ELSE id END AS id) FROM merged)
""" + "UNION ALL\n".join(
    f"SELECT s.source, '{c}' AS column_name, (SELECT count(*) FROM m WHERE m.source = s.source) AS rows, "
    f"(SELECT count(*) FROM m WHERE m.source = s.source AND {c} IS NULL) AS null_count "
    f"FROM (VALUES ('reservations'), ('hotel')) s(source)\n"
    for c in recipe.MERGED_COLUMNS
)


DEDUP_RESERVATIONS_BY_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Booking_ID
    ORDER BY stays_in_weekend_nights NULLS FIRST, stays_in_week_nights NULLS FIRST, lead_time NULLS FIRST,
             arrival_year NULLS FIRST, arrival_month NULLS FIRST, arrival_date NULLS FIRST,
             market_segment_type NULLS FIRST, avg_price_per_room NULLS FIRST, booking_status NULLS FIRST) AS rn
  FROM guest_reservations)
WHERE rn = 1
"""
