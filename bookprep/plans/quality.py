"""Data-quality audits of the raw extracts: codes, calendar dates, week numbers, month names,
near-duplicate bookings and conflicting guest countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.functions.codes import CANCELED, MONTH_NAMES, NOT_CANCELED, month_name_to_number, suggested_month
from bookprep.functions.dates import date_from_parts, iso_week
from bookprep.functions.numbers import not_nan_or_null
from bookprep.functions.text import normalise_country, normalise_email
from bookprep.plans.sql_common import MONTH_CASE
from bookprep.sources import tables


def status_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status values outside the documented codes (hotel 0/1; reservations 'Canceled' and
    'Not_Canceled' exactly), NULL included, with their rows and how the merge reads them:
    every such hotel value as cancelled, every such reservation value as not cancelled."""
    hotel = tables.hotel_bookings(spark, folder)
    res = tables.reservations(spark, folder)
    odd_hotel = (
        hotel.where(~F.col("booking_status").isin(0, 1) | F.col("booking_status").isNull())
        .groupBy(F.col("booking_status").cast("string").alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("hotel").alias("source"), "status", "rows", F.lit(True).alias("merged_as_canceled"))
    )
    odd_res = (
        res.where(~F.col("booking_status").isin(CANCELED, NOT_CANCELED) | F.col("booking_status").isNull())
        .groupBy(F.col("booking_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("reservations").alias("source"), "status", "rows",
            F.col("status").eqNullSafe(F.lit(CANCELED)).alias("merged_as_canceled"),
        )
    )
    return odd_hotel.unionByName(odd_res)


STATUS_CODE_AUDIT_SQL = """
SELECT 'hotel' AS source, CAST(booking_status AS VARCHAR) AS status, count(*) AS rows, true AS merged_as_canceled
FROM hotel_bookings WHERE booking_status IS NULL OR booking_status NOT IN (0, 1) GROUP BY ALL
UNION ALL
SELECT 'reservations', booking_status, count(*), false
FROM guest_reservations WHERE booking_status IS NULL OR booking_status NOT IN ('Canceled', 'Not_Canceled')
GROUP BY ALL
"""


def _impossible(df: DataFrame, source: str, year: str, month, day: str) -> DataFrame:
    parts = df.select(
        F.col(year).alias("arrival_year"), month.alias("arrival_month"), F.col(day).alias("day")
    )
    present = F.col("arrival_year").isNotNull() & F.col("arrival_month").between(1, 12) & F.col("day").isNotNull()
    missing = date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("day")).isNull()
    return (
        parts.where(present & missing)
        .groupBy("arrival_year", "arrival_month", "day")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), "arrival_year", "arrival_month", "day", "rows")
    )


def impossible_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day combinations that form no calendar date (29 February outside leap
    years, 31 April, day 0 or 32), per source, with their rows. Rows with a NULL part or an
    unrecognised month are not listed."""
    res = tables.reservations(spark, folder)
    hotel = tables.hotel_bookings(spark, folder)
    return _impossible(res, "reservations", "arrival_year", F.col("arrival_month"), "arrival_date").unionByName(
        _impossible(hotel, "hotel", "arrival_year", month_name_to_number(F.col("arrival_month"), None),
                    "arrival_date_day_of_month")
    )


IMPOSSIBLE_ARRIVAL_DATES_SQL = f"""
WITH parts AS (
  SELECT 'reservations' AS source, arrival_year, arrival_month, arrival_date AS day FROM guest_reservations
  UNION ALL
  SELECT 'hotel', arrival_year, NULLIF({MONTH_CASE.format(col='arrival_month')}, 0), arrival_date_day_of_month
  FROM hotel_bookings)
SELECT source, arrival_year, arrival_month, day, count(*) AS rows FROM parts
WHERE arrival_year IS NOT NULL AND arrival_month BETWEEN 1 AND 12 AND day IS NOT NULL
  AND try(make_date(arrival_year, arrival_month, day)) IS NULL
GROUP BY ALL
"""


def week_number_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel rows whose supplied week number differs from the ISO week of their own arrival date
    (exact month names only; impossible dates and NULL weeks left out), grouped by value."""
    hotel = tables.hotel_bookings(spark, folder)
    arrival = date_from_parts(
        F.col("arrival_year"), month_name_to_number(F.col("arrival_month"), None), F.col("arrival_date_day_of_month")
    )
    checked = hotel.select(
        "arrival_year", "arrival_month", "arrival_date_day_of_month",
        F.col("arrival_date_week_number").alias("supplied_week"),
        iso_week(arrival).alias("iso_week"),
    )
    bad = checked.where(
        F.col("iso_week").isNotNull() & F.col("supplied_week").isNotNull()
        & (F.col("supplied_week") != F.col("iso_week"))
    )
    return bad.groupBy("arrival_year", "arrival_month", "arrival_date_day_of_month", "supplied_week", "iso_week").agg(
        F.count(F.lit(1)).alias("rows")
    )


WEEK_NUMBER_MISMATCH_SQL = f"""
WITH d AS (
  SELECT arrival_year, arrival_month, arrival_date_day_of_month, arrival_date_week_number AS supplied_week,
         CAST(weekofyear(try(make_date(arrival_year, NULLIF({MONTH_CASE.format(col='arrival_month')}, 0),
                                       arrival_date_day_of_month))) AS INTEGER) AS iso_week
  FROM hotel_bookings)
SELECT arrival_year, arrival_month, arrival_date_day_of_month, supplied_week, iso_week, count(*) AS rows
FROM d WHERE iso_week IS NOT NULL AND supplied_week IS NOT NULL AND supplied_week <> iso_week
GROUP BY ALL
"""


def unrecognised_month_names(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel month values the exact-name recoding maps to 0, NULL included, with their rows and
    the month a reader would take them for (trimmed, case-folded full name, three-letter
    abbreviation, or 'sept')."""
    hotel = tables.hotel_bookings(spark, folder)
    odd = hotel.where(~F.col("arrival_month").isin(*MONTH_NAMES) | F.col("arrival_month").isNull())
    return odd.groupBy("arrival_month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "suggested_month", suggested_month(F.col("arrival_month"))
    )


def _suggest_sql(col: str) -> str:
    arms = []
    for n, name in enumerate(MONTH_NAMES, start=1):
        arms.append(f"WHEN '{name.lower()}' THEN {n} WHEN '{name.lower()[:3]}' THEN {n}")
    return f"CASE lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) " + " ".join(arms) + " WHEN 'sept' THEN 9 END"


UNRECOGNISED_MONTH_NAMES_SQL = f"""
SELECT arrival_month, count(*) AS rows, CAST({_suggest_sql('arrival_month')} AS INTEGER) AS suggested_month
FROM hotel_bookings
WHERE arrival_month IS NULL OR arrival_month NOT IN ({", ".join(f"'{m}'" for m in MONTH_NAMES)})
GROUP BY ALL
"""

HOTEL_MATCH_COLUMNS = (
    "hotel",
    "booking_status",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "country",
)


def near_duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings sent twice with a differently written email (and perhaps a changed price): rows
    equal in every column but email and price whose normalised emails match. A group qualifies
    with at least two distinct rows; exact copies alone do not.

    Two aggregation levels (distinct full rows, then match groups) keep the work partial on the
    map side, so a mailbox holding a large share of all rows does not load one task."""
    hotel = tables.hotel_bookings(spark, folder).where(F.col("email").isNotNull())
    full = hotel.groupBy(*HOTEL_MATCH_COLUMNS, "email", "avg_price_per_room").agg(
        F.count(F.lit(1)).alias("__n")
    )
    full = full.withColumn("email_normalized", normalise_email(F.col("email"))).where(
        F.col("email_normalized").isNotNull()
    )
    price = not_nan_or_null(F.col("avg_price_per_room"))
    groups = full.groupBy(*HOTEL_MATCH_COLUMNS, "email_normalized").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("__n").cast("long").alias("total_rows"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return groups.where(F.col("distinct_rows") >= 2)


def _norm_email_sql(col: str) -> str:
    return f"replace(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), 'ß', 'ss')"


NEAR_DUPLICATE_BOOKINGS_SQL = f"""
WITH full_rows AS (
  SELECT {", ".join(HOTEL_MATCH_COLUMNS)}, email, avg_price_per_room, count(*) AS n
  FROM hotel_bookings WHERE email IS NOT NULL GROUP BY ALL)
SELECT {", ".join(HOTEL_MATCH_COLUMNS)}, {_norm_email_sql('email')} AS email_normalized,
       count(*) AS distinct_rows, sum(n)::BIGINT AS total_rows,
       min(avg_price_per_room) FILTER (WHERE NOT isnan(avg_price_per_room)) AS min_price,
       max(avg_price_per_room) FILTER (WHERE NOT isnan(avg_price_per_room)) AS max_price
FROM full_rows GROUP BY ALL HAVING count(*) >= 2
"""


def email_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Guest emails seen with two or more countries (both normalised), with the countries sorted
    by code point and the bookings carrying a country. The set per email is bounded by the
    number of countries, and it is built by a partial aggregate, so a busy agency mailbox
    stays cheap."""
    hotel = tables.hotel_bookings(spark, folder)
    keyed = hotel.select(
        normalise_email(F.col("email")).alias("email_normalized"),
        normalise_country(F.col("country")).alias("country"),
    ).where(F.col("email_normalized").isNotNull() & F.col("country").isNotNull())
    per = keyed.groupBy("email_normalized").agg(
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("bookings"),
    )
    return per.where(F.size("countries") >= 2)


EMAIL_COUNTRY_CONFLICTS_SQL = f"""
WITH k AS (
  SELECT {_norm_email_sql('email')} AS e, upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS c
  FROM hotel_bookings WHERE email IS NOT NULL AND country IS NOT NULL)
SELECT e AS email_normalized, list_sort(list_distinct(list(c))) AS countries, count(*) AS bookings
FROM k GROUP BY e HAVING count(DISTINCT c) >= 2
"""
