"""Guest-level views of the hotel extract, keyed by the normalised email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.functions.dates import date_from_parts
from bookprep.functions.text import email_domain, normalise_email
from bookprep.operators import bookings as recipe
from bookprep.plans.quality import _norm_email_sql
from bookprep.plans.sql_common import CLEAN_HOTEL_CTE
from bookprep.sources import tables


def _clean_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return recipe.dedup_hotel_bookings(tables.hotel_bookings(spark, folder))


def _arrival():
    return date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned hotel bookings per email domain (NULL when there is no email or no '@'), with
    distinct guests and cancellations."""
    hotel = _clean_hotel(spark, folder).withColumn("__e", normalise_email(F.col("email")))
    return hotel.groupBy(email_domain(F.col("__e")).alias("domain")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_distinct("__e").alias("guests"),
        F.count_if(F.col("booking_status") == "Canceled").alias("cancelled"),
    )


EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, e AS (SELECT *, {_norm_email_sql('email')} AS ne FROM clean_hotel)
SELECT CASE WHEN contains(ne, '@') THEN split_part(ne, '@', -1) END AS domain, count(*) AS bookings,
       count(DISTINCT ne) AS guests, count(*) FILTER (WHERE booking_status = 'Canceled') AS cancelled
FROM e GROUP BY ALL
"""


def repeat_guest_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Guests with two or more cleaned hotel bookings: bookings, cancellations, distinct hotels
    and first and last known arrival date."""
    hotel = _clean_hotel(spark, folder).withColumn("email_normalized", normalise_email(F.col("email")))
    per = hotel.where(F.col("email_normalized").isNotNull()).groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "Canceled").alias("cancelled"),
        F.count_distinct("hotel").alias("distinct_hotels"),
        F.min(_arrival()).alias("first_arrival"),
        F.max(_arrival()).alias("last_arrival"),
    )
    return per.where(F.col("bookings") >= 2)


REPEAT_GUEST_EMAILS_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, e AS (
  SELECT *, {_norm_email_sql('email')} AS ne,
         try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS dt FROM clean_hotel)
SELECT ne AS email_normalized, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Canceled') AS cancelled,
       count(DISTINCT hotel) AS distinct_hotels, min(dt) AS first_arrival, max(dt) AS last_arrival
FROM e WHERE ne IS NOT NULL GROUP BY ne HAVING count(*) >= 2
"""


def guest_visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per guest and arrival date: bookings that day, the visit number among the guest's distinct
    arrival dates, and the days since the previous one.

    Rows are first reduced to one per (guest, date), so a guest's window holds at most one row
    per calendar day; a mailbox holding a large share of all bookings stays bounded."""
    hotel = _clean_hotel(spark, folder).select(
        normalise_email(F.col("email")).alias("email_normalized"), _arrival().alias("arrival_date")
    )
    per_day = hotel.where(F.col("email_normalized").isNotNull() & F.col("arrival_date").isNotNull()).groupBy(
        "email_normalized", "arrival_date"
    ).agg(F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("email_normalized").orderBy("arrival_date")
    return per_day.select(
        "email_normalized", "arrival_date", "bookings",
        F.row_number().over(w).cast("int").alias("visit_number"),
        F.datediff("arrival_date", F.lag("arrival_date").over(w)).cast("int").alias("days_since_previous"),
    )


GUEST_VISIT_GAPS_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, d AS (
  SELECT {_norm_email_sql('email')} AS email_normalized,
         try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS arrival_date
  FROM clean_hotel),
g AS (SELECT email_normalized, arrival_date, count(*) AS bookings FROM d
      WHERE email_normalized IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL)
SELECT email_normalized, arrival_date, bookings,
       CAST(row_number() OVER w AS INTEGER) AS visit_number,
       CAST(arrival_date - lag(arrival_date) OVER w AS INTEGER) AS days_since_previous
FROM g WINDOW w AS (PARTITION BY email_normalized ORDER BY arrival_date)
"""


def heavy_hitter_emails(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Mailboxes behind at least ``min_share`` of all hotel rows (duplicates counted).

    Counts per mailbox come from a partial aggregate, and the row total is a scalar subquery
    that Spark evaluates once; the counts are exact, which meets any approximation bound."""
    hotel = tables.hotel_bookings(spark, folder)
    total = hotel.agg(F.count(F.lit(1)).alias("n")).scalar()
    per = hotel.select(normalise_email(F.col("email")).alias("email_normalized")).where(
        F.col("email_normalized").isNotNull()
    ).groupBy("email_normalized").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per.where(F.col("approx_rows") >= F.lit(min_share) * total).select(
        "email_normalized", "approx_rows", (F.col("approx_rows") / total).alias("share")
    )


HEAVY_HITTER_EMAILS_SQL = f"""
WITH e AS (SELECT {_norm_email_sql('email')} AS ne FROM hotel_bookings),
g AS (SELECT ne, count(*) AS c FROM e WHERE ne IS NOT NULL GROUP BY ne)
SELECT ne AS email_normalized, c AS approx_rows, c::DOUBLE / (SELECT count(*) FROM hotel_bookings) AS share
FROM g WHERE c >= 0.01 * (SELECT count(*) FROM hotel_bookings)
"""
