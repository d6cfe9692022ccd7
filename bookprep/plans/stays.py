"""Jobs that follow bookings over the nights of their stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.functions.dates import date_from_parts
from bookprep.functions.text import normalise_email
from bookprep.operators import bookings as recipe
from bookprep.plans.merge import SOURCE, merged_with_source
from bookprep.plans.models import score_feed_bookings
from bookprep.plans.quality import _norm_email_sql
from bookprep.plans.sql_common import CLEAN_HOTEL_CTE, MERGED_CTE
from bookprep.sources import tables


def with_stay(bookings: DataFrame) -> DataFrame:
    """Add ``arrival`` and the number of ``nights``; bookings without a real arrival date or
    without a night are left out, as they occupy no room."""
    nights = F.col("stays_in_weekend_nights").cast("long") + F.col("stays_in_week_nights")
    arrival = date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))
    return bookings.withColumns({"arrival": arrival, "nights": nights}).where("arrival IS NOT NULL AND nights >= 1")


def _each_night() -> Column:
    days = F.sequence(F.lit(0), (F.col("nights") - 1).cast("int"))
    return F.explode(F.transform(days, lambda day: F.date_add("arrival", day))).alias("night")


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied rooms, arrivals and room revenue per source, hotel and night, from bookings that
    were not cancelled. NULL and non-finite prices add no revenue.

    Equal stays are added up before they are spread over their nights, so the rows in between
    depend on the calendar and not on the number of bookings."""
    price = F.col("avg_price_per_room")
    finite = F.when(~F.isnan(price) & (F.abs(price) < float("inf")), price)
    stays = (
        with_stay(merged_with_source(spark, folder).where("NOT is_canceled"))
        .groupBy(SOURCE, "hotel", "arrival", "nights")
        .agg(F.count(F.lit(1)).alias("rooms"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("revenue"))
    )
    return (
        stays.select(SOURCE, "hotel", "arrival", "rooms", "revenue", _each_night())
        .groupBy(SOURCE, "hotel", "night")
        .agg(
            F.sum("rooms").alias("rooms"),
            F.coalesce(F.sum(F.when(F.col("night") == F.col("arrival"), F.col("rooms"))), F.lit(0)).alias("arrivals"),
            F.sum("revenue").alias("room_revenue"),
        )
    )


def expected_occupancy(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Rooms booked for each night, per source and hotel, in the current feed: all of them, how many of them
    will be used by the cancellation model, and how many were not cancelled in the end. The model is the one
    saved in ``model_dir`` if given, else one trained now."""
    stays = with_stay(score_feed_bookings(spark, folder, model_dir)).groupBy(SOURCE, "hotel", "arrival", "nights").agg(
        F.count("*").alias("booked"), F.sum(1 - F.col("cancel_probability")).alias("expected"), F.count_if(~F.col("is_canceled")).alias("actual")
    )
    nights = stays.select(SOURCE, "hotel", "booked", "expected", "actual", _each_night()).groupBy(SOURCE, "hotel", "night")
    return nights.agg(F.sum("booked").alias("booked_rooms"), F.sum("expected").alias("expected_rooms"), F.sum("actual").alias("actual_rooms"))


_STAY_SQL = """stay AS (
  SELECT *, try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS arrival,
         stays_in_weekend_nights + stays_in_week_nights AS nights FROM {rows}),
night AS (
  SELECT *, unnest(range(nights)) AS day FROM stay WHERE arrival IS NOT NULL AND nights >= 1)"""

NIGHTLY_OCCUPANCY_SQL = f"""
WITH {MERGED_CTE}, {_STAY_SQL.format(rows="merged WHERE NOT is_canceled")}
SELECT source, hotel, arrival + CAST(day AS INTEGER) AS night, count(*) AS rooms,
       count(*) FILTER (WHERE day = 0) AS arrivals,
       coalesce(sum(avg_price_per_room) FILTER (WHERE isfinite(avg_price_per_room)), 0.0) AS room_revenue
FROM night GROUP BY ALL
"""


def guest_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Guests with several rooms for one night: how many of their bookings overlap another, how
    many of those were cancelled, and the earliest night with the most rooms.

    Equal stays of a guest are added up first, so that an address shared by very many bookings has no
    more rows than the calendar allows. Each guest's stays are then dealt out once, and guests with a
    single booking are left out before stays are spread over their nights."""
    hotel = recipe.dedup_hotel_bookings(tables.hotel_bookings(spark, folder))
    stays = (
        with_stay(hotel.withColumn("email_normalized", normalise_email(F.col("email"))).where("email_normalized IS NOT NULL"))
        .groupBy("email_normalized", "arrival", "nights")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("booking_status") == "Canceled").alias("cancelled"))
    )
    of_guest = F.sum("bookings").over(Window.partitionBy("email_normalized"))
    nights = stays.withColumn("of_guest", of_guest).where("of_guest > 1").select("*", _each_night())
    # A stay overlaps another one if any of its nights is shared.
    shared = nights.withColumn("rooms", F.sum("bookings").over(Window.partitionBy("email_normalized", "night"))).where("rooms > 1")
    overlapping = shared.groupBy("email_normalized", "arrival", "nights").agg(
        F.first("bookings").alias("bookings"), F.first("cancelled").alias("cancelled"),
        F.max(F.struct("rooms", (-F.unix_date("night")).alias("before"))).alias("peak"),
    )
    return overlapping.groupBy("email_normalized").agg(
        F.sum("bookings").alias("overlapping_bookings"), F.sum("cancelled").alias("cancelled"), F.max("peak").alias("peak")
    ).select(
        "email_normalized", "overlapping_bookings", "cancelled", F.col("peak.rooms").alias("peak_rooms"),
        F.date_from_unix_date(-F.col("peak.before")).alias("peak_night"),
    )


GUEST_DOUBLE_BOOKINGS_SQL = f"""
WITH {CLEAN_HOTEL_CTE},
named AS (SELECT *, row_number() OVER () AS n, {_norm_email_sql('email')} AS e FROM clean_hotel WHERE email IS NOT NULL),
{_STAY_SQL.format(rows="named")},
shared AS (SELECT e, arrival + CAST(day AS INTEGER) AS night, count(*) AS rooms FROM night GROUP BY ALL HAVING count(*) > 1),
hit AS (SELECT DISTINCT night.e, n, booking_status FROM night
        JOIN shared ON shared.e = night.e AND shared.night = arrival + CAST(day AS INTEGER)),
peak AS (SELECT e, rooms, night FROM shared QUALIFY row_number() OVER (PARTITION BY e ORDER BY rooms DESC, night) = 1)
SELECT hit.e AS email_normalized, count(*) AS overlapping_bookings,
       count(*) FILTER (WHERE booking_status = 'Canceled') AS cancelled, any_value(peak.rooms)::BIGINT AS peak_rooms,
       any_value(peak.night) AS peak_night
FROM hit JOIN peak ON peak.e = hit.e GROUP BY hit.e
"""
