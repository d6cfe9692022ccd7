"""The raw tables as the booking jobs receive them, one Parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESERVATIONS = "guest_reservations"
HOTEL = "hotel_bookings"
FEED = "booking_feed"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reservations(spark: SparkSession, folder: str) -> DataFrame:
    """The reservation-system extract (10 columns, ``Booking_ID`` as its natural key)."""
    return read_table(spark, folder, RESERVATIONS)


def hotel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel-system extract (13 columns, no key)."""
    return read_table(spark, folder, HOTEL)


def booking_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines of delivered extract files, with file name, line number and receipt time."""
    return read_table(spark, folder, FEED)
