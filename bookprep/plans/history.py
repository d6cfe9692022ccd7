"""The history of delivered reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.operators import bookings as recipe
from bookprep.operators.integrate import keep_one_per_key
from bookprep.plans.feed import parse_reservation_feed
from bookprep.plans.sql_feed import PARSE_RESERVATION_FEED_SQL


def versions(rows: DataFrame) -> DataFrame:
    """Each state of a reservation with the period in which it held, from delivered rows.

    Of several rows with one id and receipt time, the one with the greatest file name and line
    number counts. A row equal to the one before starts no version. The windows see one row
    per id and receipt, so their size is bound by the number of deliveries."""
    names = recipe.RESERVATION_SCHEMA.fieldNames()
    received = keep_one_per_key(
        rows.where("Booking_ID IS NOT NULL"), ["Booking_ID", "received_at"], prefer=[F.col("file_name"), F.col("line_no")]
    )
    order = Window.partitionBy("Booking_ID").orderBy("received_at")
    state = F.struct(*names[1:])
    changed = received.withColumns({"before": F.lag(state).over(order), "now": state}).where("NOT (before <=> now)")
    return changed.select(
        "Booking_ID", F.row_number().over(order).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"), *names[1:],
    )


def reservation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every delivered reservation, to restore the state at any past time."""
    return versions(parse_reservation_feed(spark, folder))


_STATE = ", ".join(recipe.RESERVATION_SCHEMA.fieldNames()[1:])

RESERVATION_HISTORY_SQL = f"""
WITH parsed AS ({PARSE_RESERVATION_FEED_SQL}),
received AS (
  SELECT *, row({_STATE}) AS state FROM parsed WHERE Booking_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Booking_ID, received_at ORDER BY file_name DESC, line_no DESC) = 1),
changed AS (
  SELECT * FROM received
  WINDOW w AS (PARTITION BY Booking_ID ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR lag(state) OVER w IS DISTINCT FROM state)
SELECT Booking_ID, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, {_STATE}
FROM changed WINDOW w AS (PARTITION BY Booking_ID ORDER BY received_at)
"""
