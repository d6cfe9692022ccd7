"""The booking recipe: bring both source systems into one 14-column layout and stack them.

This is the only operator module that names booking columns. The reservation system has a
natural key and integer months; the hotel system has no key, 0/1 status codes and month
names. Cleaning converts both to the unified layout; the merge stacks them, replaces the text
status with a boolean flag and renames the key to ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookprep.functions.codes import flag_to_label, label_to_boolean, month_name_to_number
from bookprep.functions.dates import date_from_parts, iso_week
from bookprep.operators.integrate import dedup_exact
from bookprep.operators.keys import surrogate_ids
from bookprep.operators.schema import (
    add_null_columns,
    align_schema,
    flat_schema,
    rename_columns,
    union_sources,
)

RESERVATION_SCHEMA = flat_schema(
    "Booking_ID string, stays_in_weekend_nights int, stays_in_week_nights int, lead_time int, "
    "arrival_year int, arrival_month int, arrival_date int, market_segment_type string, "
    "avg_price_per_room double, booking_status string"
)

HOTEL_SCHEMA = flat_schema(
    "hotel string, booking_status int, lead_time int, arrival_year int, arrival_month string, "
    "arrival_date_week_number int, arrival_date_day_of_month int, stays_in_weekend_nights int, "
    "stays_in_week_nights int, market_segment_type string, country string, "
    "avg_price_per_room double, email string"
)

UNIFIED_SCHEMA = flat_schema(
    "booking_id string, hotel string, booking_status string, lead_time int, arrival_year int, "
    "arrival_month int, arrival_date_week_number int, arrival_date_day_of_month int, "
    "stays_in_weekend_nights int, stays_in_week_nights int, market_segment_type string, "
    "country string, avg_price_per_room double, email string"
)

MERGED_COLUMNS = (
    "id",
    "hotel",
    "lead_time",
    "arrival_year",
    "arrival_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "market_segment_type",
    "country",
    "avg_price_per_room",
    "email",
    "is_canceled",
)

RESERVATIONS_SOURCE = "reservations"
HOTEL_SOURCE = "hotel"
HOTEL_ID_START = 50000


def derive_reservation_layout(reservations: DataFrame) -> DataFrame:
    """Rename the key and day columns in place, derive the ISO week of the arrival date (NULL
    when a part is NULL or the parts form no date; such rows are kept) and append NULL hotel,
    country and email columns. No rows are removed."""
    renamed = rename_columns(
        reservations,
        {"Booking_ID": "booking_id", "arrival_date": "arrival_date_day_of_month"},
    )
    arrival = date_from_parts(
        F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month")
    )
    with_week = renamed.withColumn("arrival_date_week_number", iso_week(arrival))
    return add_null_columns(with_week, {"hotel": "string", "country": "string", "email": "string"})


def clean_reservations(reservations: DataFrame) -> DataFrame:
    """Reservation extract in the 14-column booking layout, one row per distinct input row.

    Duplicates are removed on the 10 source columns before the derivation (the derived columns
    are functions of them), so the shuffle carries the narrow rows. Rows sharing a
    ``Booking_ID`` but differing elsewhere are all kept. Text is kept exactly.
    """
    return derive_reservation_layout(dedup_exact(reservations))


def recode_hotel_bookings(hotel: DataFrame) -> DataFrame:
    """Hotel status 0 to 'Not_Canceled' and every other value, NULL included, to 'Canceled';
    exact full month names to 1-12 and anything else, NULL included, to 0."""
    return hotel.withColumns(
        {
            "booking_status": flag_to_label(F.col("booking_status")),
            "arrival_month": month_name_to_number(F.col("arrival_month")),
        }
    )


def dedup_hotel_bookings(hotel: DataFrame) -> DataFrame:
    """Recoded hotel rows with exact duplicates removed (judged after recoding, before ids)."""
    return dedup_exact(recode_hotel_bookings(hotel))


def clean_hotel_bookings(hotel: DataFrame, id_start: int = HOTEL_ID_START) -> DataFrame:
    """Hotel extract in the unified layout: recoded, deduplicated, and given ids 'INN' +
    ``id_start`` .. ``id_start + n - 1`` (zero-padded to at least five digits), key first.

    Which row gets which id is a function of the row values, so reruns on the same input give
    the same ids. Ids may meet reservation ids once reservation numbers reach ``id_start``;
    :func:`bookprep.operators.keys.id_lineage` reports such collisions.
    """
    numbered = surrogate_ids(dedup_hotel_bookings(hotel), name="booking_id", start=id_start)
    return numbered.select("booking_id", *HOTEL_SCHEMA.fieldNames())


def finish_merged(stacked: DataFrame, source_col: str | None = None) -> DataFrame:
    """Replace ``booking_status`` with ``is_canceled`` (true exactly for 'Canceled', never NULL),
    rename ``booking_id`` to ``id`` and order the 14 merged columns."""
    flagged = stacked.withColumn("is_canceled", label_to_boolean(F.col("booking_status")))
    cols = [F.col("booking_id").alias("id"), *[F.col(c) for c in MERGED_COLUMNS[1:]]]
    if source_col:
        cols.append(F.col(source_col))
    return flagged.select(*cols)


def merge_cleaned(
    reservations_clean: DataFrame, hotel_clean: DataFrame, source_col: str | None = None
) -> DataFrame:
    """Stack cleaned reservations and cleaned hotel rows (UNION ALL; nothing is removed across
    the two) in the merged layout, optionally tagging each row with its source."""
    aligned = [align_schema(reservations_clean, UNIFIED_SCHEMA), align_schema(hotel_clean, UNIFIED_SCHEMA)]
    names = [RESERVATIONS_SOURCE, HOTEL_SOURCE]
    stacked = union_sources(aligned, source_col=source_col, names=names if source_col else None)
    return finish_merged(stacked, source_col)


def merge_bookings(
    reservations: DataFrame,
    hotel: DataFrame,
    id_start: int = HOTEL_ID_START,
    source_col: str | None = None,
) -> DataFrame:
    """Clean both raw sources and stack them: one lazy plan, no action."""
    return merge_cleaned(
        clean_reservations(reservations), clean_hotel_bookings(hotel, id_start), source_col
    )


def merge_bookings_without_ids(
    reservations: DataFrame, hotel: DataFrame, source_col: str | None = None
) -> DataFrame:
    """The merged rows with the hotel ids left NULL, for reports in which generated ids play no
    part: skipping the numbering saves a shuffle and a sort."""
    hotel_clean = dedup_hotel_bookings(hotel).withColumn("booking_id", F.lit(None).cast("string"))
    return merge_cleaned(clean_reservations(reservations), hotel_clean, source_col)
