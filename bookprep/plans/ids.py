"""Ids of hotel bookings that last, and where every booking id comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.operators import bookings as recipe
from bookprep.operators import keys
from bookprep.plans.feed import parse_hotel_feed, parse_reservation_feed
from bookprep.plans.sql_common import CLEAN_HOTEL_CTE, MONTH_CASE
from bookprep.plans.sql_feed import FEED_CTE, typed_columns
from bookprep.session import new_run_dir
from bookprep.sources import feed as fd
from bookprep.sources import tables
from bookprep.sources.versions import ROWS, VersionedTables

#: The load that first brought a booking; both are NULL for the hotel extract.
FIRST_LOAD = {"first_received_at": "timestamp", "first_file_name": "string"}
BOOKINGS = "hotel_booking_ids"


def add_hotel_bookings(registry: VersionedTables, hotel: DataFrame) -> None:
    """Give ids to the hotel bookings that the registry lacks. ``hotel`` has the 13 columns of the
    hotel extract and, unless it is the extract, the load that brought each row. Bookings are the
    same if they agree in all columns after recoding. All new ids become visible at once; after a
    stop, run it again."""
    first = {name: kind for name, kind in FIRST_LOAD.items() if name in hotel.columns}
    rows = recipe.recode_hotel_bookings(hotel).select(*recipe.HOTEL_SCHEMA.fieldNames(), *first)
    draft = registry.draft()
    path = f"{new_run_dir(registry.spark, 'new_ids')}/rows"
    held = registry.about().get(BOOKINGS, {"counts": {}})["counts"].get(ROWS)
    numbered = keys.add_lasting_keys(registry.read(BOOKINGS), rows, list(first), path, count=held)
    none = {name: F.lit(None).cast(kind) for name, kind in FIRST_LOAD.items() if name not in first}
    draft.write(BOOKINGS, numbered.withColumns(none) if none else numbered, add=True)
    draft.publish()


def extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """The hotel extract as the load before all deliveries."""
    return tables.hotel_bookings(spark, folder).select(*recipe.HOTEL_SCHEMA.fieldNames())


def registered_bookings(registry: VersionedTables) -> DataFrame:
    """Every registered hotel booking with its id and the load that first brought it."""
    booking_id = F.format_string("INN%05d", F.col("number") + recipe.HOTEL_ID_START)
    return registry.read(BOOKINGS).select(
        booking_id.alias("booking_id"), *recipe.HOTEL_SCHEMA.fieldNames(), "first_file_name", "first_received_at"
    )


def lasting_hotel_ids(spark: SparkSession, folder: str, registry_dir: str | None = None) -> DataFrame:
    """Give every hotel booking of the extract and of all deliveries an id, INN50000 and up, by
    order of arrival. With a ``registry_dir``, ids given before are kept, and only bookings that are
    new since the last run are numbered; without one, a new registry is begun."""
    registry = VersionedTables(spark, registry_dir or new_run_dir(spark, "hotel_ids"))
    if not registry.numbers():
        add_hotel_bookings(registry, extract_load(spark, folder))
    delivered = parse_hotel_feed(spark, folder)
    add_hotel_bookings(registry, delivered.withColumnsRenamed({"received_at": "first_received_at", "file_name": "first_file_name"}))
    return registered_bookings(registry)


def trace_merged_ids(spark: SparkSession, folder: str, registry_dir: str | None = None) -> DataFrame:
    """Where each booking id comes from: its source and the delivery that first brought it, NULL if
    the source's extract has it, and whether the other source uses the same id."""
    none = F.struct(F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("file_name"))
    delivered = parse_reservation_feed(spark, folder)
    hotel = lasting_hotel_ids(spark, folder, registry_dir)
    found = [
        tables.reservations(spark, folder).select(F.col("Booking_ID").alias("id"), none.alias("reservations")),
        delivered.select(F.col("Booking_ID").alias("id"), F.struct("received_at", "file_name").alias("reservations")),
        hotel.select(
            F.col("booking_id").alias("id"),
            F.struct(F.col("first_received_at").alias("received_at"), F.col("first_file_name").alias("file_name")).alias("hotel"),
        ),
    ]
    every = found[0].unionByName(found[1]).unionByName(found[2], allowMissingColumns=True).where("id IS NOT NULL")
    sources = (recipe.RESERVATIONS_SOURCE, recipe.HOTEL_SOURCE)
    per_id = every.groupBy("id").agg(*(F.min(source).alias(source) for source in sources))
    both = F.col(sources[0]).isNotNull() & F.col(sources[1]).isNotNull()
    rows = F.array_compact(F.array(*(
        F.when(F.col(source).isNotNull(), F.struct(
            F.lit(source).alias("source"), "id", F.col(source)["file_name"].alias("first_file_name"),
            F.col(source)["received_at"].alias("first_received_at"), both.alias("in_other_source"),
        )) for source in sources
    )))
    return per_id.select(F.inline(rows))


_HOTEL = recipe.HOTEL_SCHEMA.fieldNames()
_RECODED = ", ".join(
    {
        "booking_status": "CASE WHEN booking_status = 0 THEN 'Not_Canceled' ELSE 'Canceled' END AS booking_status",
        "arrival_month": f"CAST({MONTH_CASE.format(col='arrival_month')} AS INTEGER) AS arrival_month",
    }.get(name, name)
    for name in _HOTEL
)

# Bookings and the load that first brought each; which number a booking has within a load is open.
FIRST_LOADS_CTE = f"""
{FEED_CTE},
{CLEAN_HOTEL_CTE},
hotel_loads AS (
  SELECT *, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS TIMESTAMPTZ) AS received_at FROM clean_hotel
  UNION ALL
  SELECT {_RECODED}, file_name, received_at
  FROM (SELECT file_name, received_at, {typed_columns(fd.HOTEL_LAYOUT)} FROM hotel_lines WHERE reason IS NULL)),
first_loads AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(_HOTEL)} ORDER BY received_at NULLS FIRST, file_name) AS place
    FROM hotel_loads)
  WHERE place = 1)"""

FIRST_LOADS_SQL = f"""
WITH {FIRST_LOADS_CTE}
SELECT {', '.join(_HOTEL)}, file_name AS first_file_name, received_at AS first_received_at FROM first_loads
"""

TRACE_MERGED_IDS_SQL = f"""
WITH {FIRST_LOADS_CTE},
ids AS (
  SELECT 'hotel' AS source,
         'INN' || (49999 + row_number() OVER (ORDER BY received_at NULLS FIRST, file_name)) AS id, file_name, received_at
  FROM first_loads
  UNION ALL
  SELECT 'reservations', Booking_ID, NULL, NULL FROM guest_reservations
  UNION ALL
  SELECT 'reservations', f[1], file_name, received_at FROM reservations_lines WHERE reason IS NULL),
first_ids AS (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY received_at NULLS FIRST, file_name) AS place
  FROM ids WHERE id IS NOT NULL)
SELECT source, id, file_name AS first_file_name, received_at AS first_received_at,
       count(*) OVER (PARTITION BY id) > 1 AS in_other_source
FROM first_ids WHERE place = 1
"""
