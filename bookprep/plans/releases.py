"""Releases of the cleaned and merged bookings, each visible as a whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.operators import bookings as recipe
from bookprep.plans import feed, ids
from bookprep.plans.merge import REQUIRED_MERGED_COLUMNS
from bookprep.plans.sql_common import CLEAN_HOTEL_CTE, MONTH_CASE
from bookprep.plans.sql_feed import FEED_CTE, UPSERT_RESERVATION_FEED_SQL, typed_columns
from bookprep.session import new_run_dir
from bookprep.sources import feed as fd
from bookprep.sources import tables
from bookprep.sources.versions import ROWS, VersionedTables

OUTPUTS = ("reservations_cleaned", "hotel_cleaned", "merged")
#: Columns that no released row should leave empty. A merged row's flag never is.
REQUIRED = [c for c in REQUIRED_MERGED_COLUMNS if c != "is_canceled"]


def release_bookings(releases: VersionedTables, registry: VersionedTables, reservations: DataFrame, hotel: DataFrame | None = None) -> int:
    """Clean and merge both sources and write them as the next version; returns its number.

    ``hotel`` has the 13 columns of the hotel extract, of bookings that the registry holds: their
    ids are those of every other version. Without it, all bookings of the registry are released,
    which needs no search. The version becomes current when all three tables are complete, with the
    number of NULLs in each required column noted beside it."""
    columns = recipe.HOTEL_SCHEMA.fieldNames()
    draft = releases.draft()
    draft.write(OUTPUTS[0], recipe.clean_reservations(reservations), REQUIRED)
    numbered = ids.registered_bookings(registry).select("booking_id", *columns)
    if hotel is not None:
        # The registry holds each booking once; a hash finds it, and all columns decide.
        row, key = F.struct(*columns), F.xxhash64(*columns)
        wanted = recipe.dedup_hotel_bookings(hotel).select(key.alias("wanted"), row.alias("row"))
        known = numbered.select("*", key.alias("key"), row.alias("held"))
        numbered = known.join(wanted, (F.col("key") == F.col("wanted")) & F.col("held").eqNullSafe(F.col("row")), "left_semi")
    draft.write(OUTPUTS[1], numbered.select("booking_id", *columns), REQUIRED)
    draft.write(OUTPUTS[2], recipe.merge_cleaned(draft.read(OUTPUTS[0]), draft.read(OUTPUTS[1])), REQUIRED)
    return draft.publish()


def count_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many of two tables' different rows only the later one has, and only the earlier one."""
    columns = after.columns
    both = after.withColumn("later", F.lit(True)).unionByName(before.select(*columns).withColumn("later", F.lit(False)))
    sides = both.groupBy(*columns).agg(F.bool_or("later").alias("after"), F.bool_or(~F.col("later")).alias("before"))
    return tuple(sides.agg(F.expr("count_if(after AND NOT before)"), F.expr("count_if(before AND NOT after)")).first())


def describe_releases(releases: VersionedTables) -> DataFrame:
    """A row per version and table: its rows, how many are new or gone since the version before,
    the NULLs in required columns, and whether it is current. A hotel booking has one id in all
    versions and no other booking has it, so the ids alone tell which are new or gone."""
    rows, numbers = [], releases.numbers()
    for number in numbers:
        changes, about = [], releases.about(number)
        for name in OUTPUTS[:2]:
            if number - 1 not in numbers:
                # Cleaned tables hold each row once.
                changes.append((about[name]["counts"][ROWS], 0))
                continue
            tables_then = [releases.read(name, n) for n in (number - 1, number)]
            if name == OUTPUTS[1]:
                tables_then = [table.select("booking_id") for table in tables_then]
            changes.append(count_changes(*tables_then))
        changes.append(tuple(map(sum, zip(*changes, strict=True))))
        for name, (added, removed) in zip(OUTPUTS, changes, strict=True):
            counts = about[name]["counts"]
            violations = sum(counts[column] for column in REQUIRED)
            rows.append((number, name, counts[ROWS], added, removed, violations, number == numbers[-1]))
    return releases.spark.createDataFrame(
        rows, "version int, output string, row_count bigint, added bigint, removed bigint, violations bigint, is_current boolean"
    )


def release_booking_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Release the extracts' bookings, then those with the delivered feed added, and describe both
    versions. With an ``out_dir``, its earlier versions stay and two more are added."""
    out = out_dir or new_run_dir(spark, "booking_releases")
    releases, registry = VersionedTables(spark, f"{out}/releases"), VersionedTables(spark, f"{out}/ids")
    columns = recipe.HOTEL_SCHEMA.fieldNames()
    hotel = tables.hotel_bookings(spark, folder).select(*columns)
    # A new registry holds the bookings of these two releases and no others.
    others = bool(registry.numbers())
    ids.add_hotel_bookings(registry, ids.extract_load(spark, folder))
    release_bookings(releases, registry, tables.reservations(spark, folder), hotel if others else None)
    delivered = feed.current_typed(spark, folder, fd.HOTEL_LAYOUT, lineage=True)
    ids.add_hotel_bookings(registry, delivered.withColumnsRenamed({"received_at": "first_received_at", "file_name": "first_file_name"}))
    updated = feed.upsert_reservation_feed(spark, folder, f"{out}/reservations")
    release_bookings(releases, registry, updated, hotel.unionByName(delivered.select(*columns)) if others else None)
    return describe_releases(releases)


_HOTEL = ", ".join(recipe.HOTEL_SCHEMA.fieldNames())
_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in REQUIRED)
_WEEK = "CAST(weekofyear(try(make_date(arrival_year, arrival_month, arrival_date))) AS INTEGER)"
_RESERVATIONS = f"""
  SELECT DISTINCT Booking_ID, lead_time, arrival_year, arrival_month, {_WEEK} AS arrival_date_week_number,
         arrival_date AS arrival_date_day_of_month, stays_in_weekend_nights, stays_in_week_nights,
         market_segment_type, avg_price_per_room, booking_status"""

RELEASE_BOOKING_VERSIONS_SQL = f"""
WITH {FEED_CTE},
{CLEAN_HOTEL_CTE},
upserted AS (SELECT * FROM ({UPSERT_RESERVATION_FEED_SQL})),
r1 AS ({_RESERVATIONS} FROM guest_reservations),
r2 AS ({_RESERVATIONS} FROM upserted),
h1 AS (SELECT {_HOTEL} FROM clean_hotel),
h2 AS (
  SELECT {_HOTEL} FROM clean_hotel
  UNION
  SELECT {_HOTEL} FROM (
    SELECT * REPLACE (CASE WHEN booking_status = 0 THEN 'Not_Canceled' ELSE 'Canceled' END AS booking_status,
                      CAST({MONTH_CASE.format(col='arrival_month')} AS INTEGER) AS arrival_month)
    FROM (SELECT {typed_columns(fd.HOTEL_LAYOUT)} FROM hotel_lines JOIN current_delivery USING (file_name, received_at)
          WHERE reason IS NULL))),
single AS (
  SELECT 1 AS version, 'reservations_cleaned' AS output, count(*) AS row_count, count(*) AS added, 0 AS removed, {_NULLS} AS violations FROM r1
  UNION ALL SELECT 1, 'hotel_cleaned', count(*), count(*), 0, {_NULLS} FROM h1
  UNION ALL SELECT 2, 'reservations_cleaned', count(*), (SELECT count(*) FROM (FROM r2 EXCEPT FROM r1)),
                   (SELECT count(*) FROM (FROM r1 EXCEPT FROM r2)), {_NULLS} FROM r2
  UNION ALL SELECT 2, 'hotel_cleaned', count(*), (SELECT count(*) FROM (FROM h2 EXCEPT FROM h1)),
                   (SELECT count(*) FROM (FROM h1 EXCEPT FROM h2)), {_NULLS} FROM h2)
SELECT *, version = 2 AS is_current FROM single
UNION ALL
SELECT version, 'merged', sum(row_count), sum(added), sum(removed), sum(violations), version = 2 FROM single GROUP BY version
"""
