"""Jobs over the delivered booking feed: parsing, quarantine, schema checks, delivery audits,
incremental loading, upserts and the merge of the feed's current content."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.functions.dates import hours_since_utc_midnight, utc_date
from bookprep.operators import bookings as recipe
from bookprep.operators import integrate
from bookprep.session import ensure_checkpoint_dir, job_dir, new_run_dir
from bookprep.sources import csv, tables
from bookprep.sources.partitions import parquet_files, path_exists
from bookprep.sources.versions import VersionedTables
from bookprep.operators.skew import salted_join
from bookprep.sources import feed as fd


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return fd.distinct_feed(tables.booking_feed(spark, folder))


def _layout_lines(spark: SparkSession, folder: str, layout: fd.Layout, current_only: bool = False) -> DataFrame:
    """Parsed lines of one layout's files; the file-name prefix filter reaches the Parquet scan,
    and with ``current_only`` superseded deliveries are dropped before anything is parsed."""
    raw = tables.booking_feed(spark, folder).where(F.col("file_name").startswith(layout.prefix))
    if current_only:
        raw = fd.current_lines(raw)
    return fd.distinct_feed(raw)


def parse_hotel_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hotel rows of every delivery, with file name, receipt time and line number."""
    lines = _layout_lines(spark, folder, fd.HOTEL_LAYOUT)
    return fd.typed_rows(fd.classify(lines, fd.HOTEL_LAYOUT), fd.HOTEL_LAYOUT)


def parse_reservation_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reservation rows of every delivery, with file name, receipt time and line number."""
    lines = _layout_lines(spark, folder, fd.RESERVATION_LAYOUT)
    return fd.typed_rows(fd.classify(lines, fd.RESERVATION_LAYOUT), fd.RESERVATION_LAYOUT)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed data line of every delivery with the reason it was rejected."""
    return fd.quarantine(_lines(spark, folder))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of each delivered layout, inferred from the well-formed lines' values, with the names in
    the latest header. A layout without a delivery has no rows."""
    lines = _lines(spark, folder)
    latest = F.max_by("column_name", F.struct("received_at", "file_name")).alias("column_name")
    names = fd.header_columns(lines).groupBy("source", "position").agg(latest)
    types = fd.inferred_types(lines, fd.HOTEL_LAYOUT).unionByName(fd.inferred_types(lines, fd.RESERVATION_LAYOUT))
    return types.drop("column_name").join(names, ["source", "position"]).select("source", "position", "column_name", "inferred_type")


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered headers against the extract tables' layouts: per source and column name, the
    expected position and table type, how many deliveries carry the column and how many at the
    expected position, and the type inferred from the delivered values."""
    lines = _lines(spark, folder)
    expected_rows = []
    for layout, name in ((fd.HOTEL_LAYOUT, tables.HOTEL), (fd.RESERVATION_LAYOUT, tables.RESERVATIONS)):
        table_schema = tables.read_table(spark, folder, name).schema
        for pos, field in enumerate(table_schema.fields, start=1):
            expected_rows.append((layout.source, field.name, pos, field.dataType.simpleString()))
    expected = spark.createDataFrame(
        expected_rows, "source string, column_name string, expected_position int, table_type string"
    )
    headers = fd.header_columns(lines)
    per_delivery = headers.join(F.broadcast(expected), on=["source", "column_name"], how="left").groupBy(
        "source", "column_name", "file_name", "received_at"
    ).agg(F.max((F.col("position") == F.col("expected_position")).cast("int")).alias("__same"))
    delivered = per_delivery.groupBy("source", "column_name").agg(
        F.count(F.lit(1)).alias("deliveries_with_column"),
        F.coalesce(F.sum("__same"), F.lit(0)).cast("long").alias("deliveries_same_position"),
    )
    inferred = infer_feed_schema(spark, folder).select("source", "column_name", "inferred_type")
    both = expected.join(delivered, on=["source", "column_name"], how="full_outer")
    out = both.join(inferred.join(delivered.select("source", "column_name"), on=["source", "column_name"]),
                    on=["source", "column_name"], how="left")
    return out.select(
        "source", "column_name", "expected_position", "table_type",
        F.coalesce("deliveries_with_column", F.lit(0)).cast("long").alias("deliveries_with_column"),
        F.coalesce("deliveries_same_position", F.lit(0)).cast("long").alias("deliveries_same_position"),
        "inferred_type",
    )


def late_deliveries(spark: SparkSession, folder: str, max_hours: float = 168.0) -> DataFrame:
    """Files whose first delivery arrived more than ``max_hours`` after the start (00:00 UTC) of
    the business date in their name, with the number of deliveries."""
    feed = tables.booking_feed(spark, folder).select("file_name", "received_at")
    per_file = feed.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"),
        F.count_distinct("received_at").alias("deliveries"),
    )
    out = per_file.withColumn("business_date", fd.business_date(F.col("file_name")))
    out = out.withColumn("hours_late", hours_since_utc_midnight(F.col("first_received_at"), F.col("business_date")))
    return out.where(F.col("hours_late") > max_hours).select(
        "file_name", "business_date", "first_received_at", "hours_late", "deliveries"
    )


LATE_DELIVERIES_SQL = """
WITH f AS (
  SELECT file_name, min(received_at) AS first_received_at, count(DISTINCT received_at) AS deliveries,
         CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-\\d+\\.csv$', 1) AS DATE) AS business_date
  FROM booking_feed GROUP BY file_name)
SELECT file_name, business_date, first_received_at,
       (epoch_us(first_received_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600e6 AS hours_late,
       deliveries
FROM f WHERE (epoch_us(first_received_at) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600e6 > 168
"""


def redelivered_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For files delivered more than once, the line numbers whose text differs between the first
    and the latest delivery, including lines only one of them has. A byte-order mark that comes
    or goes is a change; a carriage return at the end of a line is none."""
    lines = _lines(spark, folder).select("file_name", "received_at", "line_no", fd.strip_return(F.col("line")).alias("text"))
    spans = lines.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("latest_received_at"),
    ).where(F.col("first_received_at") < F.col("latest_received_at"))
    first = salted_join(
        lines, spans.select("file_name", F.col("first_received_at").alias("received_at")),
        on=["file_name", "received_at"], spread_by=[F.col("line_no")], how="left_semi",
    ).select("file_name", "line_no", F.col("text").alias("first_line"))
    latest = salted_join(
        lines, spans.select("file_name", F.col("latest_received_at").alias("received_at")),
        on=["file_name", "received_at"], spread_by=[F.col("line_no")], how="left_semi",
    ).select("file_name", "line_no", F.col("text").alias("latest_line"))
    compared = first.join(latest, on=["file_name", "line_no"], how="full_outer")
    changed = compared.where(~F.col("first_line").eqNullSafe(F.col("latest_line")))
    return changed.join(spans, on="file_name").select(
        "file_name", "line_no", "first_received_at", "latest_received_at", "first_line", "latest_line"
    )


REDELIVERED_FILE_CHANGES_SQL = """
WITH l AS (
  SELECT DISTINCT file_name, received_at, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM booking_feed),
s AS (SELECT file_name, min(received_at) AS f, max(received_at) AS t FROM l GROUP BY file_name HAVING min(received_at) < max(received_at)),
a AS (SELECT l.file_name, line_no, text FROM l JOIN s ON l.file_name = s.file_name AND l.received_at = s.f),
b AS (SELECT l.file_name, line_no, text FROM l JOIN s ON l.file_name = s.file_name AND l.received_at = s.t)
SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(a.line_no, b.line_no) AS line_no,
       s.f AS first_received_at, s.t AS latest_received_at, a.text AS first_line, b.text AS latest_line
FROM a FULL OUTER JOIN b ON a.file_name = b.file_name AND a.line_no = b.line_no
JOIN s ON s.file_name = coalesce(a.file_name, b.file_name)
WHERE a.text IS DISTINCT FROM b.text
"""


def current_typed(spark: SparkSession, folder: str, layout: fd.Layout, lineage: bool = False) -> DataFrame:
    """Well-formed, typed rows of each file's latest delivery for one layout."""
    lines = _layout_lines(spark, folder, layout, current_only=True)
    return fd.typed_rows(fd.classify(lines, layout), layout, lineage=lineage)


def merge_feed(reservations: DataFrame, hotel: DataFrame) -> DataFrame:
    """The booking clean-and-merge applied to typed feed rows (lineage dropped): exact duplicates
    are removed per source, so equal lines from different files count once."""
    return recipe.merge_bookings(reservations, hotel)


def merge_current_feed(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Clean and merge the current content of the delivered files, write it as headered CSV
    (replacing an earlier run's output) and return the merged rows.

    The merged rows are checkpointed into the shared folder first, so the write and the
    returned frame reuse one computation instead of parsing the feed twice."""
    ensure_checkpoint_dir(spark)
    merged = merge_feed(
        current_typed(spark, folder, fd.RESERVATION_LAYOUT), current_typed(spark, folder, fd.HOTEL_LAYOUT)
    ).checkpoint()
    out = output_dir or job_dir(spark, "merge_current_feed", folder)
    csv.csv_export(merged, f"{out}/merged_feed_bookings")
    return merged


def latest_feed_rows_per_id(feed_rows: DataFrame) -> DataFrame:
    """One feed row per Booking_ID: the latest receipt, then the greatest file name, then the
    greatest line number. A max over a struct, partial on the map side."""
    prefer = [F.col("received_at"), F.col("file_name"), F.col("line_no")]
    chosen = integrate.keep_one_per_key(feed_rows, ["Booking_ID"], prefer=prefer)
    return chosen.select(*recipe.RESERVATION_SCHEMA.fieldNames())


def apply_reservation_feed(table: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Feed rows replace table rows with the same Booking_ID; new ids are added; table rows
    are deduplicated exactly. Applying the same feed again changes nothing."""
    return integrate.upsert_by_key(table, latest_feed_rows_per_id(feed_rows), "Booking_ID")


RESERVATIONS = "reservations"


def upsert_table_in_place(reservations: VersionedTables, feed_rows: DataFrame) -> DataFrame:
    """Merge the feed into the reservation table and return it. The merged rows are written beside
    the rows there and take their place at once, so a stop loses nothing."""
    draft = reservations.draft()
    draft.write(RESERVATIONS, apply_reservation_feed(reservations.read(RESERVATIONS), feed_rows))
    draft.publish()
    return reservations.read(RESERVATIONS)


def upsert_reservation_feed(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Apply the current reservation feed to the reservation table kept in ``table_dir``, by default
    a new one, and return the table. The table begins as the Parquet files that lie in the folder,
    if any, which stay as they are; else as the reservation extract."""
    path = table_dir or new_run_dir(spark, "reservations")
    reservations = VersionedTables(spark, path)
    if not reservations.numbers():
        draft = reservations.draft()
        earlier = parquet_files(spark, path)
        draft.write(RESERVATIONS, spark.read.parquet(*earlier) if earlier else tables.reservations(spark, folder))
        draft.publish()
    return upsert_table_in_place(reservations, current_typed(spark, folder, fd.RESERVATION_LAYOUT, lineage=True))


# ---------------------------------------------------------------------------------------------
# Incremental loading of deliveries into current tables.


def load_feed_run(feed: DataFrame, state_dir: str, max_deliveries: int | None = None) -> int:
    """One run of the incremental load: take up to ``max_deliveries`` unprocessed deliveries in
    receipt order, add their rows to the typed hotel and reservation tables and their malformed
    lines to the quarantine table, and last record them in the delivery log.

    Every run writes to folders of its own and changes nothing that is there. Readers take only
    rows of logged runs, so a run stopped at any point leaves no trace and is done again.
    Returns the number of deliveries processed (0 when nothing is pending)."""
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    log_path, run = f"{state_dir}/delivery_log", uuid.uuid4().hex
    keys = ["file_name", "received_at"]
    deliveries = feed.select(*keys).distinct()
    if path_exists(spark, log_path):
        deliveries = deliveries.join(spark.read.parquet(log_path), on=keys, how="left_anti")
    pending = deliveries.orderBy("received_at", "file_name")
    batch = (pending.limit(max_deliveries) if max_deliveries else pending).checkpoint()
    processed = batch.count()
    if processed == 0:
        return 0
    # Only this run's deliveries are parsed, once: their raw rows are picked out first.
    raw = salted_join(feed, batch, on=keys, spread_by=[F.col("line_no")], how="left_semi")
    lines = fd.distinct_feed(raw).checkpoint()
    for layout in fd.LAYOUTS:
        typed = fd.typed_rows(fd.classify(lines, layout), layout, with_line=True)
        typed.write.parquet(f"{state_dir}/loaded_{layout.source}/run={run}")
    fd.quarantine(lines).write.parquet(f"{state_dir}/quarantine/run={run}")
    # One file, which appears as a whole.
    batch.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(log_path)
    return processed


def current_feed_tables(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current content of every loaded file: one row per (file_name, line_no) well-formed line
    of its newest logged delivery, with the receipt time and line text."""
    if not path_exists(spark, f"{state_dir}/delivery_log"):
        return spark.createDataFrame([], "file_name string, line_no bigint, received_at timestamp, line string")
    log = spark.read.parquet(f"{state_dir}/delivery_log")
    newest = log.groupBy("file_name").agg(F.max(F.struct("received_at", "run")).alias("last")).select("file_name", "last.*")
    frames = [
        spark.read.parquet(f"{state_dir}/loaded_{layout.source}").select("file_name", "line_no", "received_at", "line", "run")
        for layout in fd.LAYOUTS
    ]
    rows = salted_join(
        frames[0].unionByName(frames[1]), newest, on=["file_name", "received_at", "run"], spread_by=[F.col("line_no")], how="left_semi"
    )
    return rows.select("file_name", "line_no", "received_at", "line")


def feed_incremental_load(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Load the feed into a fresh state folder in about ``runs`` runs (each resuming from the
    delivery log of the previous one) and return the resulting current content."""
    state_dir = new_run_dir(spark, "feed_load")
    feed = tables.booking_feed(spark, folder)
    total = feed.select("file_name", "received_at").distinct().count()
    per_run = max(1, math.ceil(total / max(1, runs)))
    while load_feed_run(feed, state_dir, per_run):
        pass
    return current_feed_tables(spark, state_dir)


def feed_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late files arrive: per source and whole days from the business date in the file name
    to the file's first receipt (UTC), the number of files and of deliveries, and how many of
    those files were delivered more than once."""
    feed = tables.booking_feed(spark, folder).select("file_name", "received_at")
    per_file = feed.groupBy("file_name").agg(
        F.min("received_at").alias("__first"), F.count_distinct("received_at").alias("__deliveries")
    )
    per_file = per_file.select(
        fd.source_of(F.col("file_name")).alias("source"),
        F.datediff(utc_date(F.col("__first")), fd.business_date(F.col("file_name"))).alias("lag_days"),
        "__deliveries",
    )
    return per_file.groupBy("source", "lag_days").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("__deliveries").cast("long").alias("deliveries"),
        F.count_if(F.col("__deliveries") > 1).alias("redelivered_files"),
    )


FEED_DELIVERY_LAG_SQL = """
WITH f AS (
  SELECT file_name, min(received_at) AS first_at, count(DISTINCT received_at) AS deliveries
  FROM booking_feed GROUP BY file_name),
g AS (
  SELECT CASE WHEN starts_with(file_name, 'hotel-booking-') THEN 'hotel'
              WHEN starts_with(file_name, 'customer-reservations-') THEN 'reservations' END AS source,
         CAST(date_diff('day', TRY_CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-\\d+\\.csv$', 1) AS DATE),
                        CAST(timezone('UTC', first_at) AS DATE)) AS INTEGER) AS lag_days,
         deliveries
  FROM f)
SELECT source, lag_days, count(*) AS files, sum(deliveries)::BIGINT AS deliveries,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_files
FROM g GROUP BY ALL
"""
