"""Streaming ingest of the booking feed with exactly-once, restartable outputs.

The feed is read as a file stream. Each micro-batch goes through ``foreachBatch``:

1. exact repeats are dropped within the batch and against rows seen by earlier batches (the
   ``seen`` table, partitioned by receipt date and batch id, so the check reads only the
   receipt dates present in the batch);
2. every output is written with a dynamic partition overwrite keyed by the batch id or by a
   business key, so a batch replayed after a restart rewrites exactly what it wrote before.

Together with the stream checkpoint this gives exactly-once results without unbounded
in-memory state: late rows (old receipt times arriving late) are included, not dropped.

Outputs under the state folder: ``seen`` (distinct lines with their classification),
``hotel_rows`` and ``reservation_rows`` (typed well-formed lines), ``quarantine``,
``deliveries``, ``daily_receipts`` (per receipt day and source) and ``file_counts``
(bookings and cancellations of each file's current delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.functions.codes import CANCELED, month_name_to_number
from bookprep.functions.dates import utc_date
from bookprep.session import ensure_checkpoint_dir, new_run_dir
from bookprep.sources import feed as fd
from bookprep.sources.partitions import path_exists, replace_rows, write_partitions
from bookprep.sources.tables import FEED


def read_feed_stream(
    spark: SparkSession, directory: str, table: str = FEED, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed table files ``<directory>/<table>*.parquet`` as a stream, with the schema taken
    from the files' footers (no inference pass)."""
    pattern = f"{directory.rstrip('/')}/{table}{{.parquet,-*.parquet}}"
    schema = spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _typed_with_line(rows: DataFrame, layout: fd.Layout) -> DataFrame:
    return fd.typed_rows(rows.where(F.col("source") == layout.source), layout, with_line=True)


def _file_counts(rows: DataFrame) -> DataFrame:
    """Bookings and cancellations per (file, source, arrival year, month) of well-formed lines."""
    hotel = _typed_with_line(rows, fd.HOTEL_LAYOUT).select(
        "file_name", F.lit("hotel").alias("source"), "arrival_year",
        month_name_to_number(F.col("arrival_month")).alias("arrival_month"),
        (~F.col("booking_status").eqNullSafe(F.lit(0))).alias("cancelled"),
    )
    res = _typed_with_line(rows, fd.RESERVATION_LAYOUT).select(
        "file_name", F.lit("reservations").alias("source"), "arrival_year", "arrival_month",
        F.col("booking_status").eqNullSafe(F.lit(CANCELED)).alias("cancelled"),
    )
    return hotel.unionByName(res).groupBy("file_name", "source", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if("cancelled").alias("cancelled")
    )


INGEST = "ingest"
RECEIPTS = "receipts"
CANCELLATIONS = "cancellations"
ALL_OUTPUTS = frozenset({INGEST, RECEIPTS, CANCELLATIONS})


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, outputs=ALL_OUTPUTS) -> None:
    """Apply one micro-batch to the state folder; safe to repeat for the same ``batch_id``.
    ``outputs`` picks which results to maintain besides the ``seen`` table: typed rows and
    quarantine (``INGEST``), the daily monitor (``RECEIPTS``), current counts
    (``CANCELLATIONS``)."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    seen_path = f"{state_dir}/seen"
    # The dates come from two columns of the raw rows, so that the lines are parsed only once.
    known = batch.where(fd.source_of(F.col("file_name")).isNotNull())
    dates = [r[0] for r in known.select(utc_date(F.col("received_at"))).distinct().collect()]
    if not dates:
        return
    lines = fd.distinct_feed(batch).where(F.col("source").isNotNull())
    lines = lines.withColumn("receipt_date", utc_date(F.col("received_at")))
    if path_exists(spark, seen_path):
        earlier = spark.read.parquet(seen_path).where(
            F.col("receipt_date").isin(dates) & (F.col("batch_id") < batch_id)
        )
        lines = lines.join(earlier.select(*fd.KEYS), on=fd.KEYS, how="left_anti")
    new = lines.withColumn("batch_id", F.lit(batch_id)).checkpoint()
    seen_cols = [*fd.KEYS, "source", "text", "fields", "reason", "receipt_date", "batch_id"]
    write_partitions(new.select(*seen_cols), seen_path, ["receipt_date", "batch_id"])

    if INGEST in outputs:
        for layout, name in ((fd.HOTEL_LAYOUT, "hotel_rows"), (fd.RESERVATION_LAYOUT, "reservation_rows")):
            rows = _typed_with_line(new, layout).withColumn("batch_id", F.lit(batch_id))
            write_partitions(rows, f"{state_dir}/{name}", ["batch_id"])
        bad = new.where(F.col("reason").isNotNull()).select(
            "file_name", "received_at", "line_no", F.col("text").alias("line"), "reason", "batch_id"
        )
        write_partitions(bad, f"{state_dir}/quarantine", ["batch_id"])

    if RECEIPTS in outputs:
        seen_now = spark.read.parquet(seen_path).where(F.col("receipt_date").isin(dates))
        daily = seen_now.groupBy("receipt_date", "source").agg(
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("file_name", "received_at").alias("deliveries"),
            F.count_if(F.col("line_no") > 1).alias("data_lines"),
            F.count_if((F.col("line_no") > 1) & F.col("reason").isNotNull()).alias("malformed_lines"),
        )
        write_partitions(daily, f"{state_dir}/daily_receipts", ["receipt_date"])

    if CANCELLATIONS in outputs:
        _update_file_counts(spark, new, state_dir, seen_path, batch_id)


def _update_file_counts(spark: SparkSession, new: DataFrame, state_dir: str, seen_path: str, batch_id: int) -> None:
    """Recount bookings and cancellations of every file the batch touched, from that file's
    newest delivery so far (whose lines may span several batches). Only lines of other batches
    are looked up among those seen; this batch's are at hand."""
    deliveries = new.select("file_name", "received_at", "receipt_date").distinct().withColumn("batch_id", F.lit(batch_id))
    write_partitions(deliveries, f"{state_dir}/deliveries", ["batch_id"])
    stored = spark.read.parquet(f"{state_dir}/deliveries")
    touched = stored.where(F.col("batch_id") == batch_id).select("file_name").distinct()
    all_deliveries = stored.join(touched, on="file_name", how="left_semi")
    newest = all_deliveries.groupBy("file_name").agg(F.max("received_at").alias("received_at")).checkpoint()
    newest_dates = [r[0] for r in newest.select(utc_date(F.col("received_at"))).distinct().collect()]
    needed = ["file_name", "received_at", "line_no", "source", "text", "fields", "reason"]
    others = spark.read.parquet(seen_path).where(F.col("receipt_date").isin(newest_dates) & (F.col("batch_id") != batch_id))
    current = new.select(*needed).unionByName(others.select(*needed)).join(
        newest, on=["file_name", "received_at"], how="left_semi"
    )
    counts = _file_counts(current)
    # A marker row (source NULL) per touched file keeps its partition rewritten even when its
    # newest delivery has no well-formed line.
    markers = newest.select(
        "file_name", *[F.lit(None).cast(f.dataType).alias(f.name) for f in counts.schema.fields[1:]]
    )
    counts = counts.unionByName(markers).withColumn("business_date", fd.business_date(F.col("file_name")))
    replace_rows(
        spark, f"{state_dir}/file_counts", counts, newest, ["file_name"], "business_date",
        fd.business_date(F.col("file_name")),
    )


def run_feed_stream(stream: DataFrame, state_dir: str, outputs=ALL_OUTPUTS) -> None:
    """Consume everything available in ``stream`` and stop; a later call with the same
    ``state_dir`` (and the same ``outputs``) resumes from the stream checkpoint kept there."""
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir, outputs))
        .option("checkpointLocation", f"{state_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Well-formed lines of both sources ingested so far, one per feed row."""
    frames = []
    for layout, name in ((fd.HOTEL_LAYOUT, "hotel_rows"), (fd.RESERVATION_LAYOUT, "reservation_rows")):
        path = f"{state_dir}/{name}"
        if path_exists(spark, path):
            frames.append(
                spark.read.parquet(path).select(
                    F.lit(layout.source).alias("source"), "file_name", "received_at", "line_no", "line"
                )
            )
    if not frames:
        return spark.createDataFrame(
            [], "source string, file_name string, received_at timestamp, line_no bigint, line string"
        )
    return frames[0].unionByName(frames[1]) if len(frames) > 1 else frames[0]


def daily_receipts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files, deliveries, data lines and malformed lines per receipt day and source."""
    path = f"{state_dir}/daily_receipts"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "receipt_date date, source string, files bigint, deliveries bigint, data_lines bigint, malformed_lines bigint"
        )
    return spark.read.parquet(path).select(
        "receipt_date", "source", "files", "deliveries", "data_lines", "malformed_lines"
    )


def current_cancellations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Bookings and cancellations per source and arrival year-month over each file's current
    delivery."""
    path = f"{state_dir}/file_counts"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "source string, arrival_year int, arrival_month int, bookings bigint, cancelled bigint"
        )
    counts = spark.read.parquet(path).where(F.col("source").isNotNull())
    return counts.groupBy("source", "arrival_year", "arrival_month").agg(
        F.sum("bookings").cast("long").alias("bookings"), F.sum("cancelled").cast("long").alias("cancelled")
    )


def _stream_folder(spark: SparkSession, folder: str, outputs) -> str:
    state_dir = new_run_dir(spark, "feed_stream")
    run_feed_stream(read_feed_stream(spark, folder), state_dir, frozenset(outputs))
    return state_dir


def feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed table into typed per-source rows and return what was ingested."""
    return ingested_rows(spark, _stream_folder(spark, folder, {INGEST}))


def feed_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed table and return the per-day delivery monitor."""
    return daily_receipts(spark, _stream_folder(spark, folder, {RECEIPTS}))


def feed_stream_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed table and return bookings and cancellations of current file content."""
    return current_cancellations(spark, _stream_folder(spark, folder, {CANCELLATIONS}))
