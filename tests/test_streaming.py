"""The feed stream: split deliveries, a stop and restart, and replayed rows."""

import os
from datetime import datetime

import pyarrow.parquet as pq

from bookprep.plans import feed
from bookprep.streaming import feed_stream as fs


def _write_parts(table, folder, groups, start):
    for i, names in enumerate(groups, start=start):
        part = table.filter(
            __import__("pyarrow.compute", fromlist=["is_in"]).is_in(table["file_name"], value_set=__import__("pyarrow").array(names))
        )
        pq.write_table(part, os.path.join(folder, f"booking_feed-{i:03d}.parquet"))


def test_stream_restart_and_replay(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(sf0001, "booking_feed.parquet"))
    names = sorted(set(table["file_name"].to_pylist()))
    half = len(names) // 2
    state = str(tmp_path / "state")
    _write_parts(table, str(landing), [[n] for n in names[:half]], 0)
    fs.run_feed_stream(fs.read_feed_stream(spark, str(landing), max_files_per_trigger=1), state)
    # The rest arrives after a stop, together with a replay of everything delivered so far.
    _write_parts(table, str(landing), [[n] for n in names[half:]] + [names[:half]], half)
    fs.run_feed_stream(fs.read_feed_stream(spark, str(landing), max_files_per_trigger=2), state)

    ingested = [(r.file_name, r.received_at, r.line_no) for r in fs.ingested_rows(spark, state).collect()]
    assert len(ingested) == len(set(ingested))
    expected = {(r.file_name, r.received_at, r.line_no) for r in feed.parse_hotel_feed(spark, sf0001).collect()}
    expected |= {(r.file_name, r.received_at, r.line_no) for r in feed.parse_reservation_feed(spark, sf0001).collect()}
    assert set(ingested) == expected

    cancellations = {(r.source, r.arrival_year, r.arrival_month): (r.bookings, r.cancelled) for r in fs.current_cancellations(spark, state).collect()}
    assert sum(b for b, _ in cancellations.values()) == feed.feed_incremental_load(spark, sf0001).count()

    daily = fs.daily_receipts(spark, state).collect()
    assert sum(r.deliveries for r in daily) == table.select(["file_name", "received_at"]).to_pandas().drop_duplicates().shape[0]
    assert sum(r.malformed_lines for r in daily) == feed.feed_quarantine(spark, sf0001).count()


def test_lines_are_parsed_once_and_a_delivery_can_span_batches(spark, tmp_path, monkeypatch):
    parsed, distinct_feed = spark.sparkContext.accumulator(0), fs.fd.distinct_feed

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    def counting(feed):
        lines = distinct_feed(feed)
        return lines.mapInArrow(counted, lines.schema)

    monkeypatch.setattr(fs.fd, "distinct_feed", counting)
    # Made up for the test: delivered lines, with repeats, a file of no source and a later delivery.
    a, other = "customer-reservations-2018-01-02-000001.csv", "notes.csv"
    first, later = datetime(2018, 1, 3, 8), datetime(2018, 1, 9, 7)

    def line(name, number, received, status):
        return name, number, received, f"INN9000{number},1,2,10,2018,1,5,Online,80.00,{status}"

    batches = [
        [line(a, 2, first, "Canceled"), line(a, 2, first, "Canceled"), line(other, 2, first, "Canceled")],
        [line(a, 3, first, "Not_Canceled"), line(a, 2, first, "Canceled")],
        [line(other, 3, first, "Canceled")],
        [line(a, 2, later, "Not_Canceled")],
        [line(a, 4, first, "Canceled")],
    ]
    found, state = [], str(tmp_path)
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")
        for _ in range(2 if number == 1 else 1):  # The second one is replayed.
            fs.process_batch(batch, number, state, {fs.CANCELLATIONS})
        found.append([(row.bookings, row.cancelled) for row in fs.current_cancellations(spark, state).collect()])
    assert found == [[(1, 1)], [(2, 1)], [(2, 1)], [(1, 0)], [(1, 0)]]
    # A file of no source is parsed only along with others; the replayed batch counts twice.
    assert parsed.value == 2 + 2 * 2 + 0 + 1 + 1
