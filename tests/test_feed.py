"""Feed jobs against the plain-Python reading of the same rules, plus load and upsert laws."""

import os

import pytest

from bookprep.plans import feed
from tests import feed_rules as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _path(folder):
    return os.path.join(folder, "booking_feed.parquet")


def _key(r):
    return (r.file_name, r.received_at, r.line_no)


@pytest.mark.parametrize(
    "job,layout", [(feed.parse_hotel_feed, ref.HOTEL), (feed.parse_reservation_feed, ref.RESERVATIONS)]
)
def test_parse_matches_rules(spark, folder, job, layout):
    good, _ = ref.parse(_path(folder), layout)
    got = {_key(r): tuple(r)[3:] for r in job(spark, folder).collect()}
    assert got == good


def test_quarantine_matches_rules(spark, folder):
    expected = {}
    for layout in (ref.HOTEL, ref.RESERVATIONS):
        expected.update(ref.parse(_path(folder), layout)[1])
    got = {_key(r): r.reason for r in feed.feed_quarantine(spark, folder).collect()}
    assert got == expected


def test_incremental_load_matches_one_shot(spark, folder):
    got = {(r.file_name, r.received_at, r.line_no) for r in feed.feed_incremental_load(spark, folder, runs=3).collect()}
    assert got == ref.current(_path(folder))


def test_incremental_load_resumes_without_repeats(spark, sf0001, tmp_path):
    from bookprep.sources import tables

    state = str(tmp_path / "state")
    feed_df = tables.booking_feed(spark, sf0001)
    assert feed.load_feed_run(feed_df, state, max_deliveries=2) == 2
    first = feed.current_feed_tables(spark, state).count()
    while feed.load_feed_run(feed_df, state, max_deliveries=2):
        pass
    assert feed.load_feed_run(feed_df, state) == 0
    final = {(r.file_name, r.received_at, r.line_no) for r in feed.current_feed_tables(spark, state).collect()}
    assert 0 < first <= len(final)
    assert final == ref.current(_path(sf0001))


def _tiny_feed(spark):
    import datetime as dt

    # Made-up delivered lines for the test: file A arrives with two bookings, then again with
    # only a malformed line; file B arrives once.
    header = "Booking_ID,stays_in_weekend_nights,stays_in_week_nights,lead_time,arrival_year,arrival_month,arrival_date,market_segment_type,avg_price_per_room,booking_status"
    a = "customer-reservations-2018-01-02-000001.csv"
    b = "customer-reservations-2018-01-03-000002.csv"
    t1, t2, t3 = dt.datetime(2018, 1, 3, 8), dt.datetime(2018, 1, 4, 9), dt.datetime(2018, 1, 9, 7)
    rows = [
        (a, 1, t1, header), (a, 2, t1, "INN90001,1,2,10,2018,1,5,Online,80.00,Canceled"),
        (a, 3, t1, "INN90002,0,1,3,2018,1,6,Offline,70.00,Not_Canceled"),
        (b, 1, t2, header), (b, 2, t2, "INN90003,2,2,1,2018,2,1,Online,90.00,Not_Canceled"),
        (a, 1, t3, header), (a, 2, t3, "INN90001,1,2,n/a,2018,1,5,Online,80.00,Canceled"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string")


def test_empty_redelivery_replaces_file_rows(spark, tmp_path):
    feed_df = _tiny_feed(spark)
    state = str(tmp_path / "state")
    while feed.load_feed_run(feed_df, state, max_deliveries=1):
        pass
    current = {(r.file_name[-10:], r.line_no) for r in feed.current_feed_tables(spark, state).collect()}
    assert current == {("000002.csv", 2)}


def test_empty_redelivery_in_stream(spark, tmp_path):
    from bookprep.streaming import feed_stream as fs

    landing = tmp_path / "landing"
    feed_df = _tiny_feed(spark)
    feed_df.where("received_at < '2018-01-05'").coalesce(1).write.parquet(str(landing / "booking_feed-000.parquet"))
    state = str(tmp_path / "state")
    fs.run_feed_stream(fs.read_feed_stream(spark, str(landing)), state)
    assert sum(r.bookings for r in fs.current_cancellations(spark, state).collect()) == 3
    feed_df.where("received_at > '2018-01-05'").coalesce(1).write.parquet(str(landing / "booking_feed-001.parquet"))
    fs.run_feed_stream(fs.read_feed_stream(spark, str(landing)), state)
    assert sum(r.bookings for r in fs.current_cancellations(spark, state).collect()) == 1


def test_a_byte_order_mark_that_appears_is_a_change(spark, tmp_path):
    from datetime import datetime

    from bookprep.plans import feed

    # Made up for the test: the second delivery adds a byte-order mark and carriage returns.
    name, first, second = "hotel-booking-2024-01-01-000001.csv", datetime(2024, 1, 2), datetime(2024, 1, 3)
    rows = [(name, 1, first, "a,b"), (name, 2, first, "1,2"), (name, 1, second, "﻿a,b\r"), (name, 2, second, "1,2\r")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, received_at timestamp, line string").write.parquet(
        f"{tmp_path}/booking_feed.parquet"
    )
    changes = feed.redelivered_file_changes(spark, str(tmp_path)).collect()
    assert [(row.line_no, row.first_line, row.latest_line) for row in changes] == [(1, "a,b", "﻿a,b")]
