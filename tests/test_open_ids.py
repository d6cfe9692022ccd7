"""Jobs whose id assignment is open: rows match the SQL statement apart from ids, and the ids
are exactly the dense range, each used once, the same on every run."""

from collections import Counter

import pytest

from bookprep.plans import feed, merge, models
from bookprep.plans.sql_common import MERGED_CTE
from tests.compare import _norm, assert_same_rows, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _hotel_ids(ids):
    return sorted(int(i[3:]) for i in ids)


def test_clean_hotel_bookings(spark, folder):
    rows = merge.clean_hotel_bookings(spark, folder).collect()
    _, expected = duckdb_rows(folder, f"WITH {MERGED_CTE} SELECT * FROM clean_hotel")
    assert_same_rows([tuple(r)[1:] for r in rows], expected)
    ids = [r.booking_id for r in rows]
    assert all(i.startswith("INN") and len(i) >= 8 for i in ids)
    assert _hotel_ids(ids) == list(range(50000, 50000 + len(rows)))
    def key(r):
        return tuple(_norm(v) for v in tuple(r)[1:])

    again = {key(r): r.booking_id for r in merge.clean_hotel_bookings(spark, folder).collect()}
    assert again == {key(r): r.booking_id for r in rows}


def test_merge_bookings(spark, folder):
    rows = merge.merge_bookings(spark, folder).collect()
    _, expected = duckdb_rows(folder, f"WITH {MERGED_CTE} SELECT * EXCLUDE (source, id) FROM merged")
    assert_same_rows([tuple(r)[1:] for r in rows], expected)
    res_ids = Counter(r.booking_id for r in merge.clean_reservations(spark, folder).collect())
    all_ids = Counter(r.id for r in rows)
    hotel_ids = all_ids - res_ids
    assert sum(hotel_ids.values()) == len(rows) - sum(res_ids.values())
    assert _hotel_ids(hotel_ids.elements()) == list(range(50000, 50000 + sum(hotel_ids.values())))
    assert Counter(r.is_canceled for r in rows)[None] == 0


def test_merge_current_feed(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    rows = feed.merge_current_feed(spark, folder, output_dir=str(tmp_path / "out")).collect()
    res = feed.current_typed(spark, folder, feed.fd.RESERVATION_LAYOUT).distinct().count()
    hotel = feed.recipe.dedup_hotel_bookings(feed.current_typed(spark, folder, feed.fd.HOTEL_LAYOUT)).count()
    assert len(rows) == res + hotel
    back = spark.read.option("header", True).csv(str(tmp_path / "out" / "merged_feed_bookings"))
    assert back.count() == len(rows)
    # At this scale the feed's reservation numbers stay far below 50000.
    generated = [r.id for r in rows if r.id is not None and int(r.id[3:]) >= 50000]
    assert sorted(int(i[3:]) for i in generated) == list(range(50000, 50000 + hotel))


def test_cancellation_scores_cover_current_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    scores = models.cancellation_scores(spark, folder).collect()
    keys = [(r.file_name, r.received_at, r.line_no) for r in scores]
    assert len(keys) == len(set(keys))
    current = {(r.file_name, r.received_at, r.line_no) for r in feed.feed_incremental_load(spark, folder).collect()}
    assert set(keys) == current
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in scores)
