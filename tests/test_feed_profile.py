"""The running profile against exact counts, in one run or in several."""

import pytest

from bookprep.plans import feed_profile
from bookprep.session import new_run_dir
from bookprep.sources import tables
from tests.compare import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_against_exact_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, rows = duckdb_rows(folder, feed_profile.EXACT_FEED_PROFILE_SQL)
    exact = {row[:3]: row[3:] for row in rows}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in feed_profile.feed_profile_by_day(spark, folder).collect()}
    assert found.keys() == exact.keys() and exact
    for key, (values, nulls, estimate) in found.items():
        assert (values, nulls) == exact[key][:2]
        assert abs(estimate - exact[key][2]) <= (2 if exact[key][2] <= 100 else exact[key][2] / 10), key


def test_an_empty_feed_has_no_profile(spark, sf0001, monkeypatch):
    empty = tables.booking_feed(spark, sf0001).limit(0)
    monkeypatch.setattr(feed_profile.tables, "booking_feed", lambda *_: empty)
    assert feed_profile.feed_profile_by_day(spark, sf0001).collect() == []
