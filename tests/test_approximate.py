"""Approximate and model jobs against their stated bounds, using exact brute-force versions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookprep.functions.numbers import finite_or_null
from bookprep.operators import profile
from bookprep.plans import guests, merge, models, profiling, reports
from bookprep.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_within_bounds(spark, folder):
    got = {(r.table_name, r.column_name): r for r in profiling.approx_distinct_profile(spark, folder).collect()}
    for name in ("guest_reservations", "hotel_bookings", "booking_feed"):
        exact = {r.column_name: r.distinct_count for r in profile.profile_columns(tables.read_table(spark, folder, name), name).collect()}
        rows = tables.read_table(spark, folder, name).count()
        for column, count in exact.items():
            est = got[(name, column)]
            assert est.exact_rows == rows
            if count <= 100:
                assert abs(est.approx_distinct - count) <= 2, (name, column)
            else:
                assert abs(est.approx_distinct - count) <= 0.1 * count, (name, column)


def test_approx_price_quantiles_rank_bounds(spark, folder):
    merged = merge.merged_with_source(spark, folder)
    prices = {}
    for r in merged.select("source", "hotel", finite_or_null(F.col("avg_price_per_room")).alias("p")).collect():
        if r.p is not None:
            prices.setdefault((r.source, r.hotel), []).append(r.p)
    got = reports.approx_price_quantiles(spark, folder).collect()
    assert {(r.source, r.hotel) for r in got} == set(prices)
    for r in got:
        values = sorted(prices[(r.source, r.hotel)])
        n = len(values)
        assert r.priced == n
        previous = -math.inf
        for q, v in ((0.10, r.p10), (0.50, r.p50), (0.90, r.p90), (0.99, r.p99)):
            assert v in values and v >= previous
            previous = v
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, folder):
    hotel = tables.hotel_bookings(spark, folder)
    n = hotel.count()
    counts = Counter(e.strip().casefold() for (e,) in hotel.select("email").collect() if e is not None)
    got = {r.email_normalized: r.approx_rows for r in guests.heavy_hitter_emails(spark, folder).collect()}
    assert {e for e, c in counts.items() if c >= 0.01 * n} <= set(got)
    for e, c in got.items():
        assert counts[e] >= 0.009 * n and abs(counts[e] - c) <= 0.001 * n


def test_preview_rows_come_from_merged(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = merge.preview_rows(spark, folder).collect()
    assert len(rows) == 5
    merged = Counter(tuple(r) for r in merge.merge_bookings(spark, folder).collect())
    assert all(Counter(tuple(r) for r in rows)[k] <= merged[k] for k in map(tuple, rows))


def test_cancellation_model_meets_auc(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    result = models.cancellation_model_eval(spark, folder, model_dir=str(tmp_path / "model")).first()
    assert result.auc >= 0.72
    assert result.train_rows == merge.merge_bookings(spark, folder).count()
    assert (tmp_path / "model").exists()


def test_kmeans_segments_cover_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    segments = models.booking_kmeans_segments(spark, folder).collect()
    placed = [s for s in segments if s.segment is not None]
    assert 1 <= len(placed) <= 5
    merged = merge.merged_with_source(spark, folder)
    usable = merged.where(
        (F.col("lead_time") >= 0)
        & ((F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")) >= 0)
        & (finite_or_null(F.col("avg_price_per_room")) >= 0)
    ).count()
    assert sum(s.bookings for s in placed) == usable
    assert sum(s.bookings for s in segments) == merged.count()
