"""Plan checks: every job stays on the JVM (no Python UDF) and scans read only what they use."""

import pytest

from bookprep.plans import feed, guests, merge, profiling, quality, reports, stays

JOBS = [
    merge.merge_bookings, merge.clean_hotel_bookings, merge.cancellation_distribution, merge.id_lineage,
    merge.dedup_reservations_by_id, profiling.profile_sources, profiling.correlation_matrix,
    profiling.duplicate_summary, profiling.approx_distinct_profile, reports.weekly_arrivals,
    reports.price_outliers, reports.lead_time_quartiles, reports.country_share, quality.near_duplicate_bookings,
    quality.email_country_conflicts, guests.guest_visit_gaps, guests.heavy_hitter_emails,
    feed.parse_hotel_feed, feed.feed_quarantine, feed.feed_schema_drift, feed.redelivered_file_changes,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_numeric_projection_prunes_columns(spark, sf0001):
    plan = _plan(profiling.numeric_projection(spark, sf0001))
    assert "email" not in plan and "market_segment_type" not in plan


def test_feed_scan_reads_two_columns(spark, sf0001):
    plan = _plan(feed.late_deliveries(spark, sf0001))
    assert "ReadSchema: struct<file_name:string,received_at:timestamp>" in plan


def test_nights_of_guests_are_not_shuffled(spark, sf0001):
    plan = _plan(stays.guest_double_bookings(spark, sf0001))
    after_spreading, found, _ = plan.partition("Generate explode")
    assert found and "Exchange" not in after_spreading
