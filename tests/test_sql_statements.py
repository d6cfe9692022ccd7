"""Each job against an independent SQL statement of its result, run in DuckDB on the same tables."""

import pytest

from bookprep.plans import books, feed, guests, history, ids, merge, profiling, quality, releases, reports, star, stays
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (merge.clean_reservations, merge.CLEAN_RESERVATIONS_SQL),
    (reports.price_outliers, reports.PRICE_OUTLIERS_SQL),
    (profiling.profile_merged, profiling.PROFILE_MERGED_SQL),
    (merge.cancellation_distribution, merge.CANCELLATION_DISTRIBUTION_SQL),
    (merge.source_row_counts, merge.SOURCE_ROW_COUNTS_SQL),
    (merge.dedup_audit, merge.DEDUP_AUDIT_SQL),
    (merge.segment_catalogue, merge.SEGMENT_CATALOGUE_SQL),
    (merge.id_lineage, merge.ID_LINEAGE_SQL),
    (merge.validate_merged_constraints, merge.VALIDATE_MERGED_CONSTRAINTS_SQL),
    (merge.null_counts_by_source, merge.NULL_COUNTS_BY_SOURCE_SQL),
    (profiling.profile_sources, profiling.PROFILE_SOURCES_SQL),
    (profiling.profile_shape, profiling.PROFILE_SHAPE_SQL),
    (profiling.duplicate_summary, profiling.DUPLICATE_SUMMARY_SQL),
    (profiling.duplicate_groups, profiling.DUPLICATE_GROUPS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.numeric_projection, profiling.NUMERIC_PROJECTION_SQL),
    (profiling.candidate_keys, profiling.CANDIDATE_KEYS_SQL),
    (profiling.compare_source_columns, profiling.COMPARE_SOURCE_COLUMNS_SQL),
    (reports.cancellation_by_arrival_month, reports.CANCELLATION_BY_ARRIVAL_MONTH_SQL),
    (reports.cancellation_by_lead_time, reports.CANCELLATION_BY_LEAD_TIME_SQL),
    (reports.cancellation_by_country, reports.CANCELLATION_BY_COUNTRY_SQL),
    (reports.price_by_hotel_month, reports.PRICE_BY_HOTEL_MONTH_SQL),
    (reports.stay_length_distribution, reports.STAY_LENGTH_DISTRIBUTION_SQL),
    (reports.country_share, reports.COUNTRY_SHARE_SQL),
    (reports.top_countries_per_hotel, reports.TOP_COUNTRIES_PER_HOTEL_SQL),
    (reports.weekly_arrivals, reports.WEEKLY_ARRIVALS_SQL),
    (reports.room_revenue_by_month, reports.ROOM_REVENUE_BY_MONTH_SQL),
    (reports.lead_time_quartiles, reports.LEAD_TIME_QUARTILES_SQL),
    (reports.bookings_rollup, reports.BOOKINGS_ROLLUP_SQL),
    (reports.arrival_calendar_coverage, reports.ARRIVAL_CALENDAR_COVERAGE_SQL),
    (quality.status_code_audit, quality.STATUS_CODE_AUDIT_SQL),
    (quality.impossible_arrival_dates, quality.IMPOSSIBLE_ARRIVAL_DATES_SQL),
    (quality.week_number_mismatch, quality.WEEK_NUMBER_MISMATCH_SQL),
    (quality.unrecognised_month_names, quality.UNRECOGNISED_MONTH_NAMES_SQL),
    (quality.near_duplicate_bookings, quality.NEAR_DUPLICATE_BOOKINGS_SQL),
    (quality.email_country_conflicts, quality.EMAIL_COUNTRY_CONFLICTS_SQL),
    (guests.email_domain_counts, guests.EMAIL_DOMAIN_COUNTS_SQL),
    (guests.repeat_guest_emails, guests.REPEAT_GUEST_EMAILS_SQL),
    (guests.guest_visit_gaps, guests.GUEST_VISIT_GAPS_SQL),
    (guests.heavy_hitter_emails, guests.HEAVY_HITTER_EMAILS_SQL),
    (feed.late_deliveries, feed.LATE_DELIVERIES_SQL),
    (feed.redelivered_file_changes, feed.REDELIVERED_FILE_CHANGES_SQL),
    (feed.feed_delivery_lag, feed.FEED_DELIVERY_LAG_SQL),
    (reports.cancellation_by_hotel, reports.CANCELLATION_BY_HOTEL_SQL),
    (stays.nightly_occupancy, stays.NIGHTLY_OCCUPANCY_SQL),
    (stays.guest_double_bookings, stays.GUEST_DOUBLE_BOOKINGS_SQL),
    (history.reservation_history, history.RESERVATION_HISTORY_SQL),
    (books.bookings_on_the_books, books.BOOKINGS_ON_THE_BOOKS_SQL),
    (star.booking_star_schema, star.BOOKING_STAR_SCHEMA_SQL),
    (ids.trace_merged_ids, ids.TRACE_MERGED_IDS_SQL),
    (releases.release_booking_versions, releases.RELEASE_BOOKING_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql_statement(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in job(spark, folder).collect()]
    _, expected = duckdb_rows(folder, sql)
    assert_same_rows(rows, expected)
