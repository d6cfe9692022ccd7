"""Operators on small tables built here, including awkward values and names."""

import math

import pytest
from pyspark.sql import functions as F

from bookprep.operators import integrate, keys, profile, quantiles, schema


def test_correlation_pairwise_complete(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (None, 9.0), (8.0, None), (float("inf"), 4.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r.column_a, r.column_b): (r.pair_count, r.r) for r in profile.correlation_matrix(df, "t").collect()}
    assert got[("a", "b")][0] == 3
    assert math.isclose(got[("a", "b")][1], 0.720577, abs_tol=1e-6)
    assert got[("a", "b")] == got[("b", "a")]


def test_correlation_constant_and_single(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    assert [r.r for r in profile.correlation_matrix(df, "t").collect()] == [None, None]
    one = spark.createDataFrame([(1,)], "a int")
    assert profile.correlation_matrix(one, "t").count() == 0


def test_profile_nan_zero_and_strings(spark):
    df = spark.createDataFrame([(0.0, "10"), (-0.0, "abc"), (float("nan"), "30"), (float("nan"), None), (None, None)], "x double, s string")
    got = {r.column_name: r for r in profile.profile_columns(df, "t").collect()}
    assert (got["x"].null_count, got["x"].distinct_count) == (1, 2)
    assert (got["s"].non_null_count, got["s"].mean, got["s"].min_value, got["s"].max_value) == (3, 20.0, "10", "abc")


def test_empty_table_counts_are_zero(spark):
    df = spark.createDataFrame([], "a int, b string")
    prof = profile.profile_columns(df, "t").collect()
    assert [(r.non_null_count, r.null_count, r.distinct_count) for r in prof] == [(0, 0, 0), (0, 0, 0)]
    assert profile.duplicate_summary(df, "t").first().total_rows == 0
    assert [r.uniqueness for r in profile.candidate_keys(df, "t").collect()] == [None, None]


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3), (1, 2, 3)], "`count` int, `a.b` int, `a b` int")
    assert profile.duplicate_summary(df, "t").first().duplicate_rows == 1
    assert profile.profile_columns(df, "t").count() == 3
    assert profile.correlation_matrix(df, "t").count() == 6
    assert profile.duplicate_groups(df).first().copies == 2


def test_duplicates_count_null_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    s = profile.duplicate_summary(df, "t").first()
    assert (s.total_rows, s.distinct_rows, s.duplicate_rows) == (4, 2, 2)


def test_surrogate_ids_cross_width(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    ids = sorted(r.booking_id for r in keys.surrogate_ids(df, start=99999).collect())
    assert ids == ["INN100000", "INN100001", "INN99999"]


def test_surrogate_ids_independent_of_partitioning(spark):
    base = spark.range(0, 2000).select((F.col("id") % 97).alias("a"), (F.col("id") * 7 % 13).alias("b"), F.col("id").alias("c"))
    one = {(r.a, r.b, r.c): r.booking_id for r in keys.surrogate_ids(base.coalesce(1), buckets=64).collect()}
    seven = {(r.a, r.b, r.c): r.booking_id for r in keys.surrogate_ids(base.repartition(7), buckets=64).collect()}
    assert one == seven
    numbers = sorted(int(v[3:]) for v in one.values())
    assert numbers == list(range(50000, 52000))


def test_union_type_mismatch_names_column(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([("1",)], "x string")
    with pytest.raises(TypeError, match="'x'"):
        schema.union_sources([a, b])


def test_rename_unknown_column_raises(spark):
    with pytest.raises(ValueError):
        schema.rename_columns(spark.createDataFrame([(1,)], "x int"), {"y": "z"})


def test_nearest_rank_matches_bruteforce(spark):
    values = [5, 1, 1, 9, 3, 3, 3, 7, None, 2]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 4)], "g string, v int")
    got = {r.g: r for r in quantiles.nearest_rank_percentiles(df, ["g"], F.col("v"), {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    clean = sorted(v for v in values if v is not None)
    for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert got["g"][name] == clean[math.ceil(p * len(clean)) - 1]
        assert got["h"][name] == 4
    assert got["g"].n == len(clean)


def test_keep_one_per_key_prefers_latest(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("b", 2, "only"), ("a", 2, "mid")], "k string, t int, v string")
    got = {r.k: r.v for r in integrate.keep_one_per_key(df, ["k"], prefer=[F.col("t")]).collect()}
    assert got == {"a": "new", "b": "only"}


def test_upsert_is_idempotent(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), ("c", 4)], "k string, v int")
    updates = spark.createDataFrame([("b", 20), ("d", 40)], "k string, v int")
    once = integrate.upsert_by_key(table, updates, "k")
    twice = integrate.upsert_by_key(once, updates, "k")
    expected = [("a", 1), ("b", 20), ("c", 3), ("c", 4), ("d", 40)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_constraints_report_and_enforce(spark):
    df = spark.createDataFrame([("x", 1), ("x", None), (None, 2)], "id string, v int")
    report = integrate.validate_constraints(df, "id", ["v"])
    assert {(r.rule, r.violations) for r in report.collect()} == {("unique", 2), ("not_null", 1)}
    with pytest.raises(integrate.ConstraintViolation):
        integrate.enforce_constraints(report)


def test_profile_bigint_extremes_exact(spark):
    big = 2**62 + 1
    df = spark.createDataFrame([(big,), (big - 1,), (None,)], "v bigint")
    row = profile.profile_columns(df, "t").first()
    assert (row.min_value, row.max_value) == (str(big - 1), str(big))
