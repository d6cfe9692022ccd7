"""Correlations against SQL, and partial ones against fits over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookprep.operators.moments import Moments, column_moments
from bookprep.plans import drivers
from bookprep.plans.merge import merged_with_source
from tests.compare import assert_same_rows, duckdb_rows


def residual_correlation(values, a, b):
    """Fit both columns on the others, row by row."""
    others = np.column_stack([np.ones(len(values)), np.delete(values, [a, b], axis=1)])
    left = [values[:, c] - others @ np.linalg.lstsq(others, values[:, c], rcond=None)[0] for c in (a, b)]
    return np.corrcoef(*left)[0, 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drivers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = drivers.cancellation_drivers(spark, folder).collect()
    _, expected = duckdb_rows(folder, drivers.CANCELLATION_CORRELATIONS_SQL)
    assert_same_rows([tuple(row)[:4] for row in rows], expected, rel=1e-7)
    attributes = list(drivers.NUMERIC_FEATURES)
    merged = merged_with_source(spark, folder).select("source", *attributes, F.col("is_canceled").cast("int")).toPandas()
    for source in ("hotel", "reservations"):
        values = merged[merged.source == source].drop(columns="source").to_numpy(float)
        values = values[np.isfinite(values).all(axis=1)]
        for row in (row for row in rows if row.source == source):
            assert row.partial_r == pytest.approx(residual_correlation(values, attributes.index(row.attribute), len(attributes)), abs=1e-7)


def test_moments_do_not_depend_on_the_partitions_or_on_large_means(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(500, 3)) @ draw.normal(size=(3, 3)) + 1e7
    df = spark.createDataFrame([(f"g{n % 2}", *map(float, row)) for n, row in enumerate(values)], "g string, a double, b double, c double")
    # Made up for the test: rows that take no part.
    df = df.unionByName(spark.createDataFrame([("g0", None, 1.0, 1.0), ("g1", float("nan"), 1.0, 1.0), (None, 1.0, 1.0, 1.0)], df.schema))
    for parts in (1, 7):
        found = column_moments(df.repartition(parts), ["a", "b", "c"], F.col("g"))
        assert sorted(found) == ["g0", "g1"] and found["g0"].n == 250
        assert np.allclose(found["g1"].correlations(), np.corrcoef(values[1::2].T), atol=1e-9)


def test_constant_and_determined_columns_have_no_correlation():
    x, y, z = np.random.default_rng(5).normal(size=(3, 90))
    moments = Moments.of(np.column_stack([x, y, x + 2 * y, np.full(90, 0.1), z])) + Moments.of(np.array([[1.0, 2, 5, 0.1, 3]]))
    assert np.isnan(moments.correlations()[3]).all() and np.isnan(moments.partial_correlation(3, 4))
    assert np.isnan(moments.partial_correlation(0, 4)) and not np.isnan(moments.correlations()[0, 4])
