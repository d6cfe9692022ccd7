from fractions import Fraction

import numpy as np
import pytest

from bookprep.llm.whitening import fit_whitening, identity_error, rounded, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, label int"


def table(spark, vectors):
    rows = [(n, None if v is None else [None if c is None else float(c) for c in v], "x", 1) for n, v in enumerate(vectors)]
    return rounded(spark.createDataFrame(rows, SCHEMA).repartition(4)).select("vec_id", "x")


def exact_covariance(x):
    n, columns = len(x), list(zip(*x, strict=True))
    means = [Fraction(sum(column), n) for column in columns]
    away = [[value - mean for value in column] for column, mean in zip(columns, means, strict=True)]
    return np.array([[float(sum(a * b for a, b in zip(one, other, strict=True)) / n) for other in away] for one in away])


@pytest.mark.parametrize("scale", [0.3, 1e11])
def test_components_are_those_of_the_exact_covariance(spark, scale):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) * scale).tolist()
    rows = table(spark, vectors + vectors[:50])
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in vector] for vector in vectors]
    distinct = [list(row) for row in {tuple(row) for row in x}]
    model = fit_whitening(rows.select("x").distinct(), components=4)
    covariance = exact_covariance(distinct)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1][:4]
    assert model.n == len(distinct) and np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(covariance @ model.axes, model.axes * values, atol=1e-9 * values[0])
    assert np.allclose(model.explained, values / np.trace(covariance))
    assert identity_error(rows.select("x").distinct(), model) < 1e-9
    means = [Fraction(sum(column), len(distinct)) for column in zip(*distinct, strict=True)]
    found = {row.vec_id: row for row in whiten(rows, model).collect()}
    assert len(found) == 250
    for n, vector in enumerate(x):
        away = [value - mean for value, mean in zip(vector, means, strict=True)]
        assert found[n].deviation == sum((a * model.n) ** 2 for a in away)
        assert np.allclose(found[n].whitened, np.array([float(a) for a in away]) @ model.axes / values**0.5, atol=1e-9)


def test_unusable_vectors_are_left_out_and_constant_components_are_null(spark):
    odd = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2], [3, 2], [1, 2], [5]]
    rows = table(spark, odd)
    model = fit_whitening(rows.select("x").distinct())
    assert model.n == 3
    constant = table(spark, [[1, 2], [3, 2], [1, 2]])
    model = fit_whitening(constant.select("x").distinct())
    white = {row.vec_id: row.whitened for row in whiten(constant, model).collect()}
    assert white == {0: [-1.0, None], 1: [1.0, None], 2: [-1.0, None]}
    assert model.explained.tolist() == [1, 0] and identity_error(constant.select("x").distinct(), model) < 1e-12


def test_one_vector_and_no_vector(spark):
    one = table(spark, [[1, 2]])
    model = fit_whitening(one)
    assert whiten(one, model).first().whitened == [None, None] and identity_error(one, model) == 0
    assert fit_whitening(table(spark, [None])) is None
