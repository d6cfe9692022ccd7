import numpy as np
import pytest

from bookprep.llm.similar_vectors import group_similar

SCHEMA = "vec_id long, embedding array<float>, node string, links string, label int"
ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]


def grouped(spark, rows, **options):
    df = spark.createDataFrame([(key, vector, "x", "y", 1) for key, vector in rows], SCHEMA).repartition(5)
    return sorted(tuple(row) for row in group_similar(df, **options).collect())


def expected(rows, least=0.95):
    """All pairs, one after another."""
    unit = {key: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for key, v in rows}
    links = {key: {other for other, b in unit.items() if other != key and round(float(a @ b), 12) >= least} for key, a in unit.items()}
    out = []
    for key in links:
        reached, new = {key}, {key}
        while new:
            new = {other for one in new for other in links[one]} - reached
            reached |= new
        out.append((key, len(links[key]), min(reached)))
    return sorted(out)


def near_copies(seed, groups, size, dimensions=8, spread=0.12):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, dimensions))
    rows = np.repeat(centres, size, axis=0) * draw.uniform(0.5, 2, (groups * size, 1))
    rows += draw.normal(size=rows.shape) * spread * np.linalg.norm(rows, axis=1, keepdims=True) / dimensions**0.5 * 2
    return [(int(key), row.tolist()) for key, row in zip(draw.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("least", [0.8, 0.95])
def test_groups_equal_those_of_all_pairs(spark, least):
    rows = near_copies(3, 30, 12)
    found = grouped(spark, rows, least=least)
    assert found == expected(rows, least)
    assert any(links for _, links, _ in found) and len({component for *_, component in found}) > 5


def test_copies_count_as_links_and_unusable_vectors_have_none(spark):
    rows = [*near_copies(4, 4, 3), *((100 + n, [1.0] * 8) for n in range(300)), (500, [2.0] * 8)]
    found = grouped(spark, rows + [(1000 + n, vector) for n, vector in enumerate(ODD)])
    assert found == expected(rows) + [(1000 + n, 0, 1000 + n) for n in range(len(ODD))]
    assert (100, 300, 100) in found


def test_a_crowd_of_similar_vectors_larger_than_a_block(spark):
    draw = np.random.default_rng(6)
    crowd = [(n, row.tolist()) for n, row in enumerate(np.eye(8)[0] + draw.normal(size=(5000, 8)) * 0.01)]
    assert grouped(spark, crowd) == [(n, 4999, 0) for n in range(5000)]


def test_shorter_vectors_missing_keys_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [3.0]), (3, [0.0, 1.0]), (None, [1.0])]
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(row) for row in group_similar(found).collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (None, 0, None)}
    assert group_similar(found.limit(0)).collect() == []
