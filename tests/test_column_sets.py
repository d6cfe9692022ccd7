import random
from itertools import combinations

import numpy as np
import pytest

from bookprep.operators import column_sets
from bookprep.operators.column_sets import sets_with_shared_columns, smallest_keys


def expected(rows, names):
    """Try every set of columns, smallest first."""
    rows, keys = {tuple("NaN" if value != value else value for value in row) for row in rows}, []
    for size in range(len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if any(set(key) <= set(columns) for key in keys):
                continue
            if len({tuple(row[c] for c in columns) for row in rows}) == len(rows):
                keys.append(columns)
    return sorted(([names[c] for c in key], len(key), any(row[c] is None for row in rows for c in key)) for key in keys)


def found(df):
    return sorted(tuple(row)[1:] for row in smallest_keys(df, "t").collect())


@pytest.mark.parametrize("seed,size,values", [(1, 40, 3), (2, 300, 4), (3, 12, 2)])
def test_keys_equal_those_of_trying_every_set(spark, seed, size, values):
    draw = random.Random(seed)
    rows = [tuple(draw.choice([None, *range(values)]) for _ in range(5)) + (draw.choice([float("nan"), 0.5]),) for _ in range(size)]
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, `c d` int, n int, `key` int, more double")
    assert found(df) == expected(rows, df.columns)


def test_rows_outside_memory_rule_out_sets_too(spark, monkeypatch):
    monkeypatch.setattr(column_sets, "TRIED_ROWS", 20)
    # Made up for the test: most rows stand alone in ``a`` and ``b``; a few agree in these and more.
    rows = [(n, n % 7, None if n % 5 else n, n % 3, "x") for n in range(400)]
    rows += [(n, n % 7, None, n % 3 + 1, "y") for n in range(0, 400, 40)] + [(None, None, None, n % 4, "z") for n in range(9)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e string")
    assert found(df) == expected(rows, df.columns)


def test_the_table_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(n, n % 2, None) for n in range(300)], "a int, b int, c int")
    assert found(df.mapInArrow(counted, df.schema)) == [(["a"], 1, False)]
    assert read.value == 300


def test_tables_with_few_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert found(df) == [([], 0, False)] == found(df.limit(0))
    assert found(spark.createDataFrame([(1, None), (1, "")], "a int, b string")) == [(["b"], 1, True)]


def test_sets_are_compared_together_where_shared_columns_spread_the_rows():
    n = np.arange(6000)
    rows = np.column_stack([n, n % 2, n % 3, np.where(n < 3000, 0, n), n[::-1]])
    sets = [frozenset(one) for one in ([0, 1], [0, 2], [1, 3], [2, 3], [0, 3], [4])]
    assert sets_with_shared_columns(sets, rows) == [
        ({0}, [{0, 1}, {0, 2}, {0, 3}]), ({1, 3}, [{1, 3}]), ({2, 3}, [{2, 3}]), ({4}, [{4}])
    ]
