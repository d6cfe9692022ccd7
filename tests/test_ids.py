"""Ids that last: later loads number only what is new."""

import pytest
from pyspark.sql import functions as F

from bookprep.operators.keys import add_lasting_keys, number_in_order
from bookprep.plans import ids
from bookprep.session import new_run_dir
from tests.compare import assert_same_rows, duckdb_rows


def test_rows_are_numbered_in_order(spark, tmp_path):
    df = spark.range(3000).select((F.col("id") % 7).alias("load"), (F.col("id") * 31 % 3000).alias("value")).repartition(5)
    rows = number_in_order(df, [F.col("load")], str(tmp_path / "n")).collect()
    assert sorted(row.number for row in rows) == list(range(3000))
    ordered = sorted(rows, key=lambda row: row.number)
    assert [row.load for row in ordered] == sorted(row.load for row in rows)
    again = number_in_order(df.repartition(2), [F.col("load")], str(tmp_path / "m")).collect()
    assert set(map(tuple, again)) == set(map(tuple, rows))


def test_loads_at_once_or_one_by_one_give_the_same_keys(spark, tmp_path):
    # Made up for the test: NULL and NaN values, repeated rows, and rows that come again later.
    loads = [
        [("a", None), ("b", float("nan")), ("a", None), ("c", 1.0)],
        [("b", float("nan")), ("d", 2.0), (None, None)],
        [("d", 2.0), ("c", 1.0)],
        [("e", 0.0), (None, None), ("a", 1.0)],
    ]
    schema = "name string, size double, load int"
    every = spark.createDataFrame([(*row, n) for n, rows in enumerate(loads) for row in rows], schema)
    at_once = add_lasting_keys(None, every, ["load"], str(tmp_path / "all"))
    known = None
    for n, rows in enumerate(loads):
        new = add_lasting_keys(known, spark.createDataFrame([(*row, n) for row in rows], schema), ["load"], str(tmp_path / str(n)))
        known = new if known is None else known.unionByName(new)
    assert sorted(map(str, known.collect())) == sorted(map(str, at_once.collect()))
    assert sorted((row.number, row.load) for row in at_once.collect()) == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 3), (6, 3)]


def test_rows_with_the_same_values_in_other_columns_are_new(spark, tmp_path):
    # Made up for the test: a value stands in one column or the other, with NULL beside it.
    schema = "week int, day int, name string"
    first = spark.createDataFrame([(5, None, "a"), (None, None, "a"), (5, 5, None), (5, None, "a")], schema)
    known = add_lasting_keys(None, first, [], str(tmp_path / "first"))
    assert sorted(row.number for row in known.collect()) == [0, 1, 2]
    later = spark.createDataFrame([(None, 5, "a"), (5, None, "a"), (5, 5, None), (None, None, None), (5, 5, "")], schema)
    new = add_lasting_keys(known, later, [], str(tmp_path / "later")).collect()
    assert {tuple(row)[:3] for row in new} == {(None, 5, "a"), (None, None, None), (5, 5, "")}
    assert sorted(row.number for row in new) == [3, 4, 5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hotel_bookings_and_the_loads_that_brought_them(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = ids.lasting_hotel_ids(spark, folder)
    _, expected = duckdb_rows(folder, ids.FIRST_LOADS_SQL)
    assert_same_rows([tuple(row)[1:] for row in found.collect()], expected)
    numbered = found.select(F.substring("booking_id", 4, 99).cast("long").alias("n"), F.struct("first_received_at", "first_file_name").alias("load"))
    rows = sorted(numbered.collect())
    assert [row.n for row in rows] == list(range(50000, 50000 + len(rows)))
    order = [(row.load[0] is not None, row.load[0] and row.load[0].timestamp(), row.load[1]) for row in rows]
    assert order == sorted(order, key=str)
