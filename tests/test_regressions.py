"""Cases that once gave wrong results."""

import random

import pytest
from pyspark.sql import functions as F

from bookprep.operators import profile
from bookprep.plans import feed, merge, models
from bookprep.session import new_run_dir
from bookprep.sources.feed import field, split_fields
from tests.feed_rules import split


def test_constant_columns_have_no_correlation(spark):
    df = spark.range(0, 1001, 1, 3).select("id", F.lit(7).alias("seven"), F.lit(0.1).alias("tenth"))
    rows = profile.correlation_matrix(df, "t").collect()
    assert len(rows) == 6 and {r.r for r in rows} == {None}


def test_fields_follow_the_quoting_rule(spark):
    rng = random.Random(8)
    # Made up for the test: odd quoting, backslashes and spaces.
    lines = ["".join(rng.choice('ab,," \\') for _ in range(rng.randrange(14))) for _ in range(3000)]
    df = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("f", split_fields(F.col("line")))
    for r in df.select("line", F.size("f").alias("n"), F.array(*[field(F.col("f"), i) for i in range(14)]).alias("v")).collect():
        want = split(r.line)
        assert (r.n, r.v[: r.n]) == (len(want), want), r.line


def test_preview_rows_have_ids(spark, sf0001, monkeypatch):
    empty = merge.tables.reservations(spark, sf0001).limit(0)
    monkeypatch.setattr(merge.tables, "reservations", lambda *_: empty)
    rows = merge.preview_rows(spark, sf0001).collect()
    assert len(rows) == 5 and all(r.id for r in rows)


def test_a_stopped_load_is_done_again(spark, sf0001, monkeypatch):
    lines = merge.tables.read_table(spark, sf0001, "booking_feed")
    whole, stopped = new_run_dir(spark, "load"), new_run_dir(spark, "load")
    while feed.load_feed_run(lines, whole, 9):
        pass
    writes = 0

    class Stop(Exception):
        pass

    def failing(at):
        original = feed.fd.quarantine if at == 1 else feed.fd.typed_rows

        def stop(*args, **kwargs):
            nonlocal writes
            writes += 1
            if writes % 2 == 0:
                raise Stop
            return original(*args, **kwargs)

        return stop

    for at, name in enumerate(("typed_rows", "quarantine", "typed_rows")):
        with monkeypatch.context() as patch:
            patch.setattr(feed.fd, name, failing(at))
            try:
                feed.load_feed_run(lines, stopped, 9)
            except Stop:
                pass
    while feed.load_feed_run(lines, stopped, 9):
        pass
    want, got = (feed.current_feed_tables(spark, state) for state in (whole, stopped))
    assert want.count() == got.count() > 0 and want.exceptAll(got).count() == 0


def test_upsert_can_run_again(spark, sf0001):
    path = f"{new_run_dir(spark, 'upsert')}/table"
    first = sorted(map(str, feed.upsert_reservation_feed(spark, sf0001, path).collect()))
    assert sorted(map(str, feed.upsert_reservation_feed(spark, sf0001, path).collect())) == first


@pytest.mark.parametrize("countries", [300])
def test_training_takes_any_number_of_countries(spark, sf0001, countries):
    merged = merge.merged_with_source(spark, sf0001)
    merged = merged.withColumn("country", F.concat(F.lit("c"), F.pmod(F.xxhash64(*merged.columns), F.lit(countries)).cast("string")))
    assert models.train_cancellation_model(merged).transform(models._features(merged)).count() == merged.count()
