"""Laws of the set operators on generated rows, NULL and NaN included."""

from hypothesis import given, settings
from hypothesis import strategies as st

from bookprep.operators import integrate, profile, schema

ROW = st.tuples(
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from(["a", "a ", "A", ""])),
    st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan")])),
)
SCHEMA = "i int, s string, d double"


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=30))
def test_dedup_is_idempotent_and_counts_agree(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = integrate.dedup_exact(df)
    assert integrate.dedup_exact(once).count() == once.count()
    summary = profile.duplicate_summary(df, "t").first()
    assert (summary.total_rows, summary.distinct_rows) == (len(rows), once.count())
    assert summary.duplicate_rows == sum(g.copies - 1 for g in profile.duplicate_groups(df).collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, max_size=20), st.lists(ROW, max_size=20))
def test_union_keeps_every_row(spark, left, right):
    a = spark.createDataFrame(left, SCHEMA)
    b = spark.createDataFrame(right, SCHEMA)
    stacked = schema.union_sources([a, b], source_col="src", names=["l", "r"])
    counts = {r.src: r.n for r in stacked.groupBy("src").count().withColumnRenamed("count", "n").collect()}
    assert counts.get("l", 0) == len(left) and counts.get("r", 0) == len(right)
