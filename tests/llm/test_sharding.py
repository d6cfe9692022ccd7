from collections import Counter

from bookprep.llm.sharding import assign_shards
from tests.llm.rows import SCHEMA, documents


def placed(df, shards, **options):
    return [tuple(r) for r in assign_shards(df, "doc_id", shards, **options).select("doc_id", "shard", "slot").collect()]


def check_slots(rows, shards):
    for shard in range(shards):
        slots = sorted(slot for _, s, slot in rows if s == shard)
        assert slots == list(range(len(slots)))


def test_counts_differ_by_one_and_slots_have_no_gap(spark):
    rows = placed(documents(spark, ["a"] * 1003), 16)
    counts = Counter(shard for _, shard, _ in rows)
    assert len(rows) == 1003 and set(counts.values()) == {62, 63}
    check_slots(rows, 16)


def test_slack_keeps_most_rows_in_place_when_a_shard_is_added(spark):
    df = documents(spark, ["a"] * 3000)
    before = {doc: shard for doc, shard, _ in placed(df, 8, slack=0.5)}
    after = {doc: shard for doc, shard, _ in placed(df, 9, slack=0.5)}
    moved = [doc for doc in before if before[doc] != after[doc]]
    assert len(moved) < 3000 / 9 * 1.7
    assert max(Counter(after.values()).values()) <= 1.5 * 3000 / 9 + 1


def test_null_and_repeated_keys_are_all_placed(spark):
    df = spark.createDataFrame([(None, "a")] * 40 + [(7, "b")] * 40 + [(8, None)], "doc_id long, text string")
    rows = placed(df, 4)
    assert sorted(Counter(shard for _, shard, _ in rows).values()) == [20, 20, 20, 21]
    check_slots(rows, 4)


def test_other_columns_stay_and_an_empty_table_stays_empty(spark):
    df = documents(spark, ["a", "b"])
    out = assign_shards(df, "doc_id", 2)
    assert out.columns == ["doc_id", "text", "source", "row", "shard", "slot"]
    assert {(r.doc_id, r.text, r.row) for r in out.collect()} == {(0, "a", "y"), (1, "b", "y")}
    assert placed(spark.createDataFrame([], SCHEMA), 3) == []
