from bookprep.llm.decontaminate import drop_contaminated
from bookprep.llm.near_duplicates import drop_near_duplicates
from bookprep.llm.repeated_passages import cut_repeated_passages
from bookprep.llm.tables import read_documents
from corpus_pipeline import STAGES, run
from tests.llm.rows import documents

LONG = " ".join(f"word{n}" for n in range(60))


def test_all_stages_over_the_tables(spark, sf0001):
    docs = read_documents(spark, sf0001)
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.names == docs.schema.names, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
    packed = run(spark, sf0001)
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_one_of_each_group_stays(spark):
    docs = documents(spark, [LONG, LONG + " more", None, "", "other text", LONG])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_passages_are_cut_out_of_texts(spark):
    docs = documents(spark, ["é one " + LONG + " end ü", "two é" + LONG, None, "clean"])
    got = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    assert got == {0: "é one  end ü", 1: "two é", 2: None, 3: "clean"}


def test_clean_documents_stay(spark):
    benchmark = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    docs = documents(spark, ["before " + LONG, None, "clean"])
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [1, 2]
