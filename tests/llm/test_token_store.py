import numpy as np
from tokenizers import Tokenizer

from bookprep.llm.key_index import PerfectHash
from bookprep.llm.tables import tokenizer_file
from bookprep.llm.token_store import read_tokens, write_token_store
from bookprep.session import new_run_dir
from tests.llm.rows import SCHEMA, documents

FILE = tokenizer_file("byte_bpe_50k.json")


def ids_of(text):
    return [*Tokenizer.from_file(FILE).encode(text, add_special_tokens=False).ids, 2]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    hashed = PerfectHash.build(keys)
    assert sorted(hashed.slots(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_store_gives_back_every_document(spark):
    texts = ["one two", None, "", "two two " * 3000, "é\n\n x"]
    store = new_run_dir(spark, "test-store")
    write_token_store(documents(spark, texts), store, FILE, end_id=2)
    rows = sorted(read_tokens(documents(spark, [""] * 9), store).collect())
    start = 0
    assert len(rows) == len(texts)
    for (doc_id, at, raw), text in zip(rows, texts, strict=True):
        ids = np.frombuffer(raw, "<u4").tolist()
        assert (at, ids) == (start, ids_of(text or "")), doc_id
        start += len(ids)


def test_repeated_and_missing_ids_share_an_entry(spark):
    df = spark.createDataFrame([(5, "b"), (5, "a"), (None, "c"), (None, "c")], "doc_id long, text string")
    store = new_run_dir(spark, "test-store")
    write_token_store(df, store, FILE, end_id=2)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_tokens(df, store).collect()}
    assert got == {5: ids_of("a") + ids_of("b"), None: ids_of("c") * 2}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    store = new_run_dir(spark, "test-store")
    write_token_store(empty, store, FILE, end_id=2)
    assert read_tokens(documents(spark, ["a"]), store).count() == 0
