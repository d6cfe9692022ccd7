from hashlib import sha256

import numpy as np

from bookprep.llm.fingerprints import compare_edit, fingerprint_documents, parse, signature
from tests.llm.rows import SCHEMA, documents


def test_parse_gives_the_text_back():
    phrases = set()
    found, rest = parse("abababababaabbabab", phrases)
    assert "".join(found) + rest == "abababababaabbabab"
    assert len(set(found)) == len(found) and phrases == set(found) and (not rest or rest in phrases)


def test_a_shared_beginning_changes_nothing():
    text = "the one and the other, the one and the same " * 9
    new, last = parse(text[:100] + "something else", set())
    own, edited = compare_edit(text, 100, "something else")
    assert (edited == signature([*new, last])).all()
    assert (own == compare_edit(text, len(text), "")[0]).all()


def test_rows(spark):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("abcdefgh é😀"), 3000)) for _ in range(20)]
    texts[5:9] = [None, "", "abc", texts[3]]
    rows = sorted(fingerprint_documents(documents(spark, texts).repartition(4)).collect())
    assert [r.doc_id for r in rows] == list(range(20))
    for r, text, following in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        text, following = text or "", following or ""
        many = len(text) // 4
        edited = text[: len(text) - many] + following[:many]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1
    assert rows[3].fingerprint == rows[8].fingerprint and rows[5].fingerprint == rows[6].fingerprint
    assert rows[5].near_next == 1
    long = [r for r in rows if r.n_chars == 3000 and texts[(r.doc_id + 1) % 20] and r.doc_id not in (4, 7)]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2


def test_one_row_and_none(spark):
    (row,) = fingerprint_documents(documents(spark, ["abcdefgh"])).collect()
    assert row.edited_sha256 == sha256(b"abcdefab").hexdigest() and row.near_next == 1
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).count() == 0
