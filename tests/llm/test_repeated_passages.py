import random
from collections import Counter

import pytest

from bookprep.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import SCHEMA, documents


def slow(texts, length):
    """(bytes, removed, spans, kept) of each text, by counting every string."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[n : n + length] for text in texts for n in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                gone[n : n + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return out


def made_texts(seed):
    """Invented texts that share passages, cut at random places, with runs of one letter."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([20, 45, 80, 200]))) for _ in range(6)]
    texts = [None, "", "a" * 300, "ab" * 100, passages[0], passages[0]]
    for _ in range(40):
        text = ""
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            text += "".join(rng.choice("xyzab") for _ in range(rng.randrange(60)))
            text += passage[rng.randrange(10) : len(passage) - rng.randrange(10)]
        texts.append(text + rng.choice(["", "a" * 50]))
    return texts


@pytest.mark.parametrize("seed, most_pieces", [(1, 10**6), (2, 10**6), (3, 1)])
def test_results_equal_a_count_of_all_strings(spark, seed, most_pieces):
    texts = made_texts(seed)
    rows = remove_repeated_passages(documents(spark, texts), 40, most_pieces).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert got == dict(enumerate(slow(texts, 40)))


def test_repeated_rows_are_documents_of_their_own(spark):
    df = spark.createDataFrame([(1, "q" * 3 + "abc" * 20)] * 2 + [(None, "short")], "doc_id long, text string")
    rows = remove_repeated_passages(df, 40).collect()
    assert sorted(r.n_removed for r in rows) == [0, 63, 63]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA), 40).count() == 0
