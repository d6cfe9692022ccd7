import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bookprep.llm.language_model import END, document_scores, learn_weights, pack, score_texts, text_tokens, unpack
from bookprep.llm.tables import read_documents
from tests.llm.rows import SCHEMA, documents


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_counts(rows, texts, trained):
    counts = Counter(token for n, text in texts.items() if trained(n) for token in tokens(text))
    size = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (size + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), size)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score <= 0


def test_counts_and_odd_rows(spark):
    texts = dict(enumerate(["The the cat", None, "", "dog\tcat é", "a " * 50_000, "the bird sings"]))
    df = documents(spark, list(texts.values()))
    check_counts(score_texts(df, F.col("doc_id") == 3, F.col("doc_id") == 5).collect(), texts, lambda n: n != 3)
    check_counts(score_texts(df, F.lit(True), F.lit(False)).collect(), texts, lambda n: False)
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(False), F.lit(False)).count() == 0


def test_held_out_texts_are_likelier_than_under_word_shares(spark, sf001):
    rows = document_scores(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in read_documents(spark, sf001).collect()}
    held_out = {r.doc_id for r in rows if r.held_out}
    assert 0.1 < len(held_out) / len(texts) < 0.3
    check_counts(rows, texts, lambda n: n not in held_out)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_tokens_are_words_and_ends():
    tokens, lengths = text_tokens(pa.array(["The cat.\n", None, "", " x", "y"]))
    assert lengths.tolist() == [3, 1, 1, 2, 2]
    assert np.flatnonzero(tokens == END).tolist() == [2, 3, 4, 6, 8]


def test_packed_numbers():
    for values in (np.array([0, 3, 2**63], "<u8"), np.array([], "<u8"), np.arange(70_000, dtype="<u4")):
        assert unpack(pack(values), values.dtype.str).tolist() == values.tolist()


def test_the_whole_word_before_counts(spark):
    # Invented texts. The words before end in the same letter, and in Cyrillic in the same byte.
    texts = ["red cat", "bad dog", "за кот", "на пёс"] * 30 + ["red cat", "bad cat", "за кот", "на кот"]
    rows = score_texts(documents(spark, texts), F.col("doc_id") >= 120, F.col("doc_id") % 7 == 0).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[120] > score[121] + 0.5 and score[122] > score[123] + 0.5


def test_scores_equal_a_plain_count_of_word_pairs(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(30))) for _ in range(90)]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 5 == 1, F.col("doc_id") % 5 == 2).collect()

    def count(kept):
        own = [[None, *tokens(text)] for n, text in enumerate(texts) if n % 5 in kept]
        return Counter(t for text in own for t in text[1:]), Counter(pair for text in own for pair in pairwise(text))

    bucket = lambda seen: int(math.log2(seen + 1) / 2)
    words, pairs = count({0, 3, 4})
    ratios = np.zeros((32, 4001))
    for (before, word), held in count({2})[1].items():
        if words[before]:
            ratio = pairs[before, word] / words[before] / (words[word] + 0.5)
            ratios[bucket(words[before]), round(100 * math.log10(ratio)) + 2000 if ratio else 0] += held
    weights = learn_weights(ratios, sum(words.values()) + 0.5 * (len(words) + 1))
    words, pairs = count({0, 2, 3, 4})
    for r in rows:
        expected = 0
        for before, word in pairwise([None, *tokens(texts[r.doc_id])]):
            weight = weights[bucket(words[before])] if words[before] else 0
            base = (words[word] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
            expected += math.log10(weight * pairs[before, word] / max(words[before], 1) + (1 - weight) * base)
        assert math.isclose(r.score, expected, rel_tol=1e-6)


def test_weights_prefer_the_better_estimate():
    ratios = np.zeros((2, 4001))
    ratios[0, 2100], ratios[1, 1900] = 50, 50
    assert np.allclose(learn_weights(ratios, 1.0), [1, 0], atol=0.02)
