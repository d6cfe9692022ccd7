from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from bookprep.llm.packing import pack_documents, plan_sequences
from bookprep.llm.tables import tokenizer_file
from tests.llm.rows import SCHEMA, documents

FILE = tokenizer_file("word_bpe_49k.json")


def check_plan(histogram):
    """Every piece has one place, and places fill sequences without gaps or overlaps."""
    places, used = defaultdict(list), np.zeros_like(histogram)
    for length, first, end, sequence, offset in plan_sequences(histogram):
        assert first == used[length]
        used[length] = end
        for n in range(end - first):
            places[sequence + n].append((offset, length))
    assert (used == histogram).all()
    for place in places.values():
        ends = [offset + length for offset, length in sorted(place)]
        assert [offset for offset, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] < len(histogram)
    return len(places)


def test_plans_are_complete_and_near_the_least_number_of_sequences():
    rng = np.random.default_rng(2)
    lengths = np.minimum(256, rng.lognormal(4, 1, 20_000).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=257)
    assert check_plan(histogram) <= 1.002 * -(-int(lengths.sum()) // 256) + 1


def test_small_histograms():
    for seed in range(200):
        rng = np.random.default_rng(seed)
        check_plan(np.r_[0, rng.integers(0, 4, 12)])
    assert plan_sequences(np.zeros(9, np.int64)) == []


def test_pieces_hold_all_ids(spark):
    texts = ["one two", None, "", "three four " * 400, "one two"] + ["five"] * 40
    rows = pack_documents(documents(spark, texts), FILE, size=64).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == 64 * r.piece
        pieces[r.doc_id][r.piece] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    exact = Tokenizer.from_file(FILE)
    for n, text in enumerate(texts):
        ids = [i for _, piece in sorted(pieces[n].items()) for i in piece]
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).count() == 0
