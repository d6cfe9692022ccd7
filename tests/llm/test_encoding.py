import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookprep.llm.encoding import WordEncoder, slices, word_encoder
from bookprep.llm.tables import tokenizer_file

TEXTS = st.lists(st.text(alphabet="ab1'. \n\t 　é😀<|>", max_size=30), min_size=1, max_size=20)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXTS)
@settings(max_examples=150, deadline=None)
def test_ids_equal_those_of_whole_texts(name, texts):
    encoder = word_encoder(tokenizer_file(name))
    ids, counts = encoder(pa.array([*texts, None, "<|endoftext|> a"]))
    for text, got in zip([*texts, "", "<|endoftext|> a"], np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert got.tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_words_forgotten_for_lack_of_memory_are_encoded_again():
    path = tokenizer_file("byte_bpe_50k.json")
    small, large = WordEncoder(path, most_bytes=500), WordEncoder(path)
    for turn in range(6):
        texts = pa.array([f"word{turn} again, and{turn % 2}.\nAgain", "again " * turn, "x" * 300])
        for got, expected in zip(small(texts), large(texts), strict=True):
            assert got.tolist() == expected.tolist()
        assert len(small.words) < 12


def test_slices_cover_all_rows():
    texts = pa.array(["a" * 10, None, "b" * 200, "", "c"])
    got = list(slices(texts, 50))
    assert [first for first, _ in got] == [0, 2, 3]
    assert pa.concat_arrays([part for _, part in got]).equals(texts)
