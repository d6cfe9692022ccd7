import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from bookprep.llm.tables import tokenizer_file
from bookprep.llm.token_counts import PieceCounter, count_tokens, read_pieces
from tests.llm.rows import SCHEMA, documents

FILE = tokenizer_file("piece_bpe_32k.model")
PIECES = read_pieces(FILE)
COUNTER = PieceCounter(PIECES)


def tokenizer(pieces, byte_fallback):
    model = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=byte_fallback))
    model.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return model


EXACT = tokenizer(PIECES, True)
#: A vocabulary in which many segmentations have equal scores.
TIES = [("<unk>", -9.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -1.5), ("aba", -3.0), ("▁a", -2.0), ("bab", -2.5)]


@given(st.lists(st.text(alphabet="abcthe ing▁ \n1é😀語", max_size=40), max_size=8))
@settings(max_examples=200, deadline=None)
def test_counts_equal_the_tokenizer(texts):
    assert COUNTER(pa.array(texts, pa.string())).tolist() == [len(EXACT.encode(text).ids) for text in texts]


@given(st.lists(st.text(alphabet="ab xy", max_size=30), min_size=1, max_size=8))
@settings(max_examples=200, deadline=None)
def test_ties_and_unknown_runs_follow_the_tokenizer(texts):
    exact = tokenizer(TIES, False)
    assert PieceCounter(TIES)(pa.array(texts)).tolist() == [len(exact.encode(text).ids) for text in texts]


def test_rows(spark):
    texts = ["the thing", None, "", "word " * 5000]
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), FILE).collect()}
    assert got == {n: len(EXACT.encode(text or "").ids) for n, text in enumerate(texts)}
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).count() == 0
