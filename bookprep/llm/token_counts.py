"""Count the tokens of a unigram tokenizer without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bookprep.llm.encoding import slices
from bookprep.llm.tables import read_documents, tokenizer_file

#: White space in pieces is written as this letter.
SPACE = "▁"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word under a unigram vocabulary.

    An Aho-Corasick automaton names every piece that ends at a character, longest first. The
    best score of each prefix carries its number of pieces. Of equal scores the one whose last
    piece is longest stays, as in the tokenizer. An unknown character counts as its UTF-8 bytes
    if the vocabulary has byte pieces; else a run of them is one piece.
    """

    def __init__(self, pieces: list[tuple[str, float]], most_words: int = 1_000_000):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.bytes = any(piece == "<0x00>" for piece, _ in pieces)
        self.known: dict[str, int] = {}
        self.most_words = most_words

    def count(self, word: str) -> int:
        # (score, pieces, ends with an unknown character) of the best way to each position
        best: list[tuple[float, int, bool] | None] = [(0.0, 0, False)] + [None] * len(word)
        matches = self.automaton.iter(word)
        end, piece = next(matches, (-1, None))
        for at in range(len(word)):
            top, single = None, False
            while end == at:
                length, score = piece
                before = best[at + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = (before[0] + score, before[1] + 1, False)
                single = single or length == 1
                end, piece = next(matches, (-1, None))
            if not single:
                score, pieces, follows = best[at]
                if top is None or score + self.unknown > top[0]:
                    more = len(word[at].encode("utf-8", "replace")) if self.bytes else int(not follows)
                    top = (score + self.unknown, pieces + more, True)
            best[at + 1] = top
        return best[-1][1]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The number of pieces of each text; each word is counted once."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        lists = pc.split_pattern(texts, " ")
        firsts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        if len(self.known) > self.most_words:
            self.known.clear()
        known, counts = self.known, []
        for word in words.dictionary.to_pylist():
            if (n := known.get(word)) is None:
                n = known[word] = self.count(SPACE + word)
            counts.append(n)
        each = np.array(counts, np.int64)[words.indices.to_numpy()]
        # A text that begins with a space gets no other one in front; an empty text has no piece.
        each[firsts[pc.equal(lists.flatten(), "").to_numpy(zero_copy_only=False)[firsts]]] = 0
        return np.add.reduceat(each, firsts) if len(firsts) else each


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens``: how many pieces each whole text has under a unigram vocabulary file.

    Every row is counted on its own, repeated ones too. NULL and empty texts have no token.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = [counter(texts) for _, texts in slices(batch["text"], 8 << 20)]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate(counts))], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in tokens, next to its size in characters."""
    return count_tokens(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
