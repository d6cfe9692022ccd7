"""Token ids of many texts, by encoding each distinct word once."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space between other white space, or after it at the end. There, a tokenizer may join white
#: space across the spaces at which texts are cut, so such texts are encoded whole.
_WIDE_SPACE = r"[^\pL\pN\pP\pS] ([^\pL\pN\pP\pS]|$)"
_PLAIN = r"[\pL\pN\pP\pS]"
#: A letter and the ASCII marks between it and the end of a part.
_LAST_MARKS = r"(\pL)([!-/:-@\[-`{-~]+)(\x00|$)"


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for later tasks, beside
    the executor's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of runs of rows that hold about ``most_bytes`` at most; a longer text
    stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield first, texts.slice(first, end - first)
        first = end
    release_memory()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class WordEncoder:
    """Encode texts with a tokenizer file of the ``tokenizers`` library.

    The ids equal those of the library on the whole texts, without special tokens: byte-pair
    tokenizers that split words at white space and punctuation never join what a single space
    separates. Ids of words met before are kept in ``most_bytes`` of memory, those of most calls first.
    """

    def __init__(self, path: str, most_bytes: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.same_case = self._whole_ids(ascii_lowercase) == self._whole_ids(ascii_uppercase)
        (self.bar,) = self._whole_ids(" |")
        self.newlines = len(self._whole_ids("\n"))
        self.most_bytes = most_bytes
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.counts = self.used = np.zeros(0, np.int64)

    def _whole_ids(self, text: str) -> list[int]:
        return self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per word, from the library. Plain words go there many at a time,
        each with a bar after it that shows where its ids end."""
        plain = _matches(words, f"^ ?{_PLAIN}+$") & ~_matches(words, r"\|")
        spaced = _matches(words, "^ ")
        found, counts, rows = [], [], []
        for some, gap, extra in ((plain & spaced, " |", 0), (plain & ~spaced, " |\n", self.newlines)):
            some = np.flatnonzero(some)
            texts = words.take(pa.array(some)).to_pylist()
            for first in range(0, len(texts), 1000):
                ids = np.array(self._whole_ids(gap.join([*texts[first : first + 1000], ""])), np.uint32)
                bars = np.flatnonzero(ids == self.bar)
                counts.append(np.diff(bars, prepend=-1 - extra) - 1 - extra)
                keep = np.ones(len(ids), bool)
                for after in range(1 + extra):
                    keep[bars + after] = False
                found.append(ids[keep])
            rows.append(some)
        rows.append(np.flatnonzero(~plain))
        for text in words.filter(pa.array(~plain)).to_pylist():
            found.append(np.array(self._whole_ids(text), np.uint32))
            counts.append([len(found[-1])])
        ids, counts, rows = np.concatenate(found), np.concatenate(counts).astype(np.int64), np.concatenate(rows)
        order = np.argsort(rows)
        return gather(ids, (np.cumsum(counts) - counts)[order], counts[order]), counts[order]

    def _find(self, words: pa.Array) -> np.ndarray:
        """The place of each word among those kept, or -1."""
        return pc.fill_null(pc.index_in(words, self.words), -1).to_numpy().astype(np.int64)

    def _keep(self, words: pa.Array, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Keep the ids of new words; returns the words' places."""
        places = len(self.words) + np.arange(len(words))
        self.words = pa.concat_arrays([self.words, words])
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(counts) - counts]
        self.ids = np.r_[self.ids, ids]
        self.counts = np.r_[self.counts, counts]
        self.used = np.r_[self.used, np.zeros(len(words), np.int64)]
        return places

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode distinct new words and keep them; returns their places. The parts of a word on
        either side of a line end, and letters and the marks after them, are always separate tokens."""
        plain = _matches(words, f"^ ?{_PLAIN}+(\n{_PLAIN}+)*$")
        lines = pc.replace_substring(words.filter(pa.array(plain)), "\n", "\0\n\0")
        lists = pc.split_pattern(pc.replace_substring_regex(lines, _LAST_MARKS, "\\1\0\\2\\3"), "\0")
        parts = pa.concat_arrays([lists.flatten(), words.filter(pa.array(~plain))]).dictionary_encode()
        places = self._find(parts.dictionary)
        new = places < 0
        if new.any():
            unknown = parts.dictionary.filter(pa.array(new))
            places[new] = self._keep(unknown, *self._encode(unknown))
        places = places[parts.indices.to_numpy()]

        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        sizes = np.r_[pc.list_value_length(lists).to_numpy(), np.ones(int((~plain).sum()), np.int64)].astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        learnt = places[firsts]
        several = sizes > 1
        if several.any():
            counts = np.add.reduceat(self.counts[places], firsts)[several]
            places = places[np.repeat(several, sizes)]
            ids = gather(self.ids, self.starts[places], self.counts[places])
            learnt[several] = self._keep(words.take(pa.array(order[several])), ids, counts)
        return learnt[np.argsort(order)]

    def _forget(self) -> None:
        """Where words take more than ``most_bytes``, keep half of that: those of most calls, short ones first."""
        sizes = 40 + 8 * self.counts
        if sizes.sum() <= self.most_bytes:
            return
        order = np.lexsort((self.counts, -self.used))
        order = np.sort(order[np.cumsum(sizes[order]) <= self.most_bytes // 2])
        self.ids = gather(self.ids, self.starts[order], self.counts[order])
        self.words, self.counts, self.used = self.words.take(pa.array(order)), self.counts[order], self.used[order] // 2
        self.starts = np.cumsum(self.counts) - self.counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) one text after another, and the number of each text."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts, "")
        if self.same_case:
            texts = pc.ascii_lower(texts)
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        lists = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        firsts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)
        opening = pc.if_else(wide, texts, words.dictionary.take(pa.array(codes[firsts])))
        codes[firsts] = len(words.dictionary) + np.arange(len(firsts))

        keys = pa.concat_arrays([pc.binary_join_element_wise(" ", words.dictionary, ""), opening])
        places = self._find(keys)
        new = places < 0
        if new.any():
            unknown = keys.filter(pa.array(new)).dictionary_encode()
            places[new] = self._learn(unknown.dictionary)[unknown.indices.to_numpy()]
        self.used[places] += 2
        places = places[codes]
        lengths = self.counts[places]
        ids = gather(self.ids, self.starts[places], lengths)
        self._forget()
        return ids, np.add.reduceat(lengths, firsts)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept with its known words for later tasks of the same worker."""
    return WordEncoder(path)


def forget_words() -> None:
    """Drop the encoders that earlier tasks left in this worker, for tasks that don't encode."""
    if word_encoder.cache_info().currsize:
        word_encoder.cache_clear()
        gc.collect()
        release_memory()
