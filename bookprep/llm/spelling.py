"""Group the spelling variants of a corpus: words that differ by one letter.

Near words are found by running down the sorted vocabulary with a banded edit matrix. Words next to
each other share a prefix, and the matrix rows of a shared prefix are computed once, for the whole
range of words that have it. A range is left as soon as its prefix is more than one edit away.

With one edit, either the first or the last half of a word stays as it is. So the vocabulary is
searched twice, in order of the words and of the reversed words, and each word meets only the
words that share its first or last half. Both orders are stored; a task reads the range its words
need, in blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookprep.llm.encoding import slices
from bookprep.llm.files import read_batches
from bookprep.session import new_run_dir

#: Runs of letters, after A-Z became lower case.
LETTERS = "[a-zÀ-ÿ]+"
#: Words in a file, at least; beyond so many files, they get larger.
FILE_ROWS, MOST_FILES = 20_000, 4096
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
_LAST = chr(0x10FFFF)


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters over whole texts, A-Z in lower case, that have enough letters
    and occur often enough. NULL texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, held = re.compile(LETTERS), Counter()

        def counted() -> pa.RecordBatch:
            words = [word for word in held if len(word) >= least_letters]
            return pa.record_batch([pa.array(words, pa.string()), pa.array([held[word] for word in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for _, texts in slices(batch["text"], 4 << 20):
                for text in pc.ascii_lower(pc.fill_null(texts, "")).to_pylist():
                    held.update(letters.findall(text))
                    if len(held) > HELD_WORDS:
                        yield counted()
                        held.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """Different words in order, as one row of code points, with the length of the prefix that each
    word shares with the one before."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        # The zero after the last word matches no letter of a word.
        self.codes = np.frombuffer(("".join(words) + "\0").encode("utf-32-le"), np.uint32)
        shared, alike, depth = np.zeros(len(words), np.int64), np.arange(1, len(words)), 0
        while len(alike):
            alike = alike[np.minimum(self.lengths[alike - 1], self.lengths[alike]) > depth]
            alike = alike[self.codes[self.starts[alike - 1] + depth] == self.codes[self.starts[alike] + depth]]
            depth += 1
            shared[alike] = depth
        order = np.argsort(shared, kind="stable")
        self._places, self._shared = order, shared[order]

    def breaks(self, depth: int) -> np.ndarray:
        """The places at which exactly ``depth`` letters are shared with the word before."""
        return self._places[slice(*np.searchsorted(self._shared, [depth, depth + 1]))]

    def letter(self, rows: np.ndarray, place: int) -> np.ndarray:
        """The letter at a place of each word; 0 beyond its end and before its beginning."""
        inside = (place >= 0) & (place < self.lengths[rows])
        return np.where(inside, self.codes[np.where(inside, self.starts[rows] + place, 0)], 0)


def one_edit_apart(own: SortedWords, kept: np.ndarray, listed: SortedWords) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an own and a listed word that are one edit apart and share at least the first
    ``kept`` letters of the own word."""
    table = np.array(listed.words, object)
    heads = [word[:n] for word, n in zip(own.words, kept.tolist(), strict=True)]
    low = np.searchsorted(table, np.array(heads, object))
    high = np.searchsorted(table, np.array([head + _LAST for head in heads], object))
    waiting = np.flatnonzero(low < high)
    waiting = waiting[np.argsort(kept[waiting], kind="stable")]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # Ranges of listed words with a common prefix, each for one own word; and of its edit matrix,
    # the prefix's distance to as many letters of the own word, to one less, and to one more.
    row = first = end = np.zeros(0, np.int64)
    less = same = more = np.zeros(0, np.int8)
    depth = 0
    while len(row) or len(waiting):
        if not len(row):
            depth = int(kept[waiting[0]])
        begins = waiting[: np.searchsorted(kept[waiting], depth, side="right")]
        waiting = waiting[len(begins) :]
        row, first, end = np.r_[row, begins], np.r_[first, low[begins]], np.r_[end, high[begins]]
        less = np.r_[less, np.full(len(begins), 1 if depth else 2, np.int8)]
        same = np.r_[same, np.zeros(len(begins), np.int8)]
        more = np.r_[more, np.where(own.lengths[begins] > depth, 1, 2).astype(np.int8)]
        # A listed word that ends here is the first of its range.
        ends = listed.lengths[first] == depth
        longer = own.lengths[row] - depth
        distance = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], 2)
        hit = ends & (distance == 1)
        found.append((row[hit], first[hit]))
        first = first + ends
        left = first < end
        row, first, end, less, same, more = (x[left] for x in (row, first, end, less, same, more))
        # Split each range by the next letter.
        breaks = np.sort(listed.breaks(depth))
        begin, stop = np.searchsorted(breaks, first, side="right"), np.searchsorted(breaks, end)
        parts = stop - begin + 1
        source = np.repeat(np.arange(len(row)), parts)
        number = np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = begin[source] + number
        padded = np.r_[breaks, 0]
        first = np.where(number == 0, first[source], padded[np.maximum(at - 1, 0)])
        end = np.where(number == parts[source] - 1, end[source], padded[np.minimum(at, len(breaks))])
        row, less, same, more = row[source], less[source], same[source], more[source]
        letter = listed.letter(first, depth)
        new_less = np.minimum(less + (own.letter(row, depth - 1) != letter), same + 1)
        new_same = np.minimum(np.minimum(same + (own.letter(row, depth) != letter), more + 1), new_less + 1)
        new_more = np.minimum(more + (own.letter(row, depth + 1) != letter), new_same + 1)
        over = own.lengths[row] - depth
        less = np.where(over >= 0, new_less, 2).astype(np.int8)
        same = np.where(over >= 1, new_same, 2).astype(np.int8)
        more = np.where(over >= 2, new_more, 2).astype(np.int8)
        near = np.minimum(np.minimum(less, same), more) <= 1
        row, first, end, less, same, more = (x[near] for x in (row, first, end, less, same, more))
        depth += 1
    return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (row, first)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of different words that are one inserted, deleted or
    replaced letter apart, in both directions. ``words`` has ``word`` and ``n``, each word once."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "vocabulary")
    files = min(MOST_FILES, 1 + words.count() // FILE_ROWS)

    def search(path: str, reverse: bool) -> DataFrame:
        keyed = words.select((F.reverse("word") if reverse else F.col("word")).alias("word"), "n")
        keyed.repartitionByRange(files, "word").sortWithinPartitions("word").write.parquet(path)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # A batch may reach over the end of a file.
                own = SortedWords(sorted(batch["word"].to_pylist()))
                if not own.words:
                    continue
                kept = own.lengths // 2
                heads = [word[:n] for word, n in zip(own.words, kept.tolist(), strict=True)]
                # The words of a head such as "os" go on beyond those of "osa".
                near = (pc.field("word") >= min(heads)) & (pc.field("word") <= max(head + _LAST for head in heads))
                for others in read_batches(path, ["word", "n"], near, 1 << 16):
                    if not len(others):
                        continue
                    order = pc.sort_indices(others["word"])
                    listed, counts = SortedWords(others["word"].take(order).to_pylist()), others["n"].take(order)
                    rows, places = one_edit_apart(own, kept, listed)
                    pairs = [(own.words[a], listed.words[b], b) for a, b in zip(rows.tolist(), places.tolist(), strict=True)]
                    if reverse:
                        pairs = [(a[::-1], b[::-1], at) for a, b, at in pairs]
                        # The search by first halves has found these.
                        pairs = [(a, b, at) for a, b, at in pairs if not b.startswith(a[: len(a) // 2])]
                    yield pa.record_batch(
                        [pa.array([a for a, _, _ in pairs], pa.string()), pa.array([b for _, b, _ in pairs], pa.string()),
                         counts.take(pa.array([at for _, _, at in pairs], pa.int64()))],
                        ["word", "near", "near_n"],
                    )

        return spark.read.parquet(path).mapInArrow(scan, "word string, near string, near_n long")

    return search(f"{folder}/words", False).unionAll(search(f"{folder}/reversed", True))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where forms of forms lead. Each round doubles the steps."""
    spark, folder, number = forms.sparkSession, new_run_dir(forms.sparkSession, "spelling-roots"), 0
    state = forms.select("word", F.col("form").alias("root"))
    while True:
        state.write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        further = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if state.join(further, "root", "left_semi").isEmpty():
            return state
        state = state.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        number += 1


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word its number of near words, its form and its root.

    ``words`` has ``word`` and ``n``, its number of occurrences. The form of a word is its most
    frequent near word, of several the first in code-point order, if that occurs at least
    ``ratio`` times (2 or more) as often; else NULL. The root is the last of its forms' forms, or
    the word itself. Returns ``word, form, root, n, n_near, form_n``. Rows with a NULL or empty word
    are left out, and counts of repeated words are added up; an empty table gives no rows.
    """
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "spelling")
    words.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("best")
    )
    often = -F.col("best.least") >= ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.least")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of whole texts that have at least five letters and
    occur three times or more."""
    return spelling_variants(count_words(docs))
