"""Score texts with a word model learned from the corpus itself.

Deleted interpolation: a word's maximum-likelihood estimate after the word before is mixed with
its smoothed share of all words. How much the word before counts depends on how often it was
seen, and is learned by expectation-maximisation on training documents set aside.

Counts travel in blocks: every block of documents asks once for each of its words and pairs of
words, and tasks that each own a part of all words and pairs answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.encoding import release_memory, slices
from bookprep.llm.tables import read_documents
from bookprep.llm.words import run_hashes, word_hashes
from bookprep.session import new_run_dir

#: Bytes of text in a block.
BLOCK_BYTES = 4 << 20
#: The hash of the token that ends every text. It also stands before every text's first word.
END = np.uint64(1)
#: Groups of words before by how often they were seen, in powers of four.
BUCKETS = 32
# Ratios of the two estimates are counted in steps of a hundredth of a power of ten, up to this power.
_MOST = 20
_STEPS = 200 * _MOST + 1


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens' hashes, and the number of tokens of each text. Tokens are the words, with A-Z
    in lower case, and an end."""
    words, rows = word_hashes(texts)
    return np.insert(words, rows[1:], END), np.diff(rows) + 1


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; bytes of the same place stand together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def unpack(value: bytes, dtype: str) -> np.ndarray:
    raw = pa.Codec("zstd").decompress(value[8:], int.from_bytes(value[:8], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _places(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order of their parts, then of their values, and each hash's place."""
    distinct, own = np.unique(hashes, return_inverse=True)
    order = np.argsort(distinct % np.uint64(parts), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[own]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before."""
    return run_hashes(np.r_[END, tokens], 2)


def _tokens(words: bytes, places: bytes) -> np.ndarray:
    """The hashes of a stored block's tokens."""
    return np.cumsum(unpack(words, "<u8"), dtype=np.uint64)[unpack(places, "<u4")]


def _write_blocks(docs: DataFrame, folder: str) -> None:
    """Store blocks of documents of one role: their tokens as places in the block's list of
    words, which holds the steps from one hash to the next."""
    kind = docs.schema["doc_id"].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            for role in (0, 1, 2):
                own = batch.filter(pa.array(batch["role"].to_numpy() == role))
                for first, texts in slices(own["text"], BLOCK_BYTES):
                    block += 1
                    tokens, lengths = text_tokens(texts)
                    words, place = np.unique(tokens, return_inverse=True)
                    ids = own["doc_id"].slice(first, len(texts))
                    values = (pack(lengths.astype("<u4")), pack(np.diff(words, prepend=np.uint64(0))), pack(place.astype("<u4")))
                    yield pa.record_batch(
                        [pa.array([block]), pa.array([role], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                         *(pa.array([value], pa.binary()) for value in values)],
                        ["block", "role", "doc_ids", "lengths", "words", "places"],
                    )

    schema = f"block long, role int, doc_ids array<{kind.simpleString()}>, lengths binary, words binary, places binary"
    docs.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(f"{folder}/blocks")


_ASKED = ["words", "word_counts", "pairs", "pair_counts"]


def _questions(parts: int):
    """For each block and part, the words and pairs of words with their counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, role, words, places in zip(*(batch[name] for name in ("block", "role", "words", "places")), strict=True):
                tokens = _tokens(words.as_py(), places.as_py())
                lists: list[list[bytes]] = []
                for hashes, own in (_places(tokens, parts), _places(_pairs(tokens), parts)):
                    counts = np.bincount(own, minlength=len(hashes)).astype("<u4")
                    ends = np.searchsorted(hashes % np.uint64(parts), np.arange(parts + 1, dtype=np.uint64))
                    # Within a part, the quotients tell hashes apart. Their steps are small numbers.
                    keys = hashes // np.uint64(parts)
                    cuts = list(zip(ends[:-1], ends[1:], strict=True))
                    lists.append([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts])
                    lists.append([pack(counts[a:b]) for a, b in cuts])
                yield pa.record_batch(
                    [pa.array(np.full(parts, block.as_py())), pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, role.as_py(), np.int32)),
                     *(pa.array(column, pa.binary()) for column in lists)],
                    ["block", "part", "role", *_ASKED],
                )
                release_memory()

    return ask


_TOLD = ["words", "pairs", "words_used", "pairs_used"]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one part's counts over all blocks, and tell each block.

    Blocks of documents set aside are also told the counts without such documents. A row with the
    block -1 holds the part's own sums: distinct words, all words, and both without those set aside.
    """
    rows = list(batches)
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    role = table["role"].to_numpy()
    told: dict[str, list[bytes | None]] = {}
    for name in ("words", "pairs"):
        keys = [np.cumsum(unpack(value, "<u8"), dtype=np.uint64) for value in table[name].to_pylist()]
        lengths = [len(own) for own in keys]
        distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpack(value, "<u4") for value in table[f"{name[:-1]}_counts"].to_pylist()])
        by_role = np.repeat(role, lengths)
        used, aside = (np.bincount(own, counts * (by_role == n), len(distinct)).astype(np.int64) for n in (0, 1))
        total = used + aside
        if name == "words":
            sums = np.array([np.count_nonzero(total), total.sum(), np.count_nonzero(used), used.sum()], "<i8")
        ends = np.cumsum(lengths)[:-1]
        told[name] = [pack(x) for x in np.split(total[own].astype("<u8"), ends)]
        told[f"{name}_used"] = [pack(x) if n == 1 else None for n, x in zip(role, np.split(used[own].astype("<u8"), ends), strict=True)]
    names = ["block", "part", "role", *_TOLD]
    first = [pa.array([-1]), table["part"][:1].combine_chunks(), pa.array([-1], pa.int32()), pa.array([sums.tobytes()]), *[pa.nulls(1, pa.binary())] * 3]
    yield pa.record_batch(first, names)
    columns = [*(table[name].combine_chunks() for name in names[:3]), *(pa.array(told[name], pa.binary()) for name in _TOLD)]
    yield from pa.table(columns, names).to_batches(max_chunksize=1000)
    release_memory()


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.minimum(BUCKETS - 1, np.log2(seen + 1) / 2).astype(int)


def _told(blocks: pa.Table, answers: pa.Table, parts: int, end: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block: the counts of the token, of the one before, and of both together."""
    answers = answers.sort_by("part")
    words, pairs = (np.concatenate([unpack(value, "<u8") for value in answers[name + end].to_pylist()]) for name in ("words", "pairs"))
    tokens = _tokens(blocks["words"][0].as_py(), blocks["places"][0].as_py())
    own = words[_places(tokens, parts)[1]]
    # A block's last token is an end, as is what stands before its first.
    return own, np.r_[own[-1:], own[:-1]], pairs[_places(_pairs(tokens), parts)[1]]


def learn_weights(ratios: np.ndarray, scale: float, rounds: int = 60) -> np.ndarray:
    """The weight of the estimate after the word before, for each bucket, by expectation-maximisation.

    ``ratios`` counts held-out words by bucket and by the ratio of the two estimates, which is
    still to be multiplied with ``scale``.
    """
    odds = scale * 10 ** (np.arange(-100 * _MOST, 100 * _MOST + 1) / 100)
    odds[0] = 0
    weights = np.full(len(ratios), 0.5)
    for _ in range(rounds):
        part = weights[:, None] * odds
        # Half a word for either estimate keeps both possible.
        weights = ((ratios * part / (part + 1 - weights[:, None])).sum(axis=1) + 0.5) / (ratios.sum(axis=1) + 1)
    return weights


def score_texts(docs: DataFrame, held_out: Column, aside: Column) -> DataFrame:
    """Learn a model from the documents that are not ``held_out``, and score all of them.

    The documents ``aside`` teach the weights, then count as the others. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``: words and one end per text,
    those that training texts hold, all training tokens, and the text's log10 probability by
    smoothed shares of single words and by the model. Words never seen in training share one
    place in the vocabulary. A NULL text is only an end. Each row counts and is scored on its own.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    role = F.when(held_out, 2).when(aside, 1).otherwise(0).alias("role")
    _write_blocks(docs.select("doc_id", "text", role), folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    binary = lambda names: ", ".join(f"{name} binary" for name in names)
    asked = blocks.select("block", "role", "words", "places").mapInArrow(_questions(parts), f"block long, part int, role int, {binary(_ASKED)}")
    asked.repartitionById(parts, F.col("part")).mapInArrow(_answer, f"block long, part int, role int, {binary(_TOLD)}").write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    rows = answers.where("block = -1").select("words").collect()
    distinct, size, distinct_used, size_used = np.sum([np.frombuffer(r.words, "<i8") for r in rows] + [np.zeros(4, np.int64)], axis=0).tolist()

    def compare(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, before, pairs = _told(texts, answers, parts, "_used")
        words, before, pairs = (x[before > 0] for x in (words, before, pairs))
        with np.errstate(divide="ignore"):
            ratio = np.log10(pairs / before / (words + 0.5))
        step = np.rint((np.clip(ratio, -_MOST, _MOST) + _MOST) * 100).astype(int)
        cells, held = np.unique(_bucket(before) * _STEPS + step, return_counts=True)
        return pa.table([pa.array(cells), pa.array(held)], ["cell", "held"])

    held = blocks.where("role = 1").select("block", "words", "places").groupBy("block").cogroup(
        answers.where("role = 1").select("block", "part", "words_used", "pairs_used").groupBy("block")
    ).applyInArrow(compare, "cell long, held long")
    ratios = np.zeros(BUCKETS * _STEPS)
    for cell, count in held.groupBy("cell").agg(F.sum("held")).collect():
        ratios[cell] = count
    weights = learn_weights(ratios.reshape(BUCKETS, -1), size_used + 0.5 * (distinct_used + 1))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, before, pairs = _told(texts, answers, parts)
        base = (words + 0.5) / (size + 0.5 * (distinct + 1))
        weight = np.where(before > 0, weights[_bucket(before)], 0)
        mixed = np.log10(weight * pairs / np.maximum(before, 1) + (1 - weight) * base)
        lengths = unpack(texts["lengths"][0].as_py(), "<u4").astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        sums = (np.add.reduceat(x, starts) for x in ((words > 0).astype(np.int64), np.log10(base), mixed))
        release_memory()
        ids = texts["doc_ids"].combine_chunks().flatten()
        role = pa.array(np.full(len(lengths), texts["role"][0].as_py(), np.int32))
        return pa.table([ids, role, pa.array(lengths), *map(pa.array, sums)], ["doc_id", "role", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.where("block >= 0").select("block", "part", "words", "pairs").groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, role int, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", (F.col("role") == 2).alias("held_out"), "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them."""
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score_texts(read_documents(spark, folder), number % 5 == 1, F.floor(number / 5) % 10 == 0)
