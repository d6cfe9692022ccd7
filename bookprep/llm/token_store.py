"""Token ids of documents as raw binary shards, with keyed access through a perfect-hash index.

A store is a folder:

- ``ids/<shard>.bin``: the ids of the shard's documents one after another, as little-endian
  unsigned integers of 16 bits, or 32 where the vocabulary needs them. Shards, and documents in
  them, are in ascending order of ``doc_id``.
- ``index/<part>.npz``: for the documents whose hash falls into the part, a minimal perfect hash
  from ``doc_id`` to a slot, and per slot a fingerprint, the shard, the offset and the length.
- ``documents/``: the same entries as a Parquet table.

A lookup reads one index part and one range of one shard, however large the store is.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.llm.encoding import slices, word_encoder
from bookprep.llm.files import file_exists, open_file, write_file
from bookprep.llm.key_index import PerfectHash, mix
from bookprep.llm.tables import read_documents, tokenizer_file
from bookprep.session import new_run_dir

#: The key of documents without a ``doc_id``.
NO_ID = -(2**63)
#: Documents per index part.
PART_ROWS = 50_000
_FINGERPRINT_SEED = 1_000_003


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write the store to ``folder``, which must not exist yet.

    Every document's ids end with ``end_id``. A NULL or empty text has that id alone. Documents
    that share a ``doc_id`` form one entry, their ids one after another; those without one are
    kept under ``NO_ID``. An empty table gives a store without shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, offset = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        dtype = np.dtype("<u2" if encoder.whole.get_vocab_size() <= 2**16 else "<u4")
        payload, keys, lengths = io.BytesIO(), [], []
        for batch in batches:
            for first, texts in slices(batch["text"], 12 << 20):
                ids, counts = encoder(texts)
                payload.write(np.insert(ids, np.cumsum(counts), end_id).astype(dtype).tobytes())
                keys.append(batch["doc_id"].slice(first, len(texts)).to_numpy())
                lengths.append(counts + 1)
        if not keys:
            return
        write_file(f"{folder}/ids/{shard:08d}.bin", payload.getbuffer())
        key = np.concatenate(keys)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        n = np.add.reduceat(np.concatenate(lengths), starts)
        offset = np.cumsum(n) - n
        yield pa.record_batch(
            [pa.array(key[starts]), pa.array(np.full(len(n), shard, np.int32)), pa.array(offset), pa.array(n),
             pa.array(np.full(len(n), dtype.itemsize, np.int32))],
            ["doc_id", "shard", "offset", "n_tokens", "width"],
        )

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    entries = ordered.mapInArrow(encode, "doc_id long, shard int, offset long, n_tokens long, width int")
    entries.write.parquet(f"{folder}/documents")
    _write_index(docs.sparkSession, folder)


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")


def _parts(spark: SparkSession, folder: str) -> int:
    return 1 + spark.read.parquet(f"{folder}/documents").count() // PART_ROWS


def _write_index(spark: SparkSession, folder: str) -> None:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        rows = pa.Table.from_batches(rows)
        columns = {name: rows[name].to_numpy() for name in rows.column_names}
        keys, part = columns["doc_id"], int(columns["part"][0])
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.slots(keys))
        out = io.BytesIO()
        np.savez(
            out, *hashed.levels, fingerprint=mix(keys, _FINGERPRINT_SEED)[order].astype(np.uint32),
            **{name: columns[name][order] for name in ("shard", "offset", "n_tokens")},
        )
        write_file(f"{folder}/index/{part:08d}.npz", out.getbuffer())
        yield pa.record_batch([pa.array([part])], ["part"])

    parts = _parts(spark, folder)
    entries = spark.read.parquet(f"{folder}/documents").withColumn("part", _part(parts))
    entries.repartitionById(parts, F.col("part")).mapInArrow(build, "part long").count()


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up documents by ``doc_id`` and read their ids from the shards.

    Returns ``doc_id, start, ids`` for each key found: ``start`` counts the ids of all documents
    before it, ``ids`` are little-endian unsigned 32-bit integers. A key that the store does not
    hold gives no row, except one in four billion whose fingerprint agrees by chance.
    """
    spark = keys.sparkSession
    shards = (
        spark.read.parquet(f"{folder}/documents").groupBy("shard").agg(F.sum("n_tokens"), F.first("width"))
        .orderBy("shard").collect()
    )
    bases, total = {}, 0
    for shard, n_tokens, _ in shards:
        bases[shard], total = total, total + n_tokens
    width = shards[0][2] if shards else 2
    parts = _parts(spark, folder)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = hashed = None
        for batch in batches:
            wanted = batch["doc_id"].to_numpy()
            if index is None:
                name = f"{folder}/index/{batch['part'][0].as_py():08d}.npz"
                if not file_exists(name):
                    return
                with open_file(name) as source:
                    index = dict(np.load(io.BytesIO(source.read())))
                hashed = PerfectHash([index[f"arr_{n}"] for n in range(len(index) - 4)])
            slots = hashed.slots(wanted)
            known = (slots >= 0) & (index["fingerprint"][slots] == mix(wanted, _FINGERPRINT_SEED).astype(np.uint32))
            entry = slots[known]
            yield pa.record_batch(
                [pa.array(wanted[known]), *(pa.array(index[name][entry]) for name in ("shard", "offset", "n_tokens"))],
                ["doc_id", "shard", "offset", "n_tokens"],
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = source = None
        for batch in batches:
            keys, starts, ids, size = [], [], [], 0
            for key, shard, offset, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if shard != at:
                    source, at = open_file(f"{folder}/ids/{shard:08d}.bin"), shard
                raw = source.read_at(n * width, offset * width)
                keys.append(key)
                starts.append(bases[shard] + offset)
                ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                size += 4 * n
                if size > 16 << 20:
                    yield pa.record_batch([pa.array(keys), pa.array(starts), pa.array(ids, pa.binary())], names)
                    keys, starts, ids, size = [], [], [], 0
            if keys:
                yield pa.record_batch([pa.array(keys), pa.array(starts), pa.array(ids, pa.binary())], names)

    names = ["doc_id", "start", "ids"]
    wanted = keys.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")).distinct()
    found = (
        wanted.withColumn("part", _part(parts)).repartitionById(parts, F.col("part"))
        .mapInArrow(find, "doc_id long, shard int, offset long, n_tokens long")
    )
    return (
        found.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
        .mapInArrow(read, "doc_id long, start long, ids binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's byte-level BPE ids to a new token store and read all back by key.

    Each document's ids end with id 2. The store stays in the shared checkpoint folder.
    """
    docs = read_documents(spark, folder)
    store = new_run_dir(spark, "token-store")
    write_token_store(docs, store, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(docs, store).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
