"""A Bloom filter of 64-bit keys, to leave out most rows that a later join would drop.

Its size is fixed, whatever the number of keys: with very many keys it lets more rows through,
and the join alone decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24
_BITMAP = 32_768  # bits of one value of Spark's bitmap functions


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of a single column of well-mixed long values. It is made on the executors."""
    size, key = F.lit(FILTER_BITS), F.col(keys.columns[0])
    place = F.explode(F.array(F.pmod(key, size), F.pmod(F.shiftrightunsigned(key, 32), size)))
    parts = (
        keys.select(place.alias("place"))
        .groupBy(F.floor(F.col("place") / _BITMAP).alias("part"))
        .agg(F.bitmap_construct_agg(F.pmod("place", F.lit(_BITMAP))).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts:
        bitmap[part * _BITMAP // 8 : (part + 1) * _BITMAP // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that were surely not added."""
    size = np.uint64(FILTER_BITS)
    one, two = (keys % size).astype(np.int64), ((keys >> np.uint64(32)) % size).astype(np.int64)
    return (bitmap[one >> 3] >> (one & 7) & 1 & bitmap[two >> 3] >> (two & 7)).astype(bool)


def keep_likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among the keys."""
    bitmap = rows.sparkSession.sparkContext.broadcast(key_filter(keys))
    passes = F.arrow_udf(
        lambda values: pa.array(may_hold(bitmap.value, values.to_numpy().view(np.uint64))), "boolean"
    )
    return rows.where(passes(column))
