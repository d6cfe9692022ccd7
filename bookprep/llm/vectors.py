"""Embedding tables: which vectors can be compared, and blocks of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings``: one row per vector with ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def is_finite(vector: Column) -> Column:
    """Whether an array of numbers is there, has entries, and all of them are finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(usable & (F.size(vector) > 0), F.lit(False))


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """A row per vector; shorter vectors are filled up with zeros."""
    values, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    out = np.zeros((len(vectors), dimensions), values.dtype)
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out
