"""Replacing rows of a partitioned Parquet table by key, rerunnable without side effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files that lie directly in the folder ``path``."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [name for file in files if file.isFile() and (name := file.getPath().toString()).endswith(".parquet")]


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite); other
    partitions are left as they are. Writing the same rows again gives the same table. An
    empty frame does not create a table that does not exist yet (it would have no schema)."""
    if not path_exists(df.sparkSession, path) and df.isEmpty():
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_rows(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    replaced: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    partition_of: Column,
) -> None:
    """In the table at ``path`` (partitioned by ``partition_col``), replace the rows whose
    ``keys`` appear in ``replaced`` with ``new_rows``.

    ``partition_of`` computes a replaced key's partition value from ``replaced``'s columns; only
    those partitions are read and rewritten. Their new content is checkpointed (into the
    session's shared checkpoint folder) before the overwrite, so the write does not read the
    files it replaces. The list of touched partitions is one value per partition, which is
    small, and is used as a partition filter."""
    touched = [r[0] for r in replaced.select(partition_of.alias("p")).distinct().collect()]
    if path_exists(spark, path):
        old = spark.read.parquet(path).where(F.col(partition_col).isin(touched))
        kept = old.join(replaced.select(*keys).distinct(), on=list(keys), how="left_anti")
        content = kept.unionByName(new_rows)
    else:
        content = new_rows
    write_partitions(content.checkpoint(), path, [partition_col])
