"""The store: partitioned parquet tables the jobs write and dashboards read.

Partitioned writes first rebalance rows by the partition columns, so each
partition is written by few tasks (few files), while adaptive execution still
splits a partition that holds much more than its share.

Writes are idempotent.  ``overwrite`` replaces a whole table;
``replace_partitions`` replaces only the partitions present in the new rows
(dynamic partition overwrite), so rerunning a job for a day rewrites that day
and leaves every other day untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = _balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        _balanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge(df: DataFrame, path: str, partition_by: Sequence[str], key: Sequence[str], schema: T.StructType) -> None:
    """Add ``df`` to the table at ``path``; its rows replace stored ones with the same ``key``.

    Only the partitions that ``df`` has rows for are read and rewritten, and
    merging the same rows again changes nothing.  ``df`` is read several times
    and must not itself read the table at ``path``.
    """
    if exists(df.sparkSession, path):
        stored = read(df.sparkSession, path, schema=schema)
        kept = stored.join(df.select(*partition_by).distinct(), list(partition_by), "left_semi")
        kept = kept.join(df.select(*key), list(key), "left_anti")
        # Written down before the write replaces the files it comes from, and
        # before the union: Spark fails to plan one that holds a checkpointed
        # frame both on a side of its own and within the other side's join.
        df = kept.checkpoint().unionByName(df)
    replace_partitions(df, path, partition_by)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add ``df`` to the table at ``path``."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema`` the partition columns are not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (on any file system Spark can reach)."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
