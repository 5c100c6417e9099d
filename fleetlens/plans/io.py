"""Small helpers for the tables jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table."""
    write_parquet(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def slot_name(dump_key: str) -> str:
    """Colon-free name of a dump key for paths: ``2026-03-02T07-10-00.000Z``."""
    return dump_key.replace(":", "-")


def key_of_slot(slot: str) -> str:
    """Inverse of :func:`slot_name`."""
    return slot[:11] + slot[11:].replace("-", ":")
