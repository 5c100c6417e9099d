"""Landed tables of one platform snapshot, read from a folder of Parquet files.

A folder holds ``position_envelopes``, ``last_connexions``, ``taxis``,
``vehicles`` and ``ads`` as ``<folder>/<name>.parquet``.  Envelopes are read
with an explicit nested schema so that only the ping fields a job uses are
decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.schemas import PING_CORE_FIELDS, envelope_table_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_envelopes(spark: SparkSession, folder: str, fields=PING_CORE_FIELDS) -> DataFrame:
    """Envelope rows (envelope_id, dump_key, receivedAt, items) with pings cut to ``fields``."""
    return spark.read.schema(envelope_table_schema(fields)).parquet(table_path(folder, "position_envelopes"))


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """The carried last-connection state (taxi, timestampUTC, status, operator)."""
    df = spark.read.parquet(table_path(folder, "last_connexions"))
    return df.select(
        "taxi",
        F.col("timestampUTC").cast("timestamp").alias("timestampUTC"),
        "status",
        "operator",
    )


def read_registry(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A registry snapshot: ``taxis``, ``vehicles`` or ``ads``."""
    return spark.read.parquet(table_path(folder, name))
