"""Last-seen rows per taxi by device time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.functions.clocks import iso_utc_text


def last_seen(pings: DataFrame) -> DataFrame:
    """Per taxi: the ping with the greatest device time; ties go to the earliest in document order.

    Identical (taxi, device time, status) rows are one row; the earliest copy
    wins the tie, so removing them first does not change the winner.  One
    partial aggregate per taxi: minimising (-device time, document order).
    """
    order = F.struct(
        (-F.unix_micros("timestampUTC")).alias("t"),
        F.col("dump_key"), F.col("envelope_id"), F.col("item_pos"),
    )
    return pings.groupBy("taxi").agg(F.min_by(F.struct("timestampUTC", "status"), order).alias("r")).select(
        "taxi", "r.timestampUTC", "r.status"
    )


def snapshot_json(last: DataFrame) -> DataFrame:
    """Adds ``json``: ``{"taxi", "timestampUTC" (ISO text with Z), "status" (null kept)}``."""
    record = F.struct("taxi", iso_utc_text("timestampUTC").alias("timestampUTC"), "status")
    return last.withColumn("json", F.to_json(record, {"ignoreNullFields": "false"}))


def last_seen_with_order(pings: DataFrame) -> DataFrame:
    """:func:`last_seen` keeping the winner's document position, so results can be merged again."""
    order = F.struct(
        (-F.unix_micros("timestampUTC")).alias("t"),
        F.col("dump_key"), F.col("envelope_id"), F.col("item_pos"),
    )
    winner = F.struct("timestampUTC", "status", "dump_key", "envelope_id", "item_pos")
    return pings.groupBy("taxi").agg(F.min_by(winner, order).alias("r")).select(
        "taxi", "r.timestampUTC", "r.status", "r.dump_key", "r.envelope_id", "r.item_pos"
    )
