"""Unnest dumps into one row per ping and validate the clocks.

Document order of the feed is dump_key, then envelope_id, then the position of
the ping in its envelope's ``items`` list.  ``item_pos`` is that 0-based
position; together with ``envelope_id`` it identifies a ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.functions.clocks import parse_clock

# Quarantine reasons, in the order they are tested.
REASONS = ("null_taxi", "null_device_time", "bad_device_time", "bad_receive_time")

# Columns identifying a ping's place in the feed, in document order.
DOCUMENT_ORDER = ("dump_key", "envelope_id", "item_pos")


def explode_pings(envelopes: DataFrame, extra_fields=()) -> DataFrame:
    """One row per ping element, with raw clock text, parsed clocks and a reason.

    Empty envelopes give no rows.  ``receivedAt_text`` and ``timestampUTC_text``
    keep the feed's text; ``receivedAt`` and ``timestampUTC`` are the parsed
    UTC timestamps (null when invalid).  ``reason`` is null for a valid ping,
    else the first failing check of :data:`REASONS`.
    """
    present = set(envelopes.schema["items"].dataType.elementType.fieldNames())

    def field(name: str):
        # Jobs may read a narrower ping struct; absent text fields read as null.
        return F.col(f"p.{name}") if name in present else F.lit(None).cast("string")

    # The receive time is parsed once per envelope, before the unnest.
    exploded = envelopes.select(
        "dump_key",
        "envelope_id",
        F.col("receivedAt").alias("receivedAt_text"),
        parse_clock("receivedAt").alias("receivedAt"),
        F.posexplode("items").alias("item_pos", "p"),
    )
    pings = exploded.select(
        "dump_key",
        "envelope_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        "receivedAt_text",
        "receivedAt",
        F.col("p.taxi").alias("taxi"),
        F.col("p.timestampUTC").alias("timestampUTC_text"),
        parse_clock("p.timestampUTC").alias("timestampUTC"),
        field("status").alias("status"),
        field("operator").alias("operator"),
        *[F.col(f"p.{f}").alias(f) for f in extra_fields],
    )
    reason = (
        F.when(F.col("taxi").isNull(), F.lit(REASONS[0]))
        .when(F.col("timestampUTC_text").isNull(), F.lit(REASONS[1]))
        .when(F.col("timestampUTC").isNull(), F.lit(REASONS[2]))
        .when(F.col("receivedAt").isNull(), F.lit(REASONS[3]))
    )
    return pings.withColumn("reason", reason)


def kept_pings(envelopes: DataFrame, extra_fields=()) -> DataFrame:
    """Valid pings only: taxi set, both clocks parsed.  Repeats are kept.

    Columns: dump_key, envelope_id, item_pos, receivedAt, taxi, timestampUTC,
    status, operator (plus ``extra_fields``).
    """
    return (
        explode_pings(envelopes, extra_fields)
        .where(F.col("taxi").isNotNull() & F.col("timestampUTC").isNotNull() & F.col("receivedAt").isNotNull())
        .select(
            "dump_key", "envelope_id", "item_pos", "receivedAt", "taxi",
            "timestampUTC", "status", "operator", *extra_fields,
        )
    )


def quarantined_pings(envelopes: DataFrame) -> DataFrame:
    """Pings failing validation, with the reason and the raw clock texts."""
    return (
        explode_pings(envelopes)
        .where(F.col("reason").isNotNull())
        .select("envelope_id", "item_pos", "reason", "taxi", "timestampUTC_text", "receivedAt_text")
    )
