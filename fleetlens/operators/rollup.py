"""Activity rollup: per taxi, receive minute, held status and operator.

Aggregates the sequenced ping rows (state rows excluded) in one
``groupBy().agg()``: ping count, min, max and sum of the gaps, and the gap of
the group's first row in arrival order (``min_by`` over the taxi's arrival
index, which keeps the aggregate hash-based and partial below the shuffle).
Rows whose held status or operator is null are left out, as are state rows.
A gap is credited whole to the minute in which its closing ping arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

ROLLUP_COLUMNS = (
    "taxi", "minute", "status", "operator",
    "ping_count", "gap_min_us", "gap_max_us", "gap_sum_us", "gap_first_us",
)


def rollup_rows(sequenced: DataFrame) -> DataFrame:
    """Ping rows of a sequence that enter the rollup."""
    return sequenced.where(
        ~F.col("is_state") & F.col("held_status").isNotNull() & F.col("operator").isNotNull()
    )


def activity_rollup(sequenced: DataFrame, grain: str = "minute", time_col: str = "minute", by: Sequence[str] = ()) -> DataFrame:
    """Roll sequenced pings up to ``grain`` (``minute`` or ``hour``) of the receive time, and per ``by``."""
    return (
        rollup_rows(sequenced)
        .groupBy(
            *by,
            "taxi",
            F.date_trunc(grain, "receivedAt").alias(time_col),
            F.col("held_status").alias("status"),
            "operator",
        )
        .agg(
            F.count(F.lit(1)).alias("ping_count"),
            F.min("gap_us").alias("gap_min_us"),
            F.max("gap_us").alias("gap_max_us"),
            F.sum("gap_us").alias("gap_sum_us"),
            F.min_by("gap_us", "seq_no").alias("gap_first_us"),
        )
    )
