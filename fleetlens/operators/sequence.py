"""Arrival-order sequencing of a taxi's pings: the core of the activity rollup.

Rows of one batch are the carried state rows (the last ping stored per taxi
and operator) followed by the batch's pings.  Per taxi they are ordered:

* state rows first, by device time, then operator (then status);
* pings by receive time, then document order (dump_key, envelope_id, item_pos).

Only the first row of each (taxi, device time) is kept, even when a later
copy differs.  Over the kept rows:

* ``held_status`` is the previous kept row's *reported* status, or the row's
  own status on a taxi's first row (it does not cascade);
* ``gap_us`` is the device time minus the previous kept row's device time in
  microseconds, in arrival order, so a late ping has a negative gap; a taxi's
  first row gets ``first_gap_us`` (5 s by default, ``None`` leaves it null);
* ``seq_no`` is the 1-based arrival position of the kept row in its taxi.

The de-duplication shuffles on (taxi, device time) with a partial top-1 below
the exchange; the ordered scan cuts a taxi that carries a large share of the
feed into pieces of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.operators.ordered import ordered_scan

DEFAULT_FIRST_GAP_US = 5_000_000

# Columns every sequenced row carries.
ROW_COLUMNS = (
    "taxi", "timestampUTC", "status", "operator", "receivedAt",
    "dump_key", "envelope_id", "item_pos", "is_state",
)


def arrival_order() -> list[Column]:
    """Total order of a taxi's batch rows: state first, then pings as received.

    Ascending expressions, nulls first (state rows have no receive time).
    """
    return [
        ~F.col("is_state"),
        F.col("receivedAt"),
        F.col("dump_key"),
        F.col("envelope_id"),
        F.col("item_pos"),
        F.col("timestampUTC"),
        F.col("operator"),
        F.col("status"),
    ]


def batch_rows(pings: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Union of kept pings and state rows in the common row layout."""
    rows = pings.select(
        "taxi", "timestampUTC", "status", "operator", "receivedAt",
        "dump_key", "envelope_id", "item_pos", F.lit(False).alias("is_state"),
    )
    if state is not None:
        st = state.select(
            "taxi", "timestampUTC", "status", "operator",
            F.lit(None).cast("timestamp").alias("receivedAt"),
            F.lit(None).cast("string").alias("dump_key"),
            F.lit(None).cast("long").alias("envelope_id"),
            F.lit(None).cast("int").alias("item_pos"),
            F.lit(True).alias("is_state"),
        )
        rows = rows.unionByName(st)
    return rows


def first_received(rows: DataFrame, keys=("taxi", "timestampUTC")) -> DataFrame:
    """Keep the first row of each ``keys`` group in arrival order."""
    w = Window.partitionBy(*keys).orderBy(*arrival_order())
    return rows.withColumn("__dup_rank", F.row_number().over(w)).where(F.col("__dup_rank") == 1).drop("__dup_rank")


def sequence_pings(
    pings: DataFrame,
    state: DataFrame | None = None,
    first_gap_us: int | None = DEFAULT_FIRST_GAP_US,
) -> DataFrame:
    """Kept batch rows with ``held_status``, ``gap_us``, ``seq_no`` and ``is_first``.

    State rows stay in the output (``is_state`` true) so that callers can take
    the next state from the sequence; facts use ping rows only.
    """
    kept = first_received(batch_rows(pings, state))
    scanned = ordered_scan(
        kept,
        keys=["taxi"],
        order=arrival_order(),
        previous={"__prev_status": "status", "__prev_ts": "timestampUTC"},
        index_col="seq_no",
        has_previous_col="__has_prev",
    )
    first_gap = F.lit(first_gap_us).cast("long") if first_gap_us is not None else F.lit(None).cast("long")
    return scanned.select(
        *ROW_COLUMNS,
        F.when(F.col("__has_prev"), F.col("__prev_status")).otherwise(F.col("status")).alias("held_status"),
        F.when(
            F.col("__has_prev"),
            F.unix_micros("timestampUTC") - F.unix_micros("__prev_ts"),
        ).otherwise(first_gap).alias("gap_us"),
        "seq_no",
        (~F.col("__has_prev")).alias("is_first"),
    )


def next_state(sequenced: DataFrame, previous_state: DataFrame | None, carry_status: str = "held") -> DataFrame:
    """State after a batch: each taxi's last kept row, upserted by (taxi, operator).

    ``carry_status="held"`` stores the held status of that row (a status change
    on a batch's last ping is not stored); ``"raw"`` stores the reported one.
    Other state rows stay unchanged.  A null operator matches only null.
    """
    from fleetlens.operators.upsert import latest_per_key, upsert

    if carry_status not in ("held", "raw"):
        raise ValueError("carry_status must be 'held' or 'raw'")
    status_col = "held_status" if carry_status == "held" else "status"
    last = (
        sequenced.groupBy("taxi")
        .agg(F.max_by(F.struct("operator", "timestampUTC", F.col(status_col).alias("status")), "seq_no").alias("r"))
        .select("taxi", "r.operator", "r.timestampUTC", "r.status")
    )
    if previous_state is None:
        return last.select("taxi", "operator", "timestampUTC", "status")
    prev = latest_per_key(
        previous_state.select("taxi", "operator", "timestampUTC", "status"),
        ["taxi", "operator"],
        F.struct("timestampUTC", "status"),
    )
    return upsert(prev, last, ["taxi", "operator"], ["timestampUTC", "status"])
