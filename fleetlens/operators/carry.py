"""Each taxi's stored rows carried through many dumps in one job.

A dump is sequenced behind the rows that the dump before it left, and leaves
one changed row per taxi.  So dumps depend on each other, but only through few
pings: what a taxi leaves behind is decided by the last two pings of a dump
that no stored row repeats.  The work is therefore done in three steps:

1. :func:`last_pings` cuts every taxi and dump down to its last few pings,
   enough of them even if each stored row repeats one;
2. :func:`carry_rows` reads these in order, taxi by taxi, and notes what each
   dump starts from and leaves;
3. :func:`sequence_dumps` then sequences the pings of all dumps at once.

All steps read the pings as :func:`first_of_dumps` keeps them: brought together
by dump and taxi once, so that none of the steps shuffles them again.  A task
holds whole taxis, each with the pings of one dump.

Stored rows are kept per taxi as one array, ordered by device time and
operator, with at most one row per operator.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from fleetlens.operators.ordered import PLACE
from fleetlens.operators.sequence import DEFAULT_FIRST_GAP_US, ROW_COLUMNS, arrival_order, batch_rows
from fleetlens.operators.upsert import latest_per_key

# The functions that run on executors travel by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DUMP_OF_TAXI = ["dump_key", "taxi"]

ROWS = "array<struct<at: bigint, operator: string, status: string>>"
CARRIED_SCHEMA = f"taxi string, dump_key string, seen array<bigint>, last_at bigint, last_status string, rows {ROWS}"

_ROWS_TYPE = pa.list_(pa.struct([("at", pa.int64()), ("operator", pa.string()), ("status", pa.string())]))
_CARRIED_TYPE = pa.schema([
    ("taxi", pa.string()), ("dump_key", pa.string()), ("seen", pa.list_(pa.int64())),
    ("last_at", pa.int64()), ("last_status", pa.string()), ("rows", _ROWS_TYPE),
])


def _first_of_each_time(rows: Sequence[dict]) -> list[dict]:
    first = {}
    for row in rows:
        first.setdefault(row["at"], row)
    return list(first.values())


def rows_after(rows: list[dict], pings: Sequence[dict], carry_status: str = "held") -> list[dict]:
    """The stored rows of a taxi after a dump with ``pings``: its last row changed or added.

    With no pings the last stored row itself is stored again, under the status held before it.
    Doing that twice changes nothing more.
    """
    kept = _first_of_each_time([*rows, *pings])
    last = kept[-1]
    status = kept[-2]["status"] if carry_status == "held" and len(kept) > 1 else last["status"]
    changed = {"at": last["at"], "operator": last["operator"], "status": status}
    others = [row for row in rows if row["operator"] != last["operator"]]
    return sorted([*others, changed], key=lambda row: (row["at"], row["operator"] is not None, row["operator"]))


def rows_by_taxi(state: DataFrame) -> DataFrame:
    """``state`` (taxi, operator, timestampUTC, status) as one row per taxi: ``taxi``, ``rows``.

    Of several rows with one operator the one with the greatest time and status stays.
    """
    single = latest_per_key(
        state.select("taxi", "operator", "timestampUTC", "status"), ["taxi", "operator"], F.struct("timestampUTC", "status")
    )
    row = F.struct(F.unix_micros("timestampUTC").alias("at"), "operator", "status")
    return single.groupBy("taxi").agg(F.sort_array(F.collect_list(row)).alias("rows"))


def state_of(by_taxi: DataFrame) -> DataFrame:
    """The inverse of :func:`rows_by_taxi`."""
    return by_taxi.select("taxi", F.explode("rows").alias("r")).select(
        "taxi", F.timestamp_micros("r.at").alias("timestampUTC"), "r.status", "r.operator"
    )


def settled(by_taxi: DataFrame, carry_status: str = "held") -> DataFrame:
    """``by_taxi`` (taxi, silent, rows) with the ``silent`` taxis taken through a dump without their pings."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                rows_after(rows, (), carry_status) if silent else rows
                for silent, rows in zip(batch["silent"].to_pylist(), batch["rows"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["taxi"], pa.array(rows, _ROWS_TYPE)], ["taxi", "rows"])

    return by_taxi.select("taxi", "silent", "rows").mapInArrow(settle, f"taxi string, rows {ROWS}")


def first_of_dumps(pings: DataFrame) -> DataFrame:
    """The first ping of each (dump, taxi, device time), with its place in arrival order within dump and taxi.

    The rows are persisted on disk, which keeps their partitioning; the caller unpersists them.
    """
    same_time = Window.partitionBy(*DUMP_OF_TAXI, "timestampUTC").orderBy(*arrival_order())
    # Not as a rank of 1: Spark would sort all pings by it ahead of the shuffle too, in the few tasks that read the dumps.
    earlier = F.lag(F.lit(True)).over(same_time)
    return (
        batch_rows(pings)
        .repartition(*DUMP_OF_TAXI)
        .withColumn("__earlier", earlier)
        .where(F.col("__earlier").isNull())
        .drop("__earlier")
        .sortWithinPartitions(*DUMP_OF_TAXI, *arrival_order())
        .withColumn(PLACE, F.monotonically_increasing_id())
        .persist(StorageLevel.DISK_ONLY)
    )


def last_pings(kept: DataFrame, before: DataFrame) -> DataFrame:
    """Per taxi and dump of ``kept``, its last ``pings``: two more than a taxi can have stored rows.

    A taxi has at most one stored row per operator that occurs in ``before`` or in its pings.
    """
    operators = kept.select("taxi", "operator").union(before.select("taxi", F.explode("rows.operator")))
    most = operators.distinct().groupBy("taxi").count().agg(F.max("count")).first()[0] or 0
    latest_first = Window.partitionBy(*DUMP_OF_TAXI).orderBy(F.desc(PLACE))
    ping = F.struct(PLACE, F.unix_micros("timestampUTC").alias("at"), "operator", "status")
    return (
        kept.withColumn("__back", F.row_number().over(latest_first))
        .where(F.col("__back") <= most + 2)
        .groupBy(*DUMP_OF_TAXI)
        .agg(F.sort_array(F.collect_list(ping)).alias("pings"))
    )


def carry_rows(tails: DataFrame, before: DataFrame, dumps: Sequence[str], carry_status: str = "held") -> DataFrame:
    """What each taxi and dump of ``tails`` starts from and leaves, as :data:`CARRIED_SCHEMA`.

    ``seen`` are the device times of the rows that the dump starts from, ``last_at`` and
    ``last_status`` the last of them (null if there are none), and ``rows`` those it leaves.
    ``before`` (taxi, silent, rows) is the state ahead of the first dump, where ``silent`` taxis
    had no ping in the newest dump behind it.  ``dumps`` are the keys of all dumps with valid pings.
    """
    number = {key: k for k, key in enumerate(dumps)}

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taxi, rows, latest = None, [], -1
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["taxi"] != taxi:
                    taxi, rows, latest = row["taxi"], [], -1
                if row["dump_key"] is None:
                    rows, latest = row["rows"], -2 if row["silent"] else -1
                    continue
                if rows and number[row["dump_key"]] > latest + 1:
                    rows = rows_after(rows, (), carry_status)
                latest = number[row["dump_key"]]
                known = _first_of_each_time(rows)
                last = known[-1] if known else {"at": None, "status": None}
                rows = rows_after(rows, row["pings"], carry_status)
                out.append({
                    "taxi": taxi, "dump_key": row["dump_key"], "seen": [r["at"] for r in known],
                    "last_at": last["at"], "last_status": last["status"], "rows": rows,
                })
            yield pa.RecordBatch.from_pylist(out, _CARRIED_TYPE)

    # Taxis without pings give no rows; leaving them out first would read all pings once more.
    return (
        tails.unionByName(before, allowMissingColumns=True)
        .repartition("taxi")
        .sortWithinPartitions("taxi", "dump_key")
        .mapInArrow(carry, CARRIED_SCHEMA)
    )


def sequence_dumps(kept: DataFrame, carried: DataFrame, first_gap_us: int = DEFAULT_FIRST_GAP_US) -> DataFrame:
    """The pings of :func:`first_of_dumps` that no stored row repeats, sequenced behind those rows.

    Columns as :func:`fleetlens.operators.sequence.sequence_pings` returns them; no state rows.
    """
    start = carried.select(*DUMP_OF_TAXI, "seen", "last_at", "last_status")
    fresh = kept.join(start, DUMP_OF_TAXI, "left").where(
        ~F.coalesce(F.array_contains("seen", F.unix_micros("timestampUTC")), F.lit(False))
    )
    arrived = Window.partitionBy(*DUMP_OF_TAXI).orderBy(PLACE)
    scanned = fresh.withColumns({
        "__prev_status": F.lag("status").over(arrived),
        "__prev_ts": F.lag("timestampUTC").over(arrived),
        "seq_no": F.row_number().over(arrived),
    }).withColumn("__has_prev", F.col("seq_no") > 1)
    behind_state = F.col("last_at").isNotNull()
    before_it = F.when(F.col("__has_prev"), F.unix_micros("__prev_ts")).otherwise(F.col("last_at"))
    return scanned.select(
        *ROW_COLUMNS,
        F.when(F.col("__has_prev"), F.col("__prev_status"))
        .when(behind_state, F.col("last_status"))
        .otherwise(F.col("status")).alias("held_status"),
        F.coalesce(F.unix_micros("timestampUTC") - before_it, F.lit(first_gap_us)).alias("gap_us"),
        "seq_no",
        (~F.col("__has_prev") & ~behind_state).alias("is_first"),
    )
