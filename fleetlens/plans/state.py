"""Carried state and the incremental rollup: many dumps in one job, threading state.

The feed delivers a dump every ten minutes.  Each is sequenced behind the
stored last-connection state, rolled up, and leaves facts and a changed state.
A run takes all dumps that are due and processes them together
(:mod:`fleetlens.operators.carry`), however many there are.  Below its work
folder lie:

* ``facts/slot=<slot>`` per dump (the slot is the colon-free dump key), and on
  request the pings that no fact counts (``left_out``); a run overwrites only
  the slots that it processes;
* ``state/slot=<slot>``: the taxis that had pings in this dump, each with the
  rows that it left.  From time to time the whole state is stored as
  ``base/after=<slot>``, so that reading the state stays cheap;
* ``ledger``: which dumps are finished, and what each was built from.  A
  stopped run resumes at its first unfinished dump, and a dump that arrives
  late or corrected makes the next run redo the dumps behind it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.clocks import seconds_between
from fleetlens.operators import carry
from fleetlens.operators.flatten import explode_pings, kept_pings
from fleetlens.operators.rollup import ROLLUP_COLUMNS, activity_rollup as rollup_of
from fleetlens.operators.sequence import next_state, sequence_pings
from fleetlens.operators.upsert import latest_per_key, upsert
from fleetlens.plans.common_sql import ALL_PINGS_CTE, sequence_cte
from fleetlens.plans.io import path_exists, slot_name, stored
from fleetlens.plans.ledger import Ledger, version_of
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.tables import read_envelopes, read_state

STATE_COLUMNS = ("taxi", "operator", "timestampUTC", "status")
FACT_COLUMNS = ("dump_key", *ROLLUP_COLUMNS)
FACT_SCHEMA = (
    "dump_key string, taxi string, minute timestamp, status string, operator string, ping_count bigint, "
    "gap_min_us bigint, gap_max_us bigint, gap_sum_us bigint, gap_first_us bigint, slot string"
)
FACT_KEY = ("dump_key", "taxi", "minute", "status", "operator")
REPAIR_SCHEMA = (
    "dump_key string, taxi string, minute timestamp, status string, operator string, change string, ping_count bigint, "
    "gap_min_us bigint, gap_max_us bigint, gap_sum_us bigint, gap_first_us bigint"
)
LEFT_OUT_SCHEMA = (
    "dump_key string, envelope_id bigint, item_pos int, taxi string, timestampUTC timestamp, reason string, slot string"
)
# The whole state is stored again after this many dumps: a day of the feed.
DUMPS_PER_BASE = 144


def dump_keys(envelopes: DataFrame) -> list[str]:
    """Distinct dump keys in ascending order (one small aggregate)."""
    return [r["dump_key"] for r in envelopes.select("dump_key").distinct().orderBy("dump_key").collect()]


def dump_contents(envelopes: DataFrame) -> dict[str, str]:
    """A digest of each dump's envelopes, whatever order they are stored in."""
    envelope = F.to_json(F.struct("envelope_id", "receivedAt", "items"))
    digest = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(envelope).cast("decimal(20,0)")))
    return {r["dump_key"]: r["content"] for r in envelopes.groupBy("dump_key").agg(digest.alias("content")).collect()}


def _slots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col("taxi").isNotNull())


def _replace_slots(rows: DataFrame, slots: Sequence[str], path: str) -> None:
    """Store ``rows`` below ``path`` in place of what ``slots`` held.

    Each slot also gets a row without a taxi, so that a dump that has no rows any more loses its old ones.
    """
    marks = rows.sparkSession.createDataFrame([(slot,) for slot in slots], "slot string")
    (
        rows.unionByName(marks, allowMissingColumns=True)
        .hint("rebalance", "slot")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def _slot() -> F.Column:
    return F.regexp_replace("dump_key", ":", "-").alias("slot")


def _state_by_taxi(spark: SparkSession, work_dir: str, ledger: Ledger, before: str | None = None) -> DataFrame:
    """The state ahead of the dump ``before`` (or the newest): taxi, rows, and whether the taxi was silent in the last dump.

    The newest whole state, with every taxi replaced that has changed since.
    """
    base, last = ledger.newest_base(before), ledger.newest(before)
    whole = spark.read.schema(f"taxi string, slot string, rows {carry.ROWS}").parquet(f"{work_dir}/base/after={base or 'start'}")
    if last and last > base:
        changes = _slots(spark, f"{work_dir}/state", f"taxi string, rows {carry.ROWS}, slot string")
        whole = whole.unionByName(changes.where((F.col("slot") > base) & (F.col("slot") <= last)))
    latest = whole.groupBy("taxi").agg(F.max("slot").alias("slot"), F.max_by("rows", "slot").alias("rows"))
    busy = ledger.newest(before, with_pings=True)
    return latest.withColumn("silent", F.col("slot") < F.lit(busy or ""))


def left_out_pings(pings: DataFrame, sequenced: DataFrame, carried: DataFrame) -> DataFrame:
    """Valid pings that no fact counts, with the reason.

    ``state_repeat``: the state entering their dump holds their taxi and device time;
    ``repeat``: an earlier ping of the dump does; ``ungrouped``: their held status or operator is null.
    """
    kept = sequenced.select(
        "envelope_id", "item_pos", (F.col("held_status").isNull() | F.col("operator").isNull()).alias("ungrouped")
    )
    in_state = F.array_contains("seen", F.unix_micros("timestampUTC"))
    return (
        pings.join(kept, ["envelope_id", "item_pos"], "left")
        .where(F.coalesce("ungrouped", F.lit(True)))
        .join(carried.select("dump_key", "taxi", "seen"), ["dump_key", "taxi"], "left")
        .select(
            "dump_key", "envelope_id", "item_pos", "taxi", "timestampUTC",
            F.when(F.col("ungrouped"), "ungrouped").when(in_state, "state_repeat").otherwise("repeat").alias("reason"),
        )
    )


def _process(
    spark: SparkSession, envelopes: DataFrame, work_dir: str, ledger: Ledger, due: dict[str, dict], carry_status: str
) -> None:
    """Process the dumps ``due`` (key: entry), with no other processed dump between them, in one job.

    They count as unfinished until everything is stored.
    """
    slots = [slot_name(key) for key in due]
    if any(ledger.dumps.pop(slot, None) for slot in slots):
        ledger.save()
    pings = kept_pings(envelopes.where(F.col("dump_key").between(min(due), max(due))))
    kept = carry.first_of_dumps(pings)
    busy = dump_keys(kept)
    before = _state_by_taxi(spark, work_dir, ledger, min(due))
    tails = carry.last_pings(kept, before)
    carried = carry.carry_rows(tails, before, busy, carry_status).withColumn("slot", _slot())
    _replace_slots(carried, slots, f"{work_dir}/state")
    carried = _slots(spark, f"{work_dir}/state", f"{carry.CARRIED_SCHEMA}, slot string").where(F.col("slot").between(min(slots), max(slots)))
    sequenced = carry.sequence_dumps(kept, carried)
    for output in sorted({output for entry in due.values() for output in entry["outputs"]}):
        keys = [key for key, entry in due.items() if output in entry["outputs"]]
        rows = rollup_of(sequenced, by=["dump_key"]) if output == "facts" else left_out_pings(pings, sequenced, carried)
        rows = rows.where(F.col("dump_key") >= min(keys)).withColumn("slot", _slot())
        _replace_slots(rows, [slot_name(key) for key in keys], f"{work_dir}/{output}")
    kept.unpersist()
    for key, entry in due.items():
        ledger.dumps[slot_name(key)] = entry | {"pings": key in busy}
    ledger.save()
    _store_base(spark, work_dir, ledger, max(slots))


def _store_base(spark: SparkSession, work_dir: str, ledger: Ledger, slot: str) -> None:
    """Store the whole state after ``slot`` if many dumps have changed it since it was last stored."""
    base = ledger.newest_base()
    if slot != ledger.newest() or sum(s > base for s in ledger.dumps) < DUMPS_PER_BASE:
        return
    _state_by_taxi(spark, work_dir, ledger).drop("silent").write.mode("overwrite").parquet(f"{work_dir}/base/after={slot}")
    ledger.bases[slot] = ledger.dumps[slot]["version"]
    ledger.save()


def _due(
    ledger: Ledger, found: dict[str, str], carry_status: str, first: str | None, replay: bool, outputs: Sequence[str], after: str | None
) -> list[dict[str, dict]]:
    """Which of the dumps ``found`` (key: content) to process, with their new entries.

    Each group has no other processed dump between its dumps.
    """
    keys = {slot_name(key): key for key in found}
    origin, group, due = ledger.dumps[after]["version"] if after else "", 0, {}
    for slot in sorted(keys.keys() | {s for s in ledger.dumps if after is None or s > after}):
        entry, key = ledger.dumps.get(slot), keys.get(slot)
        if key is None:
            if slot < max(keys, default="") and entry["origin"] != origin:
                logging.getLogger(__name__).warning("dump %s is outdated, but not in the table", slot)
            origin, group = entry["version"], group + 1
            continue
        wanted = set() if first is not None and key < first else set(outputs)
        version = version_of(key, f"{found[key]} {carry_status}", origin)
        finished = set(entry["outputs"]) if entry and entry["version"] == version else None
        if finished is not None and wanted <= finished and not (replay and wanted):
            group += 1
        else:
            due.setdefault(group, {})[key] = {"version": version, "origin": origin, "outputs": sorted(wanted | (finished or set()))}
        origin = version
    return list(due.values())


def run_incremental(
    spark: SparkSession,
    envelopes: DataFrame,
    initial_state: DataFrame,
    work_dir: str,
    carry_status: str = "held",
    first: str | None = None,
    last: str | None = None,
    replay: bool = False,
    only_newer: bool = False,
    outputs: Sequence[str] = ("facts",),
    arrived: Sequence[str] = (),
    before_writing: Callable[[list[str]], None] | None = None,
) -> list[str]:
    """Process the dumps up to ``last`` in order, storing ``outputs`` from ``first`` on.

    Returns the dump keys this run processed.  Dumps before ``first`` only
    advance the state.  A dump is left alone if it is finished and neither it
    nor a dump before it has changed, unless it lies from ``first`` on and
    ``replay`` is set.  With ``only_newer``, dumps that are not newer than the
    newest processed one are not looked at.  ``arrived`` names dumps that may
    have no envelopes.  The first run starts from ``initial_state``.
    ``before_writing`` is called with the keys of the dumps that are due.
    """
    use_utc(spark)
    ledger = Ledger(spark, work_dir)
    if "" not in ledger.bases:
        carry.rows_by_taxi(initial_state).withColumn("slot", F.lit("")).write.mode("overwrite").parquet(f"{work_dir}/base/after=start")
        ledger.bases[""] = ""
        ledger.save()
    newest = ledger.newest() if only_newer else None
    if newest:
        envelopes = envelopes.where(F.regexp_replace("dump_key", ":", "-") > newest)
    if last:
        envelopes = envelopes.where(F.col("dump_key") <= last)
    found = dict.fromkeys(arrived, "") | dump_contents(envelopes)
    due = _due(ledger, found, carry_status, first, replay, outputs, newest)
    keys = [key for group in due for key in group]
    if before_writing and keys:
        before_writing(keys)
    for group in due:
        _process(spark, envelopes, work_dir, ledger, group, carry_status)
    return keys


def _fold(spark: SparkSession, folder: str, work_dir: str | None, job: str, carry_status="held", **kw) -> str:
    use_utc(spark)
    work = work_dir or run_dir(spark, job)
    run_incremental(spark, read_envelopes(spark, folder), read_state(spark, folder), work, carry_status, **kw)
    return work


def stored_facts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The facts of all dumps that the incremental job stored below ``work_dir``."""
    return _slots(spark, f"{work_dir}/facts", FACT_SCHEMA).select(*FACT_COLUMNS)


def stored_state(spark: SparkSession, work_dir: str, carry_status: str = "held") -> DataFrame:
    """The last-connection state after the newest dump processed below ``work_dir``."""
    by_taxi = _state_by_taxi(spark, work_dir, Ledger(spark, work_dir))
    return carry.state_of(carry.settled(by_taxi, carry_status)).select(*STATE_COLUMNS)


def incremental_rollup(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The minute rollup computed dump after dump, each seeded with the previous dump's state."""
    return stored_facts(spark, _fold(spark, folder, work_dir, "incremental_rollup"))


def carry_mode_raw_rollup(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The incremental rollup when the state keeps the reported status instead of the held one."""
    return stored_facts(spark, _fold(spark, folder, work_dir, "carry_mode_raw_rollup", carry_status="raw"))


def rollup_new_dumps(spark: SparkSession, envelopes: DataFrame, initial_state: DataFrame, work_dir: str) -> DataFrame:
    """One scheduled run: facts of only the dumps newer than the newest state below ``work_dir``.

    The first run starts from ``initial_state``.  A dump that arrives after a
    later one was processed is left to :func:`repair_facts`.
    """
    new = run_incremental(spark, envelopes, initial_state, work_dir, only_newer=True)
    if not new:
        return spark.createDataFrame([], FACT_SCHEMA).select(*FACT_COLUMNS)
    return _facts_between(spark, work_dir, new)


def repair_facts(spark: SparkSession, envelopes: DataFrame, initial_state: DataFrame, work_dir: str) -> DataFrame:
    """Take in dumps that arrived late or corrected, and list every stored fact that this changes.

    All dumps from the first such dump on are processed again.  ``change`` is ``added``, ``removed``
    or ``changed``; removed facts show their old figures, the others their new ones.
    """
    changes = f"{work_dir}/repairs/{uuid.uuid4().hex}"
    redone = run_incremental(
        spark, envelopes, initial_state, work_dir,
        before_writing=lambda due: _facts_between(spark, work_dir, due).write.parquet(f"{changes}/before"),
    )
    if not redone:
        return spark.createDataFrame([], REPAIR_SCHEMA)
    figures = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    old = spark.read.parquet(f"{changes}/before").select(*FACT_KEY, F.struct(*figures).alias("old"))
    new = _facts_between(spark, work_dir, redone).select(*FACT_KEY, F.struct(*figures).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = old.join(new, list(FACT_KEY), "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return stored(
        spark, differing.select(*FACT_KEY, change.alias("change"), F.coalesce("new", "old").alias("f")).select(*FACT_KEY, "change", "f.*"),
        f"{changes}/changes",
    )


def _facts_between(spark: SparkSession, work_dir: str, keys: Sequence[str]) -> DataFrame:
    """The stored facts of the dumps from the first to the last of ``keys``."""
    if not path_exists(spark, f"{work_dir}/facts"):
        return spark.createDataFrame([], FACT_SCHEMA).select(*FACT_COLUMNS)
    slots = F.col("slot").between(slot_name(min(keys)), slot_name(max(keys)))
    return _slots(spark, f"{work_dir}/facts", FACT_SCHEMA).where(slots).select(*FACT_COLUMNS)


def carried_state(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """The last-connection state after all dumps are processed in order."""
    work = _fold(spark, folder, work_dir, "carried_state", outputs=())
    return stored_state(spark, work)


def backfill_slots(
    spark: SparkSession,
    folder: str,
    first: str = "2026-03-02T07:30:00.000Z",
    last: str = "2026-03-02T08:20:00.000Z",
    work_dir: str | None = None,
) -> DataFrame:
    """Replay the dumps from ``first`` to ``last`` (inclusive), threading state, finished or not.

    The state entering ``first`` is the state after all earlier dumps.  Only
    the replayed dumps' facts and state changes are overwritten; if they
    changed, the next incremental run redoes the later dumps.
    """
    work = _fold(spark, folder, work_dir, "backfill_slots", first=first, last=last, replay=True)
    return _facts_between(spark, work, (first, last))


def _left_out(spark: SparkSession, work: str) -> DataFrame:
    return _slots(spark, f"{work}/left_out", LEFT_OUT_SCHEMA)


def dedup_across_batches(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Pings dropped because they repeat a stored state row entering their dump."""
    work = _fold(spark, folder, work_dir, "dedup_across_batches", outputs=("left_out",))
    repeats = _left_out(spark, work).where(F.col("reason") == "state_repeat")
    return repeats.select("dump_key", "envelope_id", "item_pos", "taxi", "timestampUTC")


def ping_accounting(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Per dump, where its pings went in the incremental rollup; the five counts add up to ``pings``.

    Dumps whose stored facts count other pings than this account leaves over
    are logged as warnings.
    """
    work = _fold(spark, folder, work_dir, "ping_accounting", outputs=("facts", "left_out"))
    envelopes = read_envelopes(spark, folder)

    def having(reason: str):
        return F.count_if(F.col("reason") == reason)

    arrived = explode_pings(envelopes).groupBy("dump_key").agg(
        F.count(F.lit(1)).alias("pings"), F.count("reason").alias("invalid")
    )
    left_out = _left_out(spark, work).groupBy("dump_key").agg(
        having("state_repeat").alias("state_repeats"), having("repeat").alias("repeats"), having("ungrouped").alias("ungrouped")
    )
    facts = stored_facts(spark, work).groupBy("dump_key").agg(F.sum("ping_count").alias("in_facts"))
    dumps = envelopes.select("dump_key").distinct()
    for part in (arrived, left_out, facts):
        dumps = dumps.join(part, "dump_key", "left")
    counted = F.col("pings") - F.col("invalid") - F.col("state_repeats") - F.col("repeats") - F.col("ungrouped")
    account = stored(spark, dumps.na.fill(0).withColumn("counted", counted), f"{work}/accounts/{uuid.uuid4().hex}")
    for row in account.where("counted != in_facts").toLocalIterator():
        logging.getLogger(__name__).warning(
            "dump %s: %d pings should be counted, the facts count %d", row["dump_key"], row["counted"], row["in_facts"]
        )
    return account.select("dump_key", "pings", "invalid", "state_repeats", "repeats", "ungrouped", "counted")


def rollup_next_state(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """State after one batch of the whole input, written as a new table version."""
    use_utc(spark)
    out = output_dir or run_dir(spark, "rollup_next_state")
    state = read_state(spark, folder)
    seq = sequence_pings(kept_pings(read_envelopes(spark, folder)), state)
    return stored(spark, next_state(seq, state).select(*STATE_COLUMNS), f"{out}/state/v=1")


def newest_per_key(pings: DataFrame) -> DataFrame:
    """Per (taxi, operator): the ping received last (ties: later in document order)."""
    order = F.struct("receivedAt", "dump_key", "envelope_id", "item_pos")
    return latest_per_key(
        pings.select("taxi", "operator", "timestampUTC", "status", order.alias("__o")),
        ["taxi", "operator"],
        F.col("__o"),
    ).select(*STATE_COLUMNS)


def state_upsert(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Merge each (taxi, operator)'s newest ping into last_connexions, overwriting status and time."""
    use_utc(spark)
    out = output_dir or run_dir(spark, "state_upsert")
    state = read_state(spark, folder).select(*STATE_COLUMNS)
    updates = newest_per_key(kept_pings(read_envelopes(spark, folder)))
    merged = upsert(state, updates, ["taxi", "operator"], ["status", "timestampUTC"])
    return stored(spark, merged, f"{out}/last_connexions")


def stale_state(spark: SparkSession, folder: str) -> DataFrame:
    """State rows of taxis with no valid ping, with seconds idle up to the newest receive time."""
    use_utc(spark)
    pings = kept_pings(read_envelopes(spark, folder, ("taxi", "timestampUTC")))
    newest = pings.agg(F.max("receivedAt").alias("m")).first()["m"]
    state = read_state(spark, folder)
    idle = state.join(pings.select("taxi").distinct(), "taxi", "left_anti")
    return idle.select(
        "taxi", "operator", "timestampUTC",
        seconds_between("timestampUTC", F.lit(newest).cast("timestamp")).alias("idle_s"),
    )



_STATE0_CTE = """
state0 AS (SELECT DISTINCT taxi, operator, timezone('UTC', timestampUTC) AS timestampUTC, status FROM last_connexions)"""

ROLLUP_NEXT_STATE_SQL = f"WITH {ALL_PINGS_CTE},{sequence_cte(with_state=True)},{_STATE0_CTE}," + """
l AS (SELECT taxi, arg_max({'o': operator, 't': timestampUTC, 's': held_status}, seq_no) AS r FROM seq GROUP BY taxi),
n AS (SELECT taxi, r.o AS operator, r.t AS timestampUTC, r.s AS status FROM l)
SELECT taxi, operator, timestampUTC, status FROM state0 s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.taxi = s.taxi AND n.operator IS NOT DISTINCT FROM s.operator)
UNION ALL SELECT taxi, operator, timestampUTC, status FROM n"""

STATE_UPSERT_SQL = f"WITH {ALL_PINGS_CTE},{_STATE0_CTE}," + """
u AS (SELECT * FROM (SELECT taxi, operator, timestampUTC, status, row_number() OVER (
        PARTITION BY taxi, operator ORDER BY receivedAt DESC, dump_key DESC, envelope_id DESC, item_pos DESC) AS rn
      FROM pings) WHERE rn = 1)
SELECT CASE WHEN u.taxi IS NOT NULL THEN u.taxi ELSE s.taxi END AS taxi,
       CASE WHEN u.taxi IS NOT NULL THEN u.operator ELSE s.operator END AS operator,
       CASE WHEN u.taxi IS NOT NULL THEN u.timestampUTC ELSE s.timestampUTC END AS timestampUTC,
       CASE WHEN u.taxi IS NOT NULL THEN u.status ELSE s.status END AS status
FROM state0 s FULL OUTER JOIN u ON s.taxi = u.taxi AND s.operator IS NOT DISTINCT FROM u.operator"""

STALE_STATE_SQL = f"WITH {ALL_PINGS_CTE}" + """
SELECT s.taxi, s.operator, timezone('UTC', s.timestampUTC) AS timestampUTC,
       CAST(epoch_us((SELECT max(receivedAt) FROM pings)) - epoch_us(timezone('UTC', s.timestampUTC)) AS DOUBLE) / 1e6 AS idle_s
FROM last_connexions s WHERE s.taxi NOT IN (SELECT taxi FROM pings)"""
