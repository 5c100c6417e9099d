"""Carried state, upserts and the dump-by-dump fold against reference SQL."""

import datetime as dt

import duckdb

from fleetlens.operators import carry
from fleetlens.operators.rollup import activity_rollup
from fleetlens.plans import state
from fleetlens.plans.common_sql import ALL_PINGS_CTE, ARRIVAL_ORDER
from tests.oracle import assert_same_rows, duck, duck_rows, rows_of


def _dump_keys(folder):
    return [r[0] for r in duck(folder).execute("SELECT DISTINCT dump_key FROM position_envelopes ORDER BY 1").fetchall()]


def unrolled_fold_sql(keys, carry="held", output="facts"):
    """DuckDB SQL unrolling the fold: one set of CTEs per dump, in order."""
    status = "held_status" if carry == "held" else "status"
    ctes = [ALL_PINGS_CTE, """
s_0 AS MATERIALIZED (SELECT DISTINCT taxi, operator, timezone('UTC', timestampUTC) AS timestampUTC, status
        FROM last_connexions)"""]
    facts = []
    for i, key in enumerate(keys, start=1):
        ctes.append(f"""
b_{i} AS (
  SELECT taxi, timestampUTC, status, operator, receivedAt, dump_key, envelope_id, item_pos, FALSE AS is_state
  FROM pings WHERE dump_key = '{key}'
  UNION ALL
  SELECT taxi, timestampUTC, status, operator, NULL, NULL, NULL, NULL, TRUE FROM s_{i - 1}),
k_{i} AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY taxi, timestampUTC ORDER BY {ARRIVAL_ORDER}) AS r
        FROM b_{i}) WHERE r = 1),
q_{i} AS MATERIALIZED (
  SELECT *, row_number() OVER w AS seq_no,
         CASE WHEN row_number() OVER w = 1 THEN status ELSE lag(status) OVER w END AS held_status,
         CASE WHEN row_number() OVER w = 1 THEN 5000000
              ELSE epoch_us(timestampUTC) - epoch_us(lag(timestampUTC) OVER w) END AS gap_us
  FROM k_{i} WINDOW w AS (PARTITION BY taxi ORDER BY {ARRIVAL_ORDER})),
f_{i} AS (
  SELECT '{key}' AS dump_key, taxi, date_trunc('minute', receivedAt) AS minute, held_status AS status, operator,
         count(*) AS ping_count, min(gap_us) AS gap_min_us, max(gap_us) AS gap_max_us,
         CAST(sum(gap_us) AS BIGINT) AS gap_sum_us, arg_min_null(gap_us, seq_no) AS gap_first_us
  FROM q_{i} WHERE NOT is_state AND held_status IS NOT NULL AND operator IS NOT NULL GROUP BY ALL),
l_{i} AS (SELECT taxi, arg_max({{'o': operator, 't': timestampUTC, 's': {status}}}, seq_no) AS r FROM q_{i} GROUP BY taxi),
s_{i} AS MATERIALIZED (
  SELECT taxi, operator, timestampUTC, status FROM s_{i - 1} s
  WHERE NOT EXISTS (SELECT 1 FROM l_{i} l WHERE l.taxi = s.taxi AND l.r.o IS NOT DISTINCT FROM s.operator)
  UNION ALL SELECT taxi, r.o, r.t, r.s FROM l_{i}),
d_{i} AS (
  SELECT p.dump_key, p.envelope_id, p.item_pos, p.taxi, p.timestampUTC FROM pings p
  WHERE p.dump_key = '{key}' AND EXISTS (SELECT 1 FROM s_{i - 1} s WHERE s.taxi = p.taxi AND s.timestampUTC = p.timestampUTC))""")
        facts.append(f"SELECT * FROM f_{i}")
    body = "WITH " + ",".join(ctes) + "\n"
    if output == "facts":
        return body + "\nUNION ALL\n".join(facts)
    if output == "dropped":
        return body + "\nUNION ALL\n".join(f"SELECT * FROM d_{i}" for i in range(1, len(keys) + 1))
    return body + f"SELECT taxi, operator, timestampUTC, status FROM s_{len(keys)}"


def test_incremental_rollup_matches_unrolled_fold(spark, sf01):
    df = state.incremental_rollup(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, unrolled_fold_sql(_dump_keys(sf01))), df.columns)


def test_carried_state_matches_unrolled_fold(spark, sf01):
    df = state.carried_state(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, unrolled_fold_sql(_dump_keys(sf01), output="state")), df.columns)


def test_raw_carry_mode_matches_unrolled_fold(spark, sf01):
    df = state.carry_mode_raw_rollup(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, unrolled_fold_sql(_dump_keys(sf01), carry="raw")), df.columns)


def test_dedup_across_batches_matches_unrolled_fold(spark, sf01):
    df = state.dedup_across_batches(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, unrolled_fold_sql(_dump_keys(sf01), output="dropped")), df.columns)


def test_backfill_equals_fold_restricted(spark, sf01):
    first, last = "2026-03-02T07:30:00.000Z", "2026-03-02T08:20:00.000Z"
    df = state.backfill_slots(spark, sf01, first, last)
    full = [r for r in duck_rows(sf01, unrolled_fold_sql(_dump_keys(sf01))) if first <= r[0] <= last]
    assert_same_rows(rows_of(df), full, df.columns)


def test_rollup_next_state_matches_reference_sql(spark, sf01):
    df = state.rollup_next_state(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, state.ROLLUP_NEXT_STATE_SQL), df.columns)


def test_state_upsert_matches_reference_sql_and_is_idempotent(spark, sf01, tmp_path):
    df = state.state_upsert(spark, sf01)
    once = rows_of(df)
    assert_same_rows(once, duck_rows(sf01, state.STATE_UPSERT_SQL), df.columns)


def test_stale_state_matches_reference_sql(spark, sf01):
    df = state.stale_state(spark, sf01)
    assert_same_rows(rows_of(df), duck_rows(sf01, state.STALE_STATE_SQL), df.columns)


def test_carrying_rows_reads_the_pings_once(spark, capsys):
    tail = ("t1", "d1", [(0, 5, "op", "free")])
    tails = spark.createDataFrame([tail], "taxi string, dump_key string, pings array<struct<__place: bigint, at: bigint, operator: string, status: string>>")
    before = spark.createDataFrame([("t1", False, [(1, "op", "busy")]), ("t2", True, [(2, "op", "off")])], f"taxi string, silent boolean, rows {carry.ROWS}")
    carried = carry.carry_rows(tails.where("dump_key != 'never'"), before, ["d1"])
    capsys.readouterr()
    carried.explain()
    assert capsys.readouterr().out.count("= never)") == 1
    assert [(r["taxi"], r["seen"], r["last_status"]) for r in carried.collect()] == [("t1", [1], "busy")]


def test_sequencing_dumps_shuffles_the_pings_once(spark, capsys):
    ping = "dump_key string, envelope_id bigint, item_pos int, receivedAt timestamp, taxi string, timestampUTC timestamp, status string, operator string"
    at = [dt.datetime(2026, 3, 2, 7, 0, second, tzinfo=dt.timezone.utc) for second in range(5)]
    pings = spark.createDataFrame([
        ("d1", 1, 0, at[2], "t1", at[1], "free", "op"),  # repeats the stored row
        ("d1", 2, 0, at[3], "t1", at[2], "busy", "op"),
        ("d1", 3, 0, at[4], "t1", at[2], "off", "op"),  # a later copy
        ("d1", 3, 1, at[4], "t1", at[4], "off", "op"),
    ], ping)
    kept = carry.first_of_dumps(pings)
    assert kept.count() == 3
    seen = int(at[1].timestamp()) * 1_000_000
    carried = spark.createDataFrame([("t1", "d1", [seen], seen, "free", [])], carry.CARRIED_SCHEMA)
    rollup = activity_rollup(carry.sequence_dumps(kept, carried), by=["dump_key"])
    capsys.readouterr()
    rollup.explain()
    plan = capsys.readouterr().out
    assert plan.count("ENSURE_REQUIREMENTS") == 1  # the carried rows; the pings stay where they are
    assert "WindowGroupLimit" not in plan  # sorts all pings ahead of the shuffle
    rows = {(r["status"], r["ping_count"], r["gap_sum_us"]) for r in rollup.collect()}
    kept.unpersist()
    assert rows == {("free", 1, 1_000_000), ("busy", 1, 2_000_000)}
