"""Hand-derived expectations on the small built feed of tests/golden.py."""

import pytest

from fleetlens.functions.durations import iso_duration
from fleetlens.plans import registry, snapshot, state
from tests.golden import DUMP1, DUMP2, ts, write_tables

S = 1_000_000


def rollup_rows(df):
    return sorted(
        (r["dump_key"], r["taxi"], r["minute"], r["status"], r["operator"], r["ping_count"],
         r["gap_min_us"], r["gap_max_us"], r["gap_sum_us"], r["gap_first_us"])
        for r in df.collect()
    )


def m(hm):
    return ts(hm + ":00")


EXPECTED_HELD = sorted([
    (DUMP1, "A", m("20:00"), "free", "op1", 1, 5 * S, 5 * S, 5 * S, 5 * S),
    (DUMP1, "A", m("20:00"), "occupied", "op1", 3, 2 * S, 9 * S, 18 * S, 7 * S),
    (DUMP1, "A", m("20:01"), "occupied", "op1", 1, 38 * S, 38 * S, 38 * S, 38 * S),
    (DUMP1, "B", m("20:00"), "free", "op2", 2, 5 * S, 5_500_000, 10_500_000, 5 * S),
    (DUMP1, "B", m("20:01"), "free", "op2", 1, -3 * S, -3 * S, -3 * S, -3 * S),
    (DUMP2, "A", m("20:10"), "occupied", "op1", 1, 542 * S, 542 * S, 542 * S, 542 * S),
    (DUMP2, "B", m("20:10"), "free", "op3", 1, 597_500_000, 597_500_000, 597_500_000, 597_500_000),
])


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, folder)
    return folder


@pytest.fixture(scope="module")
def first_dump(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden1"))
    write_tables(spark, folder, dumps=(DUMP1,), with_state=False)
    return folder


def test_incremental_rollup_held(spark, feed):
    assert rollup_rows(state.incremental_rollup(spark, feed)) == EXPECTED_HELD


def test_incremental_rollup_raw(spark, feed):
    got = rollup_rows(state.carry_mode_raw_rollup(spark, feed))
    expected = [r for r in EXPECTED_HELD if r[0] == DUMP1] + [
        (DUMP2, "A", m("20:10"), "free", "op1", 1, 542 * S, 542 * S, 542 * S, 542 * S),
        (DUMP2, "B", m("20:10"), "occupied", "op3", 1, 597_500_000, 597_500_000, 597_500_000, 597_500_000),
    ]
    assert got == sorted(expected)


def test_carried_state(spark, feed):
    got = sorted(tuple(r) for r in state.carried_state(spark, feed).collect())
    assert got == [
        ("A", "op1", ts("20:10:01"), "occupied"),
        ("B", "op2", ts("20:00:02.5"), "free"),
        ("B", "op3", ts("20:10:00"), "free"),
        ("C", "op2", ts("19:40:00"), "off"),
    ]


def test_dedup_across_batches_finds_the_state_repeat(spark, feed):
    got = [tuple(r) for r in state.dedup_across_batches(spark, feed).collect()]
    assert got == [(DUMP1, 1, 0, "A", ts("19:59:58"))]


def test_rerun_and_resume_change_nothing(spark, feed, tmp_path):
    work = str(tmp_path / "work")
    first = rollup_rows(state.incremental_rollup(spark, feed, work_dir=work))
    again = rollup_rows(state.incremental_rollup(spark, feed, work_dir=work))
    from fleetlens.sources.tables import read_envelopes, read_state

    state.run_incremental(spark, read_envelopes(spark, feed), read_state(spark, feed), work, replay=True)
    rerun = rollup_rows(state.incremental_rollup(spark, feed, work_dir=work))
    assert first == again == rerun == EXPECTED_HELD


def test_permit_dwell(spark, first_dump):
    got = sorted(
        (r["taxi"], r["timestampUTC"], r["status"], r["dwell_s"], r["special_need_vehicle"], r["vdm_vignette"])
        for r in registry.permit_dwell(spark, first_dump).collect()
    )
    expected = sorted([
        ("A", ts("19:59:58"), "occupied", None, True, "V1"),
        ("B", ts("20:00:00"), "free", None, False, "V1"),
        ("B", ts("20:00:02.5"), "occupied", None, False, "V1"),
        ("A", ts("20:00:03"), "occupied", 0.5, True, "V1"),
        ("A", ts("20:00:03"), "free", None, True, "V1"),
        ("B", ts("20:00:05.5"), "free", 2.5, False, "V1"),
        ("A", ts("20:00:10"), "occupied", None, True, "V1"),
        ("A", ts("20:00:12"), "occupied", 2.0, True, "V1"),
        ("A", ts("20:00:21"), "occupied", 9.0, True, "V1"),
        ("A", ts("20:00:59"), "free", None, True, "V1"),
    ], key=lambda r: (r[0], r[1], r[2]))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2]))


def test_last_seen(spark, first_dump):
    got = sorted((r["taxi"], r["timestampUTC"], r["status"], r["json"]) for r in snapshot.last_seen_snapshot(spark, first_dump).collect())
    assert got == [
        ("A", ts("20:00:59"), "free", '{"taxi":"A","timestampUTC":"2018-03-21T20:00:59Z","status":"free"}'),
        ("B", ts("20:00:05.5"), "free", '{"taxi":"B","timestampUTC":"2018-03-21T20:00:05.5Z","status":"free"}'),
    ]


@pytest.mark.parametrize("us,text", [
    (0, "P0DT0H0M0S"),
    (1, "P0DT0H0M0.000001S"),
    (10_000_000, "P0DT0H0M10S"),
    (10_500_000, "P0DT0H0M10.5S"),
    (597_500_000, "P0DT0H9M57.5S"),
    (90_061_001_000, "P1DT1H1M1.001S"),
    (-3_000_000, "P-1DT23H59M57S"),
    (None, None),
])
def test_iso_duration_examples(spark, us, text):
    got = spark.createDataFrame([(us,)], "us bigint").select(iso_duration("us").alias("t")).first()["t"]
    assert got == text


def _py_iso(us):
    days, rem = divmod(us, 86_400_000_000)
    h, rem = divmod(rem, 3_600_000_000)
    mi, rem = divmod(rem, 60_000_000)
    s, frac = divmod(rem, 1_000_000)
    sec = str(s) + (("." + f"{frac:06d}".rstrip("0")) if frac else "")
    return f"P{days}DT{h}H{mi}M{sec}S"


def test_iso_duration_matches_integer_arithmetic(spark):
    import random

    rng = random.Random(7)
    values = [rng.randrange(-10**13, 10**13) for _ in range(500)] + [-1, 86_399_999_999, -86_400_000_000]
    rows = spark.createDataFrame([(v,) for v in values], "us bigint").select("us", iso_duration("us").alias("t")).collect()
    for r in rows:
        assert r["t"] == _py_iso(r["us"]), r
