"""The incremental job's memory of finished dumps, over the hand-built feed."""

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import activity, state
from fleetlens.sources.tables import read_envelopes, read_state
from tests.golden import DUMP1, DUMP2, write_tables

DUMP3 = "2018-03-21T20:30:00.000Z"


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    write_tables(spark, folder)
    return folder


@pytest.fixture(scope="module")
def expected(spark, feed):
    return facts(state.incremental_rollup(spark, feed))


def facts(df):
    return sorted(map(tuple, df.collect()), key=repr)


def emptied(envelopes, key):
    """The envelopes with the pings of one dump taken out, as a corrected dump would be."""
    nothing = F.filter("items", lambda _: F.lit(False))
    return envelopes.withColumn("items", F.when(F.col("dump_key") == key, nothing).otherwise(F.col("items")))


def test_rollup_after_a_backfill_holds_every_dump(spark, feed, expected, tmp_path):
    work = str(tmp_path / "work")
    replayed = facts(state.backfill_slots(spark, feed, DUMP2, DUMP2, work_dir=work))
    assert replayed == [r for r in expected if r[0] == DUMP2]
    assert facts(state.incremental_rollup(spark, feed, work_dir=work)) == expected


def test_backfill_rewrites_exactly_its_range(spark, feed, expected, tmp_path):
    work = str(tmp_path / "work")
    envelopes, initial = read_envelopes(spark, feed), read_state(spark, feed)
    state.run_incremental(spark, envelopes, initial, work)
    redone = state.run_incremental(spark, emptied(envelopes, DUMP2), initial, work, first=DUMP2, last=DUMP2, replay=True)
    assert redone == [DUMP2]
    assert facts(state.stored_facts(spark, work)) == [r for r in expected if r[0] == DUMP1]


def test_same_facts_without_success_files(spark, feed, expected, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        assert facts(state.incremental_rollup(spark, feed, work_dir=str(tmp_path / "work"))) == expected
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_scheduled_runs_take_only_new_dumps(spark, feed, expected, tmp_path):
    work = str(tmp_path / "work")
    envelopes, initial = read_envelopes(spark, feed), read_state(spark, feed)
    first = facts(state.rollup_new_dumps(spark, envelopes.where(F.col("dump_key") == DUMP1), initial, work))
    second = facts(state.rollup_new_dumps(spark, envelopes, initial, work))
    assert second == [r for r in expected if r[0] == DUMP2]
    assert sorted(first + second, key=repr) == expected
    assert facts(state.rollup_new_dumps(spark, envelopes, initial, work)) == []

    before = facts(state.stored_state(spark, work))
    silent = emptied(envelopes.where(F.col("dump_key") == DUMP2).withColumn("dump_key", F.lit(DUMP3)), DUMP3)
    assert facts(state.rollup_new_dumps(spark, silent, initial, work)) == []
    assert facts(state.stored_state(spark, work)) == before


def test_accounting_of_every_ping(spark, feed):
    assert facts(state.ping_accounting(spark, feed)) == [(DUMP1, 10, 0, 1, 1, 0, 8), (DUMP2, 2, 0, 0, 0, 0, 2)]


def test_overlapping_fact_loads(spark, feed, tmp_path):
    table, early = str(tmp_path / "facts"), str(tmp_path / "early")
    write_tables(spark, early, dumps=(DUMP1,))
    activity.rollup_fact_load(spark, early, table)
    whole = facts(activity.rollup_fact_load(spark, feed, table))
    assert facts(spark.read.parquet(table).drop("batch")) == whole
    assert len({r[:4] for r in whole}) == len(whole)
    with pytest.raises(ValueError, match="overlap"):
        activity.rollup_fact_load(spark, early, table)


def changes(before, after):
    """What :func:`fleetlens.plans.state.repair_facts` lists between two lists of facts."""
    old, new = ({r[:5]: r[5:] for r in rows} for rows in (before, after))
    kind = {key: "added" if key not in old else "removed" if key not in new else "changed" for key in old.keys() | new.keys()}
    return sorted([(*k, kind[k], *new.get(k, old.get(k))) for k in kind if old.get(k) != new.get(k)], key=repr)


def test_late_and_corrected_dumps_give_the_facts_of_a_fresh_run(spark, feed, expected, tmp_path):
    work = str(tmp_path / "work")
    envelopes, initial = read_envelopes(spark, feed), read_state(spark, feed)
    state.run_incremental(spark, envelopes.where(F.col("dump_key") == DUMP2), initial, work)
    before = facts(state.stored_facts(spark, work))
    assert before != [r for r in expected if r[0] == DUMP2]
    assert facts(state.repair_facts(spark, envelopes, initial, work)) == changes(before, expected)
    assert facts(state.stored_facts(spark, work)) == expected
    assert facts(state.stored_state(spark, work)) == facts(state.carried_state(spark, feed))
    assert facts(state.repair_facts(spark, envelopes, initial, work)) == []

    corrected = emptied(envelopes, DUMP1)
    fresh = str(tmp_path / "fresh")
    state.run_incremental(spark, corrected, initial, fresh)
    after = facts(state.stored_facts(spark, fresh))
    assert facts(state.repair_facts(spark, corrected, initial, work)) == changes(expected, after)
    assert facts(state.stored_facts(spark, work)) == after


def test_state_read_from_a_later_base(spark, feed, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "DUMPS_PER_BASE", 1)
    work = str(tmp_path / "work")
    envelopes, initial = read_envelopes(spark, feed), read_state(spark, feed)
    state.run_incremental(spark, envelopes, initial, work, last=DUMP1)
    assert (tmp_path / "work" / "base" / f"after={DUMP1.replace(':', '-')}").exists()
    assert state.run_incremental(spark, envelopes, initial, work) == [DUMP2]
    assert facts(state.stored_facts(spark, work)) == expected
    assert facts(state.stored_state(spark, work)) == facts(state.carried_state(spark, feed))
