"""The ordered scan equals one plain window over the key, also where a key spans partitions."""

import random

import pytest
from pyspark.sql import Window, functions as F

from fleetlens.operators.ordered import PLACE, ROW_BITS, in_order, ordered_scan


@pytest.fixture
def df(spark):
    """A hot key, a few ordinary keys, one single-row key and a null key, over partitions that are not merged."""
    rng = random.Random(7)
    rows = []
    for key, n in (("hot", 400), ("a", 30), ("b", 12), ("single", 1), (None, 40)):
        for i in range(n):
            value = None if rng.random() < 0.3 else rng.choice(["free", "busy", "off"])
            amount = None if rng.random() < 0.1 else rng.randint(-5, 9)
            rows.append((key, i, value, amount))
    rng.shuffle(rows)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield spark.createDataFrame(rows, "k string, pos long, v string, x long").repartition(5)
    spark.conf.set(setting, before)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ordered_scan_equals_plain_window(df):
    got = ordered_scan(
        df, keys=["k"], order=["pos"],
        previous={"prev_v": "v"}, previous_non_null={"prev_nn": "v"}, running_sums={"run_x": "x"},
        index_col="idx", has_previous_col="has_prev",
    )
    w = Window.partitionBy("k").orderBy("pos")
    expected = df.select(
        "k", "pos", "v", "x",
        F.lag("v").over(w).alias("prev_v"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_nn"),
        F.coalesce(F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("run_x"),
        F.row_number().over(w).alias("idx"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    )
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_a_hot_key_is_cut_and_scanned_twice_over_the_stored_order(df):
    placed = in_order(df, ["k"], ["pos"])
    parts = placed.where("k = 'hot'").select(F.shiftright(PLACE, ROW_BITS)).distinct().count()
    assert parts > 3

    # The second scan sees part of the rows: how many changes of x's sign a key had so far.
    once = ordered_scan(placed, ["k"], previous={"before": "x"}).where("x IS NOT NULL")
    turned = once.withColumn("turn", (F.signum("x") != F.signum("before")).cast("long"))
    got = ordered_scan(turned, ["k"], running_sums={"turns": "turn"}).select("k", "pos", "turns")

    w = Window.partitionBy("k").orderBy("pos")
    expected = df.withColumn("before", F.lag("x").over(w)).where("x IS NOT NULL").select(
        "k", "pos", F.coalesce(F.sum((F.signum("x") != F.signum("before")).cast("long")).over(w), F.lit(0)).alias("turns")
    )
    assert _rows(got) == _rows(expected)


def test_no_rows(df):
    got = ordered_scan(df.where("false"), ["k"], ["pos"], previous={"prev_v": "v"}, index_col="idx")
    assert got.collect() == []
