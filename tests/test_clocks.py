"""Clock text at its edges."""

from pyspark.sql import functions as F

from fleetlens.functions.clocks import iso_utc_text, parse_clock


def test_line_feed_behind_a_clock_is_refused(spark):
    rows = spark.createDataFrame([("2026-03-02T07:10:00Z",), ("2026-03-02T07:10:00Z\n",)], "c string")
    assert [r[0] is None for r in rows.select(parse_clock("c")).collect()] == [False, True]


def test_fraction_before_1970(spark):
    rows = spark.range(1).select(iso_utc_text(F.timestamp_micros(F.lit(-500_000))))
    assert rows.first()[0] == "1969-12-31T23:59:59.5Z"
