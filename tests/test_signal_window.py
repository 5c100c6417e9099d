"""The one-second grid of a window, from made-up pings, against a plain enumeration."""

import datetime as dt
import gzip

from fleetlens.plans.pings import signal_window
from fleetlens.schemas import envelope_table_schema


def test_window_that_cuts_minutes_marks_each_second_once(spark, tmp_path):
    clocks = {
        " A ": ["07:00:29.9", "07:00:30", "07:00:30.5", "07:01:00", "07:01:00", "07:02:09.999", "07:02:10"],
        "B": ["06:00:00"],  # no ping in the window
    }
    items = [(taxi, f"2026-03-02T{c}Z", "free", "op") for taxi, times in clocks.items() for c in times]
    envelope = (1, "2026-03-02T07:10:00.000Z", "2026-03-02T07:05:00.000Z", items)
    spark.createDataFrame([envelope], envelope_table_schema()).write.parquet(f"{tmp_path}/position_envelopes.parquet")

    out = tmp_path / "csv"
    rows = signal_window(spark, str(tmp_path), "2026-03-02T07:00:30Z", "2026-03-02T07:02:10Z", str(out)).collect()

    start = dt.datetime(2026, 3, 2, 7, 0, 30)
    marked = {(" A ", start), (" A ", dt.datetime(2026, 3, 2, 7, 1)), (" A ", dt.datetime(2026, 3, 2, 7, 2, 9))}
    grid = [(taxi, start + dt.timedelta(seconds=k)) for taxi in clocks for k in range(100)]
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [(*key, 1 if key in marked else None) for key in grid]
    for part in out.glob("part-*"):
        with gzip.open(part, "rt") as lines:
            assert next(lines) == "taxi,second,signal\n"
