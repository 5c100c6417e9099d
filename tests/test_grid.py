"""Chunked time grids equal a brute-force enumeration of every step."""

import datetime as dt

import pytest

from fleetlens.operators.grid import span_grid


def _brute(spans, step):
    out = []
    for key, a, b in spans:
        t = a
        while t <= b:
            out.append((key, t))
            t += step
    return sorted(out)


@pytest.mark.parametrize("step,chunk,delta", [("second", "hour", dt.timedelta(seconds=1)),
                                              ("minute", "day", dt.timedelta(minutes=1)),
                                              ("second", "minute", dt.timedelta(seconds=1))])
def test_span_grid_matches_brute_force(spark, step, chunk, delta):
    t = dt.datetime
    spans = [
        ("one_point", t(2026, 3, 2, 7, 10, 0), t(2026, 3, 2, 7, 10, 0)),
        ("inside_chunk", t(2026, 3, 2, 7, 10, 0), t(2026, 3, 2, 7, 12, 0)),
        ("across_hours", t(2026, 3, 2, 6, 58, 0), t(2026, 3, 2, 8, 1, 0)),
        ("across_days", t(2026, 3, 1, 23, 59, 0), t(2026, 3, 2, 0, 2, 0)),
        ("chunk_edges", t(2026, 3, 2, 0, 0, 0), t(2026, 3, 3, 0, 0, 0) if step == "minute" else t(2026, 3, 2, 1, 0, 0)),
    ]
    df = spark.createDataFrame(spans, "taxi string, a timestamp, b timestamp")
    got = sorted((r["taxi"], r["t"]) for r in span_grid(df, ["taxi"], "a", "b", "t", step, chunk).collect())
    assert got == _brute(spans, delta)


def test_span_grid_rejects_fine_chunks(spark):
    df = spark.createDataFrame([("x", dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2))], "taxi string, a timestamp, b timestamp")
    with pytest.raises(ValueError):
        span_grid(df, ["taxi"], "a", "b", "t", step="hour", chunk="minute")
