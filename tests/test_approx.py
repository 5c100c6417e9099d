"""Approximate aggregates against exact answers computed by brute force."""

import bisect
from collections import defaultdict

from fleetlens.plans import activity, pings


def test_approx_active_taxis_within_five_percent(spark, sf01):
    approx = {r["minute"]: r["taxis"] for r in pings.approx_active_taxis(spark, sf01).collect()}
    exact = defaultdict(set)
    for r in pings.flatten_pings(spark, sf01).select("receivedAt", "taxi").collect():
        exact[r["receivedAt"].replace(second=0, microsecond=0)].add(r["taxi"])
    assert set(approx) == set(exact)
    for minute, taxis in exact.items():
        assert abs(approx[minute] - len(taxis)) <= 0.05 * len(taxis), minute


def _rank_ok(values, q, got, tolerance=0.01):
    """``got`` has a rank within ``tolerance * n`` of the exact rank of quantile ``q``."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = bisect.bisect_left(values, got - 1e-9)
    hi = bisect.bisect_right(values, got + 1e-9)
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


def test_approx_gap_quantiles_rank_error(spark, sf01):
    gaps = defaultdict(list)
    for r in activity.ping_gaps(spark, sf01).select("operator", "gap_us").collect():
        if r["operator"] is not None:
            gaps[r["operator"]].append(r["gap_us"] / 1e6)
    rows = {r["operator"]: r for r in activity.approx_gap_quantiles(spark, sf01).collect()}
    assert set(rows) == set(gaps)
    for op, values in gaps.items():
        assert rows[op]["pings"] == len(values)
        assert _rank_ok(values, 0.5, rows[op]["p50_s"])
        assert _rank_ok(values, 0.95, rows[op]["p95_s"])


def test_approx_clock_skew_rank_error(spark, sf01):
    skews = defaultdict(list)
    for r in pings.flatten_pings(spark, sf01).collect():
        if r["operator"] is not None:
            skews[r["operator"]].append((r["receivedAt"] - r["timestampUTC"]).total_seconds())
    rows = {r["operator"]: r for r in pings.approx_clock_skew(spark, sf01).collect()}
    assert set(rows) == set(skews)
    for op, values in skews.items():
        assert rows[op]["pings"] == len(values)
        for q, col in ((0.05, "p05_s"), (0.5, "p50_s"), (0.95, "p95_s")):
            assert _rank_ok(values, q, rows[op][col]), (op, col)
