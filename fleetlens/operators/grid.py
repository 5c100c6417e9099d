"""Regular time grids over per-key spans, generated in bounded pieces.

A grid over one key's span (every second or minute from its first to its
last time) can hold millions of points for a long span.  Exploding it from a
single row would build the whole array in one task, so the span is first cut
into chunks (one small row per key and chunk), the chunks are spread over
tasks, and each chunk row expands to at most ``chunk / step`` points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def span_grid(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    out: str,
    step: str = "second",
    chunk: str = "hour",
) -> DataFrame:
    """Rows ``(*keys, out)`` for every ``step`` from ``start`` to ``end`` inclusive, per span row.

    ``start`` and ``end`` must already be truncated to ``step``.  ``chunk`` is
    a coarser unit (``minute``, ``hour`` or ``day``) bounding the points any
    one row expands to.
    """
    if _UNIT_SECONDS[chunk] <= _UNIT_SECONDS[step]:
        raise ValueError("chunk must be coarser than step")
    step_iv = F.expr(f"INTERVAL 1 {step.upper()}")
    chunk_iv = F.expr(f"INTERVAL 1 {chunk.upper()}")
    pieces = spans.select(
        *keys,
        start,
        end,
        F.explode(F.sequence(F.date_trunc(chunk, start), F.col(end), chunk_iv)).alias("__chunk"),
    ).repartition(*keys, "__chunk")
    lo = F.greatest(F.col(start), F.col("__chunk"))
    hi = F.least(F.col(end), F.col("__chunk") + chunk_iv - step_iv)
    return pieces.select(*keys, F.explode(F.sequence(lo, hi, step_iv)).alias(out))
