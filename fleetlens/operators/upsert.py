"""Keyed upsert of a table by a DataFrame of updates (set-based, join form).

New keys are inserted; a matched key overwrites only the listed columns, even
with nulls (a presence flag decides, not ``coalesce``); untouched rows stay.
Keys match null-safely, so a null operator matches only null.  Duplicate
update keys keep the last row by ``order``.  Applying the same updates twice
gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One update per key: the row with the greatest ``order`` (a struct or scalar)."""
    others = [c for c in updates.columns if c not in keys]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("__u")).select(
        *keys, *[F.col(f"__u.{c}").alias(c) for c in others]
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], set_columns: Sequence[str]) -> DataFrame:
    """Merge ``updates`` (at most one row per key) into ``target``; target's column order is kept."""
    t = target.alias("t")
    u = updates.select(*keys, *set_columns, F.lit(True).alias("__present")).alias("u")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "full_outer")
    matched = F.col("u.__present").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(matched, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in set_columns:
            out.append(F.when(matched, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)
