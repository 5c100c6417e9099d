"""Ordered per-key scans that stay parallel when one key is hot.

A taxi's pings must be read in order: the previous ping's status and clock,
the previous non-null operator, a running count or a running sum.  A plain
window ``partitionBy("taxi")`` would put every ping of a taxi into one task,
and one taxi id (used by many units at once) can carry a large share of the
feed.  The scan here cuts the rows where Spark's range partitioning cuts them:

1. :func:`in_order` sorts all rows by key and order over range partitions of
   about equal size, numbers them, and stores them in the shared checkpoint
   folder.  A hot key spans as many partitions as it needs, at any size;
2. a window over ``(key, partition)`` gives each row's predecessor and running
   values within its partition;
3. only keys that go on from one partition to the next need more.  What
   precedes such a piece comes from an aggregate per ``(key, partition)``.
   There is at most one such piece per partition, so they are broadcast.

The order must be total within a key.  ``order`` lists ascending expressions
(nulls first); to sort a column descending, negate it.  Results equal a single
window over the key; a null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.session import checkpointed

# Place of a row in the stored order: its partition in the upper bits, then its row.
PLACE = "__place"
ROW_BITS = 33


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``df`` stored by ``keys`` and ``order``, with each row's place in column ``PLACE``.

    Several scans can use the stored rows, or a part of them, one after the other.
    """
    by = [*keys, *order]
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by)
    return checkpointed(rows.withColumn(PLACE, F.monotonically_increasing_id()))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] | None = None,
    previous: Mapping[str, str] | None = None,
    previous_non_null: Mapping[str, str] | None = None,
    running_sums: Mapping[str, str] | None = None,
    index_col: str | None = None,
    has_previous_col: str | None = None,
) -> DataFrame:
    """Add order-dependent columns per key.

    :param keys: columns naming one ordered sequence (e.g. ``["taxi"]``).
    :param order: total order of the rows of a key, as ascending expressions; None if ``df``
        comes from :func:`in_order` with the same keys, and then ``PLACE`` stays.
    :param previous: ``out -> col``: value of ``col`` on the previous row (null on the first).
    :param previous_non_null: ``out -> col``: last non-null ``col`` on an earlier row.
    :param running_sums: ``out -> col``: inclusive running sum of a numeric ``col`` (nulls skipped, 0 before any value).
    :param index_col: if set, the 1-based position of the row in its key.
    :param has_previous_col: if set, true when the row is not its key's first.
    """
    previous = dict(previous or {})
    previous_non_null = dict(previous_non_null or {})
    running_sums = dict(running_sums or {})
    rows = df if order is None else in_order(df, keys, order)
    rows = rows.withColumn("__part", F.shiftright(PLACE, ROW_BITS))

    # Within a partition.
    w = Window.partitionBy(*keys, "__part").orderBy(PLACE)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside: dict[str, Column] = {"__rn": F.row_number().over(w)}
    for out, src in previous.items():
        inside[f"__ip_{out}"] = F.lag(src).over(w)
    for out, src in previous_non_null.items():
        inside[f"__in_{out}"] = F.last(src, ignorenulls=True).over(w_before)
    for out, src in running_sums.items():
        inside[f"__is_{out}"] = F.sum(src).over(w_upto)

    # What each partition holds of a key: one row per key, and one more per partition it goes on in.
    held: list[Column] = [F.count(F.lit(1)).alias("__n")]
    if previous:
        last_row = F.struct(*[F.col(src).alias(out) for out, src in previous.items()])
        held.append(F.max_by(last_row, PLACE).alias("__last"))
    for out, src in previous_non_null.items():
        held.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col(PLACE))).alias(f"__last_{out}"))
    for out, src in running_sums.items():
        held.append(F.sum(src).alias(f"__sum_{out}"))
    pieces = rows.groupBy(*keys, "__part").agg(*held)

    # What precedes the pieces of a key, but for its first.
    w2 = Window.partitionBy(*keys).orderBy("__part")
    w2_before = w2.rowsBetween(Window.unboundedPreceding, -1)
    before: dict[str, Column] = {"__pc": F.sum("__n").over(w2_before)}
    for out in previous:
        before[f"__pb_{out}"] = F.lag(F.col("__last")[out]).over(w2)
    for out in previous_non_null:
        before[f"__pn_{out}"] = F.last(f"__last_{out}", ignorenulls=True).over(w2_before)
    for out in running_sums:
        before[f"__ps_{out}"] = F.sum(f"__sum_{out}").over(w2_before)
    at = {k: f"__at_{i}" for i, k in enumerate([*keys, "__part"])}
    carried = pieces.select(
        *[F.col(k).alias(name) for k, name in at.items()], *[c.alias(name) for name, c in before.items()]
    ).where(F.col("__pc").isNotNull())

    same_piece = [F.col(k).eqNullSafe(F.col(name)) for k, name in at.items()]
    joined = rows.withColumns(inside).join(F.broadcast(carried), same_piece, "left")
    first_in_piece = F.col("__rn") == 1
    out_cols: dict[str, Column] = {}
    for out in previous:
        out_cols[out] = F.when(first_in_piece, F.col(f"__pb_{out}")).otherwise(F.col(f"__ip_{out}"))
    for out in previous_non_null:
        out_cols[out] = F.coalesce(F.col(f"__in_{out}"), F.col(f"__pn_{out}"))
    for out in running_sums:
        out_cols[out] = F.coalesce(F.col(f"__ps_{out}"), F.lit(0)) + F.coalesce(F.col(f"__is_{out}"), F.lit(0))
    if index_col:
        out_cols[index_col] = F.coalesce(F.col("__pc"), F.lit(0)) + F.col("__rn")
    if has_previous_col:
        out_cols[has_previous_col] = ~first_in_piece | F.col("__pc").isNotNull()
    internal = ["__part", *inside, *at.values(), *before, *([] if order is None else [PLACE])]
    return joined.withColumns(out_cols).drop(*internal)
