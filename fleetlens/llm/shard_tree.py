"""Placing documents on shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  A document descends the tree: at each level every child
draws ``-ln(u) / weight`` from a hash of the document and the child's own name, and the lowest draw
wins.  A child's weight is the number of shards below it, so a change of weight moves documents only
into or out of the subtrees on its path; draws of all other children stay as they were.

Shards are numbered through racks and regions in order.  A shard added behind full regions opens a
region of its own, and then takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.common import number_within, read_table


def _descend(key: Column, start: Column, end: Column, width: int) -> Column:
    """First shard of the child that wins ``key``'s draw among shards ``start`` to ``end``, ``width`` to a child."""

    def draw(child: Column) -> Column:
        unit = (F.pmod(F.xxhash64(key, F.lit(width), child), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(unit) / F.least(F.lit(width), end - child)).alias("draw"), child.alias("first"))

    return F.array_min(F.transform(F.sequence(start, end - 1, F.lit(width)), draw)).getField("first")


def shard_of(key: Column, shards: int, rack: int = 5, region: int = 20) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; ``rack`` and ``region`` are shards in a full one.

    A null key is a key like any other.
    """
    if shards < 1 or region % rack:
        raise ValueError("shards must be positive and a region must hold whole racks")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def below(above: int, width: int):
        return lambda first: _descend(key, first, F.least(first + above, F.lit(shards)), width)

    chosen = F.array(F.lit(0))
    for above, width in ((shards, region), (region, rack), (rack, 1)):
        chosen = F.transform(chosen, below(above, width))  # over one element, so each level is computed once
    return chosen[0]


def place_on_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and gapless slot of each row of ``docs`` (doc_id, text); null text counts as empty.

    Rows that repeat a doc_id share its shard and have slots of their own.  ``grown_shard`` is the
    shard of the document once one more shard is there.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = number_within(rows, ["shard"], "doc_id", "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 40 shards."""
    return place_on_shards(read_table(spark, folder, "documents"), 40)
