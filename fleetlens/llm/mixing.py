"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is r times its own size takes every document floor(r) times and once more with
probability r - floor(r).  The extra copies are not drawn one by one: two documents with open
probabilities pass words between them until one probability is 0 or 1, in a random direction that
leaves each document's chance as it was.  The words taken so far therefore never leave the target.
Documents are paired in blocks; each block leaves at most one open document, and the open ones meet
in blocks again, up a tree, until one is left per source, which is rounded to the nearest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.common import join_rows, read_table, settle

# Documents (or open remainders) that one step of the tree pairs with each other.
BLOCK = 64

WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _unit(*parts) -> Column:
    """A repeatable draw from (0, 1)."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, ceiling: float) -> DataFrame:
    """Target words of each source, from one row (source, n, source_size) per source.

    Sources by code point, null last, have ``weights`` in turn and divide ``share`` of all words.
    No target exceeds ``ceiling`` times the source's size; the excess goes to the others by weight.
    The windows without a key hold one row per source.
    """
    turn = F.element_at(F.lit(list(weights)), F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights))).cast("int") + 1)
    limit = F.col("source_size") * float(ceiling)
    rows = sizes.withColumns({"weight": turn.cast("double"), "limit": limit})
    # Fill sources in the order in which they reach their limit as the level of words per weight rises.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    target = F.least("limit", F.coalesce(F.max("level").over(everyone) * F.col("weight"), F.col("limit")))
    return rows.select("source", "n", "source_size", target.alias("target"))


def _pair(state: Column, x: Column, seed: int) -> Column:
    """Pass words between the open document of ``state`` and ``x``, and settle what became whole."""
    o = state.open

    def moved(m):
        chance = m.down / (m.up + m.down)
        gain = F.when(_unit(o.doc_id, x.doc_id, o.size, F.lit(seed)) < chance, m.up).otherwise(-m.down)
        return _let(F.struct((o.p + gain / o.size).alias("o"), (x.p - gain / x.size).alias("x")), settled)

    def settled(p):
        whole = lambda v: (v < 1e-9) | (v > 1 - 1e-9)
        item = lambda d, v: F.struct(d.size.alias("size"), d.doc_id.alias("doc_id"), d.copies.alias("copies"), v.alias("p"))
        done = lambda d, v: F.struct(d.doc_id.alias("doc_id"), d.size.alias("size"), (d.copies + F.round(v).cast("int")).alias("copies"))
        nobody = F.struct(F.lit(0).cast("long").alias("size"), o.doc_id.alias("doc_id"), F.lit(0).alias("copies"), F.lit(0.0).alias("p"))
        return F.struct(
            F.when(~whole(p.o), item(o, p.o)).when(~whole(p.x), item(x, p.x)).otherwise(nobody).alias("open"),
            F.concat(
                state.done,
                F.when(whole(p.o), F.array(done(o, p.o))).otherwise(F.array().cast(DONE)),
                F.when(whole(p.x), F.array(done(x, p.x))).otherwise(F.array().cast(DONE)),
            ).alias("done"),
        )

    flow = F.struct(
        F.least(o.size * (1 - o.p), x.size * x.p).alias("up"),
        F.least(o.size * o.p, x.size * (1 - x.p)).alias("down"),
    )
    return F.when(o.size == 0, F.struct(x.alias("open"), state.done.alias("done"))).otherwise(_let(flow, moved))


DONE = "array<struct<doc_id: bigint, size: bigint, copies: int>>"
ITEM = "struct<size: bigint, doc_id: bigint, copies: int, p: double>"


def _round_blocks(open_rows: DataFrame, seed: int) -> DataFrame:
    """Pair the documents of each (source, block), largest first; one row per block."""
    item = F.struct("size", "doc_id", "copies", "p").cast(ITEM)
    start = F.struct(
        F.struct(F.lit(0).alias("size"), F.lit(None).alias("doc_id"), F.lit(0).alias("copies"), F.lit(0.0).alias("p")).cast(ITEM).alias("open"),
        F.array().cast(DONE).alias("done"),
    )
    return open_rows.groupBy("source", "block").agg(F.sort_array(F.collect_list(item), asc=False).alias("items")).select(
        "source", "block", F.aggregate("items", start, lambda s, x: _pair(s, x, seed)).alias("r")
    ).select("source", "block", "r.*")


def mix_sources(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, ceiling: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source_size, target, copies and taken (copies times size).  Null
    and empty texts have no words; they are copied like any other, by a draw of their own.  Rows
    with a null source are a source.  The result depends on the rows alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")))
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, share, ceiling))
    most = targets.agg(F.max("n")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = join_rows(rows, targets, ["source"]).withColumns({
        "copies": F.floor(rate + 1e-9).cast("int"),
        "p": F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)),
        "block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n") / BLOCK)).cast("long"),
    })
    alone = (F.col("size") == 0) | (F.col("p") < 1e-9)
    drawn = F.col("copies") + (_unit("doc_id", F.lit(seed)) < F.col("p")).cast("int")
    parts = [rated.where(alone).select("source", "doc_id", "size", drawn.alias("copies"))]
    blocks, level = settle(_round_blocks(rated.where(~alone), seed)), 0
    while True:
        parts.append(blocks.select("source", F.inline("done")))
        still_open = blocks.where("open.size > 0").select("source", "open.*", F.floor(F.col("block") / BLOCK).alias("block"))
        if most <= BLOCK:
            break
        most, level = -(-most // BLOCK), level + 1
        blocks = _round_blocks(still_open, seed + level)
    nearest = F.col("copies") + (F.col("p") >= 0.5).cast("int")
    parts.append(still_open.select("source", "doc_id", "size", nearest.alias("copies")))
    mixed = join_rows(reduce(DataFrame.unionByName, parts), targets, ["source"])
    return mixed.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to one and a half times their words, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as ``mixed`` (doc_id, copies) says.

    Rows that share a doc_id are repeated alike, as often as the most repeated of them.
    """
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = join_rows(docs, copies, ["doc_id"]).where("_copies > 0")
    return repeated.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix's shares: rows are left out or repeated."""
    return take_copies(docs, settle(mix_sources(docs)))
