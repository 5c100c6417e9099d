"""Near-duplicate documents by SimHash fingerprints and a deletion-variant index.

Fingerprints that differ in at most three bits agree, in one half of their 64 bits, up to one bit.
Every fingerprint is therefore filed under each half with each single bit deleted, and only
fingerprints filed under the same key are compared, on all bits.  A key that holds very many
fingerprints is cut again in the same way, on the half it did not use, so no comparison runs over
more than a few thousand of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import numbered, read_table, settle, without
from fleetlens.llm.components import components, local_links

SEED = 42

# A key with more fingerprints is cut again.  After two cuts 8 + 3 bits are open: 2048 values.
MOST_PER_KEY = 2048

# Bits set in each byte value, one row per value, lowest bit first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, each counted as often as it occurs; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Number, doc_id and 64-bit fingerprint of each of the numbered rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["doc_id"], marks], ["_row", "doc_id", "mark"])

    return docs.select("_row", F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "_row long, doc_id long, mark long")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit keys."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


KEYED = "key long, mark long, node long, low int, width int"


def _variants(key, mark, node, low: int, width: int) -> pa.RecordBatch:
    """File marks under both halves of bits ``low`` to ``low + width``, each with one bit deleted.

    The half that a key does not use is what a later cut works on.
    """
    half = width // 2
    keys, lows = [], []
    for h in (0, 1):
        part = (mark.view(np.uint64) >> np.uint64(low + h * half)) & np.uint64((1 << half) - 1)
        for bit in range(half):
            gone = part & np.uint64(~(1 << bit) & ((1 << half) - 1))
            keys.append(_mix(_mix(key.view(np.uint64) + np.uint64(2 * bit + h)) + gone).view(np.int64))
            lows.append(np.full(len(mark), low + (1 - h) * half, np.int32))
    n = len(keys)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(keys)), pa.array(np.tile(mark, n)), pa.array(np.tile(node, n)), pa.array(np.concatenate(lows)), pa.array(np.full(n * len(mark), half, np.int32))],
        ["key", "mark", "node", "low", "width"],
    )


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key, mark, node, low, width = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for span in set(zip(low.tolist(), width.tolist())):
            own = (low == span[0]) & (width == span[1])
            yield _variants(key[own], mark[own], node[own], *span)


def _compare(most_bits: int, most_per_key: int):
    """Links between marks under one key, from batches sorted by key.

    A link row has the two nodes and width 0.  The marks of a key with more than ``most_per_key`` of
    them pass through as they are, to be cut again.
    """

    def links(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(np.concatenate(([True], table["key"][1:] != table["key"][:-1], [True])))
        sizes = np.diff(bounds)
        a, b = [], []
        pair = bounds[:-1][sizes == 2]
        near = np.bitwise_count(table["mark"][pair].view(np.uint64) ^ table["mark"][pair + 1].view(np.uint64)) <= most_bits
        a.append(table["node"][pair[near]])
        b.append(table["node"][pair[near] + 1])
        for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            group = table[start : start + size]
            marks = group["mark"].view(np.uint64)
            i, j = np.nonzero(np.triu(np.bitwise_count(marks[:, None] ^ marks[None, :]) <= most_bits, 1))
            member, first = local_links(i, j, size)
            a.append(group["node"][member])
            b.append(group["node"][first])
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        none = np.zeros(pairs.shape[1], np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[0], pairs[0], pairs[1], none, none)], COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype([("key", "i8"), ("mark", "i8"), ("node", "i8"), ("low", "i4"), ("width", "i4")])
        held, passing = np.empty(0, kind), None
        for batch in batches:
            rows = np.empty(batch.num_rows, kind)
            for name, column in zip(COLUMNS, batch.columns):
                rows[name] = column.to_numpy(zero_copy_only=False)
            if passing is not None:  # more of a key that is too large to hold
                same = rows["key"] == passing
                if same.any():
                    yield again(rows[same])
                rows = rows[~same]
                passing = passing if not len(rows) else None
            held = np.concatenate((held, rows))
            if not len(held):
                continue
            last = int(np.searchsorted(held["key"], held["key"][-1]))
            yield from parts(held[:last])
            held = held[last:]
            if len(held) > most_per_key:
                passing = held["key"][0]
                yield again(held)
                held = held[:0]
        yield from parts(held)

    def again(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[c])) for c in COLUMNS], COLUMNS)

    def parts(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(table):
            _, place, sizes = np.unique(table["key"], return_inverse=True, return_counts=True)
            large = sizes[place] > most_per_key
            if large.any():
                yield again(table[large])
            if not large.all():
                yield from links(table[~large])

    return run


COLUMNS = ["key", "mark", "node", "low", "width"]


def near_links(marks: DataFrame, most_bits: int = 3, most_per_key: int = MOST_PER_KEY) -> DataFrame:
    """Links (a, b) that connect all nodes whose marks differ in at most ``most_bits`` (3 or fewer) bits.

    ``marks`` has one row (mark, node) per distinct mark.  The links connect what all such pairs
    connect, without listing every pair of a dense group.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("two halves with one bit deleted find differences of up to 3 bits")
    todo = marks.select(F.lit(0).cast("long").alias("key"), "mark", "node", F.lit(0).alias("low"), F.lit(64).alias("width"))
    found = []
    for cut in range(3):
        filed = todo.mapInArrow(_file, KEYED).repartition("key").sortWithinPartitions("key")
        limit = most_per_key if cut < 2 else 1 << 30
        out = settle(filed.mapInArrow(_compare(most_bits, limit), KEYED))
        found.append(out.where("width = 0").select(F.col("mark").alias("a"), F.col("node").alias("b")))
        todo = out.where("width > 0")
        if todo.isEmpty():
            break
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links.distinct()


def _groups(rows: DataFrame, shingle: int, most_bits: int) -> DataFrame:
    """Near-duplicate group of each of the numbered ``rows``: _row, doc_id, mark, and the group's ``first``.

    ``first`` is the row (doc_id, _row) with the smallest id.  Fingerprints are linked as such, so
    rows that share a doc_id do not join their groups.
    """
    marks = settle(fingerprints(rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))), shingle))
    nodes = settle(marks.groupBy("mark").agg(F.min(F.struct("doc_id", "_row")).alias("first")))
    linked = components(near_links(nodes.select("mark", F.col("mark").alias("node")), most_bits))
    nodes = settle(nodes.join(linked.withColumnRenamed("node", "mark"), "mark", "left").select("mark", F.coalesce("component", "mark").alias("component"), "first"))
    firsts = settle(nodes.groupBy("component").agg(F.min("first").alias("first")))
    return marks.join(settle(nodes.drop("first").join(firsts, "component").select("mark", "first")), "mark")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Fingerprint and component of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that differ in
    at most ``most_bits`` bits.  Documents without words, null texts too, have fingerprint zero and
    are linked like any other.  Rows with a null doc_id count as id -1.
    """
    groups = _groups(docs.withColumn("_row", F.monotonically_increasing_id()), shingle, most_bits)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    rows = numbered(docs)
    return without(rows, settle(_groups(rows, 3, 3).where("_row <> first._row").select("_row")))
