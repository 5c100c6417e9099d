"""Packing documents into training sequences by minimum bin slack.

Only how many pieces there are of each length decides how sequences are filled.  The largest length
left opens a sequence; a subset-sum over the lengths that are left, as bits of one integer, finds the
fullest way to complete it; that combination is used as often as its pieces last, and they are
removed.  So the search takes a few thousand steps for any number of documents.  Spark then numbers
the pieces of each length and looks up where each one goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import number_within, read_table, settle
from fleetlens.llm.tokens import default_tokenizer, encoder

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def fullest(room: int, left: dict[int, int]) -> list[int]:
    """Lengths out of ``left`` (length: count) whose sum comes closest to ``room`` from below."""
    sums, steps = 1, []  # bit s is set if the lengths seen so far can sum to s
    for length in sorted((x for x in left if x <= room), reverse=True):
        copies, times = min(left[length], room // length), 1
        while copies:
            times = min(times, copies)
            steps.append((length, times, sums))
            sums |= sums << length * times & (1 << room + 1) - 1
            copies, times = copies - times, 2 * times
        if sums >> room:
            break
    target, chosen = sums.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> target & 1:
            chosen += [length] * times
            target -= length * times
    return chosen


def fill_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """How often (first) to fill a sequence of ``size`` with which lengths, until none is left."""
    left, plan = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        largest = max(left)
        rest = left | {largest: left[largest] - 1}
        lengths = [largest, *fullest(size - largest, {k: v for k, v in rest.items() if v})]
        times = min(left[k] // lengths.count(k) for k in set(lengths))
        plan.append((times, lengths))
        for k in lengths:
            left[k] -= times
        left = {k: v for k, v in left.items() if v}
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length, spans of its numbered pieces: first number, first sequence, offset, pieces a sequence."""
    spans: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            n = lengths.count(length)
            spans.setdefault(length, []).append((used.get(length, 0), sequence, offset, n))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in spans.items()}


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """Token pieces of each row of ``docs`` (doc_id, text), each ``size`` long but for the last.

    ``end`` closes each document; a null or empty text has only that.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = encoder(tokenizer).encode, end.to_bytes(4, "little")
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + close
                pieces = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
                out += [(doc_id, k, k * size, len(p) // 4, zlib.crc32(p)) for k, p in enumerate(pieces)]
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Sequence and offset of every token piece of ``docs``, in few sequences of at most ``size`` tokens.

    Rows that repeat a doc_id are packed as often as they come.
    """
    pieces = settle(cut_documents(docs, tokenizer, size))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    places = _places(fill_sequences(counts, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for value in np.unique(length).tolist():
                own, spans = length == value, places[value]
                first, begin, at, n = spans[np.searchsorted(spans[:, 0], number[own], "right") - 1].T
                sequence[own] = begin + (number[own] - first) // n
                offset[own] = at + (number[own] - first) % n * value
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = number_within(pieces, ["length"], "doc_id", "number").select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    placed = numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
    return placed.withColumn("length", F.col("length").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
