"""Packing documents into training windows of equal length by multiway differencing.

Each task fills a few hundred windows at a time from the documents that it reads.  Every document
starts as a partition of its own, with all its tokens in one window.  The two partitions that are
least balanced are merged, the fullest windows of one with the emptiest of the other, until one
partition is left.  Its windows are nearly equal; what is left over full ones is cut off and tops up
the others, so no window but the last ones of a task needs padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import read_table
from fleetlens.llm.tokens import default_tokenizer, encoder

# Windows filled together.
GROUP = 256


def near_equal(lengths: list[int], windows: int) -> np.ndarray:
    """The window of each length, so that all windows hold nearly the same sum."""
    # A partition is its windows' sums, fullest first, less the smallest; only differences matter.
    if not lengths:
        return np.empty(0, np.int64)
    partitions = [(-length, k, np.array([length], np.int64)) for k, length in enumerate(lengths)]
    heapq.heapify(partitions)
    merges = []
    while len(partitions) > 1:
        (_, a, x), (_, b, y) = heapq.heappop(partitions), heapq.heappop(partitions)
        # Windows behind the end of a partition are empty.
        size = min(windows, len(x) + len(y))
        sums = np.zeros(size, np.int64)
        sums[: len(x)] += x
        sums[size - len(y) :] += y[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        if size == windows:
            sums = np.trim_zeros(sums - sums[-1], "b")
        merged = len(lengths) + len(merges)
        merges.append((a, b, size, order))
        heapq.heappush(partitions, (-int(sums[0]) if len(sums) else 0, merged, sums))
    # Back from the last partition to the single lengths: which window each place in a partition became.
    places = {len(lengths) + len(merges) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, size, order = merges[k]
        own = places.pop(len(lengths) + k)
        place = own.copy()
        place[order] = own[:size]
        places[a] = place
        places[b] = np.concatenate((place[:size][::-1], own[size:]))
    return np.array([places[k][0] for k in range(len(lengths))])


def fit_windows(lengths: list[int], size: int) -> tuple[int, np.ndarray]:
    """The fewest near-equal windows of at most ``size`` that take ``lengths`` whole, and the window of each."""
    windows = max(1, -(-sum(lengths) // size))
    while True:
        window = near_equal(lengths, windows)
        if np.bincount(window, lengths, windows).max() <= size:
            return windows, window
        windows += 1


def fill_windows(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Windows of exactly ``size`` out of ``lengths``, as lists of (number of the length, start, end).

    The sum of ``lengths`` is a multiple of ``size``.
    """
    windows = [[] for _ in range(sum(lengths) // size)]
    for k, window in enumerate(near_equal(lengths, len(windows)).tolist()):
        windows[window].append((k, 0, lengths[k]))
    over = []
    for window in windows:
        excess = sum(end - start for _, start, end in window) - size
        while excess > 0:
            k, start, end = window.pop()
            cut = max(start, end - excess)
            over.append((k, cut, end))
            excess -= end - cut
            if cut > start:
                window.append((k, start, cut))
    for window in windows:
        room = size - sum(end - start for _, start, end in window)
        while room > 0:
            k, start, end = over.pop()
            cut = min(end, start + room)
            window.append((k, start, cut))
            room -= cut - start
            if cut < end:
                over.append((k, cut, end))
    return windows


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def pack_windows(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in windows of ``size`` tokens, piece by piece.

    ``end`` closes each document; a null or empty text has only that.  ``ids`` are little-endian
    unsigned 32-bit numbers, ``start`` is the piece's place in its document and ``offset`` that in
    its window, ``sequence_id``.  The last tokens of a task that fill no window form shorter ones,
    whose lengths are powers of two and need no padding either.  Rows that repeat a doc_id are packed
    as often as they come.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = encoder(tokenizer).encode, end.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        # Waiting pieces: document, its tokens, start, ids.
        waiting: list[tuple[int, int, int, bytes]] = []
        tokens = 0

        def taken(count: int) -> list[tuple[int, int, int, bytes]]:
            """The first ``count`` waiting tokens; the piece in which they end is cut."""
            nonlocal tokens
            tokens -= count
            at = 0
            while count:
                doc_id, total, start, ids = waiting[at]
                if len(ids) // 4 > count:
                    waiting[at] = doc_id, total, start + count, ids[4 * count :]
                    out = [*waiting[:at], (doc_id, total, start, ids[: 4 * count])]
                    del waiting[:at]
                    return out
                count -= len(ids) // 4
                at += 1
            out = waiting[:at]
            del waiting[:at]
            return out

        def placed(pieces: list[tuple[int, int, int, bytes]], length: int) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in fill_windows([len(ids) // 4 for *_, ids in pieces], length):
                offset = 0
                for k, first, last in window:
                    doc_id, total, start, ids = pieces[k]
                    rows.append((doc_id, start + first, last - first, ids[4 * first : 4 * last], total, sequence, offset))
                    offset += last - first
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], [f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + close
                waiting += [(doc_id, len(ids) // 4, k // 4, ids[k : k + 4 * size]) for k in range(0, len(ids), 4 * size)]
                tokens += len(ids) // 4
                while tokens >= GROUP * size:
                    yield placed(taken(GROUP * size), size)
        if tokens >= size:
            yield placed(taken(tokens // size * size), size)
        while tokens:
            length = 1 << tokens.bit_length() - 1
            yield placed(taken(length), length)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def balanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in equal windows of 2048 tokens."""
    pieces = pack_windows(read_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
