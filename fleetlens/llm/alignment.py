"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizations of a text cover the same bytes.  Products of their token-byte matrices
(:mod:`fleetlens.llm.incidence`) give the pairs of tokens that overlap; a pair whose bytes end
together is a link.  The links of a corpus show which ids of the two vocabularies stand for each
other, and how firmly.

Texts are aligned in blocks of bounded size.  A block hands on each pair of ids once, with the
documents that link it, so the counts of all pairs are dealt out and looked up with one row per
block and pair instead of one per link.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from fleetlens.llm.common import read_table
from fleetlens.llm.incidence import groups_between_cuts, overlaps
from fleetlens.session import run_dir

# Units of text that a task remembers the ids of; results don't depend on it.
REMEMBERED = 200_000

# Characters encoded and bytes multiplied at a time, and links and documents after which a block is full.
CHUNK, STRETCH, BLOCK_LINKS, BLOCK_DOCS = 1 << 18, 1 << 16, 1 << 19, 1 << 16

_CHARS = [chr(c) for c in (9, 10, 13, *range(32, 127), *range(0xA1, 0x250))]
_LETTERS = "".join(re.escape(c) for c in _CHARS if unicodedata.category(c)[0] == "L")
_DIGITS = "".join(re.escape(c) for c in _CHARS if unicodedata.category(c)[0] == "N")
# Where a byte-level vocabulary cuts a text of these characters before it looks at bytes.
_UNITS = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+"
)
_OTHER = re.compile(f"[^{re.escape(''.join(_CHARS))}]")


class _Remembered(dict):
    """Ids by unit of text, as bytes of unsigned 32-bit numbers."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, unit: str) -> bytes:
        ids = array("I", self.encode(unit)).tobytes()
        if len(self) < REMEMBERED:
            self[unit] = ids
        return ids


class ByteLevel:
    """A byte-level vocabulary of the ``tokenizers`` library; a space is put before each text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as one letter: itself if it is a visible one, else one from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        letter = {b: 256 + k for k, b in enumerate(hidden)}
        byte_of = {chr(letter.get(b, b)): b for b in range(256)}
        split = tokenizer.model.tokenize
        self._whole = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self._ids = _Remembered(lambda unit: [t.id for t in split(unit.encode().decode("latin-1").translate(letter))])
        names = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.tokens = [bytes(byte_of.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.sizes = np.array([len(token) for token in self.tokens])

    def encode(self, texts: list[str]) -> list[list[int]]:
        out = []
        for text in texts:
            text = " " + text
            units = () if _OTHER.search(text) else _UNITS.findall(text)
            out.append(array("I", b"".join(map(self._ids.__getitem__, units)) or self._whole(text)).tolist())
        return out


class Pieces:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.sizes = np.array([len(token) for token in self.tokens])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


_vocabularies: dict[tuple[type, str], object] = {}


def _vocabulary(kind: type, path: str):
    """The process's vocabulary for ``path``; a worker keeps it from task to task."""
    if (kind, path) not in _vocabularies:
        _vocabularies[kind, path] = kind(path)
    return _vocabularies[kind, path]


ALIGNED = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a int, b int, n long, places binary"
)
_ALIGNED_TYPES = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()), ("places", pa.binary()),
])


def _merged(a_ids, b_ids, a_groups, b_groups, a_count: int, b_count: int) -> np.ndarray:
    """The ids group by group, those of A first, as numbers into :func:`_signs`."""
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_ends, b_ends = (np.diff(groups, append=-1) != 0 for groups in (a_groups, b_groups))
    out[np.arange(len(a_ids)) + np.searchsorted(b_groups, a_groups)] = a_ids + a_ends * a_count
    out[np.arange(len(b_ids)) + np.searchsorted(a_groups, b_groups, "right")] = 2 * a_count + b_ids + b_ends * b_count
    return out


@cache
def _signs(a_count: int, b_count: int) -> list[str]:
    """How each id is written: with a comma behind it, or with the sign that ends its part of a group."""
    return [f"{i}{sign}" for count, signs in ((a_count, ",|"), (b_count, ",;")) for sign in signs for i in range(count)]


def _links(a_sizes: np.ndarray, b_sizes: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of overlapping tokens that end together.

    Tokens of different groups share no bytes, so long texts are taken a stretch of whole groups at a time.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    group_ends = a_ends[np.diff(a_groups, append=-1) != 0]
    borders = np.searchsorted(group_ends, np.arange(STRETCH, group_ends[-1], STRETCH))
    borders = np.unique(np.concatenate(([0], borders, [len(group_ends)])))
    a_borders, b_borders = np.searchsorted(a_groups, borders), np.searchsorted(b_groups, borders)
    found = []
    for a_from, a_to, b_from, b_to in zip(a_borders, a_borders[1:], b_borders, b_borders[1:]):
        i, j, _ = overlaps(a_sizes[a_from:a_to], b_sizes[b_from:b_to])
        i, j = i + a_from, j + b_from
        together = a_ends[i] == b_ends[j]
        found.append((i[together], j[together]))
    return tuple(np.concatenate(part) for part in zip(*found))


def align_texts(texts: list[str | None], a: ByteLevel, b: Pieces) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """Per text its numbers of A and B tokens, groups and links, and its groups; then all links: text, A id, B id.

    Groups are written as ``a1,a2|b1;a3|b2,b3``.
    """
    present = [k for k, text in enumerate(texts) if text]
    encoded = zip(present, *(vocabulary.encode([texts[k] for k in present]) for vocabulary in (a, b)))

    def spells(vocabulary: ByteLevel | Pieces, ids: list[int], text: bytes) -> bool:
        return b"".join(map(vocabulary.tokens.__getitem__, ids)) == text

    rows = [(0, 0, 0, 0, "")] * len(texts)
    kept = [(k, x, y) for k, x, y in encoded for text in [b" " + texts[k].encode()] if spells(a, x, text) and spells(b, y, text)]
    if not kept:
        return rows, *[np.empty(0, np.int64)] * 3
    # All texts lie on one line of bytes; tokens of both end where a text does.
    numbers, a_parts, b_parts = zip(*kept)
    a_ids, b_ids = (np.fromiter(chain.from_iterable(parts), np.int64) for parts in (a_parts, b_parts))
    a_sizes, b_sizes = a.sizes[a_ids], b.sizes[b_ids]
    a_groups, b_groups, _ = groups_between_cuts(a_sizes, b_sizes)
    i, j = _links(a_sizes, b_sizes, a_groups, b_groups)
    a_ends, b_ends = (np.cumsum([len(part) for part in parts]) for parts in (a_parts, b_parts))
    text_of = np.searchsorted(a_ends, i, "right")
    n_links, last_group = np.bincount(text_of, minlength=len(kept)), a_groups[a_ends - 1]
    written, signs = _merged(a_ids, b_ids, a_groups, b_groups, len(a.tokens), len(b.tokens)), _signs(len(a.tokens), len(b.tokens))
    start = 0
    for k, x, y, links, groups in zip(numbers, a_parts, b_parts, n_links.tolist(), np.diff(last_group, prepend=-1).tolist()):
        end = start + len(x) + len(y)
        rows[k] = len(x), len(y), groups, links, "".join(map(signs.__getitem__, written[start:end].tolist()))[:-1]
        start = end
    return rows, np.array(numbers)[text_of], a_ids[i], b_ids[j]


def align_documents(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """Align each text of ``docs`` (doc_id, text) in the vocabularies ``a_path`` and ``b_path``.

    Two kinds of rows come back.  One per document has ``place``, its number in its ``block``, the
    numbers of tokens, groups and links, and the ``groups`` themselves.  One per block and linked
    pair of ids has ``a``, ``b``, their number of links ``n`` and the ``places`` of the documents
    that hold them, two bytes each.  With ``digest``, the SHA-256 of the groups takes their place, in
    hexadecimal digits; they are longer than the texts.  A text that is null or empty, or that a vocabulary does not
    spell byte for byte, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _vocabulary(ByteLevel, a_path), _vocabulary(Pieces, b_path)
        block, first, n_links, links = TaskContext.get().partitionId() << 33, 0, 0, []

        def rows(**columns) -> pa.RecordBatch:
            size = len(columns["block"])
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _ALIGNED_TYPES], schema=_ALIGNED_TYPES
            )

        def pairs() -> pa.RecordBatch:
            place, a_ids, b_ids = (np.concatenate(c) for c in zip(*links))
            key = a_ids << 32 | b_ids
            order = np.argsort(key, kind="stable")
            key, place = key[order], place[order].astype("<u2")
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            ends = np.append(starts[1:], len(key))
            held = [place[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist())]
            return rows(block=np.full(len(starts), block), a=key[starts] >> 32, b=key[starts] & 0xFFFFFFFF, n=ends - starts, places=held)

        for batch in batches:
            ids, sizes = batch["doc_id"].to_pylist(), np.cumsum([len(t.as_py() or "") for t in batch["text"]])
            at = 0
            while at < len(ids):
                behind_chunk = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK))
                to = max(at + 1, min(behind_chunk, at + BLOCK_DOCS - first, len(ids)))
                found, place, a_ids, b_ids = align_texts(batch["text"][at:to].to_pylist(), a, b)
                n_a, n_b, n_groups, linked, written = zip(*found)
                if digest:
                    written = [groups and hashlib.sha256(groups.encode()).hexdigest() for groups in written]
                del found
                yield rows(
                    block=np.full(to - at, block), place=np.arange(first, first + to - at), doc_id=ids[at:to],
                    n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=linked, groups=written,
                )
                links.append((place + first, a_ids, b_ids))
                first, n_links, at = first + to - at, n_links + len(place), to
                if n_links >= BLOCK_LINKS or first == BLOCK_DOCS:
                    yield pairs()
                    block, first, n_links, links = block + 1, 0, 0, []
        if links:
            yield pairs()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def linked_ids(pairs: DataFrame) -> DataFrame:
    """The ids that ``pairs`` link: ``a``, ``b``, how often (``count``), and whether no other ``a`` is linked to ``b`` more often."""
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_strength(pairs: DataFrame, linked: DataFrame) -> DataFrame:
    """Per document (``block``, ``place``): its links to a best partner, ``n_best``, and the summed counts of all its links."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, total = None, np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)

        def sums() -> pa.RecordBatch:
            place = np.flatnonzero(total)
            columns = [np.full(len(place), block), place.astype(np.int32), best[place], total[place]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "n_best", "count_sum"])

        for batch in batches:
            for key, count, is_best, places in zip(*(batch[c].to_pylist() for c in ("block", "count", "best", "places"))):
                if key != block:
                    if block is not None:
                        yield sums()
                    block = key
                    best[:], total[:] = 0, 0
                held = np.frombuffer(places, "<u2")
                np.add.at(total, held, count)
                if is_best:
                    np.add.at(best, held, 1)
        if block is not None:
            yield sums()

    found = pairs.join(linked, ["a", "b"]).select("block", "count", "best", "places")
    return found.repartition("block").sortWithinPartitions("block").mapInArrow(add_up, "block long, place int, n_best long, count_sum long")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary align over all documents, and how common each document's links are."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, folder, "documents")
    aligned = align_documents(documents, f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model", digest=True)
    path = run_dir(spark, "alignment")
    # Small row groups, since each task holds one in memory beside its tokens.
    aligned.write.option("parquet.block.size", 16 << 20).parquet(path)
    rows = spark.read.parquet(path)
    pairs = rows.where(F.col("a").isNotNull()).select("block", "a", "b", "n", "places")
    strength = link_strength(pairs, linked_ids(pairs))
    return rows.where(F.col("place").isNotNull()).join(strength, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"),
    )
