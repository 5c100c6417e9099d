"""Token ids of a corpus in compressed files, one wavelet matrix per file.

Documents are tokenized in ascending doc_id order and cut into shards of whole documents.  A shard
is one row of a Parquet table, written to a file of its own: the ids and lengths of its documents,
and the bit planes of its tokens with their ranks.  Spark writes and commits the files, so they can
lie in any store, and a lost task writes its own again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.common import join_rows, read_table
from fleetlens.llm.tokens import default_tokenizer, encoder
from fleetlens.llm.wavelet import WaveletMatrix
from fleetlens.session import run_dir

SHARD_TOKENS = 1 << 21
SHARD = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2, width: int = 16, shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write one file per shard below ``path``.

    ``end`` closes each document; a null or empty text has only that.  A shard is full with
    ``shard_tokens`` tokens; a longer document is a shard of its own.  ``width`` is the bits an id
    needs.  Rows that repeat a doc_id follow each other, by text.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        close = end.to_bytes(4, "little")
        doc_ids, ids, n, first = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            tokens = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), width)
            row = [part, first, n, doc_ids, [len(x) // 4 for x in ids], [p.tobytes() for p in tokens.planes], [r.tobytes() for r in tokens.ranks]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, TYPES)], [f.split()[0] for f in SHARD.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = encode(text.as_py()) + close
                if ids and n + len(own) // 4 > shard_tokens:
                    yield shard()
                    first, doc_ids, ids, n = first + n, [], [], 0
                doc_ids.append(doc_id)
                ids.append(own)
                n += len(own) // 4
        if ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(build, SHARD)
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files below ``path``: doc_id, start, n_tokens and the CRC-32 of its ids, per document.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is over little-endian
    unsigned 32-bit ids.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, first, n, doc_ids, lengths, planes, ranks = (c[k].as_py() for c in batch.columns)
                data = memoryview(WaveletMatrix(n, planes, ranks).tokens().astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(doc_ids), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(starts + first), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARD).parquet(path)
    docs = shards.mapInArrow(decode, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task that wrote
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return join_rows(docs, parts, ["part"]).select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents to the shared folder, and read every document back."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)
