"""Feed dumps as JSON documents: landing and reading.

A dump is one JSON document per ten-minute slot::

    {"items": [{"receivedAt": "...", "items": [{"taxi": ..., ...}, ...]}, ...]}

Landed documents live under ``<root>/file_key=<slot>/`` where ``slot`` is the
dump key with colons replaced by hyphens (colons are not valid in paths on
every file system).  The landing writes one envelope per line, between an
opening ``{"items":[`` line and a closing ``]}`` line, so a document is valid
JSON and each dump is written by one task streaming its envelopes in order,
without collecting the dump into one row.  Landed envelopes carry their
``envelope_id`` as an extra field; those fetched from the feed are numbered by
their position in the document, and so does the whole-document reader.

Two readers:

* :func:`read_landed_dumps` reads documents in the landed layout line by
  line.  Plain text files split at line boundaries, so a large dump is read by
  many tasks (a gzipped one by one), and no row ever holds more than one envelope.  Streams use the same
  layout (:func:`landed_line_reader`, :func:`envelopes_of_lines`).
* :func:`read_dump_documents` parses any dump document as a whole (one row per
  document), for documents in the feed's own formatting.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from fleetlens.schemas import PING_CORE_FIELDS, PING_EXTRA_FIELDS, dump_document_schema

# The functions that run on executors travel by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALL_PING_FIELDS = (*PING_CORE_FIELDS, *PING_EXTRA_FIELDS)

# The first and last line of a landed document; every other line is one
# envelope, preceded by a comma from the second envelope on.
OPEN_LINE = '{"items":['
CLOSE_LINE = "]}"

# Envelopes are joined into a document by stretches of so many ids.
ENVELOPES_PER_STRETCH = 1000

BLOCK_SCHEMA = "file_key string, stretch bigint, numbers array<bigint>, bodies binary"
_BLOCK_TYPE = pa.schema([
    ("file_key", pa.string()), ("stretch", pa.int64()), ("numbers", pa.list_(pa.int64())), ("bodies", pa.binary()),
])
_LINE_TYPE = pa.schema([("file_key", pa.string()), ("value", pa.string())])
LINES_PER_BATCH = 5000

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def file_key(dump_key) -> F.Column:
    """Colon-free file key of a dump key column."""
    c = F.col(dump_key) if isinstance(dump_key, str) else dump_key
    return F.regexp_replace(c, ":", "-")


def dump_key_of(file_key_col) -> F.Column:
    """Inverse of :func:`file_key`: restore the colons of the time part."""
    c = F.col(file_key_col) if isinstance(file_key_col, str) else file_key_col
    return F.regexp_replace(c, r"T([0-9]{2})-([0-9]{2})-([0-9]{2})", "T$1:$2:$3")


def write_documents(lines: DataFrame, root: str, compression: str | None = None) -> None:
    """Write ``lines`` (file_key, value) as one text file per ``file_key``, in place of an earlier copy.

    The lines of a document must lie in one partition, in order.
    """
    conf = lines.sparkSession.conf
    before = conf.get(OPEN_WRITERS)
    # Each line goes straight to its file.  If a task may hold fewer files open than it has documents,
    # Spark sorts the lines by document first, which spills large ones and can change their order.
    conf.set(OPEN_WRITERS, str((1 << 31) - 1))
    try:
        (
            lines.select("file_key", "value")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_key")
            .text(root, compression=compression)
        )
    finally:
        conf.set(OPEN_WRITERS, before)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Envelopes (file_key, stretch, envelope_id, body), those of a batch that share a stretch as one compressed block."""
    for batch in batches:
        stretches = defaultdict(list)
        for key, stretch, number, body in zip(*(column.to_pylist() for column in batch.columns)):
            stretches[key, stretch].append((number, body))
        yield pa.RecordBatch.from_pylist([
            {
                "file_key": key, "stretch": stretch, "numbers": [number for number, _ in envelopes],
                "bodies": pa.compress("\n".join(body for _, body in envelopes).encode(), "zstd", asbytes=True),
            }
            for (key, stretch), envelopes in stretches.items()
        ], _BLOCK_TYPE)


def _envelopes_of(block: dict) -> Iterator[tuple[int | None, str]]:
    bodies = pa.CompressedInputStream(pa.BufferReader(block["bodies"]), "zstd").read()
    return zip(block["numbers"], bodies.decode().split("\n"))


def _document_lines(blocks: Iterator[dict]) -> Iterator[dict]:
    """The lines of documents whose ``blocks`` come ordered by file_key and stretch."""
    for key, document in groupby(blocks, itemgetter("file_key")):
        yield {"file_key": key, "value": OPEN_LINE}
        comma = ""
        for _, stretch in groupby(document, itemgetter("stretch")):
            envelopes = chain.from_iterable(map(_envelopes_of, stretch))
            for _, body in sorted(envelopes, key=lambda e: (e[0] is not None, e[0])):
                yield {"file_key": key, "value": comma + body}
                comma = ","
        yield {"file_key": key, "value": CLOSE_LINE}


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (row.as_py() for batch in batches for row in batch.to_struct_array())
    lines = _document_lines(blocks)
    while some := list(islice(lines, LINES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(some, _LINE_TYPE)


def land_dumps(envelopes: DataFrame, root: str, compression: str | None = None) -> None:
    """Write each dump of an envelope table as one JSON document under ``root``.

    Envelopes keep ascending ``envelope_id`` order and all their fields;
    nulls are written as JSON null.  Envelopes without a dump key are left out.
    A rerun overwrites only the files of the dumps it lands (dynamic partition
    overwrite).  Each dump is shuffled once, to the task that writes its file;
    it travels and is sorted as compressed blocks of neighbouring envelopes,
    so that even a large dump takes little memory there.
    With ``compression="gzip"`` the files are gzipped; all readers take both.
    """
    stretch = F.coalesce(F.floor(F.col("envelope_id") / ENVELOPES_PER_STRETCH), F.lit(-(1 << 62)))
    body = F.to_json(F.struct("envelope_id", "receivedAt", "items"), {"ignoreNullFields": "false"})
    documents = (
        envelopes.where(F.col("dump_key").isNotNull())
        .select(file_key("dump_key").alias("file_key"), stretch.alias("stretch"), "envelope_id", body.alias("body"))
        .mapInArrow(_blocks, BLOCK_SCHEMA)
        .repartition("file_key")
        .sortWithinPartitions("file_key", "stretch")
        .mapInArrow(_documents, "file_key string, value string")
    )
    write_documents(documents, root, compression)


def document_reader(spark: SparkSession, fields=PING_CORE_FIELDS, on_malformed: str = "fail", streaming: bool = False):
    """A (stream) reader of dump documents with an explicit schema.

    ``on_malformed="fail"`` stops on a malformed document; ``"quarantine"``
    keeps it as a row with ``_corrupt_record`` set and no envelopes.
    """
    schema = dump_document_schema(fields)
    schema = schema.add("file_key", T.StringType())
    if on_malformed == "quarantine":
        schema = schema.add("_corrupt_record", T.StringType())
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).option("multiLine", True)
    if on_malformed == "fail":
        reader = reader.option("mode", "FAILFAST")
    elif on_malformed == "quarantine":
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    else:
        raise ValueError("on_malformed must be 'fail' or 'quarantine'")
    return reader


def envelopes_of_documents(docs: DataFrame) -> DataFrame:
    """Envelope rows (envelope_id, dump_key, receivedAt, items) of parsed dump documents."""
    return docs.select(
        dump_key_of("file_key").alias("dump_key"),
        F.posexplode("items").alias("envelope_pos", "e"),
    ).select(
        F.coalesce(F.col("e.envelope_id"), F.col("envelope_pos").cast("long")).alias("envelope_id"),
        "dump_key",
        F.col("e.receivedAt").alias("receivedAt"),
        F.col("e.items").alias("items"),
    )


def read_dump_documents(
    spark: SparkSession, root: str, fields=PING_CORE_FIELDS, on_malformed: str = "fail"
) -> tuple[DataFrame, DataFrame | None]:
    """Envelope rows of the documents under ``root``, and the malformed documents if quarantined."""
    docs = document_reader(spark, fields, on_malformed).json(root)
    if on_malformed == "quarantine":
        docs = docs.cache()
        bad = docs.where(F.col("_corrupt_record").isNotNull()).select("file_key", "_corrupt_record")
        good = docs.where(F.col("_corrupt_record").isNull())
        return envelopes_of_documents(good), bad
    return envelopes_of_documents(docs), None


def landed_line_reader(spark: SparkSession, streaming: bool = False):
    """A (stream) reader of landed documents as lines: ``value`` and ``file_key``."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("text").schema("value string, file_key string")


def envelopes_of_lines(
    lines: DataFrame, fields=PING_CORE_FIELDS, on_malformed: str = "fail"
) -> tuple[DataFrame, DataFrame | None]:
    """Envelope rows of landed document lines, and the malformed lines if quarantined.

    A line that is not an envelope in the landed layout (bad JSON, or no
    ``envelope_id``) stops the read with ``on_malformed="fail"``.  With
    ``"quarantine"`` it is returned as a (file_key, line) row and every
    envelope of its document is left out, so a document is read whole or not
    at all.
    """
    envelope = dump_document_schema(fields)["items"].dataType.elementType
    # The opening, closing and blank lines parse as null rather than being
    # filtered out first: the optimizer may evaluate the parse before a filter.
    is_envelope = ~F.col("value").isin(OPEN_LINE, CLOSE_LINE) & (F.trim("value") != "")
    body = F.when(is_envelope, F.regexp_replace("value", "^,", ""))
    lines = lines.where(is_envelope)
    if on_malformed == "fail":
        e = F.from_json(body, envelope, {"mode": "FAILFAST"})
        parsed = lines.select("file_key", "value", e.alias("e")).select(
            "file_key",
            F.when(
                F.col("e").isNotNull() & F.col("e.envelope_id").isNull(),
                F.raise_error(F.concat(F.lit("landed envelope without envelope_id in "), F.col("file_key"))),
            ).otherwise(F.col("e")).alias("e"),
        )
        return _envelope_rows(parsed), None
    if on_malformed != "quarantine":
        raise ValueError("on_malformed must be 'fail' or 'quarantine'")
    with_corrupt = envelope.add("_corrupt_record", T.StringType())
    e = F.from_json(body, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    # Read once for both the malformed lines and the documents kept.
    parsed = lines.select("file_key", "value", e.alias("e")).persist(StorageLevel.MEMORY_AND_DISK)
    is_bad = F.col("e").isNotNull() & (F.col("e._corrupt_record").isNotNull() | F.col("e.envelope_id").isNull())
    bad = parsed.where(is_bad).select("file_key", F.col("value").alias("_corrupt_record"))
    good = parsed.join(bad.select("file_key").distinct(), "file_key", "left_anti")
    return _envelope_rows(good), bad


def _envelope_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        F.col("e.envelope_id").alias("envelope_id"),
        dump_key_of("file_key").alias("dump_key"),
        F.col("e.receivedAt").alias("receivedAt"),
        F.col("e.items").alias("items"),
    )


def read_landed_dumps(
    spark: SparkSession, root: str, fields=PING_CORE_FIELDS, on_malformed: str = "fail", keys: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Envelope rows of the documents landed under ``root``, read line by line.

    With ``keys``, only the folders of these dumps are looked at.
    """
    reader = landed_line_reader(spark).option("basePath", root)
    lines = reader.load(root if keys is None else [f"{root}/file_key={key.replace(':', '-')}" for key in keys])
    return envelopes_of_lines(lines, fields, on_malformed)
