"""The feed's HTTP service as a partitioned Spark data source.

``fleetfeed`` is a Python data source with one input partition per document
(a dump slot or a registry), so a range of slots is fetched in parallel by the
executors, each with the caller's API key in a request header.  A document is
decoded (and unzipped, if it comes gzipped) while it arrives, one record at a time: rows are ``(endpoint, line,
value)``, no row holds more than one record, and nothing passes through the
Spark driver.  Dumps come as the lines of a landed document
(:mod:`fleetlens.sources.dumps`), registries as one JSON record per line.  The
base URL may be ``file://`` for tests and replays.

Read as a stream, the source is the sequence of dump slots: its offset is the
key of the newest slot fetched, and a restart goes on with the slot behind it.

Options: ``base_url``; ``api_key`` and ``api_key_header`` (default
``X-API-KEY``); ``timeout_s``; ``retries``; for a batch ``endpoints``
(comma-separated paths below the base URL); for a stream ``first`` and ``last``
(dump keys, both included; without ``last`` it goes on for ever).
"""

from __future__ import annotations

import codecs
import datetime as dt
import gzip
import http.client
import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from fleetlens.session import use_utc
from fleetlens.sources.dumps import CLOSE_LINE, OPEN_LINE, file_key, read_landed_dumps, write_documents

# Registry endpoints of the feed, in fetch order.
REGISTRY_ENDPOINTS = ("taxis", "vehicles", "ads")

DUMPS = "taxi-positions/"
SLOT = dt.timedelta(minutes=10)
KEY_FORMAT = "%Y-%m-%dT%H:%M:%S.000Z"

# Bytes read from a response at a time.
CHUNK = 1 << 20

# No JSON document begins with these bytes.
GZIP_START = b"\x1f\x8b"


def unzipped(response):
    """The open ``response`` as it is, or decompressed while it is read if it is gzipped."""
    start = response.read(len(GZIP_START))
    whole = _Rest(start, response)
    return gzip.GzipFile(fileobj=whole) if start == GZIP_START else whole


class _Rest:
    """What is left to read of ``response``, with ``start`` put back in front."""

    def __init__(self, start: bytes, response):
        self.start, self.response = start, response

    def read(self, size: int | None = None) -> bytes:
        start, self.start = self.start, b""
        return start if start and size is not None else start + self.response.read(size)


def records(response, name: str | None = None) -> Iterator[dict]:
    """The elements of a JSON array, decoded one at a time from the open ``response``.

    The array is the whole document, or the field ``name`` that an object begins with.  A document
    that ends early or is no valid JSON raises ``ValueError``.
    """
    decode, to_text = json.JSONDecoder().raw_decode, codecs.getincrementaldecoder("utf-8")().decode
    opening = re.compile(r"\s*\[" if name is None else r'\s*\{\s*"' + re.escape(name) + r'"\s*:\s*\[')
    gap = re.compile(r"\s*")
    text, at, separator = "", 0, None

    def more() -> None:
        nonlocal text, at
        chunk = response.read(CHUNK)
        if not chunk:
            raise ValueError("cannot parse a document that is cut short or malformed")
        text, at = text[at:] + to_text(chunk), 0

    while separator is None:
        found = opening.match(text)
        if found:
            at, separator = found.end(), ""
        else:
            more()
    while True:
        start = gap.match(text, at).end()
        if start == len(text):
            more()
        elif text[start] == "]":
            break
        elif separator and text[start] != separator:
            raise ValueError("cannot parse a document without a comma between two records")
        else:
            try:
                record, end = decode(text, gap.match(text, start + len(separator)).end())
            except json.JSONDecodeError:
                more()
                continue
            at, separator = end, ","
            yield record
    rest = text[start + 1 :] + to_text(response.read(), True)
    if name is None and rest.strip():
        raise ValueError("cannot parse a document with text behind its end")
    if name is not None:
        json.loads('{"": 0' + rest)


def lines_of(response, endpoint: str) -> Iterator[str]:
    """The lines of a landed dump, or the records of a registry, from the open ``response``."""

    def line(record: dict) -> str:
        return json.dumps(record, ensure_ascii=False, separators=(",", ":"))

    if not endpoint.startswith(DUMPS):
        yield from map(line, records(response))
        return
    yield OPEN_LINE
    for number, envelope in enumerate(records(response, "items")):
        yield ("," if number else "") + line({"envelope_id": number} | envelope)
    yield CLOSE_LINE


class _Endpoint(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _FeedReader(DataSourceReader):
    def __init__(self, options):
        self.base = options["base_url"].rstrip("/")
        self.endpoints = [e for e in options.get("endpoints", "").split(",") if e]
        self.api_key = options.get("api_key")
        self.header = options.get("api_key_header", "X-API-KEY")
        self.timeout = float(options.get("timeout_s", "60"))
        self.retries = int(options.get("retries", "2"))

    def partitions(self):
        return [_Endpoint(e) for e in self.endpoints]

    def read(self, partition):
        url = f"{self.base}/{partition.path}"
        headers = {"Accept-Encoding": "gzip"} | ({self.header: self.api_key} if self.api_key else {})
        passed_on = 0
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=self.timeout) as response:
                    for number, line in enumerate(lines_of(unzipped(response), partition.path)):
                        if number == passed_on:  # after a cut, go on behind the lines already passed on
                            yield (partition.path, number, line)
                            passed_on += 1
                return
            except (OSError, http.client.HTTPException) as failure:
                # A refused request (wrong key, unknown slot) stays refused; a cut or busy answer may pass.
                refused = isinstance(failure, urllib.error.HTTPError) and failure.code < 500 and failure.code not in (408, 429)
                if refused or attempt == self.retries:
                    raise
                time.sleep(2**attempt)


class _FeedStreamReader(_FeedReader, DataSourceStreamReader):
    """Dump slots in order; the offset ``{"slot": key}`` names the newest one fetched."""

    def __init__(self, options):
        super().__init__(options)
        self.first = dt.datetime.strptime(options["first"], KEY_FORMAT)
        self.last = dt.datetime.strptime(options["last"], KEY_FORMAT) if "last" in options else None

    def initialOffset(self):
        return {"slot": (self.first - SLOT).strftime(KEY_FORMAT)}

    def latestOffset(self):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ended = now - (now - dt.datetime.min) % SLOT
        return {"slot": max(min(self.last or ended, ended), self.first - SLOT).strftime(KEY_FORMAT)}

    def partitions(self, start, end):
        slot, last = (dt.datetime.strptime(offset["slot"], KEY_FORMAT) for offset in (start, end))
        return [_Endpoint(DUMPS + (slot + k * SLOT).strftime(KEY_FORMAT)) for k in range(1, (last - slot) // SLOT + 1)]


class FeedDataSource(DataSource):
    """``spark.read.format("fleetfeed")``: rows ``(endpoint, line, value)``."""

    @classmethod
    def name(cls):
        return "fleetfeed"

    def schema(self):
        return "endpoint string, line long, value string"

    def reader(self, schema):
        return _FeedReader(self.options)

    def streamReader(self, schema):
        return _FeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Register ``fleetfeed``; its classes travel by value, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedDataSource)


def fetch(spark: SparkSession, base_url: str, endpoints, api_key: str | None = None, **options) -> DataFrame:
    """The records of ``endpoints`` below ``base_url``, fetched in parallel."""
    register(spark)
    reader = spark.read.format("fleetfeed").option("base_url", base_url).option("endpoints", ",".join(endpoints))
    if api_key:
        reader = reader.option("api_key", api_key)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def slot_keys(first: str, last: str, spark: SparkSession) -> list[str]:
    """Dump keys of every ten-minute slot from ``first`` to ``last`` inclusive."""
    use_utc(spark)
    rows = spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_timestamp(F.lit(first)), F.to_timestamp(F.lit(last)), F.expr("INTERVAL 10 MINUTES")
            )
        ).alias("t")
    ).select(F.date_format("t", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("k")).collect()
    return [r["k"] for r in rows]


def land_documents(lines: DataFrame, root: str) -> None:
    """Store fetched dumps as landed documents, gzipped, each in place of an earlier copy.

    ``lines`` come as the feed source reads them: each dump is one partition, with its lines in order.
    """
    write_documents(
        lines.select(file_key(F.substring("endpoint", len(DUMPS) + 1, 64)).alias("file_key"), "value"), root, compression="gzip"
    )


def fetch_dump_slots(
    spark: SparkSession, base_url: str, first: str, last: str, root: str, api_key: str | None = None, **options
) -> DataFrame:
    """Fetch the dumps of slots ``first``..``last`` and land them as documents under ``root``.

    Returns envelope rows of the landed documents (envelope_id, dump_key, receivedAt, items).
    """
    keys = slot_keys(first, last, spark)
    land_documents(fetch(spark, base_url, [DUMPS + k for k in keys], api_key, **options), root)
    return read_landed_dumps(spark, root, keys=keys)[0]


def fetch_registries(
    spark: SparkSession, base_url: str, root: str, api_key: str | None = None, endpoints=REGISTRY_ENDPOINTS
) -> dict[str, DataFrame]:
    """Fetch the registry snapshots, land their records, and read them with inferred schemas."""
    lines = fetch(spark, base_url, list(endpoints), api_key)
    lines.select(F.col("endpoint").alias("registry"), "value").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("registry").text(root)
    return {e: spark.read.json(f"{root}/registry={e}") for e in endpoints}
