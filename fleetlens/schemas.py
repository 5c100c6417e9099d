"""Explicit schemas for the feed and the registries.

Dumps are read with an explicit nested schema: fields not listed here are
never read (parquet column pruning, JSON parsing), and extra fields in the
input are tolerated.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one ping, in feed order.  The last six are carried only by jobs
# that need them (track inspection, landing the nested form).
PING_CORE_FIELDS = ("taxi", "timestampUTC", "status", "operator")
PING_EXTRA_FIELDS = ("lat", "lon", "speed", "azimuth", "device", "version")

_PING_TYPES = {
    "taxi": T.StringType(),
    "timestampUTC": T.StringType(),
    "status": T.StringType(),
    "operator": T.StringType(),
    "lat": T.DoubleType(),
    "lon": T.DoubleType(),
    "speed": T.DoubleType(),
    "azimuth": T.DoubleType(),
    "device": T.StringType(),
    "version": T.StringType(),
}


def ping_struct(fields=PING_CORE_FIELDS) -> T.StructType:
    """Struct type of one ping restricted to ``fields``."""
    return T.StructType([T.StructField(f, _PING_TYPES[f], True) for f in fields])


def envelope_table_schema(fields=PING_CORE_FIELDS) -> T.StructType:
    """Schema of the landed envelope table: one row per receive batch."""
    return T.StructType(
        [
            T.StructField("envelope_id", T.LongType(), True),
            T.StructField("dump_key", T.StringType(), True),
            T.StructField("receivedAt", T.StringType(), True),
            T.StructField("items", T.ArrayType(ping_struct(fields), True), True),
        ]
    )


def dump_document_schema(fields=PING_CORE_FIELDS) -> T.StructType:
    """Schema of one feed document: ``{"items": [{"receivedAt", "items": [...]}]}``.

    ``envelope_id`` is optional: documents landed by this library carry it,
    documents fetched from the feed do not.
    """
    envelope = T.StructType(
        [
            T.StructField("envelope_id", T.LongType(), True),
            T.StructField("receivedAt", T.StringType(), True),
            T.StructField("items", T.ArrayType(ping_struct(fields), True), True),
        ]
    )
    return T.StructType([T.StructField("items", T.ArrayType(envelope, True), True)])


STATE_SCHEMA = T.StructType(
    [
        T.StructField("taxi", T.StringType(), True),
        T.StructField("timestampUTC", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("operator", T.StringType(), True),
    ]
)
