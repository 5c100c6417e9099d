"""A small hand-built feed exercising every sequencing rule.

Two dumps of 2018-03-21 plus carried state for taxis A and C.  Taxi B starts
without state, sends a late ping, and changes operator in the second dump.
Dump 1 also has an empty envelope, a retransmit of A's state row and a
conflicting copy of one of A's pings.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fleetlens.schemas import STATE_SCHEMA, envelope_table_schema

DAY = "2018-03-21"
DUMP1 = f"{DAY}T20:10:00.000Z"
DUMP2 = f"{DAY}T20:20:00.000Z"


def ts(hms: str) -> dt.datetime:
    h, m, s = hms.split(":")
    sec = float(s)
    return dt.datetime(2018, 3, 21, int(h), int(m), int(sec), int(round((sec % 1) * 1e6)))


def clock(hms: str) -> str:
    return f"{DAY}T{hms}{'' if '.' in hms else '.000'}Z"


def ping(taxi, hms, status, operator):
    return (taxi, clock(hms), status, operator)


ENVELOPES = [
    (1, DUMP1, clock("20:00:01"), [ping("A", "19:59:58", "occupied", "op1"), ping("B", "20:00:00", "free", "op2")]),
    (2, DUMP1, clock("20:00:06"), [ping("A", "20:00:03", "occupied", "op1"), ping("B", "20:00:05.5", "free", "op2")]),
    (3, DUMP1, clock("20:00:22"), [
        ping("A", "20:00:03", "free", "op1"), ping("A", "20:00:10", "occupied", "op1"),
        ping("A", "20:00:12", "occupied", "op1"), ping("A", "20:00:21", "occupied", "op1"),
    ]),
    (4, DUMP1, clock("20:00:30"), []),
    (5, DUMP1, clock("20:01:00"), [ping("A", "20:00:59", "free", "op1"), ping("B", "20:00:02.5", "occupied", "op2")]),
    (6, DUMP2, clock("20:10:02"), [ping("A", "20:10:01", "free", "op1"), ping("B", "20:10:00", "occupied", "op3")]),
]

STATE = [("A", ts("19:59:58"), "free", "op1"), ("C", ts("19:40:00"), "off", "op2")]


def write_tables(spark: SparkSession, folder: str, dumps=(DUMP1, DUMP2), with_state=True) -> None:
    rows = [e for e in ENVELOPES if e[1] in dumps]
    schema = envelope_table_schema()
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/position_envelopes.parquet")
    state = STATE if with_state else []
    spark.createDataFrame(state, STATE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/last_connexions.parquet")
    spark.createDataFrame([("A", 1, 10), ("B", 2, 10)], "id string, vehicle_id bigint, ads_id bigint").write.mode(
        "overwrite").parquet(f"{folder}/taxis.parquet")
    spark.createDataFrame([(1, True), (2, None)], "id bigint, special_need_vehicle boolean").write.mode(
        "overwrite").parquet(f"{folder}/vehicles.parquet")
    spark.createDataFrame([(10, "V1")], "id bigint, vdm_vignette string").write.mode("overwrite").parquet(
        f"{folder}/ads.parquet")
