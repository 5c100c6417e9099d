"""Landed dump documents: the line reader, the whole-document reader and malformed input."""

import gzip
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fleetlens.schemas import envelope_table_schema
from fleetlens.sources import dumps
from fleetlens.sources.dumps import land_dumps, read_dump_documents, read_landed_dumps
from fleetlens.sources.tables import read_envelopes


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_reader_equals_whole_document_reader(spark, sf001, tmp_path):
    root = str(tmp_path / "dumps")
    land_dumps(read_envelopes(spark, sf001), root)
    by_line, _ = read_landed_dumps(spark, root)
    whole, _ = read_dump_documents(spark, root)
    _same(by_line.select("envelope_id", "dump_key", "receivedAt", F.to_json("items").alias("items")),
          whole.select("envelope_id", "dump_key", "receivedAt", F.to_json("items").alias("items")))


def _write_docs(tmp_path):
    # Made-up documents for the test; the second one has a truncated envelope line.
    good = tmp_path / "docs" / "file_key=2026-03-02T07-10-00.000Z"
    bad = tmp_path / "docs" / "file_key=2026-03-02T07-20-00.000Z"
    good.mkdir(parents=True)
    bad.mkdir(parents=True)
    ping = '{"taxi":"t1","timestampUTC":"2026-03-02T07:09:58Z","status":"free","operator":"op"}'
    (good / "part-0.txt").write_text(
        '{"items":[\n'
        '{"envelope_id":0,"receivedAt":"2026-03-02T07:09:59Z","items":[' + ping + "]}\n"
        ',{"envelope_id":1,"receivedAt":"2026-03-02T07:10:00Z","items":[]}\n'
        "]}\n"
    )
    (bad / "part-0.txt").write_text(
        '{"items":[\n'
        '{"envelope_id":0,"receivedAt":"2026-03-02T07:19:59Z","items":[' + ping + "]}\n"
        ',{"envelope_id":1,"receivedAt":"2026-03-02T07:20:00Z","items":[{"taxi":"t2"\n'
        "]}\n"
    )
    return str(tmp_path / "docs")


def test_envelopes_without_id_are_malformed(spark, tmp_path):
    doc = tmp_path / "docs" / "file_key=2026-03-02T07-10-00.000Z"
    doc.mkdir(parents=True)
    (doc / "part-0.txt").write_text('{"items":[\n{"receivedAt":"2026-03-02T07:09:59Z","items":[]}\n]}\n')
    with pytest.raises(Exception):
        read_landed_dumps(spark, str(tmp_path / "docs"))[0].collect()
    envelopes, bad = read_landed_dumps(spark, str(tmp_path / "docs"), on_malformed="quarantine")
    assert envelopes.count() == 0 and bad.count() == 1


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_documents_hold_envelopes_in_order_across_stretches(spark, tmp_path, monkeypatch, compression):
    monkeypatch.setattr(dumps, "ENVELOPES_PER_STRETCH", 3)
    ids = {"2026-03-02T07:10:00.000Z": [None, 0, 1, 2, 2, 3, 9, 11, 11], "2026-03-02T07:20:00.000Z": [4], "2026-03-02T07:30:00.000Z": [5, 5]}
    rows = [(i, key, "2026-03-02T07:09:59Z", []) for key, numbers in ids.items() for i in reversed(numbers)]
    land_dumps(spark.createDataFrame(rows, envelope_table_schema()).repartition(4), str(tmp_path / "dumps"), compression)
    for key, numbers in ids.items():
        (part,) = (tmp_path / "dumps" / f"file_key={key.replace(':', '-')}").glob("part-*")
        with (gzip.open if compression else open)(part, "rt") as document:
            assert [e["envelope_id"] for e in json.load(document)["items"]] == numbers


def test_envelopes_travel_in_small_blocks_and_merge_in_order():
    # Made-up envelopes: two parts of the table share a stretch of ids.
    bodies = {number: json.dumps({"envelope_id": number, "items": [{"taxi": f"t{number}", "status": "free"}] * 5}) for number in range(400)}
    blocks = []
    for part in (range(1, 400, 2), range(0, 400, 2)):
        rows = [{"file_key": "a", "stretch": 0, "envelope_id": number, "body": bodies[number]} for number in reversed(part)]
        blocks += dumps._blocks([pa.RecordBatch.from_pylist(rows)])
    assert [block.num_rows for block in blocks] == [1, 1]
    assert sum(len(block["bodies"][0].as_py()) for block in blocks) < sum(map(len, bodies.values())) / 5
    lines = [line for batch in dumps._documents(blocks) for line in batch["value"].to_pylist()]
    assert json.loads("\n".join(lines))["items"] == [json.loads(body) for body in bodies.values()]
