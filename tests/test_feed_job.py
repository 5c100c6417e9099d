"""The scheduled job over a small feed served from files, and the feed reader's retries."""

import gzip
import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.sql import DataFrameWriter

from fleetlens.plans import activity, state
from fleetlens.plans.feed_job import feed_to_facts
from fleetlens.sources import http
from fleetlens.sources.dumps import OPEN_WRITERS
from fleetlens.sources.tables import read_state
from fleetlens.streaming.jobs import feed_stream
from tests.golden import DUMP1, DUMP2, ENVELOPES, write_tables


def document(dump_key):
    names = ("taxi", "timestampUTC", "status", "operator")
    return json.dumps({"items": [
        {"receivedAt": received, "items": [dict(zip(names, p)) for p in pings]}
        for _, key, received, pings in ENVELOPES if key == dump_key
    ]})


def test_job_resumes_at_a_broken_dump(spark, tmp_path):
    tables, feed, work = str(tmp_path / "tables"), tmp_path / "feed" / "taxi-positions", str(tmp_path / "work")
    write_tables(spark, tables)
    feed.mkdir(parents=True)
    (feed / DUMP1).write_text(document(DUMP1))
    (feed / DUMP2).write_text('{"items": [{"receivedAt": ')  # made up: a document cut short
    args = (spark, f"file://{tmp_path}/feed", DUMP1, DUMP2, read_state(spark, tables), work)
    with pytest.raises(Exception, match="(?i)malformed|corrupt|parse"):
        feed_to_facts(*args)
    assert {r["dump_key"] for r in state.stored_facts(spark, work).collect()} == {DUMP1}

    (feed / DUMP2).write_text(document(DUMP2))
    expected = sorted(map(tuple, activity.as_fact_rows(state.incremental_rollup(spark, tables), "dump_key").collect()))
    for _ in range(2):
        assert sorted(map(tuple, feed_to_facts(*args).collect())) == expected


@pytest.fixture
def served(spark, tmp_path):
    """Tables, and the same two dumps as documents below a feed's paths."""
    tables, feed = str(tmp_path / "tables"), tmp_path / "feed" / "taxi-positions"
    write_tables(spark, tables)
    feed.mkdir(parents=True)
    for key in (DUMP1, DUMP2):
        (feed / key).write_text(document(key))
    return tables, f"file://{tmp_path}/feed"


def fact_rows(df):
    return sorted(map(tuple, df.collect()))


def test_dump_fetched_late_gives_the_facts_of_a_fresh_run(spark, served, tmp_path):
    tables, feed = served
    initial, work = read_state(spark, tables), str(tmp_path / "work")
    expected = fact_rows(activity.as_fact_rows(state.incremental_rollup(spark, tables), "dump_key"))
    feed_to_facts(spark, feed, DUMP2, DUMP2, initial, work)
    assert fact_rows(feed_to_facts(spark, feed, DUMP1, DUMP2, initial, work)) == expected


def test_dumps_are_taken_gzipped_and_landed_gzipped(spark, served, tmp_path):
    _, feed = served
    plain = http.fetch_dump_slots(spark, feed, DUMP1, DUMP2, str(tmp_path / "plain"))
    zipped = tmp_path / "zipped" / "taxi-positions"
    zipped.mkdir(parents=True)
    for key in (DUMP1, DUMP2):
        (zipped / key).write_bytes(gzip.compress(document(key).encode()))
    got = http.fetch_dump_slots(spark, f"file://{tmp_path}/zipped", DUMP1, DUMP2, str(tmp_path / "landed"))
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect())) and got.count() == len(ENVELOPES)
    for key in (DUMP1, DUMP2):
        (part,) = (tmp_path / "landed" / f"file_key={key.replace(':', '-')}").glob("part-*")
        landed = json.loads(gzip.decompress(part.read_bytes()))["items"]
        assert [e["receivedAt"] for e in landed] == [received for _, k, received, _ in ENVELOPES if k == key]


def test_stream_fetches_each_slot_once_across_restarts(spark, served, tmp_path):
    tables, feed = served
    initial, work = read_state(spark, tables), str(tmp_path / "work")

    def run(last):
        query = feed_stream(spark, feed, DUMP1, initial, work, str(tmp_path / "checkpoint"), last=last)
        query.awaitTermination()
        return fact_rows(state.stored_facts(spark, work))

    expected = fact_rows(state.incremental_rollup(spark, tables))
    assert run(DUMP1) == [r for r in expected if r[0] == DUMP1]
    (tmp_path / "feed" / "taxi-positions" / DUMP1).unlink()  # a second fetch of this slot would fail
    assert run(DUMP2) == expected
    assert run(DUMP2) == expected


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
def test_records_are_decoded_one_at_a_time(monkeypatch, size):
    monkeypatch.setattr(http, "CHUNK", size)
    pretty = json.dumps({"items": [{"a": "é]}, {"}, {"b": [1, {"c": None}]}], "n": 2}, ensure_ascii=False, indent=1)
    assert list(http.records(io.BytesIO(pretty.encode()), "items")) == json.loads(pretty)["items"]
    assert list(http.records(io.BytesIO(b" [ ] "))) == []
    # Made up: documents that are cut short or malformed.
    for broken in (pretty[:-1], pretty[:30], '{"items": [{} {}]}', '{"items": [{"a": }]}', ""):
        with pytest.raises(ValueError):
            list(http.records(io.BytesIO(broken.encode()), "items"))


@pytest.mark.parametrize("code,tries", [(503, 2), (403, 1)])
def test_reader_sends_the_key_and_retries_only_what_may_pass(monkeypatch, code, tries):
    seen = []

    def answer(request, timeout):
        seen.append(request.get_header("X-api-key"))
        if len(seen) == 1:
            raise urllib.error.HTTPError(request.full_url, code, "made up", {}, None)
        return io.BytesIO(b"[{}]")

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr("time.sleep", lambda _: None)
    reader = http._FeedReader({"base_url": "http://feed.invalid", "endpoints": "taxis", "api_key": "k", "retries": "1"})
    (part,) = reader.partitions()
    if tries == 1:
        with pytest.raises(urllib.error.HTTPError):
            list(reader.read(part))
    else:
        assert list(reader.read(part)) == [("taxis", 0, "{}")]
    assert seen == ["k"] * tries


def test_fetched_lines_are_written_without_a_sort(spark, served, tmp_path, monkeypatch):
    _, feed = served
    allowed, write = [], DataFrameWriter.text

    def text(writer, *args, **options):
        allowed.append(int(spark.conf.get(OPEN_WRITERS)))
        write(writer, *args, **options)

    before = spark.conf.get(OPEN_WRITERS)
    monkeypatch.setattr(DataFrameWriter, "text", text)
    http.fetch_dump_slots(spark, feed, DUMP1, DUMP2, str(tmp_path / "dumps"))
    # Spark sorts the rest of a task's lines as soon as it has this many files open.
    assert allowed and min(allowed) > 2 and spark.conf.get(OPEN_WRITERS) == before
