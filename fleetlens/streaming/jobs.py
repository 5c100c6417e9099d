"""Streaming rollup, last-seen upsert, enriched pings and flattening with quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.flatten import explode_pings, kept_pings
from fleetlens.operators.snapshot import last_seen_with_order
from fleetlens.plans.feed_job import process_landed, take_in
from fleetlens.plans.io import slot_name
from fleetlens.plans.ledger import Ledger
from fleetlens.plans.state import run_incremental
from fleetlens.session import use_utc
from fleetlens.sources.dumps import dump_key_of, envelopes_of_lines, landed_line_reader
from fleetlens.sources.http import DUMPS, register

# A stream that has fallen behind catches up by this many dumps at a time: a day of the feed.
DUMPS_PER_BATCH = 144

LAST_SEEN_SCHEMA = "taxi string, timestampUTC timestamp, status string, dump_key string, envelope_id bigint, item_pos int"

FLAT_COLUMNS = (
    "dump_key", "envelope_id", "item_pos", "receivedAt", "taxi", "timestampUTC", "status", "operator",
)


def _stream(spark: SparkSession, source_root: str, max_files_per_trigger: int = DUMPS_PER_BATCH) -> DataFrame:
    """Lines of the documents landed under ``source_root``, as they arrive."""
    return landed_line_reader(spark, streaming=True).option("maxFilesPerTrigger", max_files_per_trigger).load(source_root)


def _envelopes(lines: DataFrame) -> DataFrame:
    return envelopes_of_lines(lines)[0]


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def rollup_stream(
    spark: SparkSession,
    source_root: str,
    initial_state: DataFrame,
    work_dir: str,
    checkpoint: str,
    carry_status: str = "held",
    max_files_per_trigger: int = DUMPS_PER_BATCH,
) -> None:
    """The minute rollup as a stream of dumps, with carried state (runs until caught up).

    Each micro-batch is a run of the incremental job over its dumps: facts and
    state changes overwrite the dumps' slots, and finished dumps are left
    alone, so a restart or a replayed dump adds no rows.  Dumps must arrive in
    key order, as the feed delivers them; a dump older than one already
    processed stops the stream (take it in with an incremental run over all dumps).
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        envelopes = _envelopes(batch).persist(StorageLevel.MEMORY_AND_DISK)
        # Every dump of the batch is a step, even one without envelopes.
        keys = sorted(r["dump_key"] for r in batch.select(dump_key_of("file_key").alias("dump_key")).distinct().collect())
        ledger = Ledger(spark, work_dir)
        for slot in map(slot_name, keys):
            if slot not in ledger.dumps and slot < (ledger.newest() or ""):
                raise ValueError(f"dump {slot} arrived after later dumps; take it in with an incremental run")
        run_incremental(spark, envelopes, initial_state, work_dir, carry_status, arrived=keys)
        envelopes.unpersist()

    _run(_stream(spark, source_root, max_files_per_trigger).writeStream.foreachBatch(handle), checkpoint)


def feed_stream(
    spark: SparkSession,
    base_url: str,
    first: str,
    initial_state: DataFrame,
    work_dir: str,
    checkpoint: str,
    last: str | None = None,
    api_key: str | None = None,
) -> StreamingQuery:
    """The scheduled job as a stream that fetches the dumps itself, every ten minutes from ``first`` on.

    The stream's offset is the newest slot fetched, so a restart goes on at
    the next one.  Each micro-batch lands its dumps, keeps invalid pings apart
    and runs the incremental job, as :func:`fleetlens.plans.feed_job.feed_to_facts`
    does.  With ``last``, the query ends once that slot is processed.
    """
    use_utc(spark)
    register(spark)
    options = {"base_url": base_url, "first": first, "last": last, "api_key": api_key}
    lines = spark.readStream.format("fleetfeed").options(**{k: v for k, v in options.items() if v}).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        keys = sorted(row["endpoint"].removeprefix(DUMPS) for row in batch.select("endpoint").distinct().collect())
        if keys:
            take_in(spark, batch, keys, work_dir)
            process_landed(spark, keys, initial_state, work_dir)
        batch.unpersist()

    trigger = {"availableNow": True} if last else {"processingTime": "10 minutes"}
    return lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# The changes of this many micro-batches are merged into one table of all taxis.
BATCHES_PER_BASE = 100


def last_seen_stream(spark: SparkSession, source_root: str, table_root: str, checkpoint: str) -> None:
    """Keep a last-seen table per taxi up to date by keyed upsert.

    A taxi's row is replaced only by a ping with a greater device time (or the
    same time earlier in document order), so neither the order of dumps nor
    how they fall into batches matters.  A micro-batch stores only the taxis
    that it saw, and overwrites only its own part if it is replayed.  Every
    ``BATCHES_PER_BASE`` batches, the parts so far are merged into one.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = last_seen_with_order(kept_pings(_envelopes(batch)))
        seen.write.mode("overwrite").parquet(f"{table_root}/changes/batch={batch_id}")
        if (batch_id + 1) % BATCHES_PER_BASE == 0:
            merged = last_seen_with_order(_last_seen_parts(spark, table_root, batch_id))
            merged.write.mode("overwrite").parquet(f"{table_root}/merged/upto={batch_id}")

    _run(_stream(spark, source_root).writeStream.foreachBatch(handle), checkpoint)


def _last_seen_parts(spark: SparkSession, table_root: str, batch_id: int) -> DataFrame:
    """The newest merged table from before ``batch_id``, and the changes since, up to that batch.

    A merge is only read once the next batch has begun, and so is complete.
    """
    merges = batch_id // BATCHES_PER_BASE
    base = merges * BATCHES_PER_BASE - 1
    changes = spark.read.schema(f"{LAST_SEEN_SCHEMA}, batch int").parquet(f"{table_root}/changes")
    parts = changes.where((F.col("batch") > base) & (F.col("batch") <= batch_id)).drop("batch")
    return parts.unionByName(spark.read.schema(LAST_SEEN_SCHEMA).parquet(f"{table_root}/merged/upto={base}")) if merges else parts


def latest_last_seen(spark: SparkSession, table_root: str) -> DataFrame:
    """The current last-seen table: taxi, timestampUTC, status."""
    newest = spark.read.schema("batch int").parquet(f"{table_root}/changes").agg(F.max("batch")).first()[0]
    return last_seen_with_order(_last_seen_parts(spark, table_root, newest or 0)).select("taxi", "timestampUTC", "status")


def enriched_ping_stream(spark: SparkSession, source_root: str, registry: DataFrame, table: str, checkpoint: str) -> None:
    """Stream flattened pings joined to the static registry into a table, exactly once.

    Stream-static inner join on taxi; the Parquet file sink commits each
    micro-batch through its metadata log, so a restart never duplicates rows.
    """
    use_utc(spark)
    pings = kept_pings(_envelopes(_stream(spark, source_root)))
    enriched = pings.join(registry.select("taxi", "vdm_vignette", "special_need_vehicle"), "taxi", "inner").select(
        "envelope_id", "item_pos", "taxi", "timestampUTC", "status", "vdm_vignette", "special_need_vehicle"
    )
    _run(enriched.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)


def flatten_stream(spark: SparkSession, source_root: str, table: str, quarantine: str, checkpoint: str) -> None:
    """Stream dumps into a flat ping table and a quarantine table, exactly once.

    Both outputs are partitioned by micro-batch id and each batch overwrites
    only its own partition, so a batch replayed after a failure replaces what
    it wrote before.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = explode_pings(_envelopes(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        good = rows.where(F.col("reason").isNull()).select(*FLAT_COLUMNS)
        bad = rows.where(F.col("reason").isNotNull()).select(
            "envelope_id", "item_pos", "reason", "taxi", "timestampUTC_text", "receivedAt_text"
        )
        for df, path in ((good, table), (bad, quarantine)):
            (
                df.withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(path)
            )
        rows.unpersist()

    _run(_stream(spark, source_root).writeStream.foreachBatch(handle), checkpoint)
