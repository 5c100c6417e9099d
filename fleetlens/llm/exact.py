"""Exact deduplication with keyed streaming state.

Documents arrive as a log of digests: SHA-256 of the text without white space, the document's id, its
length, where its text lies, and the number of its row there.  A stream reads the log and keeps one state row per digest, without
expiry, in a disk-backed state store: how many documents had it, and which of them stays.  A later
run over the same state folder goes on where the last one stopped.  Documents whose digest occurs
more than once are then compared by their full bytes, so equal digests alone never join two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.common import may_be_among, numbered, read_table, settle, without
from fleetlens.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# State on disk; many small stores should not reserve space ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LOG = "digest binary, doc_id long, n_chars long, place string, row long"



def body(text: str = "text") -> Column:
    """What is compared: the text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def rank() -> Column:
    """Of texts of one length, the one with the greatest rank stays: the smallest id, null last."""
    return F.coalesce(-F.col("doc_id"), F.lit(-(1 << 63)))


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def log_arrivals(docs: DataFrame, path: str, digest=sha256) -> None:
    """Append the digest log of ``docs`` (doc_id, text) to the table at ``path``.

    Rows that ``numbered`` has numbered keep their numbers.
    """
    row = F.col("_row") if "_row" in docs.columns else F.monotonically_increasing_id()
    rows = docs.select(
        digest(body()).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), F.input_file_name().alias("place"), row.alias("row"),
    )
    rows.write.mode("append").parquet(path)


def follow_arrivals(spark: SparkSession, log: str, state: str) -> DataFrame:
    """Bring the state below ``state`` up to date with the log, and return it: one row per digest.

    Columns: digest, seen (documents so far), and the document that stays: the longest, then the one
    with the smallest id, null last; keep_id, place and row.
    """
    best = F.max(F.struct("n_chars", rank().alias("rank"), "doc_id", "place", "row"))
    states = spark.readStream.schema(LOG).parquet(log).groupBy("digest").agg(F.count("*").alias("seen"), best.alias("best"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{state}/changes/run={batch}")

    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = states.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).foreachBatch(store).start()
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    changes = spark.read.schema("digest binary, seen long, best struct<n_chars: long, rank: long, doc_id: long, place: string, row: long>, batch long").parquet(f"{state}/changes")
    newest = changes.groupBy("digest").agg(F.max_by(F.struct("seen", "best"), "batch").alias("s"))
    return newest.select("digest", "s.seen", F.col("s.best.doc_id").alias("keep_id"), F.col("s.best.place").alias("place"), F.col("s.best.row").alias("row"))


def _groups(rows: DataFrame, digest) -> DataFrame:
    """Group of each of the numbered ``rows``: _row, doc_id, keep_id, group_size, kept, digest."""
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "exact")
    log_arrivals(rows, f"{folder}/log", digest)
    state = settle(follow_arrivals(spark, f"{folder}/log", folder))
    log = spark.read.schema(LOG).parquet(f"{folder}/log")

    once = state.where("seen = 1").select(
        F.col("row").alias("_row"), F.col("keep_id").alias("doc_id"), "keep_id", F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    hits = settle(log.join(state.where("seen > 1").select("digest"), "digest").select(F.col("row").alias("_row")))
    texts = rows.where(may_be_among(hits, "_row")).select("_row", F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), body().alias("body"))
    texts = texts.join(hits, "_row")
    best = F.max(F.struct("n_chars", rank().alias("rank"), "doc_id", "_row"))
    # Stored before the join, so that Spark can split the partition of a text with very many copies.
    same = settle(texts.groupBy("body").agg(F.count("*").alias("group_size"), best.alias("best")))
    same = same.select("body", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best._row").alias("keep_row"))
    again = texts.join(same, "body").select("_row", "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("keep_row")).alias("kept"), digest(F.col("body")).alias("digest"))
    return once.union(again)


def exact_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """Group of each row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they differ in white space only; null and empty texts are equal.  One row of
    each group is kept, also where rows share a doc_id or have none.
    """
    groups = _groups(numbered(docs.select("doc_id", "text")), digest)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_groups(read_table(spark, folder, "documents"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = numbered(docs)
    return without(rows, settle(_groups(rows, sha256).where("not kept").select("_row")))
