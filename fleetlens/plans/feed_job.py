"""The scheduled job in one call: fetch each dump, land it, roll it up, store facts and state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.operators.flatten import explode_pings
from fleetlens.plans.activity import as_fact_rows
from fleetlens.plans.io import key_of_slot, slot_name
from fleetlens.plans.ledger import Ledger
from fleetlens.plans.state import run_incremental, stored_facts
from fleetlens.session import use_utc
from fleetlens.sources.dumps import file_key, read_landed_dumps
from fleetlens.sources.http import DUMPS, fetch, land_documents, slot_keys


def take_in(spark: SparkSession, lines: DataFrame, keys: Sequence[str], work_dir: str) -> None:
    """Land the fetched dumps ``keys`` below ``work_dir``, with their invalid pings in ``quarantine``."""
    land_documents(lines, f"{work_dir}/dumps")
    pings = explode_pings(read_landed_dumps(spark, f"{work_dir}/dumps", keys=keys)[0]).where(F.col("reason").isNotNull())
    (
        pings.select("envelope_id", "item_pos", "reason", "taxi", "timestampUTC_text", "receivedAt_text", file_key("dump_key").alias("slot"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(f"{work_dir}/quarantine")
    )


def process_landed(spark: SparkSession, keys: Sequence[str], initial_state: DataFrame, work_dir: str) -> None:
    """Roll up the landed dumps ``keys``, and again all later ones that were built without them."""
    later = [key_of_slot(slot) for slot in Ledger(spark, work_dir).dumps if slot > slot_name(min(keys))]
    known = sorted({*keys, *later})
    run_incremental(spark, read_landed_dumps(spark, f"{work_dir}/dumps", keys=known)[0], initial_state, work_dir, arrived=known)


def feed_to_facts(
    spark: SparkSession,
    base_url: str,
    first: str,
    last: str,
    initial_state: DataFrame,
    work_dir: str,
    api_key: str | None = None,
) -> DataFrame:
    """Facts of the dumps ``first`` to ``last``, fetched from the feed at ``base_url``.

    Below ``work_dir`` lie the landed ``dumps``, the pings in ``quarantine``,
    the ``facts`` and the ``state``.  Finished dumps are not fetched again.  A
    dump that cannot be fetched (after one more try) or is no valid JSON stops
    the run: those before it are processed, and the next run resumes there.  A
    dump older than processed ones has the later ones processed again.
    """
    use_utc(spark)
    landed: list[str] = []

    def land(keys: list[str]) -> None:
        """Fetch ``keys`` together; if that fails, half by half up to the dump at fault."""
        try:
            take_in(spark, fetch(spark, base_url, [DUMPS + key for key in keys], api_key, retries=1), keys, work_dir)
            landed.extend(keys)
        except Exception:
            if len(keys) == 1:
                raise
            land(keys[: len(keys) // 2])
            land(keys[len(keys) // 2 :])

    finished = Ledger(spark, work_dir).dumps
    missing = [key for key in slot_keys(first, last, spark) if slot_name(key) not in finished]
    try:
        if missing:
            land(missing)
    finally:
        if landed:
            process_landed(spark, landed, initial_state, work_dir)
    return as_fact_rows(stored_facts(spark, work_dir).where(F.col("dump_key").between(first, last)), "dump_key")
