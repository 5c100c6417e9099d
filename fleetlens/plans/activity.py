"""Activity facts: the minute rollup and the reports built on sequenced pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.operators.flatten import kept_pings, quarantined_pings
from fleetlens.operators.rollup import ROLLUP_COLUMNS, activity_rollup as rollup_of
from fleetlens.operators.sequence import DEFAULT_FIRST_GAP_US, sequence_pings
from fleetlens.plans.common_sql import ALL_PINGS_CTE, rollup_select, sequence_cte
from fleetlens.plans.io import path_exists, slot_name, stored, write_parquet
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.tables import read_envelopes, read_state

ACTIVITY_ROLLUP_SQL = f"WITH {ALL_PINGS_CTE},{sequence_cte(with_state=True)}{rollup_select()}"


def activity_rollup(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    first_gap_us: int | None = DEFAULT_FIRST_GAP_US,
) -> DataFrame:
    """Per taxi, receive minute, held status and operator: pings and gap statistics.

    Seeds the batch with the carried state, writes the pings that fail
    validation to ``<run>/quarantine`` and the rollup to ``<run>/rollup``, and
    returns the stored rollup.
    """
    use_utc(spark)
    out = output_dir or run_dir(spark, "activity_rollup")
    envelopes = read_envelopes(spark, folder)
    write_parquet(quarantined_pings(envelopes), f"{out}/quarantine")
    seq = sequence_pings(kept_pings(envelopes), read_state(spark, folder), first_gap_us)
    return stored(spark, rollup_of(seq).select(*ROLLUP_COLUMNS), f"{out}/rollup")


def _sequenced_without_state(spark: SparkSession, folder: str, first_gap_us=DEFAULT_FIRST_GAP_US) -> DataFrame:
    use_utc(spark)
    return sequence_pings(kept_pings(read_envelopes(spark, folder)), None, first_gap_us)


NO_STATE_SEQ = f"WITH {ALL_PINGS_CTE},{sequence_cte(with_state=False)}"

HOURLY_ACTIVITY_SQL = NO_STATE_SEQ + rollup_select("hour", "hour")


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The activity rollup without state at hour grain of the receive time."""
    seq = _sequenced_without_state(spark, folder)
    cols = ["hour" if c == "minute" else c for c in ROLLUP_COLUMNS]
    return rollup_of(seq, grain="hour", time_col="hour").select(*cols)


TIME_IN_STATUS_SQL = NO_STATE_SEQ + """
SELECT taxi, held_status AS status, CAST(sum(gap_us) AS DOUBLE) / 1e6 AS seconds, count(*) AS pings
FROM seq GROUP BY ALL"""


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each taxi spent in each held status: the sum of its gaps, per status."""
    seq = _sequenced_without_state(spark, folder)
    return seq.groupBy("taxi", F.col("held_status").alias("status")).agg(
        (F.sum("gap_us") / F.lit(1e6)).alias("seconds"),
        F.count(F.lit(1)).alias("pings"),
    )


PING_GAPS_SQL = NO_STATE_SEQ + """
SELECT taxi, envelope_id, item_pos, receivedAt, timestampUTC, status, held_status, operator, gap_us
FROM seq"""


def ping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept ping with its held status and signed gap to the taxi's previous ping."""
    seq = _sequenced_without_state(spark, folder)
    return seq.select(
        "taxi", "envelope_id", "item_pos", "receivedAt", "timestampUTC",
        "status", "held_status", "operator", "gap_us",
    )


LATE_PINGS_SQL = NO_STATE_SEQ + """
SELECT taxi, timestampUTC, receivedAt, gap_us,
       CAST(epoch_us(receivedAt) - epoch_us(timestampUTC) AS DOUBLE) / 1e6 AS lag_s
FROM seq WHERE gap_us < 0"""


def late_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Pings older (device time) than the taxi's previous kept ping: negative gaps."""
    seq = _sequenced_without_state(spark, folder)
    return seq.where(F.col("gap_us") < 0).select(
        "taxi", "timestampUTC", "receivedAt", "gap_us",
        ((F.unix_micros("receivedAt") - F.unix_micros("timestampUTC")) / F.lit(1e6)).alias("lag_s"),
    )


ROLLUP_MISSING_GAP_SQL = (
    f"WITH {ALL_PINGS_CTE},{sequence_cte(with_state=False, first_gap='NULL')}, r AS ({rollup_select()})"
    " SELECT taxi, minute, status, operator, ping_count FROM r WHERE gap_min_us IS NULL"
)


def rollup_missing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Rollup groups with no minimum gap when a taxi's first gap is left null."""
    seq = _sequenced_without_state(spark, folder, first_gap_us=None)
    return rollup_of(seq).where(F.col("gap_min_us").isNull()).select(
        "taxi", "minute", "status", "operator", "ping_count"
    )


ROLLUP_HEAD_SQL = NO_STATE_SEQ + f", r AS ({rollup_select()}) " + """
SELECT taxi, minute, status, operator, ping_count, gap_sum_us FROM r
ORDER BY taxi, minute, status, operator LIMIT 1"""


def rollup_head(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """The first ``n`` rollup rows (no state) by taxi, minute, status, operator."""
    seq = _sequenced_without_state(spark, folder)
    return (
        rollup_of(seq)
        .orderBy("taxi", "minute", "status", "operator")
        .limit(n)
        .select("taxi", "minute", "status", "operator", "ping_count", "gap_sum_us")
    )


FLEET_STATUS_BY_MINUTE_SQL = NO_STATE_SEQ + """
SELECT date_trunc('minute', receivedAt) AS minute, held_status AS status, count(DISTINCT taxi) AS taxis
FROM seq WHERE held_status IS NOT NULL GROUP BY ALL"""


def fleet_status_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive minute and held status: how many distinct taxis were in it."""
    seq = _sequenced_without_state(spark, folder)
    return (
        seq.where(F.col("held_status").isNotNull())
        .groupBy(F.date_trunc("minute", "receivedAt").alias("minute"), F.col("held_status").alias("status"))
        .agg(F.count_distinct("taxi").alias("taxis"))
    )


def approx_gap_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per operator: kept pings and approximate median and 95th percentile gap in seconds.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions; ``accuracy`` bounds the rank error at 1/accuracy of the count.
    """
    seq = _sequenced_without_state(spark, folder)
    q = F.percentile_approx(F.col("gap_us") / F.lit(1e6), [0.5, 0.95], accuracy)
    return (
        seq.where(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
        .select("operator", "pings", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))
    )


FACT_COLUMNS = (
    "taxi_id", "time", "status", "operator", "count",
    "delta_min", "delta_max", "delta_sum", "last_connexion",
)
FACT_SCHEMA = (
    "taxi_id string, time timestamp, status string, operator string, count bigint, "
    "delta_min string, delta_max string, delta_sum string, last_connexion string"
)


def as_fact_rows(rollup: DataFrame, *keys: str) -> DataFrame:
    """Rollup rows in the fact table's layout behind ``keys``, gaps as ISO-8601 duration text."""
    from fleetlens.functions.durations import iso_duration

    return rollup.select(
        *keys,
        F.col("taxi").alias("taxi_id"),
        F.col("minute").alias("time"),
        "status",
        "operator",
        F.col("ping_count").alias("count"),
        iso_duration("gap_min_us").alias("delta_min"),
        iso_duration("gap_max_us").alias("delta_max"),
        iso_duration("gap_sum_us").alias("delta_sum"),
        iso_duration("gap_first_us").alias("last_connexion"),
    )


def load_facts(spark: SparkSession, facts: DataFrame, table_path: str, first: str, last: str) -> str:
    """Load the fact rows of the dumps ``first`` to ``last`` into the table at ``table_path``.

    Columns bind by name.  The table is partitioned by ``batch``, the range of
    dumps, which is returned.  A load replaces its own batch and batches that
    lie wholly inside its range, so no fact is there twice; a batch that
    overlaps in any other way stops the load before it writes.
    """
    first, last = slot_name(first), slot_name(last)
    batch_key, inside = f"{first}_{last}", []
    if path_exists(spark, table_path):
        batches = spark.read.schema(f"{FACT_SCHEMA}, batch string").parquet(table_path).select("batch").distinct()
        for other in sorted(r["batch"] for r in batches.collect() if r["batch"] != batch_key):
            start, end = other.split("_")
            if first <= start and end <= last:
                inside.append(other)
            elif start <= last and first <= end:
                raise ValueError(f"facts of {batch_key} overlap the loaded batch {other}; load a range that covers it")
    rows = facts.select(*FACT_COLUMNS)
    write_parquet(rows, f"{table_path}/batch={batch_key}")
    for other in inside:
        write_parquet(spark.createDataFrame([], rows.schema), f"{table_path}/batch={other}")
    return batch_key


def rollup_fact_load(spark: SparkSession, folder: str, fact_table: str | None = None) -> DataFrame:
    """Load the activity rollup (with state) into the fact table as ISO duration text.

    The batch key is the range of dump keys the input covers, so loading the
    same input twice replaces the same partition.
    """
    use_utc(spark)
    table = fact_table or f"{run_dir(spark, 'rollup_fact_load')}/table_taxi"
    envelopes = read_envelopes(spark, folder)
    seq = sequence_pings(kept_pings(envelopes), read_state(spark, folder))
    keys = envelopes.agg(F.min("dump_key").alias("a"), F.max("dump_key").alias("b")).first()
    batch_key = load_facts(spark, as_fact_rows(rollup_of(seq)), table, keys["a"], keys["b"])
    return spark.read.schema(f"{FACT_SCHEMA}, batch string").parquet(table).where(F.col("batch") == batch_key).select(*FACT_COLUMNS)
