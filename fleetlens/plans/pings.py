"""Ping-level jobs: flattening, validation, de-duplication, per-taxi sequences and clock reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.functions.clocks import parse_day_first, seconds_between
from fleetlens.operators.flatten import kept_pings, quarantined_pings
from fleetlens.operators.grid import span_grid
from fleetlens.operators.ordered import PLACE, in_order, ordered_scan
from fleetlens.operators.sequence import batch_rows, first_received, sequence_pings
from fleetlens.plans.common_sql import ALL_PINGS_CTE, ARRIVAL_ORDER, sequence_cte
from fleetlens.plans.io import stored
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.tables import read_envelopes

FLAT_COLUMNS = (
    "dump_key", "envelope_id", "item_pos", "receivedAt", "taxi", "timestampUTC", "status", "operator",
)

PINGS = f"WITH {ALL_PINGS_CTE}"


def _pings(spark: SparkSession, folder: str, extra_fields=(), fields=("taxi", "timestampUTC", "status", "operator")) -> DataFrame:
    """Valid pings, reading only ``fields`` (others are null) plus ``extra_fields`` from the scan."""
    use_utc(spark)
    return kept_pings(read_envelopes(spark, folder, (*fields, *extra_fields)), extra_fields)


FLATTEN_PINGS_SQL = PINGS + """
SELECT dump_key, envelope_id, item_pos, receivedAt, taxi, timestampUTC, status, operator FROM pings"""


def flatten_pings(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per valid ping with its envelope's receive time and document position."""
    return _pings(spark, folder).select(*FLAT_COLUMNS)


QUARANTINE_PINGS_SQL = PINGS + """
SELECT envelope_id, item_pos, reason, taxi, timestampUTC_text, receivedAt_text
FROM checked_pings WHERE reason IS NOT NULL"""


def quarantine_pings(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Pings failing validation with the first failing reason, stored as a quarantine table."""
    use_utc(spark)
    out = output_dir or run_dir(spark, "quarantine_pings")
    return stored(spark, quarantined_pings(read_envelopes(spark, folder)), f"{out}/quarantine")


DEDUP_PINGS_SQL = PINGS + f""",{sequence_cte(with_state=False)}
SELECT taxi, timestampUTC, envelope_id, item_pos, receivedAt, status, operator FROM kept_rows"""


def dedup_pings(spark: SparkSession, folder: str) -> DataFrame:
    """One ping per (taxi, device time): the earliest received, then first in document order."""
    kept = first_received(batch_rows(_pings(spark, folder)))
    return kept.select("taxi", "timestampUTC", "envelope_id", "item_pos", "receivedAt", "status", "operator")


DISTINCT_PINGS_SQL = PINGS + """
SELECT taxi, timestampUTC, status, operator, count(*) AS n FROM pings GROUP BY ALL"""


def distinct_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (taxi, device time, status, operator) with how many pings had them."""
    return _pings(spark, folder).groupBy("taxi", "timestampUTC", "status", "operator").agg(
        F.count(F.lit(1)).alias("n")
    )


STATUS_CHANGES_SQL = PINGS + f""",{sequence_cte(with_state=False)}
SELECT taxi, timestampUTC, receivedAt, held_status AS prev_status, status FROM seq
WHERE seq_no > 1 AND status IS DISTINCT FROM held_status"""


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Kept pings whose reported status differs (null-safe) from the previous kept ping's."""
    seq = sequence_pings(_pings(spark, folder))
    return seq.where(~F.col("is_first") & ~F.col("status").eqNullSafe(F.col("held_status"))).select(
        "taxi", "timestampUTC", "receivedAt", F.col("held_status").alias("prev_status"), "status"
    )


def _arrival_scan(kept: DataFrame, **scan_args) -> DataFrame:
    """Ordered scan of de-duplicated pings per taxi in arrival order."""
    from fleetlens.operators.sequence import arrival_order

    return ordered_scan(kept, keys=["taxi"], order=arrival_order(), **scan_args)


OPERATOR_SWITCHES_SQL = PINGS + f""",{sequence_cte(with_state=False)},
prev AS (
  SELECT *, last_value(operator IGNORE NULLS) OVER (
    PARTITION BY taxi ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_op
  FROM kept_rows)
SELECT taxi, timestampUTC, prev_op AS from_operator, operator AS to_operator FROM prev
WHERE operator IS NOT NULL AND prev_op IS NOT NULL AND operator <> prev_op"""


def operator_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Kept pings whose operator differs from the taxi's previous non-null operator."""
    kept = first_received(batch_rows(_pings(spark, folder)))
    scanned = _arrival_scan(kept, previous_non_null={"from_operator": "operator"})
    return scanned.where(
        F.col("operator").isNotNull() & F.col("from_operator").isNotNull()
        & (F.col("operator") != F.col("from_operator"))
    ).select("taxi", "timestampUTC", "from_operator", F.col("operator").alias("to_operator"))


STATUS_SPELLS_SQL = PINGS + f""",{sequence_cte(with_state=False)},
marked AS (
  SELECT *, CASE WHEN lag(timestampUTC) OVER w IS NULL OR status IS DISTINCT FROM lag(status) OVER w
                 THEN 1 ELSE 0 END AS starts
  FROM kept_rows WINDOW w AS (PARTITION BY taxi ORDER BY timestampUTC)),
spells AS (
  SELECT *, sum(starts) OVER (PARTITION BY taxi ORDER BY timestampUTC ROWS UNBOUNDED PRECEDING) AS spell
  FROM marked)
SELECT taxi, min(timestampUTC) AS start_ts, max(timestampUTC) AS end_ts, max(status) AS status,
       count(*) AS pings, CAST(epoch_us(max(timestampUTC)) - epoch_us(min(timestampUTC)) AS DOUBLE) / 1e6 AS seconds
FROM spells GROUP BY taxi, spell"""


def status_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of equal reported status per taxi in device-time order.

    Pings are de-duplicated per (taxi, device time) first, so device time is a
    total order.  A run starts where the status differs (null-safe) from the
    previous ping's; the running count of starts numbers the spells.  Both
    scans read the pings as sorted and stored once.
    """
    kept = first_received(batch_rows(_pings(spark, folder))).select("taxi", "timestampUTC", "status")
    scanned = ordered_scan(
        in_order(kept, ["taxi"], ["timestampUTC"]), ["taxi"],
        previous={"__prev_status": "status"}, has_previous_col="__has_prev",
    )
    starts = (~F.col("__has_prev") | ~F.col("status").eqNullSafe(F.col("__prev_status"))).cast("long")
    marked = scanned.select("taxi", "timestampUTC", "status", PLACE, starts.alias("__start"))
    spells = ordered_scan(marked, ["taxi"], running_sums={"__spell": "__start"})
    return spells.groupBy("taxi", "__spell").agg(
        F.min("timestampUTC").alias("start_ts"),
        F.max("timestampUTC").alias("end_ts"),
        F.max("status").alias("status"),
        F.count(F.lit(1)).alias("pings"),
    ).select(
        "taxi", "start_ts", "end_ts", "status", "pings",
        seconds_between("start_ts", "end_ts").alias("seconds"),
    )


OFFLINE_GAPS_SQL = PINGS + """,
d AS (SELECT DISTINCT taxi, timestampUTC FROM pings),
p AS (SELECT taxi, lag(timestampUTC) OVER (PARTITION BY taxi ORDER BY timestampUTC) AS from_ts, timestampUTC AS to_ts FROM d)
SELECT taxi, from_ts, to_ts, CAST(epoch_us(to_ts) - epoch_us(from_ts) AS DOUBLE) / 1e6 AS seconds
FROM p WHERE from_ts IS NOT NULL AND epoch_us(to_ts) - epoch_us(from_ts) > 300000000"""


def offline_gaps(spark: SparkSession, folder: str, threshold_s: float = 300.0) -> DataFrame:
    """Consecutive distinct device times of a taxi more than ``threshold_s`` seconds apart."""
    times = _pings(spark, folder, fields=("taxi", "timestampUTC")).select("taxi", "timestampUTC").distinct()
    scanned = ordered_scan(times, ["taxi"], ["timestampUTC"], previous={"from_ts": "timestampUTC"})
    gap_us = F.unix_micros("timestampUTC") - F.unix_micros("from_ts")
    return scanned.where(F.col("from_ts").isNotNull() & (gap_us > F.lit(int(threshold_s * 1_000_000)))).select(
        "taxi", "from_ts", F.col("timestampUTC").alias("to_ts"),
        seconds_between("from_ts", "timestampUTC").alias("seconds"),
    )


TAXI_SUMMARY_SQL = PINGS + """
SELECT taxi, min(timestampUTC) AS first_ts, max(timestampUTC) AS last_ts, count(*) AS pings,
       count(DISTINCT status) AS statuses, count(DISTINCT operator) AS operators
FROM pings GROUP BY taxi"""


def taxi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi: first and last device time, pings, distinct statuses and operators."""
    return _pings(spark, folder).groupBy("taxi").agg(
        F.min("timestampUTC").alias("first_ts"),
        F.max("timestampUTC").alias("last_ts"),
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("status").alias("statuses"),
        F.count_distinct("operator").alias("operators"),
    )


def busiest_taxi(pings: DataFrame) -> str | None:
    """The taxi id with the most pings (ties to the smallest id)."""
    top = pings.groupBy("taxi").count().orderBy(F.desc("count"), F.asc("taxi")).limit(1).collect()
    return top[0]["taxi"] if top else None


TAXI_TRACK_SQL = PINGS + """,
top AS (SELECT taxi FROM pings GROUP BY taxi ORDER BY count(*) DESC, taxi LIMIT 1)
SELECT row_number() OVER (ORDER BY receivedAt, dump_key, envelope_id, item_pos) AS rank,
       receivedAt, timestampUTC, status, operator, lat, lon
FROM pings WHERE taxi = (SELECT taxi FROM top)"""


def taxi_track(spark: SparkSession, folder: str, taxi: str | None = None) -> DataFrame:
    """All pings of one taxi (default: the busiest) ranked in arrival order, repeats included.

    The rank comes from the ordered scan, so even the busiest taxi is
    ranked across many tasks.
    """
    pings = _pings(spark, folder, extra_fields=("lat", "lon"))
    taxi = taxi if taxi is not None else busiest_taxi(pings)
    mine = pings.where(F.col("taxi") == F.lit(taxi)).withColumn("is_state", F.lit(False))
    ranked = _arrival_scan(mine, index_col="rank")
    return ranked.select("rank", "receivedAt", "timestampUTC", "status", "operator", "lat", "lon")


TAXI_TIME_RANGE_SQL = PINGS + """,
top AS (SELECT taxi FROM pings GROUP BY taxi ORDER BY count(*) DESC, taxi LIMIT 1)
SELECT envelope_id, item_pos, timestampUTC, status, operator FROM pings
WHERE taxi = (SELECT taxi FROM top)
  AND timestampUTC BETWEEN TIMESTAMP '2026-03-02 07:20:00' AND TIMESTAMP '2026-03-02 07:25:00'"""


def taxi_time_range(
    spark: SparkSession,
    folder: str,
    taxi: str | None = None,
    start: str = "2-3-2026T07:20:00",
    end: str = "2-3-2026T07:25:00",
) -> DataFrame:
    """Pings of one taxi (default: the busiest) with device time in a closed day-first range."""
    pings = _pings(spark, folder)
    taxi = taxi if taxi is not None else busiest_taxi(pings)
    return pings.where(
        (F.col("taxi") == F.lit(taxi))
        & F.col("timestampUTC").between(parse_day_first(start), parse_day_first(end))
    ).select("envelope_id", "item_pos", "timestampUTC", "status", "operator")


def _skew_s() -> Column:
    return seconds_between("timestampUTC", "receivedAt")


CLOCK_SKEW_BY_OPERATOR_SQL = PINGS + """,
s AS (SELECT operator, CAST(epoch_us(receivedAt) - epoch_us(timestampUTC) AS DOUBLE) / 1e6 AS skew FROM pings)
SELECT operator, count(*) AS pings, min(skew) AS min_s, max(skew) AS max_s, avg(skew) AS mean_s
FROM s GROUP BY operator"""


def clock_skew_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Receive time minus device time per operator (null a group): count, min, max, mean seconds."""
    return _pings(spark, folder, fields=("taxi", "timestampUTC", "operator")).withColumn("skew", _skew_s()).groupBy("operator").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("skew").alias("min_s"),
        F.max("skew").alias("max_s"),
        F.avg("skew").alias("mean_s"),
    )


def approx_clock_skew(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per operator: pings and approximate 5th, 50th, 95th percentile of receive minus device time."""
    q = F.percentile_approx(_skew_s(), [0.05, 0.5, 0.95], accuracy)
    return (
        _pings(spark, folder, fields=("taxi", "timestampUTC", "operator")).where(F.col("operator").isNotNull())
        .groupBy("operator").agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
        .select("operator", "pings", F.col("q")[0].alias("p05_s"), F.col("q")[1].alias("p50_s"), F.col("q")[2].alias("p95_s"))
    )


OPERATOR_MINUTE_ACTIVITY_SQL = PINGS + """
SELECT operator, date_trunc('minute', receivedAt) AS minute, count(*) AS pings, count(DISTINCT taxi) AS taxis
FROM pings GROUP BY ALL"""


def operator_minute_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator (null a group) and receive minute: pings and distinct taxis."""
    return _pings(spark, folder, fields=("taxi", "timestampUTC", "operator")).groupBy("operator", F.date_trunc("minute", "receivedAt").alias("minute")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("taxi").alias("taxis")
    )


OPERATOR_SHARE_BY_MINUTE_SQL = PINGS + """,
c AS (SELECT date_trunc('minute', receivedAt) AS minute, operator, count(*) AS pings FROM pings GROUP BY ALL)
SELECT minute, operator, pings, pings / sum(pings) OVER (PARTITION BY minute) AS share FROM c"""


def operator_share_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive minute and operator (null a group): pings and their share of the minute.

    A dispatch platform whose share drops towards zero has gone quiet.  The
    share is taken over the aggregated rows (one per minute and operator), so
    the window partitions by minute hold a handful of rows each.
    """
    use_utc(spark)
    pings = kept_pings(read_envelopes(spark, folder, ("taxi", "timestampUTC", "operator")))
    counts = pings.groupBy(F.date_trunc("minute", "receivedAt").alias("minute"), "operator").agg(
        F.count(F.lit(1)).alias("pings")
    )
    total = F.sum("pings").over(Window.partitionBy("minute"))
    return counts.select("minute", "operator", "pings", (F.col("pings") / total).alias("share"))


def approx_active_taxis(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct taxis per receive minute (HyperLogLog++, relative sd ``rsd``)."""
    return _pings(spark, folder, fields=("taxi", "timestampUTC")).groupBy(F.date_trunc("minute", "receivedAt").alias("minute")).agg(
        F.approx_count_distinct("taxi", rsd).alias("taxis")
    )


DENSE_MINUTE_ACTIVITY_SQL = PINGS + """,
c AS (SELECT taxi, date_trunc('minute', receivedAt) AS minute, count(*) AS pings FROM pings GROUP BY ALL),
span AS (SELECT taxi, min(minute) AS a, max(minute) AS b FROM c GROUP BY taxi),
grid AS (SELECT taxi, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM span)
SELECT g.taxi, g.minute, coalesce(c.pings, 0) AS pings
FROM grid g LEFT JOIN c ON c.taxi = g.taxi AND c.minute = g.minute"""


def dense_minute_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxi, every receive minute from its first to its last, with its ping count (0 if none)."""
    counts = _pings(spark, folder, fields=("taxi", "timestampUTC")).groupBy("taxi", F.date_trunc("minute", "receivedAt").alias("minute")).agg(
        F.count(F.lit(1)).alias("pings")
    )
    spans = counts.groupBy("taxi").agg(F.min("minute").alias("a"), F.max("minute").alias("b"))
    grid = span_grid(spans, ["taxi"], "a", "b", "minute", step="minute", chunk="day")
    return grid.join(counts, ["taxi", "minute"], "left").select(
        "taxi", "minute", F.coalesce("pings", F.lit(0)).cast("long").alias("pings")
    )


SIGNAL_WINDOW_SQL = PINGS + """,
s AS (SELECT DISTINCT taxi, date_trunc('second', timestampUTC) AS second FROM pings),
grid AS (SELECT taxi, unnest(generate_series(TIMESTAMP '2026-03-02 07:00:00', TIMESTAMP '2026-03-02 08:59:59', INTERVAL 1 SECOND)) AS second
         FROM (SELECT DISTINCT taxi FROM pings))
SELECT g.taxi, g.second, CASE WHEN s.taxi IS NOT NULL THEN 1 END AS signal
FROM grid g LEFT JOIN s ON s.taxi = g.taxi AND s.second = g.second"""


def signal_window(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-02T07:00:00Z",
    end: str = "2026-03-02T09:00:00Z",
    csv_dir: str | None = None,
) -> DataFrame:
    """Every taxi's seconds from ``start`` up to ``end``; ``signal`` is 1 where a ping fell.

    The grid has taxis times seconds rows, whatever the device clocks say.  It is
    exported as gzipped CSV with a header, with blanks in taxi ids kept.
    """
    a_second = F.expr("INTERVAL 1 SECOND")
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - a_second
    second = F.date_trunc("second", "timestampUTC")
    # Pings outside the window count for their taxi, under no minute.
    seen = _pings(spark, folder, fields=("taxi", "timestampUTC")).select(
        "taxi", F.when(second.between(first, last), second).alias("second")
    ).groupBy("taxi", F.date_trunc("minute", "second").alias("minute")).agg(F.collect_set("second").alias("seen"))
    spans = seen.select("taxi").distinct().select(
        "taxi", F.date_trunc("minute", first).alias("a"), F.date_trunc("minute", last).alias("b")
    )
    # A minute becomes sixty rows only behind the join, so its tasks must not be merged for their small input.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    minutes = span_grid(spans, ["taxi"], "a", "b", "minute", step="minute", chunk="hour").repartition(tasks, "taxi", "minute")
    seconds = F.sequence(F.greatest("minute", first), F.least(F.col("minute") + F.expr("INTERVAL 59 SECONDS"), last), a_second)
    result = minutes.join(seen, ["taxi", "minute"], "left").select("taxi", "seen", F.explode(seconds).alias("second")).select(
        "taxi", "second", F.when(F.array_contains("seen", F.col("second")), 1).alias("signal")
    )
    out = csv_dir or f"{run_dir(spark, 'signal_window')}/csv"
    blanks = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    result.write.mode("overwrite").options(**blanks, compression="gzip").csv(out)
    return spark.read.schema("taxi string, second timestamp, signal int").options(**blanks).csv(out)
