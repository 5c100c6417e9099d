"""Registry enrichment: taxis joined to vehicles and permits, dwell per permit.

Registry snapshots grow with the number of taxis, not with the ping volume.
No join here carries a broadcast hint: the planner broadcasts a registry only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(statically from file sizes, and again at runtime under adaptive execution),
and falls back to a shuffle join beyond it.  Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.functions.clocks import seconds_between
from fleetlens.operators.flatten import kept_pings
from fleetlens.operators.ordered import ordered_scan
from fleetlens.operators.rollup import activity_rollup as rollup_of
from fleetlens.operators.sequence import sequence_pings
from fleetlens.plans.common_sql import ALL_PINGS_CTE, rollup_select, sequence_cte
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_envelopes, read_registry

REGISTRY_VIEW_CTE = """
registry AS (
  SELECT t.id AS taxi, t.vehicle_id, t.ads_id, coalesce(v.special_need_vehicle, FALSE) AS special_need_vehicle,
         a.vdm_vignette
  FROM taxis t JOIN vehicles v ON v.id = t.vehicle_id JOIN ads a ON a.id = t.ads_id
)"""

REGISTRY_VIEW_SQL = f"WITH {REGISTRY_VIEW_CTE} SELECT * FROM registry"


def registry_view_of(taxis: DataFrame, vehicles: DataFrame, ads: DataFrame) -> DataFrame:
    """One row per taxi with a known vehicle and permit: accessible flag (null is false), permit number."""
    t = taxis.select(F.col("id").alias("taxi"), "vehicle_id", "ads_id")
    v = vehicles.select(F.col("id").alias("vehicle_id"), F.col("special_need_vehicle"))
    a = ads.select(F.col("id").alias("ads_id"), "vdm_vignette")
    return (
        t.join(v, "vehicle_id", "inner")
        .join(a, "ads_id", "inner")
        .select(
            "taxi", "vehicle_id", "ads_id",
            F.coalesce(F.col("special_need_vehicle").cast("boolean"), F.lit(False)).alias("special_need_vehicle"),
            "vdm_vignette",
        )
    )


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry_view_of(
        read_registry(spark, folder, "taxis"),
        read_registry(spark, folder, "vehicles"),
        read_registry(spark, folder, "ads"),
    )


def registry_view(spark: SparkSession, folder: str) -> DataFrame:
    """Registered taxis with their vehicle's accessible flag and their permit number."""
    return _registry(spark, folder)


PINGS_REGISTRY = f"WITH {ALL_PINGS_CTE},{REGISTRY_VIEW_CTE}"

REGISTRY_ORPHANS_SQL = PINGS_REGISTRY + """,
c AS (SELECT taxi, count(*) AS pings FROM pings GROUP BY taxi),
ids AS (SELECT taxi FROM c UNION SELECT id FROM taxis),
r AS (
  SELECT i.taxi, coalesce(c.pings, 0) AS pings,
         CASE WHEN t.id IS NULL THEN 'unregistered'
              WHEN v.id IS NULL THEN 'no_vehicle'
              WHEN a.id IS NULL THEN 'no_permit' END AS reason
  FROM ids i LEFT JOIN c ON c.taxi = i.taxi LEFT JOIN taxis t ON t.id = i.taxi
  LEFT JOIN vehicles v ON v.id = t.vehicle_id LEFT JOIN ads a ON a.id = t.ads_id)
SELECT taxi, reason, pings FROM r WHERE reason IS NOT NULL"""


def registry_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis seen in pings or listed in ``taxis`` whose enrichment would drop, with the reason."""
    use_utc(spark)
    counts = kept_pings(read_envelopes(spark, folder, ("taxi", "timestampUTC"))).groupBy("taxi").agg(
        F.count(F.lit(1)).alias("pings")
    )
    taxis = read_registry(spark, folder, "taxis").select(F.col("id").alias("taxi"), "vehicle_id", "ads_id", F.lit(True).alias("registered"))
    vehicles = read_registry(spark, folder, "vehicles").select(F.col("id").alias("vehicle_id"), F.lit(True).alias("has_vehicle"))
    ads = read_registry(spark, folder, "ads").select(F.col("id").alias("ads_id"), F.lit(True).alias("has_permit"))
    every = counts.join(taxis, "taxi", "full_outer")
    checked = every.join(vehicles, "vehicle_id", "left").join(ads, "ads_id", "left")
    reason = (
        F.when(F.col("registered").isNull(), F.lit("unregistered"))
        .when(F.col("has_vehicle").isNull(), F.lit("no_vehicle"))
        .when(F.col("has_permit").isNull(), F.lit("no_permit"))
    )
    return checked.select("taxi", reason.alias("reason"), F.coalesce("pings", F.lit(0)).alias("pings")).where(
        F.col("reason").isNotNull()
    )


ENRICHED_ROLLUP_SQL = (
    f"WITH {ALL_PINGS_CTE},{REGISTRY_VIEW_CTE},{sequence_cte(with_state=False)}, r AS ({rollup_select()})"
    """
SELECT r.taxi, r.minute, r.status, r.operator, r.ping_count, r.gap_sum_us, g.vdm_vignette, g.special_need_vehicle
FROM r JOIN registry g ON g.taxi = r.taxi"""
)


def enriched_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The minute rollup (no state) with each taxi's permit number and accessible flag."""
    use_utc(spark)
    seq = sequence_pings(kept_pings(read_envelopes(spark, folder)))
    return rollup_of(seq).join(_registry(spark, folder), "taxi", "inner").select(
        "taxi", "minute", "status", "operator", "ping_count", "gap_sum_us", "vdm_vignette", "special_need_vehicle"
    )


def enriched_pings(pings: DataFrame, registry: DataFrame) -> DataFrame:
    """Pings with their taxi's permit number and accessible flag (inner join on taxi)."""
    return pings.join(registry.select("taxi", "vdm_vignette", "special_need_vehicle"), "taxi", "inner")


PERMIT_DWELL_SQL = PINGS_REGISTRY + """,
e AS (SELECT p.*, g.vdm_vignette, g.special_need_vehicle FROM pings p JOIN registry g ON g.taxi = p.taxi),
d AS (
  SELECT *, lag(status) OVER w AS prev_status, lag(timestampUTC) OVER w AS prev_ts
  FROM e WINDOW w AS (PARTITION BY vdm_vignette ORDER BY timestampUTC, dump_key, envelope_id, item_pos))
SELECT taxi, operator, timestampUTC, status, special_need_vehicle, vdm_vignette,
       CASE WHEN vdm_vignette IS NOT NULL AND status IS NOT NULL AND status = prev_status
            THEN CAST(epoch_us(timestampUTC) - epoch_us(prev_ts) AS DOUBLE) / 1e6 END AS dwell_s
FROM d"""


def dwell_by_permit(enriched: DataFrame) -> DataFrame:
    """Seconds since the same permit's previous ping when both statuses are equal and non-null.

    A permit's pings are ordered by device time, then document order, with no
    de-duplication (a retransmit gives 0).  The ordered scan cuts a permit
    shared by many units into pieces of bounded size.  Pings with a null permit
    number get a null dwell.
    """
    scanned = ordered_scan(
        enriched, ["vdm_vignette"], ["timestampUTC", "dump_key", "envelope_id", "item_pos"],
        previous={"__prev_status": "status", "__prev_ts": "timestampUTC"},
    )
    dwell = F.when(
        F.col("vdm_vignette").isNotNull() & F.col("status").isNotNull() & (F.col("status") == F.col("__prev_status")),
        seconds_between("__prev_ts", "timestampUTC"),
    )
    cols = ["taxi", "operator", "timestampUTC", "status", "special_need_vehicle", "vdm_vignette"]
    return scanned.select(*cols, dwell.alias("dwell_s"))


def permit_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Registry-enriched pings with dwell seconds per permit."""
    use_utc(spark)
    pings = kept_pings(read_envelopes(spark, folder))
    return dwell_by_permit(enriched_pings(pings, _registry(spark, folder)))


PERMIT_TIME_IN_STATUS_SQL = f"WITH dw AS ({PERMIT_DWELL_SQL})" + """
SELECT vdm_vignette, status, sum(dwell_s) AS seconds, count(*) AS pings
FROM dw WHERE vdm_vignette IS NOT NULL AND status IS NOT NULL AND dwell_s IS NOT NULL GROUP BY ALL"""


def permit_time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per permit and status: the sum of same-status dwell between consecutive pings."""
    dwell = permit_dwell(spark, folder)
    return (
        dwell.where(F.col("vdm_vignette").isNotNull() & F.col("status").isNotNull() & F.col("dwell_s").isNotNull())
        .groupBy("vdm_vignette", "status")
        .agg(F.sum("dwell_s").alias("seconds"), F.count(F.lit(1)).alias("pings"))
    )


PERMIT_OVERLAP_SQL = PINGS_REGISTRY + """
SELECT g.vdm_vignette, date_trunc('minute', p.timestampUTC) AS minute, count(DISTINCT p.taxi) AS taxis
FROM pings p JOIN registry g ON g.taxi = p.taxi
WHERE g.vdm_vignette IS NOT NULL GROUP BY ALL HAVING count(DISTINCT p.taxi) >= 2"""


def permit_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Permits reported by two or more taxis within the same device-time minute."""
    use_utc(spark)
    pings = kept_pings(read_envelopes(spark, folder, ("taxi", "timestampUTC")))
    e = enriched_pings(pings, _registry(spark, folder)).where(F.col("vdm_vignette").isNotNull())
    return (
        e.groupBy("vdm_vignette", F.date_trunc("minute", "timestampUTC").alias("minute"))
        .agg(F.count_distinct("taxi").alias("taxis"))
        .where(F.col("taxis") >= 2)
    )


SPECIAL_NEED_AVAILABILITY_SQL = (
    f"WITH {ALL_PINGS_CTE},{REGISTRY_VIEW_CTE},{sequence_cte(with_state=False)}"
    """
SELECT date_trunc('minute', s.receivedAt) AS minute,
       count(DISTINCT CASE WHEN g.special_need_vehicle THEN s.taxi END) AS accessible,
       count(DISTINCT CASE WHEN g.special_need_vehicle AND s.held_status = 'free' THEN s.taxi END) AS free_accessible
FROM seq s LEFT JOIN registry g ON g.taxi = s.taxi
GROUP BY ALL"""
)


def special_need_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per receive minute: accessible taxis reporting, and those whose held status is free."""
    use_utc(spark)
    seq = sequence_pings(kept_pings(read_envelopes(spark, folder)))
    flags = _registry(spark, folder).select("taxi", "special_need_vehicle")
    acc = F.coalesce(F.col("special_need_vehicle"), F.lit(False))
    return (
        seq.join(flags, "taxi", "left")
        .groupBy(F.date_trunc("minute", "receivedAt").alias("minute"))
        .agg(
            F.count_distinct(F.when(acc, F.col("taxi"))).alias("accessible"),
            F.count_distinct(F.when(acc & (F.col("held_status") == "free"), F.col("taxi"))).alias("free_accessible"),
        )
    )
