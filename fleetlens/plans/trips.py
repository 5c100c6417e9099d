"""Passenger trips from the meter status of pings, and where taxis are short."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.functions.clocks import seconds_between
from fleetlens.operators.flatten import kept_pings
from fleetlens.operators.ordered import PLACE, in_order, ordered_scan
from fleetlens.operators.sequence import first_received
from fleetlens.plans.common_sql import ALL_PINGS_CTE, sequence_cte
from fleetlens.session import use_utc
from fleetlens.sources.tables import read_envelopes

EARTH_RADIUS_KM = 6371.0

# A trip ends when no occupied ping follows within this time.
LONGEST_GAP_US = 300_000_000


def located_pings(spark: SparkSession, folder: str) -> DataFrame:
    """One ping per taxi and device time with its plain status and its ``fix``.

    ``state`` is the status without ASCII case and surrounding spaces; pings
    without one are left out.  ``fix`` (at, lat, lon) is null where the unit
    had no position.
    """
    use_utc(spark)
    fields = ("taxi", "timestampUTC", "status", "operator", "lat", "lon")
    pings = kept_pings(read_envelopes(spark, folder, fields), ("lat", "lon"))
    state = F.trim(F.translate("status", string.ascii_uppercase, string.ascii_lowercase))
    lat, lon = F.col("lat"), F.col("lon")
    has_fix = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return (
        first_received(pings.withColumn("is_state", F.lit(False)))
        .select(
            "taxi", "timestampUTC", state.alias("state"),
            F.when(has_fix, F.struct(F.col("timestampUTC").alias("at"), "lat", "lon")).alias("fix"),
        )
        .where(F.col("state") != "")
    )


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two fixes (haversine)."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def trips_of(pings: DataFrame) -> DataFrame:
    """Trips of :func:`located_pings`: maximal runs of occupied pings per taxi in device time."""
    placed = in_order(pings, ["taxi"], ["timestampUTC"])
    occupied = ordered_scan(placed, ["taxi"], previous={"prev_state": "state", "prev_at": "timestampUTC"}).where("state = 'occupied'")
    goes_on = (F.col("prev_state") == "occupied") & (
        F.unix_micros("timestampUTC") - F.unix_micros("prev_at") <= LONGEST_GAP_US
    )
    starts = occupied.select(
        "taxi", "timestampUTC", "fix", PLACE, F.when(~F.coalesce(goes_on, F.lit(False)), F.col("timestampUTC")).alias("start")
    )
    rows = ordered_scan(starts, ["taxi"], previous_non_null={"open_start": "start", "prev_fix": "fix"}).select(
        "taxi", "timestampUTC", "fix", "prev_fix", F.coalesce("start", "open_start").alias("start_ts")
    )
    both = F.col("fix").isNotNull() & (F.col("prev_fix")["at"] >= F.col("start_ts"))
    step = F.when(both, distance_km(F.col("prev_fix"), F.col("fix")))
    return (
        rows.groupBy("taxi", "start_ts")
        .agg(
            F.max("timestampUTC").alias("end_ts"),
            F.count(F.lit(1)).alias("pings"),
            F.min("fix").alias("first"),
            F.max("fix").alias("last"),
            F.sum(step).alias("steps"),
        )
        .select(
            "taxi", "start_ts", "end_ts", seconds_between("start_ts", "end_ts").alias("seconds"), "pings",
            F.col("first.lat").alias("from_lat"), F.col("first.lon").alias("from_lon"),
            F.col("last.lat").alias("to_lat"), F.col("last.lon").alias("to_lon"),
            F.when(F.col("first").isNotNull(), F.coalesce("steps", F.lit(0.0))).alias("km"),
        )
    )


_TRIPS_CTE = f"""WITH {ALL_PINGS_CTE},{sequence_cte(with_state=False)},
located AS (
  SELECT k.taxi, k.timestampUTC, lower(trim(k.status, ' ')) AS state, p.lat, p.lon,
         coalesce(p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180 AND NOT (p.lat = 0 AND p.lon = 0), FALSE) AS has_fix
  FROM kept_rows k JOIN pings p USING (dump_key, envelope_id, item_pos)
  WHERE trim(k.status, ' ') <> ''),
runs AS (
  SELECT *, CASE WHEN lag(state) OVER w = 'occupied'
                  AND epoch_us(timestampUTC) - epoch_us(lag(timestampUTC) OVER w) <= 300000000 THEN 0 ELSE 1 END AS starts
  FROM located WINDOW w AS (PARTITION BY taxi ORDER BY timestampUTC)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY taxi ORDER BY timestampUTC) AS trip FROM runs WHERE state = 'occupied'),
fixes AS (
  SELECT taxi, trip, timestampUTC, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM numbered WHERE has_fix WINDOW w AS (PARTITION BY taxi, trip ORDER BY timestampUTC)),
ways AS (
  SELECT taxi, trip, arg_min(lat, timestampUTC) AS from_lat, arg_min(lon, timestampUTC) AS from_lon,
         arg_max(lat, timestampUTC) AS to_lat, arg_max(lon, timestampUTC) AS to_lon,
         coalesce(sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))))
           FILTER (lat0 IS NOT NULL), 0) AS km
  FROM fixes GROUP BY ALL),
trips AS (
  SELECT n.taxi, min(timestampUTC) AS start_ts, max(timestampUTC) AS end_ts,
         CAST(epoch_us(max(timestampUTC)) - epoch_us(min(timestampUTC)) AS DOUBLE) / 1e6 AS seconds, count(*) AS pings,
         any_value(from_lat) AS from_lat, any_value(from_lon) AS from_lon,
         any_value(to_lat) AS to_lat, any_value(to_lon) AS to_lon, any_value(km) AS km
  FROM numbered n LEFT JOIN ways w ON n.taxi = w.taxi AND n.trip = w.trip GROUP BY n.taxi, n.trip)"""

OCCUPIED_TRIPS_SQL = _TRIPS_CTE + """
SELECT taxi, start_ts, end_ts, seconds, pings, from_lat, from_lon, to_lat, to_lon, km FROM trips"""


def occupied_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with passengers per taxi: times, first and last position, and kilometres driven."""
    return trips_of(located_pings(spark, folder))


AREA_SUPPLY_DEMAND_SQL = _TRIPS_CTE + """,
seen AS (
  SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, timestampUTC) AS slot, floor(100 * lat) AS a, floor(100 * lon) AS o, taxi, 0 AS trip
  FROM located WHERE has_fix AND state = 'free'
  UNION ALL
  SELECT time_bucket(INTERVAL 10 MINUTE, start_ts), floor(100 * from_lat), floor(100 * from_lon), taxi, 1
  FROM trips WHERE from_lat IS NOT NULL)
SELECT slot, CAST(a AS BIGINT) AS lat_cell, CAST(o AS BIGINT) AS lon_cell,
       count(*) FILTER (trip = 0) AS free_taxis, count(*) FILTER (trip = 1) AS trips
FROM seen GROUP BY ALL"""


def area_supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell of 0.01 degrees and ten minutes: distinct free taxis, and passenger trips that start."""
    pings = located_pings(spark, folder)

    def placed(at: str, lat: str, lon: str) -> list[Column]:
        return [
            F.timestamp_seconds(F.floor(F.unix_micros(at) / 600_000_000) * 600).alias("slot"),
            F.floor(F.col(lat) * 100.0).alias("lat_cell"),
            F.floor(F.col(lon) * 100.0).alias("lon_cell"),
        ]

    free = pings.where("state = 'free' AND fix IS NOT NULL").select(*placed("timestampUTC", "fix.lat", "fix.lon"), "taxi")
    started = trips_of(pings).where("from_lat IS NOT NULL").select(*placed("start_ts", "from_lat", "from_lon"))
    return (
        free.distinct().drop("taxi").withColumn("is_trip", F.lit(False))
        .unionByName(started.withColumn("is_trip", F.lit(True)))
        .groupBy("slot", "lat_cell", "lon_cell")
        .agg(F.count_if(~F.col("is_trip")).alias("free_taxis"), F.count_if("is_trip").alias("trips"))
    )
