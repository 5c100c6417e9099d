"""Last-seen snapshot: the latest ping per taxi, stored as one JSON record per taxi."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.operators.flatten import kept_pings
from fleetlens.operators.snapshot import last_seen, snapshot_json
from fleetlens.plans.common_sql import ALL_PINGS_CTE
from fleetlens.session import run_dir, use_utc
from fleetlens.sources.tables import read_envelopes

LAST_SEEN_SNAPSHOT_SQL = f"WITH {ALL_PINGS_CTE}" + """,
d AS (SELECT taxi, timestampUTC, status, min((dump_key, envelope_id, item_pos)) AS pos FROM pings GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY taxi ORDER BY timestampUTC DESC, pos ASC) AS rn FROM d),
w AS (SELECT taxi, timestampUTC, status,
             strftime(timestampUTC, '%Y-%m-%dT%H:%M:%S')
             || CASE WHEN epoch_us(timestampUTC) % 1000000 = 0 THEN ''
                     ELSE '.' || rtrim(lpad(CAST(epoch_us(timestampUTC) % 1000000 AS VARCHAR), 6, '0'), '0') END
             || 'Z' AS ts_text
      FROM r WHERE rn = 1)
SELECT taxi, timestampUTC, status,
       '{"taxi":' || to_json(taxi) || ',"timestampUTC":' || to_json(ts_text) || ',"status":' || coalesce(to_json(status), 'null') || '}' AS json
FROM w"""


def last_seen_snapshot(spark: SparkSession, folder: str, snapshot_table: str | None = None) -> DataFrame:
    """Latest ping per taxi by device time, appended to the snapshot table as JSON records.

    Returns the snapshot rows (taxi, timestampUTC, status, json) of this run.
    """
    use_utc(spark)
    table = snapshot_table or f"{run_dir(spark, 'last_seen_snapshot')}/last_test"
    rows = snapshot_json(last_seen(kept_pings(read_envelopes(spark, folder, ("taxi", "timestampUTC", "status")))))
    taken = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    snapshot_id = "s" + taken.strftime("%Y%m%dT%H%M%S%f")
    rows.withColumn("snapshot", F.lit(snapshot_id)).write.mode("append").partitionBy("snapshot").parquet(table)
    return spark.read.parquet(table).where(F.col("snapshot") == snapshot_id).select("taxi", "timestampUTC", "status", "json")
