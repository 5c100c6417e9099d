"""Reference SQL fragments (DuckDB dialect) shared by the per-query reference SQL.

Each query module states what its query returns as a SQL constant built from
these common table expressions, over views named after the landed tables.
Tests run that SQL in DuckDB and compare it with the Spark job's result.
DuckDB sorts nulls last by default, so every ordering below says NULLS FIRST
to match Spark's ascending order.
"""

# Feed clock text: date, 'T', time, optional 1-6 digit fraction, 'Z'.
_CLOCK_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"


def clock_sql(expr: str) -> str:
    """DuckDB expression parsing feed clock text to a UTC timestamp, else null."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_CLOCK_RE}') "
        f"THEN TRY_CAST(replace(replace({expr}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"
    )


# Every ping element with parsed clocks and its quarantine reason.
ALL_PINGS_CTE = f"""
raw_pings AS (
  SELECT e.dump_key, e.envelope_id, e.receivedAt AS receivedAt_text,
         unnest(range(len(e.items))) AS item_pos, unnest(e.items) AS p
  FROM position_envelopes e
),
all_pings AS (
  SELECT dump_key, envelope_id, CAST(item_pos AS INTEGER) AS item_pos, receivedAt_text,
         {clock_sql('receivedAt_text')} AS receivedAt,
         p.taxi AS taxi, p.timestampUTC AS timestampUTC_text,
         {clock_sql('p.timestampUTC')} AS timestampUTC,
         p.status AS status, p.operator AS operator, p.lat AS lat, p.lon AS lon
  FROM raw_pings
),
checked_pings AS (
  SELECT *, CASE WHEN taxi IS NULL THEN 'null_taxi'
                 WHEN timestampUTC_text IS NULL THEN 'null_device_time'
                 WHEN timestampUTC IS NULL THEN 'bad_device_time'
                 WHEN receivedAt IS NULL THEN 'bad_receive_time' END AS reason
  FROM all_pings
),
pings AS (
  SELECT dump_key, envelope_id, item_pos, receivedAt, taxi, timestampUTC, status, operator, lat, lon
  FROM checked_pings WHERE reason IS NULL
)"""

ARRIVAL_ORDER = (
    "is_state DESC, receivedAt ASC NULLS FIRST, dump_key ASC NULLS FIRST, "
    "envelope_id ASC NULLS FIRST, item_pos ASC NULLS FIRST, timestampUTC ASC NULLS FIRST, "
    "operator ASC NULLS FIRST, status ASC NULLS FIRST"
)


def sequence_cte(with_state: bool, first_gap: str = "5000000") -> str:
    """CTEs ``batch_rows``, ``kept_rows`` and ``seq`` over ``pings`` (and optionally state)."""
    state = (
        """
  UNION ALL
  SELECT taxi, timezone('UTC', timestampUTC) AS timestampUTC, status, operator,
         CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), TRUE
  FROM last_connexions"""
        if with_state
        else ""
    )
    return f"""
batch_rows AS (
  SELECT taxi, timestampUTC, status, operator, receivedAt, dump_key, envelope_id, item_pos, FALSE AS is_state
  FROM pings{state}
),
kept_rows AS (
  SELECT * EXCLUDE (dup_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY taxi, timestampUTC ORDER BY {ARRIVAL_ORDER}) AS dup_rank
    FROM batch_rows) WHERE dup_rank = 1
),
seq AS (
  SELECT *,
         row_number() OVER w AS seq_no,
         CASE WHEN row_number() OVER w = 1 THEN status ELSE lag(status) OVER w END AS held_status,
         CASE WHEN row_number() OVER w = 1 THEN {first_gap}
              ELSE epoch_us(timestampUTC) - epoch_us(lag(timestampUTC) OVER w) END AS gap_us
  FROM kept_rows
  WINDOW w AS (PARTITION BY taxi ORDER BY {ARRIVAL_ORDER})
)"""


def rollup_select(grain: str = "minute", time_col: str = "minute") -> str:
    """SELECT of the activity rollup over ``seq``."""
    return f"""
SELECT taxi, date_trunc('{grain}', receivedAt) AS {time_col}, held_status AS status, operator,
       count(*) AS ping_count, min(gap_us) AS gap_min_us, max(gap_us) AS gap_max_us,
       CAST(sum(gap_us) AS BIGINT) AS gap_sum_us, arg_min_null(gap_us, seq_no) AS gap_first_us
FROM seq
WHERE NOT is_state AND held_status IS NOT NULL AND operator IS NOT NULL
GROUP BY ALL"""
