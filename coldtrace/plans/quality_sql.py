"""DuckDB statements of what the data-quality jobs return."""

from coldtrace.plans.sql_common import CHANNEL_NAMES, LABELS_FIRST_CTE

_ANY_MISSING = " OR ".join(f"coalesce(isnan({c}), true)" for c in CHANNEL_NAMES)

LOAD_SUMMARY_SQL = """
WITH per_ts AS (SELECT sensor_id, ts, count(*) AS c FROM readings GROUP BY sensor_id, ts)
SELECT sensor_id, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_duplicates
FROM per_ts GROUP BY sensor_id
"""

FLAG_DUPLICATE_TIMESTAMP_SQL = """
SELECT reading_id, sensor_id, ts,
  (count(*) OVER (PARTITION BY sensor_id, ts) > 1)::INTEGER AS flag_duplicate_timestamp
FROM readings
"""

FLAG_MISSING_DATA_SQL = f"""
SELECT reading_id, sensor_id, ({_ANY_MISSING})::INTEGER AS flag_missing_data FROM readings
"""

DUPLICATE_GROUPS_SQL = """
SELECT sensor_id, ts, count(*)::BIGINT AS n, count(DISTINCT reading_id)::BIGINT AS n_readings
FROM readings GROUP BY sensor_id, ts HAVING count(*) >= 2
"""

MISSING_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT reading_id, sensor_id, ts, '{c}' AS channel FROM readings WHERE coalesce(isnan({c}), true)"
    for c in CHANNEL_NAMES
)

VALIDATE_READINGS_SQL = (
    """
SELECT reading_id, sensor_id, 'null_ts' AS rule, NULL::VARCHAR AS channel FROM readings WHERE ts IS NULL
UNION ALL
SELECT reading_id, sensor_id, 'bad_door', NULL FROM readings
  WHERE door_status IS NOT NULL AND door_status NOT IN (0, 1)
UNION ALL
SELECT reading_id, sensor_id, 'unknown_sensor', NULL FROM readings r
  WHERE NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = r.sensor_id)
UNION ALL
"""
    + "\nUNION ALL\n".join(
        # coalesce keeps DuckDB from pruning Parquet row groups by min/max, which omit NaN.
        f"SELECT reading_id, sensor_id, 'nan_value', '{c}' FROM readings WHERE coalesce(isnan({c}), false)"
        for c in CHANNEL_NAMES
    )
)

LOAD_LABELS_SQL = f"""
WITH {LABELS_FIRST_CTE}
SELECT sensor_id, ts, label_id, is_anomaly, anomaly_type FROM labels_first
"""
