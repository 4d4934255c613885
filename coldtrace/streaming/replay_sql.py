"""DuckDB statements of what the streaming jobs return once all readings have arrived."""

STREAM_SILENT_LOGGERS_SQL = """
WITH arrivals AS (
  SELECT DISTINCT sensor_id, received_at, 3 * sample_interval_s AS most
  FROM readings JOIN sensors USING (sensor_id) WHERE sample_interval_s > 0
),
pairs AS (
  SELECT *, lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS later FROM arrivals
)
SELECT sensor_id, received_at AS silent_since, later AS silent_until FROM pairs
WHERE coalesce(later, (SELECT max(received_at) FROM readings)) - received_at > most * INTERVAL 1 SECOND
"""
