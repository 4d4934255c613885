"""DuckDB statements of what the episode and daily-health jobs return."""

from coldtrace.plans.evaluation_sql import runs_sql
from coldtrace.plans.sql_common import CHANNEL_NAMES, LIMITS_CTES, LONG_CTE, SERIES_CTE, effective_limit_columns

STUCK_SENSOR_EPISODES_SQL = f"""
WITH {SERIES_CTE},
{runs_sql("series", "temperature_c IS NOT NULL", "first(temperature_c) AS temperature_c",
          starts="temperature_c IS NOT NULL AND NOT coalesce(lag(temperature_c) OVER o = temperature_c, false)")}
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_points, temperature_c FROM runs WHERE n_points >= 4
"""

DOOR_OPEN_EPISODES_SQL = f"""
WITH {SERIES_CTE},
{runs_sql("series", "door_status = 1", "max(temperature_c) AS max_temperature_c")}
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_points, max_temperature_c FROM runs
"""

REFRIGERANT_LEAK_EPISODES_SQL = f"""
WITH {SERIES_CTE}, {LIMITS_CTES},
sensor_low AS (
  SELECT s.sensor_id, CASE WHEN o.limit_id IS NOT NULL THEN o.low ELSE d.low END AS low
  FROM (SELECT DISTINCT sensor_id FROM series) s
  LEFT JOIN own_limits o ON o.sensor_id = s.sensor_id AND o.channel = 'refrigerant_pressure_psi'
  LEFT JOIN default_limits d ON d.channel = 'refrigerant_pressure_psi'
),
with_low AS (SELECT s.*, l.low FROM series s LEFT JOIN sensor_low l USING (sensor_id)),
{runs_sql("with_low", "refrigerant_pressure_psi IS NOT NULL AND low IS NOT NULL AND refrigerant_pressure_psi < low",
          "min(refrigerant_pressure_psi) AS min_pressure, first(low) AS low")}
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_points, min_pressure, low FROM runs
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in CHANNEL_NAMES)

SENSOR_DAILY_HEALTH_SQL = f"""
WITH {SERIES_CTE},
f AS (
  SELECT *, ({_ANY_NULL})::INTEGER AS missing,
    coalesce(CASE WHEN count(temperature_c) OVER w = 4 THEN stddev_samp(temperature_c) OVER w END < 1e-6, false)::INTEGER AS flat
  FROM series
  WINDOW w AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
per_ts AS (
  SELECT sensor_id, ts, count(*) AS c, sum(missing) AS m, sum(flat) AS fl FROM f GROUP BY sensor_id, ts
)
SELECT sensor_id, ts::DATE AS day, sum(c)::BIGINT AS n_rows, sum(c - 1)::BIGINT AS n_duplicates,
  sum(m)::BIGINT AS n_missing, sum(fl)::BIGINT AS n_flatline, min(ts) AS first_ts, max(ts) AS last_ts
FROM per_ts GROUP BY sensor_id, ts::DATE
"""

CURATE_READINGS_SQL = f"""
SELECT DISTINCT ON (reading_id) reading_id, sensor_id, facility, ts,
  {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNEL_NAMES[:2])},
  door_status,
  {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNEL_NAMES[2:])},
  received_at
FROM readings
"""

EXCURSION_CROSS_CHECK_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE}, {LIMITS_CTES},
ranged AS (
  SELECT l.*, s.facility, s.zone,
    {effective_limit_columns("l")}
  FROM long l JOIN sensors s USING (sensor_id)
  LEFT JOIN own_limits o ON o.sensor_id = l.sensor_id AND o.channel = l.channel
  LEFT JOIN default_limits d ON d.channel = l.channel
),
judged AS (
  SELECT *, coalesce(value < low, false) OR coalesce(value > high, false) AS out FROM ranged
),
runs AS (
  SELECT *, pos - row_number() OVER (PARTITION BY sensor_id, channel ORDER BY pos) AS run FROM judged WHERE out
),
found AS (
  SELECT sensor_id, channel, facility, zone, arg_min(reading_id, pos) AS first_reading_id,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points
  FROM runs GROUP BY sensor_id, channel, facility, zone, run
)
SELECT f.sensor_id, f.channel, f.first_reading_id, f.start_ts, f.end_ts, f.n_points,
  count(DISTINCT j.sensor_id) AS n_reporting,
  count(DISTINCT CASE WHEN j.out THEN j.sensor_id END) AS n_confirming
FROM found f LEFT JOIN judged j
  ON j.facility = f.facility AND j.zone = f.zone AND j.channel = f.channel AND j.sensor_id <> f.sensor_id
  AND j.value IS NOT NULL AND j.ts BETWEEN f.start_ts - INTERVAL 15 MINUTE AND f.end_ts + INTERVAL 15 MINUTE
GROUP BY ALL
"""

BEARING_WEAR_FORECAST_SQL = f"""
WITH {SERIES_CTE}, {LIMITS_CTES},
levels AS (
  SELECT sensor_id, ts::DATE - DATE '2026-01-01' AS day, median(compressor_vibration_mms) AS level
  FROM series WHERE compressor_vibration_mms IS NOT NULL GROUP BY ALL
),
fits AS (
  SELECT sensor_id, count(*) AS n_days, CASE WHEN count(*) > 1 THEN regr_slope(level, day) END AS slope_per_day,
    avg(level) AS mean, max(day) - avg(day) AS since_middle
  FROM levels GROUP BY sensor_id
),
bounded AS (
  SELECT f.*, mean + slope_per_day * since_middle AS level_now, {effective_limit_columns("f")}
  FROM fits f
  LEFT JOIN own_limits o ON o.sensor_id = f.sensor_id AND o.channel = 'compressor_vibration_mms'
  LEFT JOIN default_limits d ON d.channel = 'compressor_vibration_mms'
)
SELECT sensor_id, n_days, level_now, slope_per_day, high,
  CASE WHEN level_now >= high THEN 0 WHEN slope_per_day > 1e-9 THEN (high - level_now) / slope_per_day END AS days_to_limit
FROM bounded
"""
