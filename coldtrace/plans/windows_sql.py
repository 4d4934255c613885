"""DuckDB statements of what the rolling, robust, contextual and grid jobs return."""

from coldtrace.plans.sql_common import (
    CHANNEL_NAMES,
    LIMITS_CTES,
    LONG_CTE,
    SERIES_CTE,
    effective_limit_columns,
    long_cte,
)

_W8 = "(PARTITION BY sensor_id, channel ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)"

ROLLING_STATS_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE}
SELECT reading_id, sensor_id, ts, channel, value,
  CASE WHEN count(value) OVER w >= 3 THEN avg(value) OVER w END AS roll_mean,
  CASE WHEN count(value) OVER w >= 3 THEN stddev_samp(value) OVER w END AS roll_std
FROM long
WINDOW w AS {_W8}
"""

ROLLING_ZSCORE_FLAGS_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE},
z AS (
  SELECT reading_id, sensor_id, ts, channel,
    CASE WHEN count(value) OVER w >= 3
      THEN (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) END AS z
  FROM long
  WINDOW w AS {_W8}
)
SELECT reading_id, sensor_id, ts, channel, z, coalesce(abs(z) > 3.0, false)::INTEGER AS flag FROM z
"""

LEAVE_ONE_OUT_ZSCORE_FLAGS_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE},
frames AS (
  SELECT reading_id, sensor_id, ts, channel, value, pos,
    list(struct_pack(p := pos, v := value)) OVER w AS frame
  FROM long
  WINDOW w AS {_W8}
),
others AS (
  SELECT *, list_transform(list_filter(frame, lambda e: e.p <> pos AND e.v IS NOT NULL), lambda e: e.v) AS vs
  FROM frames
),
z AS (
  SELECT reading_id, sensor_id, ts, channel,
    CASE WHEN len(vs) >= 3
      THEN (value - list_avg(vs)) / nullif(list_stddev_samp(vs), 0) END AS z
  FROM others
)
SELECT reading_id, sensor_id, ts, channel, z, coalesce(abs(z) > 3.0, false)::INTEGER AS flag FROM z
"""

FLAG_FLATLINE_SQL = f"""
WITH {SERIES_CTE},
f AS (
  SELECT reading_id, sensor_id, ts,
    CASE WHEN count(temperature_c) OVER w = 4 THEN stddev_samp(temperature_c) OVER w END AS flatline_std
  FROM series
  WINDOW w AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT reading_id, sensor_id, ts, flatline_std,
  coalesce(flatline_std < 1e-6, false)::INTEGER AS flag_temperature_flatline
FROM f
"""

_DRIFT = ["refrigerant_pressure_psi", "compressor_vibration_mms", "co2_level_ppm"]
_W12 = "(PARTITION BY sensor_id, channel ORDER BY pos ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"

ROLLING_SLOPE_SQL = f"""
WITH {SERIES_CTE}, {long_cte("long", "series", _DRIFT)}
SELECT reading_id, sensor_id, ts, channel,
  CASE WHEN count(value) OVER w = 12 THEN regr_slope(value, pos) OVER w END AS slope
FROM long
WINDOW w AS {_W12}
"""

FLAG_JUMPS_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE},
d AS (
  SELECT reading_id, sensor_id, ts, channel,
    value - lag(value) OVER w AS delta_prev,
    lead(value) OVER w - value AS delta_next
  FROM long
  WINDOW w AS (PARTITION BY sensor_id, channel ORDER BY pos)
),
sd AS (SELECT sensor_id, channel, stddev_samp(delta_prev) AS sd FROM d GROUP BY sensor_id, channel)
SELECT reading_id, sensor_id, ts, channel, delta_prev, delta_next,
  coalesce(abs(delta_prev) > 3 * sd OR abs(delta_next) > 3 * sd, false)::INTEGER AS flag
FROM d JOIN sd USING (sensor_id, channel)
"""

_MEDIAN_MAD_CTES = """med AS (
  SELECT sensor_id, channel, count(value) AS n_values, median(value) AS median FROM long GROUP BY sensor_id, channel
),
mad AS (
  SELECT l.sensor_id, l.channel, median(abs(l.value - m.median)) AS mad
  FROM long l JOIN med m USING (sensor_id, channel) GROUP BY l.sensor_id, l.channel
),
stats AS (
  SELECT sensor_id, channel, n_values, median,
    CASE WHEN mad IS NOT NULL THEN greatest(mad, 1e-9) END AS mad
  FROM med JOIN mad USING (sensor_id, channel)
)"""

MEDIAN_MAD_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE}, {_MEDIAN_MAD_CTES}
SELECT sensor_id, channel, n_values::BIGINT AS n_values, median, mad FROM stats
"""

ROBUST_ZSCORE_FLAGS_SQL = f"""
WITH {SERIES_CTE}, {LONG_CTE}, {_MEDIAN_MAD_CTES},
z AS (
  SELECT reading_id, sensor_id, ts, channel, 0.6745 * (value - median) / mad AS robust_z
  FROM long JOIN stats USING (sensor_id, channel)
)
SELECT reading_id, sensor_id, ts, channel, robust_z, coalesce(abs(robust_z) > 3.0, false)::INTEGER AS flag FROM z
"""

_SLOPE_COLS = ",\n    ".join(
    f"CASE WHEN count({c}) OVER w12 = 12 THEN regr_slope({c}, pos) OVER w12 END AS slope_{s}"
    for c, s in zip(_DRIFT, ["pressure", "vibration", "co2"])
)

# Drift flags per series row: robust z of each trailing slope against the series' own slopes.
DRIFT_CTES = f"""sloped AS MATERIALIZED (
  SELECT *,
    {_SLOPE_COLS}
  FROM series
  WINDOW w12 AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
slope_long AS (
  SELECT sensor_id, 'pressure' AS ch, slope_pressure AS s FROM sloped
  UNION ALL SELECT sensor_id, 'vibration', slope_vibration FROM sloped
  UNION ALL SELECT sensor_id, 'co2', slope_co2 FROM sloped
),
slope_med AS (SELECT sensor_id, ch, median(s) AS m FROM slope_long WHERE s IS NOT NULL GROUP BY sensor_id, ch),
slope_stats AS (
  SELECT l.sensor_id, l.ch, m.m, greatest(median(abs(l.s - m.m)), 1e-9) AS mad
  FROM slope_long l JOIN slope_med m USING (sensor_id, ch) WHERE l.s IS NOT NULL
  GROUP BY l.sensor_id, l.ch, m.m
),
drift AS (
  SELECT x.*,
    coalesce(abs(0.6745 * (x.slope_pressure - p.m) / p.mad) > 3.0, false)::INTEGER AS flag_pressure_drift,
    coalesce(abs(0.6745 * (x.slope_vibration - v.m) / v.mad) > 3.0, false)::INTEGER AS flag_vibration_drift,
    coalesce(abs(0.6745 * (x.slope_co2 - c.m) / c.mad) > 3.0, false)::INTEGER AS flag_co2_drift
  FROM sloped x
  LEFT JOIN slope_stats p ON p.sensor_id = x.sensor_id AND p.ch = 'pressure'
  LEFT JOIN slope_stats v ON v.sensor_id = x.sensor_id AND v.ch = 'vibration'
  LEFT JOIN slope_stats c ON c.sensor_id = x.sensor_id AND c.ch = 'co2'
)"""

FLAG_DRIFT_SQL = f"""
WITH {SERIES_CTE}, {DRIFT_CTES}
SELECT reading_id, sensor_id, ts, slope_pressure, slope_vibration, slope_co2,
  flag_pressure_drift, flag_vibration_drift, flag_co2_drift
FROM drift
"""

_RAW_LONG = "\n  UNION ALL ".join(
    f"SELECT reading_id, sensor_id, ts, '{c}' AS channel, {c} AS value FROM readings WHERE NOT coalesce(isnan({c}), true)"
    for c in CHANNEL_NAMES
)

FLAG_OUT_OF_RANGE_SQL = f"""
WITH {LIMITS_CTES},
vals AS (
  {_RAW_LONG}
),
lim AS (
  SELECT v.*, {effective_limit_columns("v")}
  FROM vals v
  LEFT JOIN own_limits o ON o.sensor_id = v.sensor_id AND o.channel = v.channel
  LEFT JOIN default_limits d ON d.channel = v.channel
)
SELECT reading_id, sensor_id, ts, channel, value, low, high, limit_id FROM lim
WHERE limit_id IS NOT NULL AND ((low IS NOT NULL AND value < low) OR (high IS NOT NULL AND value > high))
"""


def _contextual(context: str, expr: str) -> str:
    long = long_cte("long", "ctx", extra=f", {context}")
    return f"""
WITH {SERIES_CTE},
ctx AS (SELECT *, {expr} AS {context} FROM series),
{long},
g AS (
  SELECT sensor_id, {context}, channel, avg(value) AS m, stddev_samp(value) AS s
  FROM long WHERE {context} IS NOT NULL GROUP BY sensor_id, {context}, channel
),
z AS (
  SELECT l.reading_id, l.sensor_id, l.ts, l.{context}, l.channel, (l.value - g.m) / nullif(g.s, 0) AS z
  FROM long l LEFT JOIN g ON g.sensor_id = l.sensor_id AND g.{context} = l.{context} AND g.channel = l.channel
)
SELECT reading_id, sensor_id, ts, {context}, channel, z, coalesce(abs(z) > 3.0, false)::INTEGER AS flag FROM z
"""


FLAG_CONTEXTUAL_DOOR_SQL = _contextual("door_status", "door_status")
FLAG_CONTEXTUAL_HOUR_SQL = _contextual("hour_of_day", "hour(ts)::INTEGER")

_CORR_CHANNELS = ["temperature_c", "humidity_pct", "co2_level_ppm", "power_consumption_kwh"]

CONTEXT_CORRELATION_SQL = f"""
WITH {SERIES_CTE}, {long_cte("long", "series", _CORR_CHANNELS, extra=", door_status::DOUBLE AS door")},
pairs AS (SELECT sensor_id, channel, door, value FROM long WHERE door IS NOT NULL AND value IS NOT NULL),
g AS (
  SELECT sensor_id, channel, count(*) AS n_pairs, covar_samp(door, value) AS c,
    stddev_samp(door) AS sd, stddev_samp(value) AS sx
  FROM pairs GROUP BY sensor_id, channel
),
allg AS (SELECT DISTINCT sensor_id, channel FROM long)
SELECT a.sensor_id, a.channel, coalesce(g.n_pairs, 0)::BIGINT AS n_pairs,
  CASE WHEN g.n_pairs >= 2 AND g.sd <> 0 AND g.sx <> 0 THEN g.c / (g.sd * g.sx) END AS correlation
FROM allg a LEFT JOIN g USING (sensor_id, channel)
"""


def _baseline(bucket: str, expr: str) -> str:
    return f"""
WITH {SERIES_CTE}, {long_cte("long", "series", extra=f", {expr} AS {bucket}")}
SELECT sensor_id, {bucket}, channel, count(value)::BIGINT AS n, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM long GROUP BY sensor_id, {bucket}, channel
"""


BASELINE_STATS_HOURLY_SQL = _baseline("hour_start", "date_trunc('hour', ts)")
HOUR_OF_DAY_PROFILE_SQL = _baseline("hour_of_day", "hour(ts)::INTEGER")

_MEANS = ",\n    ".join(f"avg({c}) AS {c}" for c in CHANNEL_NAMES)

GRID_CTES = f"""filled AS (
  SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, count(*) AS n_rows,
    {_MEANS}
  FROM series GROUP BY ALL
),
span AS (SELECT sensor_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM filled GROUP BY sensor_id),
grid AS MATERIALIZED (
  SELECT s.sensor_id, g.bucket_start, coalesce(f.n_rows, 0)::BIGINT AS n_rows,
    {", ".join(f"f.{c}" for c in CHANNEL_NAMES)}
  FROM span s
  CROSS JOIN LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 15 MINUTE)) AS bucket_start) g
  LEFT JOIN filled f ON f.sensor_id = s.sensor_id AND f.bucket_start = g.bucket_start
)"""

RESAMPLE_GRID_SQL = f"""
WITH {SERIES_CTE}, {GRID_CTES}
SELECT * FROM grid
"""

_DECOMPOSED = ["refrigerant_pressure_psi", "compressor_vibration_mms"]

DECOMPOSITION_CTES = f"""glong AS MATERIALIZED (
  {" UNION ALL ".join(f"SELECT sensor_id, bucket_start, '{c}' AS channel, {c} AS value FROM grid" for c in _DECOMPOSED)}
),
trended AS (
  SELECT *,
    CASE WHEN count(value) OVER w = 97
      THEN (sum(value) OVER w - (lag(value, 48) OVER o + lead(value, 48) OVER o) / 2) / 96 END AS trend,
    ((hour(bucket_start) * 60 + minute(bucket_start)) // 15)::INTEGER AS slot
  FROM glong
  WINDOW o AS (PARTITION BY sensor_id, channel ORDER BY bucket_start),
    w AS (PARTITION BY sensor_id, channel ORDER BY bucket_start ROWS BETWEEN 48 PRECEDING AND 48 FOLLOWING)
),
slot_means AS (
  SELECT sensor_id, channel, slot, avg(CASE WHEN value IS NOT NULL AND trend IS NOT NULL THEN value - trend END) AS sm
  FROM trended GROUP BY ALL
),
centre AS (SELECT sensor_id, channel, avg(sm) AS c FROM slot_means GROUP BY ALL),
decomposed AS MATERIALIZED (
  SELECT t.sensor_id, t.bucket_start, t.channel, t.value, t.trend, s.sm - c.c AS seasonal,
    t.value - t.trend - (s.sm - c.c) AS residual
  FROM trended t
  JOIN slot_means s USING (sensor_id, channel, slot)
  JOIN centre c USING (sensor_id, channel)
)"""

CLASSICAL_DECOMPOSITION_SQL = f"""
WITH {SERIES_CTE}, {GRID_CTES}, {DECOMPOSITION_CTES}
SELECT * FROM decomposed
"""

TREND_DRIFT_ON_DECOMPOSITION_SQL = f"""
WITH {SERIES_CTE}, {GRID_CTES}, {DECOMPOSITION_CTES},
idx AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, channel ORDER BY bucket_start) - 1 AS i FROM decomposed
),
sl AS (
  SELECT sensor_id, bucket_start, channel,
    CASE WHEN count(trend) OVER w = 12 THEN regr_slope(trend, i) OVER w END AS trend_slope
  FROM idx
  WINDOW w AS (PARTITION BY sensor_id, channel ORDER BY i ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
m AS (SELECT sensor_id, channel, median(trend_slope) AS med FROM sl WHERE trend_slope IS NOT NULL GROUP BY ALL),
st AS (
  SELECT s.sensor_id, s.channel, m.med, greatest(median(abs(s.trend_slope - m.med)), 1e-9) AS mad
  FROM sl s JOIN m USING (sensor_id, channel) WHERE s.trend_slope IS NOT NULL GROUP BY ALL
),
z AS (
  SELECT sl.sensor_id, sl.bucket_start, sl.channel, sl.trend_slope,
    0.6745 * (sl.trend_slope - st.med) / st.mad AS robust_z
  FROM sl LEFT JOIN st USING (sensor_id, channel)
)
SELECT *, coalesce(abs(robust_z) > 3.0, false)::INTEGER AS flag FROM z
"""
