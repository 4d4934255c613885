"""DuckDB statements of what the statistical ensemble and the feature jobs return."""

from coldtrace.plans.sql_common import CHANNEL_NAMES, LONG_CTE, SERIES_CTE
from coldtrace.plans.windows_sql import DRIFT_CTES

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in CHANNEL_NAMES)
_Z = ",\n    ".join(
    f"CASE WHEN count({c}) OVER w8 >= 3 THEN ({c} - avg({c}) OVER w8) / nullif(stddev_samp({c}) OVER w8, 0) END AS z_{c}"
    for c in CHANNEL_NAMES
)
_Z_FLAGS = ",\n    ".join(f"coalesce(abs(z_{c}) > 3.0, false)::INTEGER AS flag_{c}_zscore" for c in CHANNEL_NAMES)

# Detector names in explanation order.
STATISTICAL_NAMES = [
    "duplicate_timestamp",
    "missing_data",
    "temperature_flatline",
    "pressure_drift",
    "vibration_drift",
    "co2_drift",
] + [f"{c}_zscore" for c in CHANNEL_NAMES]

_PREDICTED = " OR ".join(f"flag_{n} = 1" for n in STATISTICAL_NAMES)
_EXPLAINED = ", ".join(f"CASE WHEN flag_{n} = 1 THEN '{n}' END" for n in STATISTICAL_NAMES)

# Every series row with channels, door, position and the 13 flags, their OR and explanation.
STATISTICAL_CTES = f"""{SERIES_CTE}, {DRIFT_CTES},
scored AS (
  SELECT *,
    (count(*) OVER (PARTITION BY sensor_id, ts) > 1)::INTEGER AS flag_duplicate_timestamp,
    ({_ANY_NULL})::INTEGER AS flag_missing_data,
    CASE WHEN count(temperature_c) OVER w4 = 4 THEN stddev_samp(temperature_c) OVER w4 END AS flatline_std,
    {_Z}
  FROM drift
  WINDOW w4 AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
    w8 AS (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
),
flagged AS (
  SELECT *,
    coalesce(flatline_std < 1e-6, false)::INTEGER AS flag_temperature_flatline,
    {_Z_FLAGS}
  FROM scored
),
stat AS MATERIALIZED (
  SELECT *, ({_PREDICTED})::INTEGER AS predicted_anomaly, concat_ws(', ', {_EXPLAINED}) AS flagged_by
  FROM flagged
)"""

STATISTICAL_FLAGS_SQL = f"""
WITH {STATISTICAL_CTES}
SELECT reading_id, sensor_id, ts, {", ".join(f"flag_{n}" for n in STATISTICAL_NAMES)},
  predicted_anomaly, flagged_by
FROM stat
"""

_FEATURES = CHANNEL_NAMES + ["door_status"]
_FEATURE_LONG = "\n  UNION ALL ".join(
    f"SELECT sensor_id, '{f}' AS feature, {f}::DOUBLE AS v FROM series" for f in _FEATURES
)

IMPUTE_CTES = f"""{SERIES_CTE},
feature_long AS ({_FEATURE_LONG}),
medians AS (SELECT sensor_id, feature, median(v) AS m FROM feature_long GROUP BY ALL),
imputed AS MATERIALIZED (
  SELECT s.reading_id, s.sensor_id, s.ts,
    {", ".join(f"coalesce(s.{f}::DOUBLE, (SELECT m FROM medians x WHERE x.sensor_id = s.sensor_id AND x.feature = '{f}')) AS {f}" for f in _FEATURES)}
  FROM series s
)"""

IMPUTE_MEDIAN_SQL = f"""
WITH {IMPUTE_CTES}
SELECT * FROM imputed
"""

STANDARD_SCALE_SQL = f"""
WITH {IMPUTE_CTES},
st AS (
  SELECT sensor_id, {", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in _FEATURES)}
  FROM imputed GROUP BY sensor_id
)
SELECT i.reading_id, i.sensor_id, i.ts,
  {", ".join(f"CASE WHEN i.{f} IS NULL THEN NULL WHEN st.s_{f} = 0 THEN 0.0 ELSE (i.{f} - st.m_{f}) / st.s_{f} END AS {f}" for f in _FEATURES)}
FROM imputed i JOIN st USING (sensor_id)
"""
