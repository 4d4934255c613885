"""DuckDB statements of what the evaluation jobs return."""

from coldtrace.plans.detection_sql import STATISTICAL_CTES, STATISTICAL_NAMES
from coldtrace.plans.sql_common import LABELS_FIRST_CTE

# Statistical rows joined to the first label; unmatched rows are normal.
EVALUATED_CTES = f"""{STATISTICAL_CTES}, {LABELS_FIRST_CTE},
evald AS MATERIALIZED (
  SELECT s.*, coalesce(l.is_anomaly, 0)::INTEGER AS is_anomaly, l.anomaly_type
  FROM stat s LEFT JOIN labels_first l ON l.sensor_id = s.sensor_id AND l.ts = s.ts
),
cells AS (
  SELECT
    count(*) FILTER (WHERE is_anomaly = 1 AND predicted_anomaly = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE is_anomaly = 0 AND predicted_anomaly = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE is_anomaly = 1 AND predicted_anomaly = 0)::BIGINT AS fn,
    count(*) FILTER (WHERE is_anomaly = 0 AND predicted_anomaly = 0)::BIGINT AS tn
  FROM evald
),
exploded AS MATERIALIZED (
  SELECT reading_id, sensor_id, ts, unnest(string_split(coalesce(anomaly_type, 'unknown'), '|')) AS single_type,
    predicted_anomaly, {", ".join(f"flag_{n}" for n in STATISTICAL_NAMES)}
  FROM evald WHERE is_anomaly = 1
)"""


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END"


def _rate(caught: str, total: str) -> str:
    return f"round_even(({caught})::DOUBLE / ({total}) * 1000, 0) / 10"


ATTACH_LABELS_SQL = f"""
WITH {EVALUATED_CTES}
SELECT reading_id, sensor_id, ts, predicted_anomaly, flagged_by, is_anomaly, anomaly_type FROM evald
"""

CONFUSION_MATRIX_SQL = f"""
WITH {EVALUATED_CTES}
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM cells
UNION ALL SELECT 0, 1, fp FROM cells
UNION ALL SELECT 1, 0, fn FROM cells
UNION ALL SELECT 1, 1, tp FROM cells
"""

PRECISION_RECALL_F1_SQL = f"""
WITH {EVALUATED_CTES}
SELECT tp, fp, fn, tn, {_ratio("tp", "tp + fp")} AS precision, {_ratio("tp", "tp + fn")} AS recall,
  {_ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM cells
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {EVALUATED_CTES},
m AS (
  SELECT *, tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS total,
    {_ratio("tn", "tn + fn")} AS p0, {_ratio("tn", "tn + fp")} AS r0, {_ratio("2 * tn", "2 * tn + fn + fp")} AS f0,
    {_ratio("tp", "tp + fp")} AS p1, {_ratio("tp", "tp + fn")} AS r1, {_ratio("2 * tp", "2 * tp + fp + fn")} AS f1
  FROM cells
)
SELECT 'Normal' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT 'Anomaly', p1, r1, f1, s1 FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, {_ratio("tp + tn", "total")}, total FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM m
UNION ALL SELECT 'weighted avg', {_ratio("p0 * s0 + p1 * s1", "total")}, {_ratio("r0 * s0 + r1 * s1", "total")},
  {_ratio("f0 * s0 + f1 * s1", "total")}, total FROM m
"""

EXPLODE_ANOMALY_TYPES_SQL = f"""
WITH {EVALUATED_CTES}
SELECT reading_id, sensor_id, ts, single_type, predicted_anomaly FROM exploded
"""

RECALL_BY_TYPE_SQL = f"""
WITH {EVALUATED_CTES},
g AS (
  SELECT single_type, count(*) AS total_points, count(*) FILTER (WHERE predicted_anomaly = 1) AS caught
  FROM exploded GROUP BY single_type
)
SELECT single_type, total_points::BIGINT AS total_points, caught::BIGINT AS caught,
  (total_points - caught)::BIGINT AS missed, {_rate("caught", "total_points")} AS catch_rate_pct
FROM g
"""

FALSE_POSITIVES_SQL = f"""
WITH {EVALUATED_CTES}
SELECT reading_id, sensor_id, ts, flagged_by FROM evald WHERE is_anomaly = 0 AND predicted_anomaly = 1
"""

MISSED_ANOMALIES_SQL = f"""
WITH {EVALUATED_CTES}
SELECT reading_id, sensor_id, ts, coalesce(anomaly_type, 'unknown') AS anomaly_type
FROM evald WHERE is_anomaly = 1 AND predicted_anomaly = 0
"""

_OVERLAY = ["temperature_c", "refrigerant_pressure_psi", "compressor_vibration_mms", "power_consumption_kwh"]

OVERLAY_SERIES_SQL = f"""
WITH {EVALUATED_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT reading_id, sensor_id, ts, '{c}' AS channel, {c} AS value, is_anomaly, predicted_anomaly FROM evald"
    for c in _OVERLAY
)

_DETECTOR_LONG = "\n  UNION ALL ".join(
    f"SELECT rid, is_anomaly, '{n}' AS detector, flag_{n} AS fired FROM ev" for n in STATISTICAL_NAMES
)

COMPARE_DETECTORS_SQL = f"""
WITH {EVALUATED_CTES},
ev AS (SELECT row_number() OVER () AS rid, * FROM evald),
dl AS MATERIALIZED (
  SELECT d.*, f.family FROM ({_DETECTOR_LONG}) d LEFT JOIN detector_families f ON f.detector = d.detector
),
per_detector AS (
  SELECT 'detector' AS level, detector AS name, family,
    count(*) FILTER (WHERE is_anomaly = 1 AND fired = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE is_anomaly = 0 AND fired = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE is_anomaly = 1 AND fired = 0)::BIGINT AS fn
  FROM dl GROUP BY detector, family
),
fam_rows AS (SELECT rid, family, is_anomaly, max(fired) AS fired FROM dl WHERE family IS NOT NULL GROUP BY ALL),
per_family AS (
  SELECT 'family' AS level, family AS name, family,
    count(*) FILTER (WHERE is_anomaly = 1 AND fired = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE is_anomaly = 0 AND fired = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE is_anomaly = 1 AND fired = 0)::BIGINT AS fn
  FROM fam_rows GROUP BY family
),
both_levels AS (SELECT * FROM per_detector UNION ALL SELECT * FROM per_family)
SELECT level, name, family, tp, fp, fn, {_ratio("tp", "tp + fp")} AS precision, {_ratio("tp", "tp + fn")} AS recall,
  {_ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM both_levels
"""

_CATCH_LONG = "\n  UNION ALL ".join(
    f"SELECT single_type, '{n}' AS detector, flag_{n} AS fired FROM exploded" for n in STATISTICAL_NAMES
)

CATCHES_BY_DETECTOR_AND_TYPE_SQL = f"""
WITH {EVALUATED_CTES},
g AS (
  SELECT detector, single_type, count(*) AS total_points, count(*) FILTER (WHERE fired = 1) AS caught
  FROM ({_CATCH_LONG}) GROUP BY detector, single_type
)
SELECT detector, single_type, total_points::BIGINT AS total_points, caught::BIGINT AS caught,
  {_rate("caught", "total_points")} AS catch_rate_pct
FROM g
"""

PER_SENSOR_METRICS_SQL = f"""
WITH {EVALUATED_CTES},
c AS (
  SELECT sensor_id,
    count(*) FILTER (WHERE is_anomaly = 1 AND predicted_anomaly = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE is_anomaly = 0 AND predicted_anomaly = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE is_anomaly = 1 AND predicted_anomaly = 0)::BIGINT AS fn,
    count(*) FILTER (WHERE is_anomaly = 0 AND predicted_anomaly = 0)::BIGINT AS tn
  FROM evald GROUP BY sensor_id
)
SELECT sensor_id, tp, fp, fn, tn, {_ratio("tp", "tp + fp")} AS precision, {_ratio("tp", "tp + fn")} AS recall,
  {_ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM c
"""


def runs_sql(source: str, member: str, extra_aggs: str = "", starts: str | None = None) -> str:
    """Runs of consecutive rows (by pos per sensor) of ``source`` where ``member`` holds."""
    start_expr = starts or f"({member}) AND NOT coalesce(lag({member}) OVER o, false)"
    extra = f", {extra_aggs}" if extra_aggs else ""
    return f"""marked AS (
  SELECT *, coalesce({member}, false) AS _m, coalesce({start_expr}, false) AS _s
  FROM {source}
  WINDOW o AS (PARTITION BY sensor_id ORDER BY pos)
),
numbered AS (
  SELECT *, sum(_s::INTEGER) OVER (PARTITION BY sensor_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_id
  FROM marked
),
runs AS (
  SELECT sensor_id, arg_min(reading_id, pos) AS first_reading_id, arg_min(ts, pos) AS start_ts,
    arg_max(ts, pos) AS end_ts, count(*)::BIGINT AS n_points{extra}
  FROM numbered WHERE _m GROUP BY sensor_id, run_id
)"""


ANOMALY_INTERVALS_SQL = f"""
WITH {STATISTICAL_CTES}, {runs_sql("stat", "predicted_anomaly = 1")}
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_points FROM runs
"""

LABELLED_EPISODE_RECALL_SQL = f"""
WITH {EVALUATED_CTES},
{runs_sql("evald", "is_anomaly = 1",
          "list_sort(list_distinct(flatten(list(string_split(coalesce(anomaly_type, 'unknown'), '|'))))) AS types, "
          "count(*) FILTER (WHERE predicted_anomaly = 1)::BIGINT AS caught_points")}
SELECT sensor_id, first_reading_id, start_ts, end_ts, n_points, types, caught_points,
  (caught_points > 0)::INTEGER AS caught
FROM runs
"""
