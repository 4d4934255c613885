"""Shared SQL pieces for the DuckDB statements that state what the jobs return.

The statements read the tables as views under their own names. They are written for
clarity, not speed: whole-series windows, exact medians and plain joins.
"""

# The seven channels, in reporting order.
CHANNEL_NAMES = [
    "temperature_c",
    "humidity_pct",
    "power_consumption_kwh",
    "co2_level_ppm",
    "compressor_vibration_mms",
    "airflow_ms",
    "refrigerant_pressure_psi",
]

_NO_NAN = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHANNEL_NAMES)

# Series rows: ts required, NaN as NULL, position in (ts, reading_id) order per sensor.
SERIES_CTE = f"""series AS MATERIALIZED (
  SELECT reading_id, sensor_id, facility, ts,
    {_NO_NAN},
    door_status,
    row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) - 1 AS pos
  FROM readings
  WHERE ts IS NOT NULL
)"""


def long_cte(name: str, source: str, channels=CHANNEL_NAMES, extra: str = "") -> str:
    """One row per source row and channel with the channel's value."""
    parts = [
        f"SELECT reading_id, sensor_id, ts, pos{extra}, '{c}' AS channel, {c} AS value FROM {source}"
        for c in channels
    ]
    return f"{name} AS MATERIALIZED (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


LONG_CTE = long_cte("long", "series")

# First label per (sensor_id, ts): lowest label_id, null is_anomaly as 0.
LABELS_FIRST_CTE = """labels_first AS (
  SELECT sensor_id, ts, label_id, coalesce(is_anomaly, 0)::INTEGER AS is_anomaly, anomaly_type
  FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY label_id) AS rn
    FROM reading_labels
  )
  WHERE rn = 1
)"""

# Effective limit per (sensor, channel): own latest row, else the latest default.
LIMITS_CTES = """own_limits AS (
  SELECT sensor_id, channel, low, high, limit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, channel ORDER BY limit_id DESC) AS rn
    FROM channel_limits WHERE sensor_id IS NOT NULL
  ) WHERE rn = 1
),
default_limits AS (
  SELECT channel, low, high, limit_id FROM (
    SELECT *, row_number() OVER (PARTITION BY channel ORDER BY limit_id DESC) AS rn
    FROM channel_limits WHERE sensor_id IS NULL
  ) WHERE rn = 1
)"""


def effective_limit_columns(row: str, own: str = "o", dflt: str = "d") -> str:
    """low, high and limit_id for a row joined to own and default limits."""
    return ",\n    ".join(
        f"CASE WHEN {own}.limit_id IS NOT NULL THEN {own}.{c} ELSE {dflt}.{c} END AS {c}"
        for c in ("low", "high", "limit_id")
    )
