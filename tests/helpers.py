"""Builders for small made-up readings used by unit tests."""

from __future__ import annotations

import datetime as dt

from coldtrace.schema import READINGS_SCHEMA

BASE = dt.datetime(2026, 7, 1)


def reading(rid, sensor="S1", minute=None, temp=-18.0, **kw):
    """One made-up reading; channels default to steady freezer values."""
    ts = kw.pop("ts", BASE + dt.timedelta(minutes=15 * rid if minute is None else minute))
    row = {
        "reading_id": rid,
        "sensor_id": sensor,
        "facility": kw.pop("facility", "Test Facility"),
        "ts": ts,
        "temperature_c": temp,
        "humidity_pct": 90.0,
        "door_status": 0,
        "power_consumption_kwh": 3.2,
        "co2_level_ppm": 550.0,
        "compressor_vibration_mms": 2.8,
        "airflow_ms": 2.2,
        "refrigerant_pressure_psi": 28.0,
        "received_at": ts,
    }
    row.update(kw)
    return row


def frame(spark, rows):
    cols = [f.name for f in READINGS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], READINGS_SCHEMA)
