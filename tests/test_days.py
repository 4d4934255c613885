"""Daily exposure, unlike days and alert reasons on made-up readings with hand-worked results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from coldtrace.operators import exposure, reasons, similar_days
from coldtrace.operators.series import series_rows
from coldtrace.schema import CHANNELS
from helpers import BASE, frame, reading

DAY = BASE.date()
LIMITS = "limit_id long, sensor_id string, channel string, low double, high double"


def exposed(spark, readings, high=-15.0):
    sensors = spark.createDataFrame([("S1", "Site", "Z01")], "sensor_id string, facility string, zone string")
    limits = spark.createDataFrame([(1, None, "temperature_c", None, high)], LIMITS)
    rows = exposure.daily_exposure(series_rows(frame(spark, readings)), sensors, limits).collect()
    return {r.day: (r.covered_min, r.warm_min, r.longest_warm_min, r.degree_hours) for r in rows}


def test_exposure_splits_at_midnight_and_leaves_gaps_out(spark):
    readings = [
        reading(1, minute=0),
        reading(2, minute=30, temp=-13.0),
        reading(3, minute=45, temp=-12.0),
        reading(3, minute=45, temp=-12.0),  # delivered twice
        reading(4, minute=60, temp=-18.0),
        reading(5, minute=300, temp=-14.0),  # after a gap of four hours; holds for one
        reading(6, minute=1420, temp=-10.0),  # holds past midnight
        reading(7, minute=1450, temp=-20.0),
        reading(8, minute=1460, temp=-5.0),  # the last one holds for no time
        reading(9, sensor="unregistered", minute=10),
        reading(10, minute=1455, temp=float("nan")),
    ]
    got = exposed(spark, readings)
    # 30 cold, 30 warm, 60 cold, 60 warm, then 20 warm before midnight.
    assert got[DAY] == pytest.approx((200, 110, 60, (2 * 15 + 3 * 15 + 1 * 60 + 5 * 20) / 60))
    assert got[DAY + dt.timedelta(days=1)] == pytest.approx((20, 10, 10, 5 * 10 / 60))
    assert len(got) == 2


def test_exposure_without_limit_warm_time_or_rows(spark):
    two = [reading(1, minute=0), reading(2, minute=0, temp=-10.0), reading(3, minute=15)]
    assert exposed(spark, two, high=None)[DAY] == (15, None, None, None)
    assert exposed(spark, two)[DAY] == (15, 15, 15, pytest.approx(0.25))  # the mean of both, -14
    assert exposed(spark, two, high=0.0)[DAY] == (15, 0, 0, 0)
    assert exposed(spark, []) == {} and exposed(spark, two[:1]) == {}


def test_unlike_day_stands_out(spark):
    """Four made-up days with one daily cycle; on the third the air flow stays low for hours."""
    at = np.arange(4 * 96)
    pdf = pd.DataFrame({c: 10 + np.sin(2 * np.pi * at / 96 + i) + at / 1e5 for i, c in enumerate(CHANNELS)})
    pdf["humidity_pct"] = 90.0
    pdf.loc[200:240, "airflow_ms"] -= 2
    pdf.insert(0, "sensor_id", "S")
    pdf.insert(1, "bucket_start", pd.Timestamp(BASE) + pd.to_timedelta(at * 15, unit="min"))
    pdf.loc[3 * 96 + 40 :, CHANNELS] = np.nan  # too little of the fourth day to compare
    schema = "sensor_id string, bucket_start timestamp_ntz, " + ", ".join(f"{c} double" for c in CHANNELS)
    grid = spark.createDataFrame(pdf, schema).replace(float("nan"), None)
    got = similar_days.unusual_days(grid).toPandas().sort_values("day").reset_index(drop=True)
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    assert got.day.tolist() == days
    assert got.nearest_day.tolist()[:2] == [days[1], days[0]]
    assert got.distance[2] > 10 * got.distance[0] and got.main_channel[2] == "airflow_ms"
    assert got.loc[3, ["nearest_day", "distance", "main_channel"]].isna().all()
