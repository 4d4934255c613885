"""Periods out of range, the neighbours that saw them, and the wear outlook, on made-up readings."""

from __future__ import annotations

import pytest

from helpers import frame, reading
from coldtrace.operators import excursions, wear
from coldtrace.operators.series import SeriesSpec, series_rows

LIMITS = "limit_id long, sensor_id string, channel string, low double, high double"


def checked(spark, rows, spec=SeriesSpec()):
    places = [("A", "F", "Z1"), ("B", "F", "Z1"), ("C", "F", "Z1"), ("D", "F", "Z2")]
    sensors = spark.createDataFrame(places, "sensor_id string, facility string, zone string")
    limits = spark.createDataFrame([(1, None, "temperature_c", None, -12.0), (2, "C", "temperature_c", None, 0.0)], LIMITS)
    found = excursions.cross_check(series_rows(frame(spark, rows)), sensors, limits, spec=spec)
    return {(r.sensor_id, r.first_reading_id): (r.n_points, r.n_reporting, r.n_confirming) for r in found.collect()}


def test_neighbours_within_fifteen_minutes(spark):
    rows = [reading(1, "A", 100, -5.0), reading(2, "A", 110, -5.0), reading(3, "A", 120, -18.0), reading(4, "A", 130, -5.0)]
    rows += [reading(10, "B", 85, -5.0), reading(11, "B", 146, -18.0)]  # exactly 15 minutes before, then 16 after
    rows += [reading(20, "C", 112, -5.0)]  # reports, but its own limit is higher
    rows += [reading(30, "D", 110, -5.0), reading(40, "X", 110, -5.0)]  # another zone, and not registered
    assert checked(spark, rows) == {("A", 1): (2, 2, 1), ("A", 4): (1, 0, 0), ("B", 10): (1, 1, 1), ("D", 30): (1, 0, 0)}


def test_missing_values_end_an_excursion_and_are_no_report(spark):
    gap = [reading(i, "A", 10 * i, -5.0) for i in range(6)]
    gap[3]["temperature_c"] = None
    gap[3]["humidity_pct"] = float("nan")
    silent = reading(20, "B", 20, None)
    assert checked(spark, [*gap, silent]) == {("A", 0): (3, 0, 0), ("A", 4): (2, 0, 0)}


def test_long_windows_count_each_neighbour_once(spark):
    rows = [reading(i, "A", 60 * i, -5.0) for i in range(80)]
    rows += [reading(1000 + i, "B", 500 * i, -5.0) for i in range(8)]
    found = checked(spark, rows, SeriesSpec(chunk_rows=16))
    assert found["A", 0] == (80, 1, 1) and found["B", 1000] == (8, 1, 1) and len(found) == 2


@pytest.mark.parametrize(("per_day", "high", "left"), [(0.1, 5.0, 11.0), (-0.1, 5.0, None), (0.1, 3.0, 0.0), (0.1, None, None)])
def test_days_until_a_rising_channel_reaches_its_limit(spark, per_day, high, left):
    rows = []
    for day in range(10):
        for i in range(5):  # one burst a day doesn't move the median
            level = 50.0 if i == day % 5 else 3.0 + per_day * day
            rows.append(reading(10 * day + i, "A", 1440 * day + i, compressor_vibration_mms=level))
    rows.append(reading(999, "B", 0, compressor_vibration_mms=2.0))
    limits = spark.createDataFrame([(1, None, "compressor_vibration_mms", None, high)], LIMITS)
    found = {r.sensor_id: r for r in wear.limit_forecast(series_rows(frame(spark, rows)), limits).collect()}
    assert found["A"].n_days == 10 and found["A"].slope_per_day == pytest.approx(per_day)
    assert found["A"].level_now == pytest.approx(3.0 + 9 * per_day)
    assert found["A"].days_to_limit == (None if left is None else pytest.approx(left))
    assert (found["B"].n_days, found["B"].slope_per_day, found["B"].level_now, found["B"].days_to_limit) == (1, None, None, None)


