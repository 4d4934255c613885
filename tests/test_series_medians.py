"""Medians of many columns in one pass over the rows."""

from __future__ import annotations

import numpy as np
import pytest

from coldtrace.operators.robust import series_medians


@pytest.mark.parametrize("whole_rows", [100, 10])
def test_medians_of_short_and_long_series(spark, whole_rows):
    """Series of more than ``whole_rows`` rows are ranked in slices, with the same medians."""
    rng = np.random.default_rng(3)
    rows = [(s, float(v), None if i % 3 else float(v) ** 2, None) for s, n in (("A", 31), ("B", 8), ("C", 1)) for i, v in enumerate(rng.normal(size=n))]
    df = spark.createDataFrame(rows, "sensor_id string, x double, y double, empty double")
    got = {r.sensor_id: r for r in series_medians(df, ["x", "y", "empty"], whole_rows=whole_rows).collect()}
    assert sorted(got) == ["A", "B", "C"]
    for sensor, row in got.items():
        for column, place in (("x", 1), ("y", 2)):
            values = np.array([r[place] for r in rows if r[0] == sensor and r[place] is not None])
            median = np.median(values)
            assert row[f"{column}_median"] == pytest.approx(median)
            assert row[f"{column}_mad"] == pytest.approx(max(np.median(np.abs(values - median)), 1e-9))
        assert row.empty_median is None and row.empty_mad is None
