"""Row positions, bounded frames and runs: exact at chunk boundaries, per series, and on the
edge cases the detectors depend on."""

from __future__ import annotations

import contextlib
import io
import math

import numpy as np
from pyspark.sql import functions as F

from helpers import frame, reading
from coldtrace.operators import ensemble, episodes, rolling
from coldtrace.operators.series import SeriesSpec, number_rows, series_rows

TINY = SeriesSpec(chunk_rows=16, bucket="15 minutes")


def noisy_rows(n=90, sensors=("A", "B")):
    rng = np.random.default_rng(7)
    rows = []
    rid = 0
    for s in sensors:
        for i in range(n):
            temp = -18.0 if 30 <= i < 40 else float(np.round(-18 + rng.normal(0, 0.3), 2))
            pressure = 28.0 - (0.5 * (i - 50) if 50 <= i < 70 else 0.0) + float(np.round(rng.normal(0, 0.05), 3))
            rows.append(reading(rid, sensor=s, minute=15 * i, temp=temp, refrigerant_pressure_psi=pressure,
                                door_status=1 if 10 <= i < 14 else 0))
            rid += 1
    rows.append(dict(rows[5]))  # an exact re-delivery
    rows.append(reading(10_000, sensor="A", minute=15 * 20, temp=-17.0))  # a second reading at one ts
    return rows


def test_positions_are_dense_per_series(spark):
    df = series_rows(frame(spark, noisy_rows()))
    numbered = number_rows(df, TINY).groupBy("sensor_id").agg(
        F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.count("*").alias("n"), F.countDistinct("_pos").alias("d")
    )
    for r in numbered.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n


def test_statistical_flags_do_not_depend_on_chunk_size(spark):
    df = frame(spark, noisy_rows())
    flags = [f"flag_{d}" for d in ensemble.STATISTICAL_DETECTORS]
    cols = ["reading_id", "sensor_id", "ts", "predicted_anomaly", "flagged_by", *flags]
    small = ensemble.statistical_detection(df, TINY)
    big = ensemble.statistical_detection(df)
    keys = ["reading_id", "_pos"]
    a = small.select(*cols, "_pos", "slope_pressure").orderBy(*keys).collect()
    b = big.select(*cols, "_pos", "slope_pressure").orderBy(*keys).collect()
    assert len(a) == len(b) == 182
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12)) or u == v


def test_short_series_are_moved_once_and_not_written_in_between(spark, monkeypatch):
    written, write = [], ensemble.write_once
    monkeypatch.setattr(ensemble, "write_once", lambda df, name: written.append(name) or write(df, name))
    detected = ensemble.spike_aware_detection(frame(spark, noisy_rows()))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        detected.explain("simple")
    assert not written and plan.getvalue().count("Exchange hashpartitioning") == 1
    ensemble.spike_aware_detection(frame(spark, noisy_rows()), spec=TINY)
    assert written


def test_spikes_do_not_depend_on_chunk_size(spark):
    found = [
        ensemble.spike_aware_detection(frame(spark, noisy_rows()), spec=spec).select("reading_id", "_pos", "flagged_by")
        for spec in (TINY, ensemble.DEFAULT_SPEC)
    ]
    small, big = (sorted(map(tuple, f.collect())) for f in found)
    assert small == big and any("zscore" in row[2] for row in big)


def test_runs_cross_chunk_boundaries(spark):
    rows = [reading(i, minute=15 * i, door_status=1 if 5 <= i < 45 else 0) for i in range(60)]
    df = series_rows(frame(spark, rows))
    got = episodes.door_open_episodes(df, spec=TINY).collect()
    assert len(got) == 1 and got[0].n_points == 40 and got[0].first_reading_id == 5


def test_centred_frame_edges_and_min_periods(spark):
    rows = [reading(i, temperature_c=float(i)) for i in range(30)]
    rows[1]["temperature_c"] = None
    rows[2]["temperature_c"] = float("nan")
    out = rolling.rolling_stats(series_rows(frame(spark, rows)), ["temperature_c"], spec=TINY)
    by_id = {r.reading_id: r for r in out.collect()}
    assert by_id[10].roll_mean == np.mean(np.arange(6, 14))
    assert math.isclose(by_id[10].roll_std, np.std(np.arange(6, 14), ddof=1))
    # Row 0 sees rows 0..3, of which 1 and 2 are missing: two values, so no statistics.
    assert by_id[0].roll_mean is None and by_id[0].roll_std is None
    assert by_id[2].value is None


def test_rolling_zscore_is_bounded_and_leave_one_out_catches_a_spike(spark):
    rows = [reading(i, temperature_c=-18.0 + 0.01 * (i % 3)) for i in range(40)]
    rows[20]["temperature_c"] = 1e6
    df = series_rows(frame(spark, rows))
    inside = {r.reading_id: r for r in rolling.rolling_zscore_flags(df, ["temperature_c"], spec=TINY).collect()}
    assert 2.47 < abs(inside[20].z) < 2.4749 + 1e-6 and inside[20].flag == 0
    loo = {r.reading_id: r for r in rolling.rolling_zscore_flags(df, ["temperature_c"], exclude_current=True, spec=TINY).collect()}
    assert loo[20].flag == 1


def test_constant_series(spark):
    rows = [reading(i, temperature_c=-18.0) for i in range(12)]
    df = series_rows(frame(spark, rows))
    z = rolling.rolling_zscore_flags(df, ["temperature_c"], spec=TINY).collect()
    assert all(r.z is None for r in z)
    flat = {r.reading_id: r.flag_temperature_flatline for r in rolling.flag_flatline(df, spec=TINY).collect()}
    assert [flat[i] for i in range(12)] == [0, 0, 0] + [1] * 9


def test_slope_of_a_line_with_a_gap(spark):
    rows = [reading(i, co2_level_ppm=2.0 * i + 1) for i in range(40)]
    rows[25]["co2_level_ppm"] = None
    df = series_rows(frame(spark, rows))
    got = {r.reading_id: r.slope for r in rolling.rolling_slope(df, ["co2_level_ppm"], spec=TINY).collect()}
    for i in range(40):
        if i < 11 or 25 <= i <= 36:
            assert got[i] is None, i
        else:
            assert math.isclose(got[i], 2.0, rel_tol=1e-12), (i, got[i])


def test_series_do_not_mix(spark):
    a = [reading(i, sensor="A", temperature_c=-18.0) for i in range(10)]
    b = [reading(100 + i, sensor="B", minute=15 * i, temperature_c=5.0 + i) for i in range(10)]
    out = ensemble.statistical_flags(frame(spark, a + b), TINY).collect()
    assert all(r.flag_duplicate_timestamp == 0 for r in out)
    assert sum(r.flag_temperature_flatline for r in out if r.sensor_id == "A") == 7
    assert sum(r.flag_temperature_flatline for r in out if r.sensor_id == "B") == 0


def test_three_rows_on_one_timestamp(spark):
    rows = [reading(i) for i in range(6)] + [reading(50, minute=15), reading(51, minute=15)]
    out = ensemble.statistical_flags(frame(spark, rows), TINY).collect()
    assert sorted(r.reading_id for r in out if r.flag_duplicate_timestamp == 1) == [1, 50, 51]
    assert all(r.flagged_by.startswith("duplicate_timestamp") for r in out if r.flag_duplicate_timestamp)
