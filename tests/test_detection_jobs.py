"""All fourteen detectors on made-up readings, from tables and from CSV files, and the contamination sweep."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from helpers import frame, reading
from coldtrace.operators import ensemble, evaluate
from coldtrace.plans import detection
from coldtrace.schema import CHANNELS


def made_up_rows() -> list[dict]:
    """A noisy series with one planted fault for each detector that can fire."""
    r = np.random.default_rng(3)
    rows = [reading(i, **{c: round(float(v), 3) for c, v in zip(CHANNELS, r.normal(10, 1, 7))}) for i in range(400)]
    for i in range(100, 104):
        rows[i]["temperature_c"] = 9.5
    rows[150]["airflow_ms"] = None
    for i in range(200, 212):
        rows[i] |= {c: 10.0 + 9 * (i - 199) for c in ("refrigerant_pressure_psi", "compressor_vibration_mms", "co2_level_ppm")}
    rows[300] |= {c: 80.0 for c in CHANNELS}
    rows.append(reading(900, minute=15 * 350, **{c: 10.0 for c in CHANNELS}))
    return rows


@pytest.fixture(scope="module")
def detected(spark):
    found = detection.detection(spark, frame(spark, made_up_rows()))
    return {r.reading_id: r for r in found.collect()}


def test_each_detector_finds_its_fault(detected):
    faults = {
        "duplicate_timestamp": {350, 900}, "missing_data": {150}, "temperature_flatline": {103},
        "pressure_drift": {211}, "vibration_drift": {211}, "co2_drift": {211}, "isolation_forest": {300},
    }
    for detector in ensemble.ALL_DETECTORS:
        found = {i for i, r in detected.items() if r[f"flag_{detector}"] == 1}
        if detector in faults:
            assert faults[detector] <= found, detector
        else:
            assert not found, detector  # a value inside its own frame of eight can't reach a z-score of 3
    assert {i for i, r in detected.items() if r.flag_duplicate_timestamp} == {350, 900}
    assert detected[300].isolation_forest_score == min(r.isolation_forest_score for r in detected.values())
    for r in detected.values():
        names = [d for d in ensemble.ALL_DETECTORS if r[f"flag_{d}"]]
        assert r.flagged_by == ", ".join(names) and r.predicted_anomaly == int(bool(names))


def test_contamination_settings(spark):
    rows = [(-0.9, 1, 0), (-0.8, 0, 0), (-0.7, 1, 1), (-0.6, 0, 1), (-0.5, 1, 0), (None, 1, 0)]
    table = spark.createDataFrame(rows, "raw_score double, is_anomaly int, predicted_anomaly int")
    found = evaluate.contamination_sweep(table, {10: -0.85, 50: -0.65}).collect()
    cells = {(r.contamination_pct, r.level): (r.tp, r.fp, r.fn, r.tn) for r in found}
    assert cells == {
        (10, "forest"): (1, 0, 3, 2), (50, "forest"): (2, 1, 2, 1), (10, "ensemble"): (2, 1, 2, 1), (50, "ensemble"): (2, 2, 2, 0),
    }
    assert all(r.n_rows == 6 and r.n_anomalies == 4 for r in found)
