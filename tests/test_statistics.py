"""Exact quantiles, median/MAD, robust flags, context correlation and evaluation edge cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import frame, reading
from coldtrace.functions.quantiles import exact_quantiles
from coldtrace.operators import context, evaluate, robust
from coldtrace.operators.series import series_rows


def test_exact_quantiles_match_numpy_on_large_groups(spark):
    rng = np.random.default_rng(3)
    pdf = pd.concat(
        [
            pd.DataFrame({"g": "big", "x": rng.lognormal(size=5000)}),
            pd.DataFrame({"g": "ties", "x": np.repeat([1.0, 2.0, 3.0], [1000, 10, 2000])}),
            pd.DataFrame({"g": "small", "x": [1.0, 2.0, 3.0, 10.0]}),
            pd.DataFrame({"g": "constant", "x": np.append(np.full(3000, 7.0), np.arange(30.0))}),
            pd.DataFrame({"g": "split", "x": np.repeat([1.0, 4.0], 500)}),
            pd.DataFrame({"g": [None] * 3, "x": [5.0, 6.0, 9.0]}),
        ]
    )
    df = spark.createDataFrame(pdf)
    # A tiny small-group limit forces the path for large groups.
    got = exact_quantiles(df, ["g"], "x", {"q05": 0.05, "median": 0.5}, small_group=100)
    by = {r.g: r for r in got.collect()}
    assert len(by) == 6 and by[None].median == 6.0
    for g, part in pdf.groupby("g"):
        assert by[g].n_values == len(part)
        assert math.isclose(by[g].median, np.quantile(part.x, 0.5), rel_tol=1e-12)
        assert math.isclose(by[g].q05, np.quantile(part.x, 0.05), rel_tol=1e-12)
    assert by["small"].median == 2.5


def test_pooled_quantile(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": np.arange(1001, dtype=float)}))
    got = exact_quantiles(df, [], "x", {"p": 0.05}, small_group=10).collect()[0]
    assert math.isclose(got.p, 50.0)


def test_median_mad_and_floor(spark):
    rows = [reading(i, temperature_c=v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    stats = {r.channel: r for r in robust.median_mad(series_rows(frame(spark, rows))).collect()}
    t = stats["temperature_c"]
    assert (t.n_values, t.median, t.mad) == (4, 2.5, 1.0)
    assert stats["humidity_pct"].mad == 1e-9  # a constant channel: MAD at its floor


def test_all_equal_but_one_flags_only_that_row(spark):
    rows = [reading(i, temperature_c=-18.0) for i in range(9)] + [reading(9, temperature_c=-17.9)]
    out = robust.robust_zscore_flags(series_rows(frame(spark, rows)), ["temperature_c"]).collect()
    assert [r.reading_id for r in out if r.flag == 1] == [9]


def test_constant_door_gives_null_correlation(spark):
    rows = [reading(i, temperature_c=-18.0 + i) for i in range(10)]
    out = context.context_correlation(series_rows(frame(spark, rows))).collect()
    assert all(r.correlation is None and r.n_pairs == 10 for r in out)


def _eval(spark, rows):
    schema = "reading_id long, sensor_id string, ts timestamp_ntz, is_anomaly int, predicted_anomaly int, anomaly_type string"
    return spark.createDataFrame(rows, schema)


def test_catch_rate_rounds_half_to_even(spark):
    import datetime as dt

    t = dt.datetime(2026, 7, 1)
    rows = [(i, "S", t, 1, 1 if i == 0 else 0, "door_open") for i in range(16)]
    out = evaluate.recall_by_type(evaluate.explode_anomaly_types(_eval(spark, rows))).collect()
    assert out[0].catch_rate_pct == 6.2 and out[0].missed == 15


def test_types_split_on_literal_pipe_and_null_is_unknown(spark):
    import datetime as dt

    t = dt.datetime(2026, 7, 1)
    rows = [(1, "S", t, 1, 0, "a|b"), (2, "S", t, 1, 1, None), (3, "S", t, 0, 1, None)]
    out = sorted((r.reading_id, r.single_type) for r in evaluate.explode_anomaly_types(_eval(spark, rows)).collect())
    assert out == [(1, "a"), (1, "b"), (2, "unknown")]


def test_no_flags_and_one_class(spark):
    import datetime as dt

    t = dt.datetime(2026, 7, 1)
    rows = [(i, "S", t, 0, 0, None) for i in range(5)]
    df = _eval(spark, rows)
    prf = evaluate.precision_recall_f1(df).collect()[0]
    assert (prf.tp, prf.fp, prf.fn, prf.tn, prf.precision, prf.recall, prf.f1) == (0, 0, 0, 5, 0.0, 0.0, 0.0)
    report = {r.label: r for r in evaluate.classification_report(df).collect()}
    assert set(report) == {"Normal", "Anomaly", "accuracy", "macro avg", "weighted avg"}
    assert report["Anomaly"].support == 0 and report["Normal"].precision == 1.0
    assert report["accuracy"].f1 == 1.0 and report["accuracy"].precision is None
    cm = evaluate.confusion_matrix(df).collect()
    assert sorted((r.actual, r.predicted, r.n) for r in cm) == [(0, 0, 5), (0, 1, 0), (1, 0, 0), (1, 1, 0)]


def test_labels_join_keeps_row_count(spark):
    from coldtrace.operators.quality import first_label

    import datetime as dt

    t = dt.datetime(2026, 7, 1)
    det = spark.createDataFrame(
        [(1, "S", t, 1), (2, "S", t, 0), (3, "S", t + dt.timedelta(minutes=15), 0), (4, "s", t, 0)],
        "reading_id long, sensor_id string, ts timestamp_ntz, predicted_anomaly int",
    )
    labels = spark.createDataFrame(
        [(10, "S", t, 1, "x"), (11, "S", t, 0, None), (12, "S", t + dt.timedelta(minutes=15), None, None)],
        "label_id long, sensor_id string, ts timestamp_ntz, is_anomaly int, anomaly_type string",
    )
    out = {r.reading_id: r for r in evaluate.attach_labels(det, first_label(labels)).collect()}
    assert len(out) == 4
    assert out[1].is_anomaly == out[2].is_anomaly == 1 and out[1].anomaly_type == "x"
    assert out[3].is_anomaly == 0
    assert out[4].is_anomaly == 0 and out[4].anomaly_type is None  # lower-cased sensor does not match


def test_pooled_quantile_of_a_mostly_constant_column(spark):
    values = np.concatenate([np.full(3000, 7.0), np.arange(100, dtype=float)])
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    got = exact_quantiles(df, [], "x", {"p": 0.5, "q": 0.01}, small_group=10).collect()[0]
    assert got.p == np.quantile(values, 0.5) and math.isclose(got.q, np.quantile(values, 0.01))
