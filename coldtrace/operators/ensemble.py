"""The deterministic ensemble: rule and statistical flags computed in one series pass,
combined into one decision and explained by the names of the detectors that fired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.columns import as_flag
from coldtrace.operators.frames import FrameScores, score_chunks, score_whole_series
from coldtrace.operators.quality import any_missing
from coldtrace.operators.robust import drift_columns, with_extreme_flags
from coldtrace.operators.series import (
    BUCKET,
    DEFAULT_SPEC,
    SeriesSpec,
    number_rows,
    series_rows,
    with_frames,
)
from coldtrace.schema import CHANNELS, DRIFT_CHANNELS, KEY, ROW_ID, TS
from coldtrace.session import materialize, write_once

ZSCORE_DETECTORS = [f"{c}_zscore" for c in CHANNELS]

# Detector names in the order they are explained; flag columns are "flag_" + name.
STATISTICAL_DETECTORS = [
    "duplicate_timestamp",
    "missing_data",
    "temperature_flatline",
    "pressure_drift",
    "vibration_drift",
    "co2_drift",
] + ZSCORE_DETECTORS

ALL_DETECTORS = STATISTICAL_DETECTORS[:6] + ["isolation_forest"] + ZSCORE_DETECTORS


def combine_flags(names: Sequence[str]) -> tuple[Column, Column]:
    """(predicted_anomaly, flagged_by) over ``flag_<name>`` columns, in the given order."""
    flags = [F.col(f"flag_{n}") for n in names]
    fired = None
    for f in flags:
        fired = (f == 1) if fired is None else fired | (f == 1)
    explained = F.concat_ws(", ", *[F.when(F.col(f"flag_{n}") == 1, F.lit(n)) for n in names])
    return as_flag(fired), explained


def statistical_detection(
    readings: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    z_window: int = 8,
    z_thresh: float = 3.0,
    flatline_window: int = 4,
    flatline_thresh: float = 1e-6,
    slope_window: int = 12,
    n_mad: float = 3.0,
    keep: tuple[str, ...] = (),
    spikes: bool = False,
) -> DataFrame:
    """Every series row with its channels, door state, scores and the 13 rule and statistical flags.

    Rows keep their series position ``_pos`` so later run-based reports follow the same order. With
    ``spikes``, ``spike_<channel>`` also judges each value against the median and MAD of its series.

    A series that fits one chunk is sorted and scored whole, which moves each row once. Longer ones are
    numbered and scored chunk by chunk.
    """
    series = series_rows(readings, spec=spec).select(
        ROW_ID, KEY, TS, *CHANNELS, "door_status", *keep, *([spec.tiebreak] if spec.tiebreak != ROW_ID else [])
    )
    scores = FrameScores(
        CHANNELS, DRIFT_CHANNELS, "temperature_c", z_window, z_thresh, flatline_window, flatline_thresh, slope_window
    )
    extremes = drift_columns() | ({f"spike_{c}": c for c in CHANNELS} if spikes else {})
    sizes = series.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_rows"))
    long = materialize(sizes.filter(F.col("_rows") > spec.chunk_rows).select(spec.key))
    if long.isEmpty():
        flagged = score_whole_series(series, scores, extremes, n_mad, spec)
    else:
        long = F.broadcast(long)  # at most one in ``chunk_rows`` rows
        flagged = score_whole_series(series.join(long, spec.key, "left_anti"), scores, extremes, n_mad, spec)
        long_series = write_once(series.join(long, spec.key, "left_semi"), "long-series")
        flagged = flagged.unionByName(_score_long_series(long_series, scores, extremes, n_mad, spec))
    flagged = flagged.withColumn("flag_missing_data", as_flag(any_missing(CHANNELS)))
    predicted, explained = combine_flags(STATISTICAL_DETECTORS)
    return flagged.withColumn("predicted_anomaly", predicted).withColumn("flagged_by", explained)


def _score_long_series(
    series: DataFrame, scores: FrameScores, extremes: dict[str, str], n_mad: float, spec: SeriesSpec
) -> DataFrame:
    """The rows of ``score_whole_series`` for series of any length."""
    numbered = number_rows(series, spec)
    # Rows sharing a timestamp share a bucket, so this window reuses the numbering partitioning.
    numbered = numbered.withColumn(
        "flag_duplicate_timestamp",
        as_flag(F.count(F.lit(1)).over(Window.partitionBy(spec.key, BUCKET, spec.ts)) > 1),
    )
    framed = with_frames(numbered, *scores.reach(), spec).drop(BUCKET)
    # The medians and the final rows both read these rows: write them once.
    return with_extreme_flags(write_once(score_chunks(framed, scores, spec), "flags"), extremes, n_mad)


def statistical_flags(readings: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series row: the 13 flags, their OR and the names of the detectors that fired."""
    out = statistical_detection(readings, spec)
    return out.select(
        ROW_ID,
        KEY,
        TS,
        *[f"flag_{n}" for n in STATISTICAL_DETECTORS],
        "predicted_anomaly",
        "flagged_by",
    )


def spike_aware_detection(readings: DataFrame, n_mad: float = 3.0, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """``statistical_detection`` with channel flags that a single spike can raise.

    A value inside its own short frame can't get far from the frame's mean. Here each channel
    value is scored against the median and MAD of its whole series instead.
    """
    return with_spike_flags(statistical_detection(readings, spec, n_mad=n_mad, spikes=True))


def with_spike_flags(rows: DataFrame) -> DataFrame:
    """Rows of ``statistical_detection`` with ``spikes``, their channel flags and decision as in ``spike_aware_detection``."""
    flagged = rows.withColumns({f"flag_{c}_zscore": F.col(f"spike_{c}") for c in CHANNELS})
    predicted, explained = combine_flags(STATISTICAL_DETECTORS)
    return flagged.withColumn("predicted_anomaly", predicted).withColumn("flagged_by", explained)
