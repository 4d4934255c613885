"""Episodes: maximal runs of consecutive series rows that share a condition.

Runs are found in series order on bounded chunks (``series.run_starts``) and then reduced with
one mergeable aggregate per run, so a long run never needs one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.quantiles import exact_quantiles
from coldtrace.operators.evaluate import split_types
from coldtrace.operators.limits import with_effective_limits
from coldtrace.operators.quality import first_label
from coldtrace.operators.series import (
    DEFAULT_SPEC,
    POS,
    SeriesSpec,
    number_rows,
    run_starts,
    with_frames,
)
from coldtrace.schema import KEY, ROW_ID, TS
from coldtrace.session import write_once


def episodes(
    rows: DataFrame,
    member,
    starts=None,
    aggs: list[Column] | None = None,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One row per run: first_reading_id, start_ts, end_ts, n_points and any extra ``aggs``.

    ``member`` and ``starts`` are functions of the chunk window returning boolean columns.
    ``starts`` defaults to "member here but not on the previous row". Rows that already
    carry ``_pos`` keep their positions.
    """
    numbered = rows if POS in rows.columns else number_rows(rows, spec)
    framed = with_frames(numbered, 1, 0, spec)
    w = spec.frame()
    m = member(w)
    if starts is None:
        prev = F.lag(m, 1).over(w)
        s = m & ~F.coalesce(prev, F.lit(False))
    else:
        s = starts(w)
    labelled = run_starts(framed, F.coalesce(m, F.lit(False)), F.coalesce(s, F.lit(False)), spec)
    return labelled.groupBy(spec.key, "_run").agg(
        F.min_by(ROW_ID, POS).alias("first_reading_id"),
        F.min_by(TS, POS).alias("start_ts"),
        F.max_by(TS, POS).alias("end_ts"),
        F.count(F.lit(1)).alias("n_points"),
        *(aggs or []),
    ).drop("_run")


def consecutive_runs(
    rows: DataFrame, by: str, aggs: list[Column] | None = None, spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per sensor, value of ``by`` and run of consecutive series positions that ``rows`` hold for it.

    ``rows`` carry ``_pos`` and may hold a series row several times, once for each value.
    """
    others = [c for c in rows.columns if c not in (spec.key, by)]
    keyed = rows.select(F.struct(spec.key, by).alias("_series"), *others)
    own = SeriesSpec(key="_series", chunk_rows=spec.chunk_rows)
    follows = lambda w: F.coalesce(F.lag(POS).over(w) == F.col(POS) - 1, F.lit(False))
    runs = episodes(keyed, lambda w: F.lit(True), lambda w: ~follows(w), aggs, own)
    return runs.select("_series.*", *[c for c in runs.columns if c != "_series"])


def anomaly_intervals(detected: DataFrame, flag: str = "predicted_anomaly", spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs of consecutive rows with ``flag`` set (the shaded regions of a detection plot)."""
    return episodes(detected, lambda w: F.col(flag) == 1, spec=spec)


def stuck_sensor_episodes(
    series: DataFrame, channel: str = "temperature_c", min_points: int = 4, spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """Runs of one exact repeated non-null value of at least ``min_points`` rows."""
    x = F.col(channel)

    def starts(w):
        prev = F.lag(channel, 1).over(w)
        return x.isNotNull() & ~F.coalesce(prev == x, F.lit(False))

    runs = episodes(series, lambda w: x.isNotNull(), starts, [F.first(channel).alias(channel)], spec)
    return runs.filter(F.col("n_points") >= min_points)


def door_open_episodes(series: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs with the door reported open, with the peak temperature inside."""
    return episodes(
        series,
        lambda w: F.col("door_status") == 1,
        aggs=[F.max("temperature_c").alias("max_temperature_c")],
        spec=spec,
    )


def refrigerant_leak_episodes(
    series: DataFrame,
    limits: DataFrame,
    channel: str = "refrigerant_pressure_psi",
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Runs of pressure strictly below the sensor's effective low limit."""
    sensors = series.select(KEY).distinct().withColumn("channel", F.lit(channel))
    lows = with_effective_limits(sensors, limits).select(KEY, "low")
    rows = series.join(lows, KEY, "left")
    below = lambda w: F.col(channel).isNotNull() & F.col("low").isNotNull() & (F.col(channel) < F.col("low"))
    return episodes(
        rows,
        below,
        aggs=[F.min(channel).alias("min_pressure"), F.first("low").alias("low")],
        spec=spec,
    )


def labelled_episode_recall(eval_rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Each run of labelled anomalies, its sorted distinct types and whether any point was caught."""
    caught = F.count_if(F.col("predicted_anomaly") == 1)
    runs = episodes(
        eval_rows,
        lambda w: F.col("is_anomaly") == 1,
        aggs=[
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(split_types(F.col("anomaly_type")))))).alias("types"),
            caught.alias("caught_points"),
        ],
        spec=spec,
    )
    return runs.withColumn("caught", (F.col("caught_points") > 0).cast("int"))


def delays_by_type(detected: DataFrame, labels: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per anomaly type: its episodes, how many were caught, and how long the first alert took.

    The first label per sensor and time counts. Rows whose truth is unknown are left out before
    episodes are formed: those without a label or a verdict, and anomalies without a type.
    """
    unknown = F.coalesce("is_anomaly", F.lit(-1)).alias("is_anomaly")
    first = first_label(labels.select(KEY, TS, "label_id", unknown, "anomaly_type"))
    known = first.filter("is_anomaly = 0 or is_anomaly = 1 and anomaly_type is not null")
    judged = detected.select(ROW_ID, KEY, TS, "predicted_anomaly").join(known.drop("label_id"), [KEY, TS])
    numbered = number_rows(judged, spec).filter("is_anomaly = 1")
    types = F.explode(F.array_distinct(split_types(F.col("anomaly_type")))).alias("single_type")
    alert = F.min(F.when(F.col("predicted_anomaly") == 1, F.col(TS))).alias("alert_ts")
    runs = consecutive_runs(numbered.select(ROW_ID, KEY, TS, POS, "predicted_anomaly", types), "single_type", [alert], spec)
    delay = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("alert_ts")) / 60e6
    delays = write_once(runs.select("single_type", delay.alias("delay")), "delays")
    counts = delays.groupBy("single_type").agg(
        F.count("*").alias("n_episodes"), F.count("delay").alias("n_caught"), F.max("delay").alias("max_delay_min")
    )
    medians = exact_quantiles(delays, ["single_type"], "delay", {"median_delay_min": 0.5}).drop("n_values")
    return counts.join(medians, "single_type", "left").select(
        "single_type", "n_episodes", "n_caught", "median_delay_min", "max_delay_min"
    )
