"""Robust whole-series statistics: exact median and MAD, modified z-scores and drift flags.

Medians are computed per (sensor, channel) group with ``exact_quantiles``, which ranks only a
narrow slice of each large group, and are joined back to the rows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldtrace.functions.columns import as_flag, mad_floor, modified_z
from coldtrace.functions.quantiles import exact_quantiles, median_and_mad
from coldtrace.operators.rolling import ID_COLS, long_by_channel, slopes_wide
from coldtrace.operators.series import DEFAULT_SPEC, SeriesSpec
from coldtrace.schema import CHANNELS, DRIFT_CHANNELS, KEY
from coldtrace.session import materialize, write_once


#: Approximate medians are off by at most 1 / SKETCH_ACCURACY of a group's ranks.
SKETCH_ACCURACY = 20_000


def _middle(value: F.Column, accuracy: int) -> F.Column:
    """Mean of the two middle ranks; the sketch alone gives the lower one, and so does its mirror."""
    return (F.percentile_approx(value, 0.5, accuracy) - F.percentile_approx(-value, 0.5, accuracy)) / 2


def median_mad_long(
    long: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    floor: float = 1e-9,
    approximate: bool = False,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Median and MAD of ``value`` per group of ``keys``; every group appears, n_values 0 if empty.

    With ``approximate`` the two medians come from ``percentile_approx`` alone (rank error about
    1/accuracy of the group size), which needs one pass each and never ranks rows.
    """
    keys = list(keys)
    groups = long.groupBy(*keys).agg(F.count(value).alias("n_values"))
    if approximate:
        med = long.groupBy(*keys).agg(_middle(F.col(value), accuracy).alias("median"))
        dev = long.join(med, keys).select(*keys, F.abs(F.col(value) - F.col("median")).alias("_dev"))
        mad = dev.groupBy(*keys).agg(_middle(F.col("_dev"), accuracy).alias("mad"))
    else:
        # One row per group, read by the deviation pass and the result: write it once.
        med = materialize(exact_quantiles(long, keys, value, {"median": 0.5}).drop("n_values"))
        dev = long.join(med, keys).select(*keys, F.abs(F.col(value) - F.col("median")).alias("_dev"))
        mad = exact_quantiles(dev, keys, "_dev", {"mad": 0.5}).drop("n_values")
    return (
        groups.join(med, keys, "left")
        .join(mad, keys, "left")
        .select(*keys, "n_values", "median", mad_floor(F.col("mad"), floor).alias("mad"))
    )


#: Series up to this many rows are sorted whole in one task.
WHOLE_SERIES = 250_000


def series_medians(
    rows: DataFrame, columns: Sequence[str], key: str = KEY, floor: float = 1e-9, whole_rows: int = WHOLE_SERIES
) -> DataFrame:
    """One row per series with ``<column>_median`` and ``<column>_mad``, null for a column without values.

    The same medians as ``median_mad_long``, for many columns in one pass over the rows. Only series
    of more than ``whole_rows`` rows are unpivoted and ranked in slices.
    """
    columns = list(columns)
    values = rows.select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    sizes = values.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    large = materialize(sizes.filter(F.col("_rows") > whole_rows).select(key))
    names = [f"{c}_{m}" for c in columns for m in ("median", "mad")]

    def medians(series: pa.Table) -> pa.Table:
        found = []
        for c in columns:
            x = series[c].drop_null().to_numpy()
            found += median_and_mad(x, floor) if len(x) else (None, None)
        row = {key: series[key][:1], **{n: pa.array([v], pa.float64()) for n, v in zip(names, found)}}
        return pa.table(row)

    schema = T.StructType([values.schema[key], *[T.StructField(n, T.DoubleType()) for n in names]])
    # One row per series, read by every later branch: write it once.
    if large.isEmpty():
        return materialize(values.groupBy(key).applyInArrow(medians, schema))
    large = F.broadcast(large)  # at most one in ``whole_rows`` rows
    whole = values.join(large, key, "left_anti").groupBy(key).applyInArrow(medians, schema)
    long = long_by_channel(values.join(large, key, "left_semi"), [key], {c: {"value": c} for c in columns})
    ranked = median_mad_long(write_once(long, "long-series"), [key, "channel"], floor=floor).groupBy(key).pivot("channel", columns)
    return materialize(whole.unionByName(ranked.agg(F.first("median").alias("median"), F.first("mad").alias("mad"))))


def channels_long(series: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per series row and channel with the channel's value."""
    return long_by_channel(series, ID_COLS, {c: {"value": c} for c in channels})


def median_mad(
    series: DataFrame, channels: Sequence[str] = CHANNELS, approximate: bool = False
) -> DataFrame:
    """Exact (or approximate) median and MAD of every channel over each whole series."""
    return median_mad_long(channels_long(series, channels), [KEY, "channel"], approximate=approximate)


def robust_zscore_flags(
    series: DataFrame,
    channels: Sequence[str] = CHANNELS,
    n_mad: float = 3.0,
    approximate: bool = False,
) -> DataFrame:
    """Modified z-score of each value against its series median and MAD, flagged beyond ``n_mad``."""
    long = channels_long(series, channels)
    stats = median_mad_long(long, [KEY, "channel"], approximate=approximate)
    z = modified_z(F.col("value"), F.col("median"), F.col("mad"))
    return long.join(stats, [KEY, "channel"], "left").select(
        *ID_COLS, "channel", z.alias("robust_z"), as_flag(F.abs(z) > n_mad).alias("flag")
    )


def with_extreme_flags(rows: DataFrame, columns: dict[str, str], n_mad: float = 3.0, key: str = KEY) -> DataFrame:
    """Add flags of values that are extreme against their own series; ``columns`` maps flag to column."""
    stats = series_medians(rows, list(columns.values()), key)
    flags = {
        flag: as_flag(F.abs(modified_z(F.col(c), F.col(f"{c}_median"), F.col(f"{c}_mad"))) > n_mad)
        for flag, c in columns.items()
    }
    return rows.join(stats, key, "left").withColumns(flags).select(*rows.columns, *flags)


def drift_columns(channels: dict[str, str] = DRIFT_CHANNELS) -> dict[str, str]:
    """Drift flags and the slopes that they judge, as ``with_extreme_flags`` takes them."""
    return {f"flag_{short}_drift": f"slope_{short}" for short in channels.values()}


def flag_drift(
    series: DataFrame,
    channels: dict[str, str] = DRIFT_CHANNELS,
    window: int = 12,
    n_mad: float = 3.0,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Trailing slopes of the drift channels and their robust-z drift flags, one row per series row."""
    # The slope medians and the final rows both read the slopes: write them once.
    slopes = write_once(slopes_wide(series, channels, window, spec), "slopes")
    flagged = with_extreme_flags(slopes, drift_columns(channels), n_mad)
    shorts = list(channels.values())
    return flagged.select(
        *ID_COLS, *[f"slope_{s}" for s in shorts], *[f"flag_{s}_drift" for s in shorts]
    )
