"""Context and profiles: z-scores within door-state or hour-of-day groups, door correlation,
and baseline statistics per clock hour or hour of day.

All statistics are mergeable aggregates computed wide (one row per group, every channel at
once) and unpivoted only after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.columns import as_flag, safe_ratio
from coldtrace.operators.rolling import ID_COLS, long_by_channel
from coldtrace.schema import CHANNELS, KEY, TS

CORRELATION_CHANNELS = ["temperature_c", "humidity_pct", "co2_level_ppm", "power_consumption_kwh"]


def flag_contextual(
    series: DataFrame,
    context: str,
    context_expr: Column | None = None,
    channels: Sequence[str] = CHANNELS,
    z_thresh: float = 3.0,
    key: str = KEY,
) -> DataFrame:
    """z-score of each channel within its (sensor, context) group; a null context gives no z."""
    rows = series.withColumn(context, context_expr) if context_expr is not None else series
    stats = (
        rows.filter(F.col(context).isNotNull())
        .groupBy(key, context)
        .agg(
            *[F.avg(c).alias(f"_mean_{c}") for c in channels],
            *[F.stddev_samp(c).alias(f"_std_{c}") for c in channels],
        )
    )
    joined = rows.join(stats, [key, context], "left")
    zs = {f"_z_{c}": safe_ratio(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_std_{c}")) for c in channels}
    wide = joined.withColumns(zs)
    long = long_by_channel(wide, [*ID_COLS, context], {c: {"z": f"_z_{c}"} for c in channels})
    return long.withColumn("flag", as_flag(F.abs(F.col("z")) > z_thresh))


def flag_contextual_door(series: DataFrame, **kw) -> DataFrame:
    return flag_contextual(series, "door_status", **kw)


def flag_contextual_hour(series: DataFrame, **kw) -> DataFrame:
    return flag_contextual(series, "hour_of_day", F.hour(TS), **kw)


def context_correlation(
    series: DataFrame,
    context: str = "door_status",
    channels: Sequence[str] = CORRELATION_CHANNELS,
    key: str = KEY,
) -> DataFrame:
    """Pearson correlation of the context with each channel over complete pairs, per sensor.

    Written as covariance over the product of deviations so a constant context (a door that
    never opens) gives null instead of a division error.
    """
    d = F.col(context).cast("double")
    aggs = []
    for c in channels:
        x = F.col(c)
        dp, xp = F.when(x.isNotNull(), d), F.when(d.isNotNull(), x)
        aggs += [
            F.count(F.when(d.isNotNull() & x.isNotNull(), F.lit(1))).alias(f"_n_{c}"),
            F.covar_samp(dp, xp).alias(f"_cov_{c}"),
            F.stddev_samp(dp).alias(f"_sd_{c}"),
            F.stddev_samp(xp).alias(f"_sx_{c}"),
        ]
    wide = series.groupBy(key).agg(*aggs)
    corr = {}
    for c in channels:
        n = F.col(f"_n_{c}")
        den = F.col(f"_sd_{c}") * F.col(f"_sx_{c}")
        corr[f"_r_{c}"] = F.when(n >= 2, safe_ratio(F.col(f"_cov_{c}"), den))
    wide = wide.withColumns(corr)
    return long_by_channel(
        wide, [key], {c: {"n_pairs": f"_n_{c}", "correlation": f"_r_{c}"} for c in channels}
    )


def baseline_stats(
    series: DataFrame,
    bucket_name: str,
    bucket: Column,
    channels: Sequence[str] = CHANNELS,
    key: str = KEY,
) -> DataFrame:
    """n, mean, sample std, min and max of every channel per (sensor, bucket)."""
    aggs = []
    for c in channels:
        aggs += [
            F.count(c).alias(f"_n_{c}"),
            F.avg(c).alias(f"_mean_{c}"),
            F.stddev_samp(c).alias(f"_std_{c}"),
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
        ]
    wide = series.withColumn(bucket_name, bucket).groupBy(key, bucket_name).agg(*aggs)
    return long_by_channel(
        wide,
        [key, bucket_name],
        {c: {s: f"_{s}_{c}" for s in ("n", "mean", "std", "min", "max")} for c in channels},
    )


def baseline_stats_hourly(series: DataFrame, **kw) -> DataFrame:
    """Per sensor, clock hour [hour_start, hour_start + 1 hour) and channel."""
    return baseline_stats(series, "hour_start", F.window(TS, "1 hour").start, **kw)


def hour_of_day_profile(series: DataFrame, **kw) -> DataFrame:
    """Per sensor, hour of day 0-23 pooled over all days, and channel."""
    return baseline_stats(series, "hour_of_day", F.hour(TS), **kw)
