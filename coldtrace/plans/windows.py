"""Rolling, robust and contextual statistics over each sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import context, limits, robust, rolling
from coldtrace.plans.common import series
from coldtrace.sources import tables


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_stats(series(spark, folder))


def rolling_zscore_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_zscore_flags(series(spark, folder))


def leave_one_out_zscore_flags(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_zscore_flags(series(spark, folder), exclude_current=True)


def flag_flatline(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.flag_flatline(series(spark, folder))


def rolling_slope(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.rolling_slope(series(spark, folder))


def flag_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return rolling.flag_jumps(series(spark, folder))


def median_mad(spark: SparkSession, folder: str) -> DataFrame:
    return robust.median_mad(series(spark, folder))


def approximate_median_mad(spark: SparkSession, folder: str) -> DataFrame:
    return robust.median_mad(series(spark, folder), approximate=True)


def robust_zscore_flags(spark: SparkSession, folder: str) -> DataFrame:
    return robust.robust_zscore_flags(series(spark, folder))


def approximate_robust_zscore_flags(spark: SparkSession, folder: str) -> DataFrame:
    return robust.robust_zscore_flags(series(spark, folder), approximate=True)


def flag_drift(spark: SparkSession, folder: str) -> DataFrame:
    return robust.flag_drift(series(spark, folder))


def flag_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    return limits.flag_out_of_range(tables.readings(spark, folder), tables.channel_limits(spark, folder))


def flag_contextual_door(spark: SparkSession, folder: str) -> DataFrame:
    return context.flag_contextual_door(series(spark, folder)).select(
        "reading_id", "sensor_id", "ts", "door_status", "channel", "z", "flag"
    )


def flag_contextual_hour(spark: SparkSession, folder: str) -> DataFrame:
    return context.flag_contextual_hour(series(spark, folder)).select(
        "reading_id", "sensor_id", "ts", "hour_of_day", "channel", "z", "flag"
    )


def context_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return context.context_correlation(series(spark, folder))


def baseline_stats_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return context.baseline_stats_hourly(series(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return context.hour_of_day_profile(series(spark, folder))


def resample_grid(spark: SparkSession, folder: str) -> DataFrame:
    from coldtrace.operators import grid

    return grid.resample_grid(series(spark, folder))


def classical_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    from coldtrace.operators import grid

    return grid.classical_decomposition(grid.resample_grid(series(spark, folder)))


def trend_drift_on_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    from coldtrace.operators import grid
    from coldtrace.session import materialize

    decomposed = materialize(grid.classical_decomposition(grid.resample_grid(series(spark, folder))))
    return grid.trend_drift(decomposed)


def stl_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Loess seasonal-trend decomposition of pressure and vibration on the 15-minute grid."""
    from coldtrace.operators import grid, stl

    return stl.stl_decompose(grid.resample_grid(series(spark, folder)))
