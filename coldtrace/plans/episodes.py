"""Episode and daily-health jobs over sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import episodes, excursions, exposure, similar_days, wear
from coldtrace.operators.grid import resample_grid
from coldtrace.operators.quality import any_missing
from coldtrace.operators.rolling import flatline_std
from coldtrace.operators.series import DEFAULT_SPEC, core_rows, number_rows, with_frames
from coldtrace.plans.common import series
from coldtrace.schema import CHANNELS, KEY, TS
from coldtrace.sources import tables

EPISODE_COLUMNS = [KEY, "first_reading_id", "start_ts", "end_ts", "n_points"]


def stuck_sensor_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.stuck_sensor_episodes(series(spark, folder)).select(*EPISODE_COLUMNS, "temperature_c")


def door_open_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.door_open_episodes(series(spark, folder)).select(*EPISODE_COLUMNS, "max_temperature_c")


def refrigerant_leak_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.refrigerant_leak_episodes(
        series(spark, folder), tables.channel_limits(spark, folder)
    ).select(*EPISODE_COLUMNS, "min_pressure", "low")


def sensor_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: rows, surplus duplicates, rows with gaps and stuck-temperature flags.

    The flatline frame runs over the whole series (it may reach into the previous day); counts
    are pre-aggregated per timestamp before the per-day reduction.
    """
    spec = DEFAULT_SPEC
    framed = with_frames(number_rows(series(spark, folder), spec), 3, 0, spec)
    w = spec.frame()
    rows = core_rows(
        framed.withColumns(
            {
                "_missing": any_missing(CHANNELS).cast("int"),
                "_flat": F.coalesce((flatline_std("temperature_c", w) < 1e-6).cast("int"), F.lit(0)),
            }
        )
    )
    per_ts = rows.groupBy(KEY, TS).agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_missing").alias("_m"), F.sum("_flat").alias("_f")
    )
    return per_ts.groupBy(KEY, F.to_date(TS).alias("day")).agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.col("_c") - 1).alias("n_duplicates"),
        F.sum("_m").alias("n_missing"),
        F.sum("_f").alias("n_flatline"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def excursion_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every period out of range with the number of neighbours that reported and that confirm it."""
    checked = excursions.cross_check(
        series(spark, folder), tables.sensors(spark, folder), tables.channel_limits(spark, folder)
    )
    return checked.select(
        KEY, "channel", "first_reading_id", "start_ts", "end_ts", "n_points", "n_reporting", "n_confirming"
    )


def bearing_wear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per logger, how fast compressor vibration creeps up and when it reaches its limit."""
    return wear.limit_forecast(series(spark, folder), tables.channel_limits(spark, folder))


def daily_temperature_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per logger and day, how long and how far the air was warmer than allowed."""
    return exposure.daily_exposure(
        series(spark, folder), tables.sensors(spark, folder), tables.channel_limits(spark, folder)
    )


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per logger and day, the day that resembles it most and how far away that is."""
    return similar_days.unusual_days(resample_grid(series(spark, folder)))
