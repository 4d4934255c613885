"""Data-quality jobs over delivered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import quality
from coldtrace.sources import tables


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and surplus rows on repeated timestamps, per sensor."""
    return quality.load_summary(tables.readings(spark, folder))


def flag_duplicate_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, flagged when its sensor has another row at the same timestamp."""
    return quality.flag_duplicate_timestamp(tables.readings(spark, folder))


def flag_missing_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading, flagged when any channel is null or NaN."""
    return quality.flag_missing_data(tables.readings(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps held by more than one row of a sensor."""
    return quality.duplicate_groups(tables.readings(spark, folder))


def missing_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per missing channel value."""
    return quality.missing_readings(tables.readings(spark, folder))


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Schema rule violations, one row per broken rule; readings are not changed."""
    return quality.validate_readings(tables.readings(spark, folder), tables.sensors(spark, folder))


def load_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The answer key with the first label per sensor and sample time."""
    return quality.first_label(tables.reading_labels(spark, folder)).select(
        "sensor_id", "ts", "label_id", "is_anomaly", "anomaly_type"
    )
