"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators.series import series_rows
from coldtrace.sources import tables


def series(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows of the delivered readings: ts required, NaN channels as null, repeats kept."""
    return series_rows(tables.readings(spark, folder))
