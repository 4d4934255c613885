"""Read the cold-store tables from a folder of Parquet files (``<folder>/<table>.parquet``).

Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings",
    "reading_labels",
    "sensors",
    "channel_limits",
    "landed_lines",
    "detector_families",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered readings, one row per delivery (re-deliveries repeat a reading_id)."""
    return read_table(spark, folder, "readings")


def reading_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The answer key; only evaluation reads it, never a detector."""
    return read_table(spark, folder, "reading_labels")


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensors")


def channel_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_limits")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")


def detector_families(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detector_families")
