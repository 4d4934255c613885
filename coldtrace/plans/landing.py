"""Landing jobs: legacy CSV lines to typed readings, and the curated readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.columns import nan_to_null
from coldtrace.schema import CHANNELS
from coldtrace.session import scratch_path
from coldtrace.sources import landed, sinks, tables


def _ingest(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    out = scratch_path(spark, "landed")
    return landed.ingest_landed_lines(
        spark, tables.landed_lines(spark, folder), f"{out}/readings", f"{out}/quarantine"
    )


def ingest_landed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the landed CSV lines, as written to the readings table."""
    return _ingest(spark, folder)[0]


def landed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: landed lines that cannot become readings, with the first reason."""
    return _ingest(spark, folder)[1]


def curate_readings(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge delivered readings into a curated table, one row per reading_id, NaN as null.

    The readings are merged in ``batches`` slices by day of arrival, so that a reading delivered
    again may come with a later slice, and then merged again whole; the second pass adds
    nothing, which is the rerun guarantee. Readings without an arrival time come first.
    """
    table = scratch_path(spark, "curated")
    readings = tables.readings(spark, folder).withColumns({c: nan_to_null(c) for c in CHANNELS})
    day = F.unix_date(F.to_date("received_at"))
    first, last = readings.agg(F.min(day), F.max(day)).first()
    n_days = (last or 0) - (first or 0) + 1
    slot = F.coalesce(F.floor((day - F.lit(first or 0)) * batches / n_days), F.lit(0))
    for b in range(batches):
        sinks.merge_new_readings(spark, readings.filter(slot == b), table)
    sinks.merge_new_readings(spark, readings, table)
    return spark.read.parquet(table)
