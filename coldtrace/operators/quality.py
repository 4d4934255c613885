"""Data-quality checks on delivered readings: repeated timestamps, missing channels, schema
rule violations, and the first-row-wins label key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.columns import as_flag, is_missing
from coldtrace.schema import CHANNELS, KEY, ROW_ID, TS


def load_summary(readings: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Per sensor: all rows, and surplus rows on repeated timestamps (a pair adds 1)."""
    per_ts = readings.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_c"))
    return per_ts.groupBy(key).agg(
        F.sum("_c").alias("n_rows"), F.sum(F.col("_c") - 1).alias("n_duplicates")
    )


def duplicate_timestamp_flag(key: str = KEY, ts: str = TS):
    """1 when another row of the same sensor has the same timestamp (null equals null)."""
    return as_flag(F.count(F.lit(1)).over(Window.partitionBy(key, ts)) > 1)


def flag_duplicate_timestamp(readings: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Every row kept; both rows of a pair flagged."""
    return readings.select(ROW_ID, key, ts).withColumn(
        "flag_duplicate_timestamp", duplicate_timestamp_flag(key, ts)
    )


def any_missing(channels: Sequence[str] = CHANNELS):
    """True when any channel is null or NaN."""
    out = None
    for c in channels:
        out = is_missing(c) if out is None else out | is_missing(c)
    return out


def flag_missing_data(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    return readings.select(ROW_ID, KEY, as_flag(any_missing(channels)).alias("flag_missing_data"))


def duplicate_groups(readings: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Timestamps held by two or more rows of a sensor, with rows and distinct readings."""
    return (
        readings.groupBy(key, ts)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(ROW_ID).alias("n_readings"))
        .filter(F.col("n") >= 2)
    )


def missing_readings(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """One row per missing (null or NaN) channel value, naming the channel."""
    gaps = F.array(*[F.when(is_missing(c), F.lit(c)) for c in channels])
    return readings.select(
        ROW_ID, KEY, TS, F.explode(F.filter(gaps, lambda g: g.isNotNull())).alias("channel")
    )


def validate_readings(
    readings: DataFrame, sensors: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """One row per broken schema rule: null_ts, bad_door, unknown_sensor, nan_value (per channel)."""
    known = sensors.select(F.col(KEY).alias("_known")).distinct()
    tagged = readings.join(known, readings[KEY] == known["_known"], "left")

    def rule(name, broken, channel=None):
        ch = F.lit(channel) if channel else F.lit(None).cast("string")
        return F.when(broken, F.struct(F.lit(name).alias("rule"), ch.alias("channel")))

    rules = [
        rule("null_ts", F.col(TS).isNull()),
        rule("bad_door", F.col("door_status").isNotNull() & ~F.col("door_status").isin(0, 1)),
        rule("unknown_sensor", F.col("_known").isNull()),
    ] + [rule("nan_value", F.isnan(c), c) for c in channels]
    return tagged.select(
        ROW_ID, KEY, F.inline(F.filter(F.array(*rules), lambda r: r.isNotNull()))
    )


def first_label(labels: DataFrame, key: str = KEY, ts: str = TS, order: str = "label_id") -> DataFrame:
    """The answer key with one row per (sensor, ts): the first row by ``order`` wins, null
    is_anomaly is 0.

    Labels without a ``key`` column are reduced per ts. A mergeable min over a struct led by the
    order column, so each group is reduced map-side.
    """
    keys = [c for c in (key, ts) if c in labels.columns]
    best = labels.groupBy(*keys).agg(
        F.min(F.struct(order, "is_anomaly", "anomaly_type")).alias("_first")
    )
    return best.select(
        *keys,
        F.col(f"_first.{order}").alias(order),
        F.coalesce(F.col("_first.is_anomaly"), F.lit(0)).cast("int").alias("is_anomaly"),
        F.col("_first.anomaly_type").alias("anomaly_type"),
    )
