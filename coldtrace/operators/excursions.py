"""Periods out of range, and how many neighbouring loggers saw them too.

An excursion that no neighbour confirms points to a faulty sensor, one that most confirm to a real
event. Neighbours are compared by stretches, not by readings: a stretch is a run of values whose
gaps are no longer than the shortest window asked about, so a window that overlaps it is sure to
hold one of its values. A logger that reports steadily is one stretch, whatever its rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.operators.episodes import consecutive_runs
from coldtrace.operators.limits import with_effective_limits
from coldtrace.operators.series import POS, SeriesSpec, number_rows
from coldtrace.schema import CHANNELS, KEY, ROW_ID, TS
from coldtrace.session import write_once

PLACE = ("facility", "zone")

def with_range_flags(series: DataFrame, sensors: DataFrame, limits: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Series rows of registered loggers with ``_out_<channel>``: true when out of range, null when missing."""
    keys = sensors.select(KEY, F.explode(F.array(*map(F.lit, channels))).alias("channel"))
    bounds = with_effective_limits(keys, limits).groupBy(KEY).pivot("channel", list(channels))
    wide = bounds.agg(F.first("low").alias("low"), F.first("high").alias("high"))

    def out(channel: str) -> Column:
        value, low, high = (F.col(c) for c in (channel, f"{channel}_low", f"{channel}_high"))
        beyond = F.coalesce(value < low, F.lit(False)) | F.coalesce(value > high, F.lit(False))
        return F.when(value.isNotNull(), beyond).alias(f"_out_{channel}")

    return series.join(wide, KEY).select(ROW_ID, KEY, TS, *map(out, channels))


def excursions(flagged: DataFrame, channels: Sequence[str] = CHANNELS, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """One row per maximal run of consecutive series rows that are out of range in one channel."""
    hit = F.filter(F.array(*[F.when(F.col(f"_out_{c}"), F.lit(c)) for c in channels]), lambda c: c.isNotNull())
    rows = number_rows(flagged, spec).select(KEY, ROW_ID, TS, POS, F.explode(hit).alias("channel"))
    return consecutive_runs(rows, "channel", spec=spec)


def stretches(flagged: DataFrame, longest_gap: timedelta, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """(sensor, channel, confirming, start, end, previous_end) of values that follow each other closely.

    With ``confirming`` only values out of range count, otherwise all. Values are first reduced to the
    first and last of every ``longest_gap``, so no logger has more rows per day than another.
    """
    seconds = int(longest_gap.total_seconds())
    slot = F.window(TS, f"{seconds} seconds").start.alias("_slot")
    ends = []
    for c in channels:
        for kind, counts in (("any", F.col(f"_out_{c}").isNotNull()), ("out", F.col(f"_out_{c}"))):
            ends += [f(F.when(counts, F.col(TS))).alias(f"{name}_{kind}_{c}") for name, f in (("first", F.min), ("last", F.max))]
    slots = flagged.groupBy(KEY, slot).agg(*ends)
    entries = [
        F.struct(
            F.lit(c).alias("channel"), F.lit(kind == "out").alias("confirming"),
            F.col(f"first_{kind}_{c}").alias("first"), F.col(f"last_{kind}_{c}").alias("last"),
        )
        for c in channels for kind in ("any", "out")
    ]
    spans = slots.select(KEY, F.inline(F.array(*entries))).filter(F.col("first").isNotNull())
    own = [KEY, "channel", "confirming"]
    before = F.lag("last").over(Window.partitionBy(*own).orderBy("first"))
    opens = spans.withColumn("_before", before).withColumn(
        "_opens", F.col("_before").isNull() | (F.col("first") > F.col("_before") + F.lit(longest_gap))
    )
    so_far = Window.partitionBy(*own).orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    numbered = opens.withColumn("_stretch", F.count_if("_opens").over(so_far))
    return numbered.groupBy(*own, "_stretch").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.min_by("_before", "first").alias("previous_end")
    ).drop("_stretch")


def days(start: Column, end: Column) -> Column:
    """The days that an interval touches."""
    return F.sequence(F.date_trunc("day", start), F.date_trunc("day", end), F.expr("INTERVAL 1 DAY"))


def cross_check(
    series: DataFrame, sensors: DataFrame, limits: DataFrame, margin: timedelta = timedelta(minutes=15),
    channels: Sequence[str] = CHANNELS, spec: SeriesSpec = SeriesSpec(),
) -> DataFrame:
    """Every excursion with the neighbours that reported, and those out of range, within ``margin`` of it.

    Neighbours are the other loggers registered for the same facility and zone. Each counts once:
    only its first stretch that ends after the window's start is compared, and only on the day
    when the two first meet.
    """
    registered = sensors.select(KEY, *PLACE)
    flagged = write_once(with_range_flags(series, registered, limits, channels), "range-flags")
    found = write_once(excursions(flagged, channels, spec), "excursions")
    windows = found.join(registered, KEY).select(
        F.col(KEY).alias("_own"), "first_reading_id", "channel", *PLACE,
        (F.col("start_ts") - F.lit(margin)).alias("_from"), (F.col("end_ts") + F.lit(margin)).alias("_to"),
    )
    windows = windows.withColumn("_day", F.explode(days(F.col("_from"), F.col("_to"))))
    others = stretches(flagged, 2 * margin, channels).join(registered, KEY)
    others = others.withColumn("_day", F.explode(days(F.col("start"), F.col("end"))))
    meets = (
        (F.col("start") <= F.col("_to")) & (F.col("end") >= F.col("_from"))
        & (F.col("previous_end").isNull() | (F.col("previous_end") < F.col("_from")))
        & (F.col("_day") == F.date_trunc("day", F.greatest("start", "_from"))) & (F.col("_own") != F.col(KEY))
    )
    counts = windows.join(others, [*PLACE, "channel", "_day"]).filter(meets).groupBy("_own", "channel", "first_reading_id").agg(
        F.count_if(~F.col("confirming")).alias("n_reporting"), F.count_if("confirming").alias("n_confirming")
    )
    joined = found.join(counts.withColumnRenamed("_own", KEY), [KEY, "channel", "first_reading_id"], "left")
    return joined.fillna(0, ["n_reporting", "n_confirming"])
