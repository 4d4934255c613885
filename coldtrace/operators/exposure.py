"""Time above the allowed temperature, per logger and day.

Each temperature holds until the logger's next one, but for ``LONGEST_HOLD`` at most; the rest of a
gap counts as not measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.operators.limits import with_effective_limits
from coldtrace.schema import KEY, ROW_ID, TS

LONGEST_HOLD = "INTERVAL 1 HOUR"
CHANNEL = "temperature_c"


def held_temperatures(series: DataFrame) -> DataFrame:
    """(sensor, day, start, end, temperature): how long each temperature held within each date.

    Temperatures are followed within one date at a time, so a busy logger is spread over many tasks.
    Those that may hold past midnight also take part in the next date.
    """
    measured = series.filter(F.col(CHANNEL).isNotNull()).dropDuplicates([KEY, TS, ROW_ID])
    values = measured.groupBy(KEY, TS).agg(F.avg(CHANNEL).alias(CHANNEL))
    # Joined by date as well, so that a busy logger's rows are not brought together.
    last = measured.groupBy(KEY).agg(F.max(TS).alias("_last")).withColumn("_date", F.to_date("_last"))
    until = F.col(TS) + F.expr(LONGEST_HOLD)
    dates = F.array_distinct(F.array(F.to_date(TS), F.to_date(until)))
    rows = values.withColumn("_date", F.to_date(TS)).join(last, [KEY, "_date"], "left").withColumn("day", F.explode(dates))
    following = F.lead(TS).over(Window.partitionBy(KEY, "day").orderBy(TS))
    midnight = F.col("day").cast("timestamp_ntz")
    # A date's last temperature has no next one here but a later one elsewhere, unless it is the logger's last.
    end = F.least(following, until, midnight + F.expr("INTERVAL 1 DAY"))
    held = rows.withColumn("end", end).filter(F.col("_last").isNull() | (F.col(TS) < F.col("_last")))
    return held.select(KEY, "day", F.greatest(TS, midnight).alias("start"), "end", CHANNEL).filter("end > start")


def daily_exposure(series: DataFrame, sensors: DataFrame, limits: DataFrame) -> DataFrame:
    """Per registered logger and date with measured time: minutes measured and minutes too warm.

    ``longest_warm_min`` is the longest stretch too warm without a break or a gap in measurement, and
    ``degree_hours`` adds up how far and how long it was too warm. Without an upper limit all of
    these are null.
    """
    places = sensors.select(KEY, "facility", "zone", F.lit(CHANNEL).alias("channel"))
    known = with_effective_limits(places, limits).select(KEY, "facility", "zone", "high")
    held = held_temperatures(series.join(sensors.select(KEY), KEY, "left_semi")).join(known, KEY)

    order = Window.partitionBy(KEY, "day").orderBy("start")
    warm = F.coalesce(F.col(CHANNEL) > F.col("high"), F.lit(False))
    minutes = F.expr("timestampdiff(MICROSECOND, start, end)") / 6e7
    rows = held.withColumns({"_warm": warm, "_minutes": minutes})
    follows = (F.lag("end").over(order) == F.col("start")) & (F.lag("_warm").over(order) == F.col("_warm"))
    rows = rows.withColumn("_begins", F.when(follows, 0).otherwise(1))
    runs = rows.withColumn("_run", F.sum("_begins").over(order)).groupBy(KEY, "day", "_run", "_warm").agg(
        *[F.first(c).alias(c) for c in ("facility", "zone", "high")],
        F.sum("_minutes").alias("_minutes"),
        F.sum((F.col(CHANNEL) - F.col("high")) * F.col("_minutes") / 60).alias("_degree_hours"),
    )

    def while_warm(total: Column) -> Column:
        return F.when(F.first("high").isNotNull(), F.coalesce(total, F.lit(0.0)))

    return runs.groupBy(KEY, "day").agg(
        *[F.first(c).alias(c) for c in ("facility", "zone", "high")],
        F.sum("_minutes").alias("covered_min"),
        while_warm(F.sum(F.when(F.col("_warm"), F.col("_minutes")))).alias("warm_min"),
        while_warm(F.max(F.when(F.col("_warm"), F.col("_minutes")))).alias("longest_warm_min"),
        while_warm(F.sum(F.when(F.col("_warm"), F.col("_degree_hours")))).alias("degree_hours"),
    )
