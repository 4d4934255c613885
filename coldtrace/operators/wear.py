"""When a slowly rising channel reaches its limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.quantiles import exact_quantiles
from coldtrace.operators.limits import with_effective_limits
from coldtrace.schema import KEY, TS

#: A slower rise per day than this is no trend.
LEAST_SLOPE = 1e-9


def limit_forecast(series: DataFrame, limits: DataFrame, channel: str = "compressor_vibration_mms") -> DataFrame:
    """Per logger, the trend of its daily medians and the days until it reaches the upper limit.

    Medians keep short bursts from bending the trend. One day alone has no trend, and neither it
    nor a falling channel has a forecast; a level at or above the limit has 0 days left.
    """
    days = series.select(KEY, F.to_date(TS).alias("_date"), F.col(channel).alias("_value"))
    levels = exact_quantiles(days, [KEY, "_date"], "_value", {"level": 0.5})
    day = F.unix_date("_date").cast("double")
    trend = levels.groupBy(KEY).agg(
        F.count("level").alias("n_days"), F.avg("level").alias("_mean"), F.avg(day).alias("_middle"),
        F.max(day).alias("_last"), F.regr_slope(F.col("level"), day).alias("_slope"),
    )
    slope = F.when(F.col("n_days") > 1, F.col("_slope"))
    fitted = trend.withColumn("slope_per_day", slope).withColumn(
        "level_now", F.col("_mean") + F.col("slope_per_day") * (F.col("_last") - F.col("_middle"))
    )
    bounded = with_effective_limits(fitted.withColumn("channel", F.lit(channel)), limits)
    left = F.when(F.col("level_now") >= F.col("high"), 0.0).when(
        F.col("slope_per_day") > LEAST_SLOPE, (F.col("high") - F.col("level_now")) / F.col("slope_per_day")
    )
    return bounded.select(KEY, "n_days", "level_now", "slope_per_day", "high", left.alias("days_to_limit"))
