"""Slow, collective anomalies: days of a logger that resemble none of its other days."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.schema import CHANNELS, KEY

SCHEMA = f"{KEY} string, day date, nearest_day date, distance double, main_channel string"


def nearest_days(values: np.ndarray, least_shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest other day or -1, its distance, channel that differs most) per day of a day x time x channel array."""
    nearest, distance, channel = np.full(len(values), -1), np.full(len(values), np.nan), np.full(len(values), -1)
    for i, day in enumerate(values):
        squares = (values - day) ** 2
        shared = np.isfinite(squares).sum(axis=(1, 2))
        shared[i] = 0
        mean = np.where(shared >= least_shared, np.nansum(squares, axis=(1, 2)) / np.maximum(shared, 1), np.inf)
        best = int(mean.argmin())
        if np.isfinite(mean[best]):
            nearest[i], distance[i] = best, np.sqrt(mean[best])
            compared = np.isfinite(squares[best]).any(axis=0)
            channel[i] = np.where(compared, np.nansum(squares[best], axis=0), -1.0).argmax()
    return nearest, distance, channel


def unusual_days(grid: DataFrame, channels: Sequence[str] = CHANNELS, minutes: int = 15, share: float = 0.5) -> DataFrame:
    """Per sensor and date with values: the most similar other date, and how far away it is.

    Channels are scaled by their deviation over the whole series, and constant ones are left out. Two
    dates are compared at the times where both have a value, if these are at least ``share`` of a
    day's. Without a comparable date the result is null. One task holds one sensor's grid, whose size
    follows the time span and not the sampling rate.
    """
    names = sorted(channels)
    slots = 24 * 60 // minutes
    least_shared = int(np.ceil(share * slots * len(names)))
    start = F.col("bucket_start")
    slot = ((F.hour(start) * 60 + F.minute(start)) / minutes).cast("int")
    rows = grid.filter(F.coalesce(*names).isNotNull()).select(KEY, F.to_date(start).alias("day"), slot.alias("slot"), *names)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        days, at = np.unique(pdf["day"].to_numpy(), return_inverse=True)
        x = pdf[names].to_numpy(float)
        varied = np.array([np.nanstd(c) if np.isfinite(c).any() else 0.0 for c in x.T]) >= 1e-9
        values = np.full((len(days), slots, len(names)), np.nan)
        values[at, pdf["slot"].to_numpy()] = np.where(varied, x, np.nan)
        values[:, :, varied] /= np.nanstd(x[:, varied], axis=0)
        nearest, distance, channel = nearest_days(values, least_shared)
        return pd.DataFrame(
            {
                KEY: pdf[KEY].iloc[0],
                "day": days,
                "nearest_day": [days[i] if i >= 0 else None for i in nearest],
                "distance": distance,
                "main_channel": [names[i] if i >= 0 else None for i in channel],
            }
        )

    found = rows.groupBy(KEY).applyInPandas(compare, SCHEMA)
    return found.withColumn("distance", F.nanvl("distance", F.lit(None)))
