"""Row-count windows over a series: centred mean and deviation, z-scores, flatlines, slopes
and point-to-point jumps.

Every function here takes series rows (see ``series.series_rows``), numbers them, and runs its
frames on bounded chunks, so no series is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.columns import as_flag, safe_ratio
from coldtrace.operators.series import (
    CORE,
    DEFAULT_SPEC,
    POS,
    SeriesSpec,
    core_rows,
    number_rows,
    with_frames,
)
from coldtrace.schema import CHANNELS, DRIFT_CHANNELS, KEY, ROW_ID, TS
from coldtrace.session import write_once

ID_COLS = [ROW_ID, KEY, TS]


def centred_bounds(window: int) -> tuple[int, int]:
    """Rows before and after a row in a centred frame of ``window`` rows (an even window
    reaches one row further back than forward)."""
    return window // 2, (window - 1) // 2


def centred_stats(x: str, w: Window, window: int = 8, min_periods: int = 3) -> tuple[Column, Column]:
    """Mean and sample standard deviation of a centred frame, null below ``min_periods`` values."""
    back, ahead = centred_bounds(window)
    frame = w.rowsBetween(-back, ahead)
    enough = F.count(x).over(frame) >= min_periods
    return (
        F.when(enough, F.avg(x).over(frame)),
        F.when(enough, F.stddev_samp(x).over(frame)),
    )


def with_leave_one_out_stats(
    df: DataFrame, x: str, w: Window, window: int = 8, min_periods: int = 3
) -> DataFrame:
    """Add ``_loo_mean_<x>`` and ``_loo_std_<x>``: mean and sample std of the frame's other rows.

    The other rows are read with ``lag``/``lead`` (cheap offset frames) into named columns and
    combined in staged column arithmetic: two passes over deviations from the first present
    value, so equal values give a spread of exactly 0 rather than a rounding residue.
    """
    back, ahead = centred_bounds(window)
    names = [f"_o{i}_{x}" for i in range(back + ahead)]
    offsets = [F.lag(x, k).over(w) for k in range(back, 0, -1)] + [F.lead(x, k).over(w) for k in range(1, ahead + 1)]
    df = df.withColumns(dict(zip(names, offsets)))
    others = [F.col(n) for n in names]
    df = df.withColumns(
        {
            f"_n_{x}": sum(F.when(o.isNotNull(), 1).otherwise(0) for o in others),
            f"_shift_{x}": F.coalesce(*others),
        }
    )
    n, shift = F.col(f"_n_{x}"), F.col(f"_shift_{x}")
    df = df.withColumn(f"_dev_{x}", F.try_divide(sum(F.coalesce(o - shift, F.lit(0.0)) for o in others), n))
    dev = F.col(f"_dev_{x}")
    squares = sum(F.coalesce((o - shift - dev) * (o - shift - dev), F.lit(0.0)) for o in others)
    enough = n >= min_periods
    df = df.withColumns(
        {
            f"_loo_mean_{x}": F.when(enough, shift + dev),
            f"_loo_std_{x}": F.when(enough, F.sqrt(F.try_divide(squares, n - 1))),
        }
    )
    return df.drop(*names, f"_n_{x}", f"_shift_{x}", f"_dev_{x}")


def zscore(x: str, mean: Column, std: Column) -> Column:
    """(x - mean) / std, null when std is 0 or anything is null."""
    return safe_ratio(F.col(x) - mean, std)


def flatline_std(x: str, w: Window, window: int = 4) -> Column:
    """Sample std over the row and the ``window - 1`` rows before it, only for a full frame."""
    frame = w.rowsBetween(-(window - 1), 0)
    return F.when(F.count(x).over(frame) == window, F.stddev_samp(x).over(frame))


def trailing_slope(x: str, w: Window, window: int = 12) -> Column:
    """Least-squares slope of the last ``window`` values against row position (units per row).

    With positions 0..n-1 the slope is sum((j - mean_j) * y_j) / sum((j - mean_j)^2); the value
    ``k`` rows back sits at j = n - 1 - k. Any missing value, or a frame cut by the series
    start, gives null because ``lag`` returns null there.
    """
    centre = (window - 1) / 2.0
    denominator = sum((j - centre) ** 2 for j in range(window))
    total = None
    for k in range(window):
        term = F.lit(centre - k) * F.lag(x, k).over(w) if k else F.lit(centre) * F.col(x)
        total = term if total is None else total + term
    return total / F.lit(denominator)


def long_by_channel(df: DataFrame, ids: Sequence[str], columns: dict[str, dict[str, str]]) -> DataFrame:
    """Unpivot per-channel columns into one row per (row, channel).

    ``columns`` maps channel -> {output name: wide column}; all channels must share output names.
    """
    entries = []
    for channel, outputs in columns.items():
        fields = [F.lit(channel).alias("channel")] + [F.col(src).alias(name) for name, src in outputs.items()]
        entries.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*entries)))


def _framed(series: DataFrame, before: int, after: int, spec: SeriesSpec) -> tuple[DataFrame, Window]:
    return with_frames(number_rows(series, spec), before, after, spec), spec.frame()


def rolling_stats(
    series: DataFrame,
    channels: Sequence[str] = CHANNELS,
    window: int = 8,
    min_periods: int = 3,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Centred rolling mean and sample std per channel; one row per series row and channel."""
    back, ahead = centred_bounds(window)
    framed, w = _framed(series, back, ahead, spec)
    stats = {}
    for c in channels:
        mean, std = centred_stats(c, w, window, min_periods)
        stats[f"_mean_{c}"], stats[f"_std_{c}"] = mean, std
    wide = core_rows(framed.withColumns(stats))
    return long_by_channel(
        wide,
        ID_COLS,
        {c: {"value": c, "roll_mean": f"_mean_{c}", "roll_std": f"_std_{c}"} for c in channels},
    )


def rolling_zscore_flags(
    series: DataFrame,
    channels: Sequence[str] = CHANNELS,
    window: int = 8,
    z_thresh: float = 3.0,
    exclude_current: bool = False,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rolling z-score against the centred frame, flagged when ``abs(z) > z_thresh``.

    With the row inside its own frame of at most 8, abs(z) cannot exceed 2.475, so the flag
    never fires at the default threshold; ``exclude_current`` scores the row against the
    frame's other rows instead, which lets a single spike stand out.
    """
    back, ahead = centred_bounds(window)
    framed, w = _framed(series, back, ahead, spec)
    cols = {}
    for c in channels:
        if exclude_current:
            framed = with_leave_one_out_stats(framed, c, w, window)
            mean, std = F.col(f"_loo_mean_{c}"), F.col(f"_loo_std_{c}")
        else:
            mean, std = centred_stats(c, w, window)
        cols[f"_z_{c}"] = zscore(c, mean, std)
    wide = core_rows(framed.withColumns(cols))
    wide = wide.withColumns({f"_flag_{c}": as_flag(F.abs(F.col(f"_z_{c}")) > z_thresh) for c in channels})
    return long_by_channel(wide, ID_COLS, {c: {"z": f"_z_{c}", "flag": f"_flag_{c}"} for c in channels})


def flag_flatline(
    series: DataFrame,
    channel: str = "temperature_c",
    window: int = 4,
    std_thresh: float = 1e-6,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stuck sensor: a full trailing frame of ``window`` values whose sample std is below threshold."""
    framed, w = _framed(series, window - 1, 0, spec)
    out = core_rows(framed.withColumn("flatline_std", flatline_std(channel, w, window)))
    return out.select(
        *ID_COLS,
        "flatline_std",
        as_flag(F.col("flatline_std") < std_thresh).alias(f"flag_{channel.split('_')[0]}_flatline"),
    )


def rolling_slope(
    series: DataFrame,
    channels: Sequence[str] = tuple(DRIFT_CHANNELS),
    window: int = 12,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Trailing least-squares slope per channel; one row per series row and channel."""
    framed, w = _framed(series, window - 1, 0, spec)
    wide = core_rows(framed.withColumns({f"_slope_{c}": trailing_slope(c, w, window) for c in channels}))
    return long_by_channel(wide, ID_COLS, {c: {"slope": f"_slope_{c}"} for c in channels})


def slopes_wide(
    series: DataFrame,
    channels: dict[str, str] = DRIFT_CHANNELS,
    window: int = 12,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Series rows with one ``slope_<short>`` column per drift channel."""
    framed, w = _framed(series, window - 1, 0, spec)
    cols = {f"slope_{short}": trailing_slope(c, w, window) for c, short in channels.items()}
    return core_rows(framed.withColumns(cols))


def flag_jumps(
    series: DataFrame,
    channels: Sequence[str] = CHANNELS,
    n_sigma: float = 3.0,
    spec: SeriesSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Point-to-point jumps larger than ``n_sigma`` sample deviations of the series' own deltas."""
    framed, w = _framed(series, 1, 1, spec)
    deltas = {}
    for c in channels:
        deltas[f"_dp_{c}"] = F.col(c) - F.lag(c, 1).over(w)
        deltas[f"_dn_{c}"] = F.lead(c, 1).over(w) - F.col(c)
    wide = core_rows(framed.withColumns(deltas)).select(*ID_COLS, *deltas)
    wide = write_once(wide, "deltas")
    long = long_by_channel(
        wide, ID_COLS, {c: {"delta_prev": f"_dp_{c}", "delta_next": f"_dn_{c}"} for c in channels}
    )
    spread = long.groupBy(KEY, "channel").agg(F.stddev_samp("delta_prev").alias("_sd"))
    limit = F.lit(n_sigma) * F.col("_sd")
    return long.join(spread, [KEY, "channel"], "left").select(
        *ID_COLS,
        "channel",
        "delta_prev",
        "delta_next",
        as_flag((F.abs("delta_prev") > limit) | (F.abs("delta_next") > limit)).alias("flag"),
    )
