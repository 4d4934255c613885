"""Scores of a reading against the readings around it and its whole series, for many rows at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from coldtrace.functions.quantiles import median_and_mad
from coldtrace.operators.rolling import centred_bounds
from coldtrace.operators.series import CHUNK, CORE, POS, SeriesSpec


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """Each column's value ``by`` rows later (earlier if negative), NaN past either end."""
    out = np.full_like(values, np.nan)
    if abs(by) < len(values):
        out[max(0, -by) : len(values) - max(0, by)] = values[max(0, by) : len(values) + min(0, by)]
    return out


def deviation_from_frame(values: np.ndarray, missing: np.ndarray, back: int, ahead: int) -> tuple[np.ndarray, ...]:
    """(present values, value less their mean, sample deviation) of the frame around each value.

    Sums run over differences from the value itself, so equal values deviate by exactly 0.
    """
    gaps = missing.astype(float)
    others = []
    for by in range(-back, ahead + 1):
        there = shifted(gaps, by) == 0
        others.append((there, np.where(there, shifted(values, by) - values, 0.0)))
    n = sum(there.astype(int) for there, _ in others)
    mean = sum(d for _, d in others) / n
    squares = sum(np.where(there, (d - mean) ** 2, 0.0) for there, d in others)
    return n, -mean, np.sqrt(squares / (n - 1))


def slopes_of_last(values: np.ndarray, window: int) -> np.ndarray:
    """Least-squares slope of each value and the ``window - 1`` before it, in units per row."""
    centre = (window - 1) / 2.0
    total = centre * values
    for k in range(1, window):
        total = total + (centre - k) * shifted(values, -k)
    return total / sum((j - centre) ** 2 for j in range(window))


@dataclass(frozen=True)
class FrameScores:
    """Which channels are scored against the few readings around them, and how.

    ``flag_<channel>_zscore`` compares a value with its centred frame, ``flag_<flat>`` asks whether the
    last ``flat_window`` values vary at all, and ``slope_<short>`` is null if a value of its frame is missing.
    """

    channels: Sequence[str]
    slopes: dict[str, str]
    flat: str
    z_window: int = 8
    z_thresh: float = 3.0
    flat_window: int = 4
    flat_thresh: float = 1e-6
    slope_window: int = 12
    min_periods: int = 3

    def fields(self) -> list[T.StructField]:
        flags = [*[f"flag_{c}_zscore" for c in self.channels], f"flag_{self.flat.split('_')[0]}_flatline"]
        slopes = [T.StructField(f"slope_{short}", T.DoubleType()) for short in self.slopes.values()]
        return [*[T.StructField(f, T.IntegerType()) for f in flags], *slopes]

    def reach(self) -> tuple[int, int]:
        """Rows before and after a row that its scores depend on."""
        back, ahead = centred_bounds(self.z_window)
        return max(back, self.slope_window - 1, self.flat_window - 1), ahead

    def of(self, rows: pa.Table) -> list[pa.Array]:
        """One array per field for ``rows`` in series order."""
        channels = list(self.channels)
        values = np.column_stack([rows[c].to_numpy() for c in channels])
        missing = np.column_stack([rows[c].is_null().to_numpy() for c in channels])
        with np.errstate(all="ignore"):
            n, off, spread = deviation_from_frame(values, missing, *centred_bounds(self.z_window))
            z = np.abs(off / spread)
            # A frame with an infinite value has no finite score and counts as unusual.
            unusual = ~missing & (n >= self.min_periods) & (spread != 0) & ~(z <= self.z_thresh)
            at = channels.index(self.flat)
            n, _, spread = deviation_from_frame(values[:, [at]], missing[:, [at]], self.flat_window - 1, 0)
            stuck = (n == self.flat_window) & (spread < self.flat_thresh)
            found = [pa.array(f.astype("int32")) for f in [*unusual.T, *stuck.T]]
            for c in self.slopes:
                at = channels.index(c)
                slope = slopes_of_last(values[:, at], self.slope_window)
                gaps = sum(~(shifted(missing[:, at].astype(float), -k) == 0) for k in range(self.slope_window))
                found.append(pa.array(slope, mask=gaps > 0))
        return found


def with_columns(table: pa.Table, fields: Sequence[T.StructField], columns: Sequence[pa.Array]) -> pa.Table:
    for field, column in zip(fields, columns):
        table = table.append_column(field.name, column)
    return table


def score_chunks(framed: DataFrame, scores: FrameScores, spec: SeriesSpec) -> DataFrame:
    """Core rows of ``with_frames`` with the columns of ``scores``."""
    kept = [f for f in framed.schema.fields if f.name not in (CORE, CHUNK)]
    added = scores.fields()

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(POS)
        return with_columns(rows.select([f.name for f in kept]), added, scores.of(rows)).filter(rows[CORE])

    return framed.groupBy(spec.key, CHUNK).applyInArrow(score, T.StructType([*kept, *added]))


def extreme_in_series(values: pa.ChunkedArray, n_mad: float) -> pa.Array:
    """1 for each value whose modified z-score within ``values`` is beyond ``n_mad``."""
    present = values.drop_null().to_numpy()
    if not len(present):
        return pa.array(np.zeros(len(values), "int32"))
    median, mad = median_and_mad(present)
    with np.errstate(all="ignore"):
        z = 0.6745 * (values.to_numpy() - median) / mad
    return pa.array((~values.is_null().to_numpy() & ~(np.abs(z) <= n_mad)).astype("int32"))


def score_whole_series(
    series: DataFrame, scores: FrameScores, extremes: dict[str, str], n_mad: float, spec: SeriesSpec
) -> DataFrame:
    """Every row with its position, ``flag_duplicate_timestamp``, the columns of ``scores`` and more flags.

    ``extremes`` maps a flag to the column whose values are judged against the median and MAD of their
    series. Each series is sorted and scored in one task, so it must be of bounded length.
    """
    added = [T.StructField(POS, T.LongType()), T.StructField("flag_duplicate_timestamp", T.IntegerType()), *scores.fields()]
    judged = [T.StructField(name, T.IntegerType()) for name in extremes]

    def score(rows: pa.Table) -> pa.Table:
        order = rows.select([spec.ts, spec.tiebreak]).flatten()
        by = [(name, "ascending") for name in order.column_names]
        rows = rows.take(pc.sort_indices(order, sort_keys=by, null_placement="at_start"))
        ts = rows[spec.ts].cast(pa.int64()).to_numpy()
        same = np.concatenate([[False], ts[1:] == ts[:-1], [False]])
        twin = pa.array((same[1:] | same[:-1]).astype("int32"))
        rows = with_columns(rows, added, [pa.array(np.arange(len(ts))), twin, *scores.of(rows)])
        return with_columns(rows, judged, [extreme_in_series(rows[c], n_mad) for c in extremes.values()])

    return series.groupBy(spec.key).applyInArrow(score, T.StructType([*series.schema.fields, *added, *judged]))
