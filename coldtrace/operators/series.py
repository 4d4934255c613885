"""Series order, row positions and bounded row frames that scale past one task per sensor.

A series is the rows of one sensor, ordered by sample time and then reading id. The detectors
look at fixed numbers of neighbouring rows (8 centred, 4 or 12 trailing), so they need each
row's position in its series. ``Window.partitionBy(sensor)`` would give that, but it places a
whole series in one task, and one hub logger can hold a large share of all rows.

Instead, positions are numbered in two levels: rows are counted per sensor and time bucket (an
aggregate, so only counts are shuffled), a running sum over the small bucket table gives each
bucket's first position, and rows are numbered inside their bucket. Frames then run on chunks
of ``chunk_rows`` consecutive positions. Each chunk also receives copies of the few rows just
before and after it, so every frame is complete; the copies are dropped after the windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions.columns import nan_to_null
from coldtrace.schema import CHANNELS, KEY, ROW_ID, TS

POS = "_pos"
CHUNK = "_chunk"
CORE = "_core"
BUCKET = "_bucket"


@dataclass(frozen=True)
class SeriesSpec:
    """Names the series key, its order and how rows are split for bounded frames."""

    key: str = KEY
    ts: str = TS
    tiebreak: str = ROW_ID
    bucket: str = "1 hour"
    chunk_rows: int = 1 << 17

    def frame(self) -> Window:
        """Window over a chunk in series order; use with rowsBetween, lag and lead."""
        return Window.partitionBy(self.key, CHUNK).orderBy(POS)


DEFAULT_SPEC = SeriesSpec()


def series_rows(readings: DataFrame, channels=CHANNELS, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows that take part in a series: a sample time is required, and NaN channels become null."""
    present = [c for c in channels if c in readings.columns]
    return readings.filter(F.col(spec.ts).isNotNull()).withColumns(
        {c: nan_to_null(c) for c in present}
    )


def number_rows(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in its series (ties kept as separate rows)."""
    with_bucket = df.withColumn(BUCKET, F.window(F.col(spec.ts), spec.bucket).start)
    counts = with_bucket.groupBy(spec.key, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(spec.key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        spec.key, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_bucket = Window.partitionBy(spec.key, BUCKET).orderBy(spec.ts, spec.tiebreak)
    return (
        with_bucket.join(offsets, [spec.key, BUCKET])
        .withColumn(POS, F.col("_offset") + F.row_number().over(in_bucket) - 1)
        .drop("_offset")
    )


def with_frames(numbered: DataFrame, before: int, after: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Split numbered rows into chunks and copy ``before``/``after`` boundary rows to neighbours.

    The result has ``_chunk`` and ``_core``; window over ``spec.frame()`` and keep ``_core`` rows.
    """
    size = spec.chunk_rows
    if before > size or after > size:
        raise ValueError("frames must not reach past the neighbouring chunk")
    chunk = F.floor(F.col(POS) / size)
    offset = F.col(POS) % size
    copies = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("core")),
        F.when(offset >= size - before, F.struct((chunk + 1).alias("c"), F.lit(False).alias("core"))),
        F.when(
            (offset < after) & (chunk > 0),
            F.struct((chunk - 1).alias("c"), F.lit(False).alias("core")),
        ),
    )
    return (
        numbered.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
        .withColumn(CHUNK, F.col("_copy.c"))
        .withColumn(CORE, F.col("_copy.core"))
        .drop("_copy")
    )


def core_rows(framed: DataFrame) -> DataFrame:
    """Drop the boundary copies and the helper columns of ``with_frames``."""
    return framed.filter(F.col(CORE)).drop(CORE, "_copy")


def run_starts(
    framed: DataFrame, member: Column, starts: Column, spec: SeriesSpec = DEFAULT_SPEC
) -> DataFrame:
    """Label each member row with ``_run``, the position where its run of consecutive rows began.

    ``framed`` comes from ``with_frames`` with at least one row before; ``member`` says a row
    belongs to a run and ``starts`` that it opens a new one (both may use ``lag`` over
    ``spec.frame()``). Runs may cross chunks: a chunk's rows before its first start continue the
    last run opened in an earlier chunk, found from a small per-chunk table.
    """
    w = spec.frame()
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = (
        framed.withColumn("_member", member)
        .withColumn("_starts", starts)
        .filter(F.col(CORE))
        .withColumn("_run_in_chunk", F.max(F.when(F.col("_starts"), F.col(POS))).over(upto))
    )
    chunk_last = marked.groupBy(spec.key, CHUNK).agg(
        F.max(F.when(F.col("_starts"), F.col(POS))).alias("_last")
    )
    earlier = Window.partitionBy(spec.key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last.select(spec.key, CHUNK, F.max("_last").over(earlier).alias("_carry"))
    return (
        marked.filter(F.col("_member"))
        .join(carry, [spec.key, CHUNK], "left")
        .withColumn("_run", F.coalesce(F.col("_run_in_chunk"), F.col("_carry")))
        .drop("_run_in_chunk", "_carry", "_member", "_starts")
    )
