"""Exact quantiles per group without holding a large group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer.
That is fine while every group is of bounded size. Beyond that, equal values are counted first,
the distinct ones are sorted into slices that may each hold part of a group, and only the slices
where a wanted rank falls are ranked. Neither a hub logger with a large share of all rows nor a
column that is nearly constant fills one task.

Results use linear interpolation between the two closest ranks (so the median of an even count
is the mean of the two middle values).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.session import write_once

SMALL_GROUP = 50_000


def middle(x: np.ndarray) -> float:
    """Median of the values in memory: the mean of the two middle ones if their count is even."""
    x = np.sort(x)
    low, high = x[(len(x) - 1) // 2], x[len(x) // 2]
    return low if low == high else 0.5 * low + 0.5 * high


def median_and_mad(x: np.ndarray, floor: float = 1e-9) -> tuple[float, float]:
    """Median and median absolute deviation, the latter raised to ``floor``."""
    median = middle(x)
    return median, max(middle(np.abs(x - median)), floor)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], *, small_group: int = SMALL_GROUP
) -> DataFrame:
    """One row per group of ``keys`` with ``n_values`` and one column per named probability.

    ``df`` holds ``keys`` and a double ``value`` column; nulls are ignored, and groups with no
    non-null value do not appear. Without keys all rows are one group, which always has its row.
    """
    present = df.select(*keys, F.col(value).alias("_x")).filter(F.col("_x").isNotNull())
    n_values = F.count(F.lit(1)).alias("n_values")
    if present.groupBy(*keys).agg(n_values).filter(F.col("n_values") > small_group).isEmpty():
        return present.groupBy(*keys).agg(n_values, *[F.percentile("_x", q).alias(name) for name, q in probs.items()])
    return _sliced_quantiles(present, list(keys), probs)


def _sliced_quantiles(present: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles of groups of any size, from sorted slices of their distinct values."""
    distinct = present.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_times"))
    slices = distinct.repartitionByRange(*keys, "_x").withColumn("_slice", F.spark_partition_id())
    slices = write_once(slices, "value-slices")

    group = Window.partitionBy(*keys)
    sizes = slices.groupBy(*keys, "_slice").agg(F.sum("_times").alias("_size"))
    sizes = sizes.select(
        *keys, "_slice", "_size",
        (F.sum("_size").over(group.orderBy("_slice")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("n_values"),
    )

    def position(q: float) -> Column:
        return F.lit(q) * (F.col("n_values") - 1)

    ranks = F.array(*[rank(position(q)) for q in probs.values() for rank in (F.floor, F.ceil)])
    holds_rank = F.exists(ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))
    wanted = sizes.filter(holds_rank)
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*keys, "_slice"]]
    rows = slices.alias("a").join(wanted.alias("b"), same).select("a.*", "_before", "n_values")
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_x")
    rows = rows.withColumn("_end", F.col("_before") + F.sum("_times").over(in_slice))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_times")), F.col("_x")))

    ends = [
        value_at(rank(position(q))).alias(f"_{side}_{name}")
        for name, q in probs.items()
        for side, rank in (("low", F.floor), ("high", F.ceil))
    ]
    found = rows.groupBy(*keys).agg(F.max("n_values").alias("n_values"), *ends)
    return found.select(
        *keys, "n_values",
        *[
            (F.col(f"_low_{name}") + (position(q) - F.floor(position(q))) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
            for name, q in probs.items()
        ],
    )
