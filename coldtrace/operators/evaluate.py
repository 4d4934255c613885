"""Scoring detector output against the answer key.

Every report starts from ``attach_labels`` (one row per evaluated reading) and reduces it with
mergeable aggregates. Per-detector and per-type tables first collapse rows into their distinct
flag patterns, a table of at most 2^14 rows whatever the input size, and only then unpivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.columns import zero_if_undefined
from coldtrace.schema import KEY, ROW_ID, TS


def attach_labels(detected: DataFrame, labels_first: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Left join of detector rows to the first label per (sensor, ts); the row count is unchanged.

    Unmatched rows are normal (is_anomaly 0) with a null type. Both rows of a duplicate
    timestamp receive the same label. Labels without a ``key`` column are matched by time alone.
    """
    if key not in labels_first.columns:
        return detected.join(labels_first.select(ts, "is_anomaly", "anomaly_type"), ts, "left").withColumn(
            "is_anomaly", F.coalesce(F.col("is_anomaly"), F.lit(0)).cast("int")
        )
    right = labels_first.select(
        F.col(key).alias("_lk"), F.col(ts).alias("_lt"), "is_anomaly", "anomaly_type"
    )
    cond = (detected[key] == right["_lk"]) & detected[ts].eqNullSafe(right["_lt"])
    return (
        detected.join(right, cond, "left")
        .drop("_lk", "_lt")
        .withColumn("is_anomaly", F.coalesce(F.col("is_anomaly"), F.lit(0)).cast("int"))
    )


def confusion_cells(
    df: DataFrame, actual: str = "is_anomaly", predicted: str = "predicted_anomaly", by: Sequence[str] = ()
) -> DataFrame:
    """tp, fp, fn, tn counts (bigint) per group of ``by`` (one row overall when empty)."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    cells = [
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"),
    ]
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*cells)


def confusion_matrix(eval_df: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, n), zeros included."""
    cells = confusion_cells(eval_df)
    entry = lambda a, p, c: F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
    return cells.select(
        F.inline(F.array(entry(0, 0, "tn"), entry(0, 1, "fp"), entry(1, 0, "fn"), entry(1, 1, "tp")))
    )


def metric_columns(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """precision, recall and f1, each 0.0 when its denominator is 0."""
    return [
        zero_if_undefined(tp, tp + fp).alias("precision"),
        zero_if_undefined(tp, tp + fn).alias("recall"),
        zero_if_undefined(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def precision_recall_f1(eval_df: DataFrame) -> DataFrame:
    cells = confusion_cells(eval_df)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return cells.select("tp", "fp", "fn", "tn", *metric_columns(tp, fp, fn))


def classification_report(eval_df: DataFrame) -> DataFrame:
    """Per class (Normal, Anomaly) precision, recall, f1 and support, then accuracy and averages."""
    c = confusion_cells(eval_df)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    normal = metric_columns(tn, fn, fp)
    anomaly = metric_columns(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn

    def row(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    def weighted(a, b):
        return zero_if_undefined(a * s0 + b * s1, total)

    per = c.select(
        "*",
        normal[0].alias("p0"), normal[1].alias("r0"), normal[2].alias("f0"),
        anomaly[0].alias("p1"), anomaly[1].alias("r1"), anomaly[2].alias("f1_"),
    )
    p0, r0, f0, p1, r1, f1 = (F.col(x) for x in ("p0", "r0", "f0", "p1", "r1", "f1_"))
    none = F.lit(None).cast("double")
    return per.select(
        F.inline(
            F.array(
                row("Normal", p0, r0, f0, s0),
                row("Anomaly", p1, r1, f1, s1),
                row("accuracy", none, none, zero_if_undefined(tp + tn, total), total),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
            )
        )
    )


def split_types(types: Column, sep: str = "|") -> Column:
    """Split a joined type list on a literal separator (Spark's split takes a regex)."""
    import re

    return F.split(F.coalesce(types, F.lit("unknown")), re.escape(sep), -1)


def explode_anomaly_types(eval_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per true anomalous reading and single type; a null type is ``unknown``."""
    return eval_df.filter(F.col("is_anomaly") == 1).select(
        ROW_ID,
        KEY,
        TS,
        F.explode(split_types(F.col("anomaly_type"))).alias("single_type"),
        "predicted_anomaly",
        *extra,
    )


def catch_rate(caught: Column, total: Column) -> Column:
    """Percentage to one decimal, half to even (1 of 16 gives 6.2)."""
    return F.bround(caught / total * 100, 1)


def recall_by_type(exploded: DataFrame) -> DataFrame:
    agg = exploded.groupBy("single_type").agg(
        F.count(F.lit(1)).alias("total_points"),
        F.count_if(F.col("predicted_anomaly") == 1).alias("caught"),
    )
    return agg.select(
        "single_type",
        "total_points",
        "caught",
        (F.col("total_points") - F.col("caught")).alias("missed"),
        catch_rate(F.col("caught"), F.col("total_points")).alias("catch_rate_pct"),
    ).orderBy("single_type")


def false_positives(eval_df: DataFrame) -> DataFrame:
    return eval_df.filter((F.col("is_anomaly") == 0) & (F.col("predicted_anomaly") == 1)).select(
        ROW_ID, KEY, TS, "flagged_by"
    )


def missed_anomalies(eval_df: DataFrame) -> DataFrame:
    return eval_df.filter((F.col("is_anomaly") == 1) & (F.col("predicted_anomaly") == 0)).select(
        ROW_ID, KEY, TS, F.coalesce(F.col("anomaly_type"), F.lit("unknown")).alias("anomaly_type")
    )


OVERLAY_CHANNELS = [
    "temperature_c",
    "refrigerant_pressure_psi",
    "compressor_vibration_mms",
    "power_consumption_kwh",
]


def overlay_series(eval_df: DataFrame, channels: Sequence[str] = OVERLAY_CHANNELS) -> DataFrame:
    """Long table for plotting: one row per reading and channel with true and detected markers."""
    entries = [
        F.struct(F.lit(c).alias("channel"), F.when(~F.isnan(c), F.col(c)).alias("value")) for c in channels
    ]
    return eval_df.select(
        ROW_ID, KEY, TS, F.inline(F.array(*entries)), "is_anomaly", "predicted_anomaly"
    )


def flag_patterns(df: DataFrame, flag_cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Rows collapsed to distinct (by, flags) patterns with their count ``_n``."""
    return df.groupBy(*by, *flag_cols).agg(F.count(F.lit(1)).alias("_n"))


def compare_detectors(
    eval_df: DataFrame, detectors: Sequence[str], families: DataFrame
) -> DataFrame:
    """tp, fp, fn, precision, recall and f1 per detector and per detector family.

    A family predicts 1 on a row when any of its detectors fired there.
    """
    flags = [f"flag_{d}" for d in detectors]
    # A pattern's id is its flags read as a bit mask.
    bits = sum(F.col(f).cast("long") * (1 << i) for i, f in enumerate(flags))
    patterns = flag_patterns(eval_df, flags, ["is_anomaly"]).withColumn("_pattern", bits)
    long = patterns.select(
        "_pattern",
        "is_anomaly",
        "_n",
        F.inline(F.array(*[F.struct(F.lit(d).alias("detector"), F.col(f"flag_{d}").alias("fired")) for d in detectors])),
    )
    fam = families.select(F.col("detector"), F.col("family"))
    long = long.join(fam, "detector", "left")

    def scored(grouped: DataFrame, level: str, name: str, family: str) -> DataFrame:
        a, p, n = F.col("is_anomaly") == 1, F.col("fired") == 1, F.col("_n")
        cells = grouped.agg(
            F.sum(F.when(a & p, n).otherwise(0)).alias("tp"),
            F.sum(F.when(~a & p, n).otherwise(0)).alias("fp"),
            F.sum(F.when(a & ~p, n).otherwise(0)).alias("fn"),
        )
        return cells.select(
            F.lit(level).alias("level"),
            F.col(name).alias("name"),
            F.col(family).alias("family"),
            F.col("tp").cast("long").alias("tp"),
            F.col("fp").cast("long").alias("fp"),
            F.col("fn").cast("long").alias("fn"),
            *metric_columns(F.col("tp"), F.col("fp"), F.col("fn")),
        )

    per_detector = scored(long.groupBy("detector", "family"), "detector", "detector", "family")
    per_family_row = (
        long.filter(F.col("family").isNotNull())
        .groupBy("_pattern", "family", "is_anomaly", "_n")
        .agg(F.max("fired").alias("fired"))
    )
    per_family = scored(per_family_row.groupBy("family"), "family", "family", "family")
    return per_detector.unionByName(per_family)


def catches_by_detector_and_type(exploded: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Per detector and single type: points of that type and how many the detector flagged."""
    flags = [f"flag_{d}" for d in detectors]
    patterns = flag_patterns(exploded, flags, ["single_type"])
    long = patterns.select(
        "single_type",
        "_n",
        F.inline(F.array(*[F.struct(F.lit(d).alias("detector"), F.col(f"flag_{d}").alias("fired")) for d in detectors])),
    )
    agg = long.groupBy("detector", "single_type").agg(
        F.sum("_n").alias("total_points"),
        F.sum(F.when(F.col("fired") == 1, F.col("_n")).otherwise(0)).alias("caught"),
    )
    return agg.select(
        "detector",
        "single_type",
        F.col("total_points").cast("long").alias("total_points"),
        F.col("caught").cast("long").alias("caught"),
        catch_rate(F.col("caught"), F.col("total_points")).alias("catch_rate_pct"),
    )


def per_sensor_metrics(eval_df: DataFrame, key: str = KEY) -> DataFrame:
    cells = confusion_cells(eval_df, by=[key])
    return cells.select(key, "tp", "fp", "fn", "tn", *metric_columns(F.col("tp"), F.col("fp"), F.col("fn")))


def contamination_sweep(eval_df: DataFrame, thresholds: dict[int, float | None]) -> DataFrame:
    """Confusion cells and metrics if the forest flags every ``raw_score`` below each threshold.

    ``thresholds`` maps a share in percent to its score and rises with it, so a row's flags follow from how many
    thresholds it is below. All settings come from one count by that number. Level ``forest`` is the flag
    alone, ``ensemble`` also counts rows that ``predicted_anomaly`` names.
    """
    below = sum(F.coalesce((F.col("raw_score") < F.lit(t).cast("double")).cast("int"), F.lit(0)) for t in thresholds.values())
    counts = eval_df.groupBy("is_anomaly", "predicted_anomaly", below.alias("_below")).agg(F.count(F.lit(1)).alias("_n"))
    settings = []
    for place, percent in enumerate(thresholds):
        forest = F.col("_below") >= len(thresholds) - place
        for level, fired in (("forest", forest), ("ensemble", forest | (F.col("predicted_anomaly") == 1))):
            settings.append(F.struct(F.lit(percent).alias("contamination_pct"), F.lit(level).alias("level"), fired.alias("_fired")))
    rows = counts.select("is_anomaly", "_n", F.inline(F.array(*settings)))
    actual, fired, n = F.col("is_anomaly") == 1, F.col("_fired"), F.col("_n")

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, n).otherwise(0)).alias(name)

    cells = rows.groupBy("contamination_pct", "level").agg(
        F.sum(n).alias("n_rows"), total(actual, "n_anomalies"), total(actual & fired, "tp"),
        total(~actual & fired, "fp"), total(actual & ~fired, "fn"), total(~actual & ~fired, "tn"),
    )
    return cells.select("*", *metric_columns(F.col("tp"), F.col("fp"), F.col("fn")))
