"""Detection jobs: the deterministic ensemble, the feature rows, the isolation forest and the
full per-reading decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.columns import as_flag
from coldtrace.functions.quantiles import exact_quantiles
from coldtrace.operators import approaches, backtest, ensemble, features, forest, lof, reasons
from coldtrace.operators.series import DEFAULT_SPEC, SeriesSpec
from coldtrace.plans.common import series
from coldtrace.schema import FEATURES, KEY, ROW_ID, TS
from coldtrace.session import materialize, write_once
from coldtrace.sources import tables


def statistical_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 rule and statistical flags, their OR and the explanation, per series row."""
    return ensemble.statistical_flags(tables.readings(spark, folder))


def spike_aware_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 flags with channel scores that catch single spikes, their OR and the explanation."""
    flagged = ensemble.spike_aware_detection(tables.readings(spark, folder))
    flags = [f"flag_{n}" for n in ensemble.STATISTICAL_DETECTORS]
    return flagged.select(ROW_ID, KEY, TS, *flags, "predicted_anomaly", "flagged_by")


def nightly_detection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What a nightly run would have said about each reading when it arrived, and what hindsight says."""
    return backtest.nightly_backtest(tables.readings(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return features.impute_median(series(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return features.standard_scale(features.impute_median(series(spark, folder)))


def _scaled(spark: SparkSession, folder: str) -> DataFrame:
    return write_once(features.standard_scale(features.impute_median(series(spark, folder))), "scaled-rows")


def isolation_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The 200-tree forest grown on the pooled scaled rows, one row per node."""
    return forest.fit_isolation_forest(forest.training_rows(_scaled(spark, folder)))


def isolation_forest_score(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = forest.isolation_forest_scores(spark, _scaled(spark, folder))
    return scored.select(ROW_ID, KEY, TS, "raw_score", "score")


def isolation_forest_flag(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = forest.isolation_forest_scores(spark, _scaled(spark, folder))
    return scored.select(ROW_ID, KEY, TS, "score", "flag_isolation_forest")


def forest_alert_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Which features make each reading that the forest flags unusual, strongest first."""
    nodes, scored = forest.isolation_forest_scores(spark, _scaled(spark, folder))
    return reasons.alert_reasons(spark, nodes, scored)


def scored_rows(
    spark: SparkSession,
    readings: DataFrame,
    keep: tuple[str, ...] = (),
    spec: SeriesSpec = DEFAULT_SPEC,
    spikes: bool = False,
) -> DataFrame:
    """The statistical ensemble's rows with the forest's ``raw_score``, null where a feature is missing.

    The forest is fitted on these rows and scores them in place, so nothing is joined per reading.
    """
    rows = write_once(ensemble.statistical_detection(readings, spec, keep=keep, spikes=spikes), "statistical-rows")
    scaling = materialize(features.scaling_table(rows))
    nodes = forest.fit_isolation_forest(forest.training_rows(features.apply_scaling(rows, scaling)))
    score = forest.raw_score_of(spark, nodes, [features.scaled_value(f) for f in FEATURES])
    scored = rows.join(scaling, KEY).withColumn("raw_score", score)
    return write_once(scored.select(*rows.columns, "raw_score"), "scored-rows")


def detection(
    spark: SparkSession,
    readings: DataFrame,
    keep: tuple[str, ...] = (),
    spec: SeriesSpec = DEFAULT_SPEC,
    contamination: float = 0.05,
) -> DataFrame:
    """Statistical rows plus the forest's score and flag, combined over all 14 detectors."""
    rows = scored_rows(spark, readings, keep, spec)
    offset = exact_quantiles(rows, [], "raw_score", {"offset": contamination}).first()["offset"]
    scored = rows.withColumn("isolation_forest_score", F.col("raw_score") - F.lit(offset).cast("double"))
    flagged = scored.withColumn("flag_isolation_forest", as_flag(F.col("isolation_forest_score") < 0)).drop("raw_score")
    predicted, explained = ensemble.combine_flags(ensemble.ALL_DETECTORS)
    return flagged.withColumn("predicted_anomaly", predicted).withColumn("flagged_by", explained)


APPROACH_DETECTORS = [*ensemble.ALL_DETECTORS, "out_of_range", "jump", "contextual", "local_outlier_factor"]


def all_approaches(spark: SparkSession, readings: DataFrame, limits: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Every series row with one flag for each of ``APPROACH_DETECTORS``.

    The forest and the outlier factor each flag the most unusual ``contamination`` of the rows.
    """
    scored = scored_rows(spark, readings, spikes=True)
    lowest = exact_quantiles(scored, [], "raw_score", {"limit": contamination}).first()["limit"]
    rows = approaches.with_jump_flag(ensemble.with_spike_flags(scored))
    rows = approaches.with_range_flag(approaches.with_context_flag(rows), limits)
    scaled = features.apply_scaling(scored, materialize(features.scaling_table(scored)))
    factors = lof.local_outlier_factor(forest.training_rows(scaled))
    # Copies of a reading lie at one point and share its factor.
    factors = write_once(factors.select(ROW_ID, "lof"), "outlier-factors")
    highest = exact_quantiles(factors, [], "lof", {"limit": 1 - contamination}).first()["limit"]
    rows = rows.join(factors.groupBy(ROW_ID).agg(F.max("lof").alias("lof")), ROW_ID, "left")
    return rows.withColumns(
        {
            "flag_isolation_forest": as_flag(F.col("raw_score") < F.lit(lowest).cast("double")),
            "flag_local_outlier_factor": as_flag(F.col("lof") > F.lit(highest).cast("double")),
        }
    )


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: all 14 flags, the forest score, predicted_anomaly and flagged_by; no labels."""
    out = detection(spark, tables.readings(spark, folder))
    return out.select(
        ROW_ID,
        KEY,
        TS,
        *[f"flag_{d}" for d in ensemble.ALL_DETECTORS],
        "isolation_forest_score",
        "predicted_anomaly",
        "flagged_by",
    )


def local_outlier_factor(spark: SparkSession, folder: str) -> DataFrame:
    """LOF with 20 neighbours on the scaled features, within each sensor and calendar day."""
    return lof.local_outlier_factor(forest.training_rows(_scaled(spark, folder)))


def fit_forest_model(spark: SparkSession, readings: DataFrame, contamination: float = 0.05):
    """Batch fit for scoring arriving readings: (scaling table, node table, offset).

    The scaling table is bounded by the number of sensors and the node table by the forest
    size; the offset is one number.
    """
    from coldtrace.operators.series import series_rows

    series_ = series_rows(readings)
    scaling = write_once(features.scaling_table(series_), "scaling")
    train = write_once(forest.training_rows(features.apply_scaling(series_, scaling)), "training-rows")
    nodes = forest.fit_isolation_forest(train).toPandas()
    raw_score = forest.raw_score_of(spark, nodes, [F.col(f) for f in FEATURES])
    scored = write_once(train.select(raw_score.alias("raw_score")), "raw-scores")
    offset = exact_quantiles(scored, [], "raw_score", {"offset": contamination}).collect()[0]["offset"]
    return scaling, nodes, offset


def slope_baselines(readings: DataFrame) -> DataFrame:
    """Per sensor: median and MAD of each drift channel's trailing slopes (batch fit)."""
    from coldtrace.operators import robust, rolling
    from coldtrace.operators.series import series_rows
    from coldtrace.schema import DRIFT_CHANNELS

    shorts = list(DRIFT_CHANNELS.values())
    columns = [f"slope_{s}" for s in shorts]
    slopes = write_once(rolling.slopes_wide(series_rows(readings)).select(KEY, *columns), "slopes")
    found = robust.series_medians(slopes, columns)
    return found.select(KEY, *[F.col(f"slope_{s}_{m}").alias(f"{s}_{m}") for s in shorts for m in ("median", "mad")])


def approximate_local_outlier_factor(spark: SparkSession, folder: str) -> DataFrame:
    """LOF as above with approximate neighbours for sensor-days larger than one search tile."""
    return lof.approximate_local_outlier_factor(forest.training_rows(_scaled(spark, folder)))
