"""Evaluation jobs: the ensemble's decisions joined to the answer key and reduced to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.quantiles import exact_quantiles
from coldtrace.operators import approaches, ensemble, episodes, evaluate, quality
from coldtrace.plans import detection
from coldtrace.schema import CHANNELS, KEY, ROW_ID, TS
from coldtrace.session import write_once
from coldtrace.sources import tables


def evaluated(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Statistical detection rows with is_anomaly and anomaly_type from the first label."""
    detected = ensemble.statistical_detection(tables.readings(spark, folder), keep=keep)
    labels = quality.first_label(tables.reading_labels(spark, folder))
    return evaluate.attach_labels(detected, labels)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    return evaluated(spark, folder).select(
        ROW_ID, KEY, TS, "predicted_anomaly", "flagged_by", "is_anomaly", "anomaly_type"
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.confusion_matrix(evaluated(spark, folder))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.precision_recall_f1(evaluated(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.classification_report(evaluated(spark, folder))


def explode_anomaly_types(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.explode_anomaly_types(evaluated(spark, folder))


def recall_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.recall_by_type(evaluate.explode_anomaly_types(evaluated(spark, folder)))


def false_positives(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.false_positives(evaluated(spark, folder))


def missed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.missed_anomalies(evaluated(spark, folder))


def overlay_series(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.overlay_series(evaluated(spark, folder))


def compare_detectors(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.compare_detectors(
        evaluated(spark, folder), ensemble.STATISTICAL_DETECTORS, tables.detector_families(spark, folder)
    )


def ensemble_recall_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per anomaly type, what the frame-based and the spike-aware ensemble catch, and their false alarms."""
    # Both ensembles share the frames, slopes and label matches of every row.
    rows = ensemble.statistical_detection(tables.readings(spark, folder), spikes=True)
    rows = rows.withColumn("present", F.col("predicted_anomaly"))
    both = ensemble.with_spike_flags(rows).withColumnRenamed("predicted_anomaly", "spike_aware")
    labels = quality.first_label(tables.reading_labels(spark, folder))
    judged = evaluate.attach_labels(both.select(ROW_ID, KEY, TS, "present", "spike_aware"), labels)
    judged = write_once(judged, "judged-rows")
    by_type = alarms = None
    for name in ("present", "spike_aware"):
        one = judged.withColumn("predicted_anomaly", F.col(name))
        recall = evaluate.recall_by_type(evaluate.explode_anomaly_types(one)).select(
            "single_type", "total_points", F.col("caught").alias(f"{name}_caught"),
            F.col("catch_rate_pct").alias(f"{name}_catch_rate_pct"),
        )
        false_alarms = one.agg(
            F.count_if((F.col("is_anomaly") == 0) & (F.col("predicted_anomaly") == 1)).alias(f"{name}_false_alarms")
        )
        by_type = recall if by_type is None else by_type.join(recall.drop("total_points"), "single_type")
        alarms = false_alarms if alarms is None else alarms.join(false_alarms)
    return by_type.join(alarms)


def catches_by_detector_and_type(spark: SparkSession, folder: str) -> DataFrame:
    flags = [f"flag_{d}" for d in ensemble.STATISTICAL_DETECTORS]
    exploded = evaluate.explode_anomaly_types(evaluated(spark, folder), extra=flags)
    return evaluate.catches_by_detector_and_type(exploded, ensemble.STATISTICAL_DETECTORS)


def per_sensor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.per_sensor_metrics(evaluated(spark, folder))


def anomaly_intervals(spark: SparkSession, folder: str) -> DataFrame:
    detected = ensemble.statistical_detection(tables.readings(spark, folder))
    return episodes.anomaly_intervals(detected).select(
        KEY, "first_reading_id", "start_ts", "end_ts", "n_points"
    )


def labelled_episode_recall(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.labelled_episode_recall(evaluated(spark, folder)).select(
        KEY, "first_reading_id", "start_ts", "end_ts", "n_points", "types", "caught_points", "caught"
    )


def facility_daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted anomalies per facility (matched regardless of case and spacing) and day."""
    from coldtrace.functions.columns import facility_key

    detected = ensemble.statistical_detection(tables.readings(spark, folder), keep=("facility",))
    names = detected.select("facility").distinct()
    keys = names.withColumn("facility_key", facility_key("facility"))
    rows = detected.join(keys, "facility", "left").withColumn("day", F.to_date(TS))
    flagged = F.col("predicted_anomaly") == 1
    return rows.groupBy("facility_key", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flagged).alias("n_flagged"),
        F.count_distinct(F.when(flagged, F.col(KEY))).alias("n_sensors_flagged"),
    )


RESULT_COLUMNS = [KEY, TS, *CHANNELS, "predicted_anomaly", "flagged_by", "is_anomaly", "anomaly_type"]


def statistical_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per evaluated reading: keys, time, channels, decision, explanation and label."""
    return evaluated(spark, folder).select(*RESULT_COLUMNS)


SWEPT_PERCENTAGES = (1, 2, 5, 10, 20)


def contamination_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """What the forest and the whole ensemble catch at several contamination settings."""
    scored = detection.scored_rows(spark, tables.readings(spark, folder))
    shares = {f"p{p}": p / 100 for p in SWEPT_PERCENTAGES}
    found = exact_quantiles(scored, [], "raw_score", shares).first()
    judged = evaluate.attach_labels(scored, quality.first_label(tables.reading_labels(spark, folder)))
    return evaluate.contamination_sweep(judged, {p: found[f"p{p}"] for p in SWEPT_PERCENTAGES})


def detection_delay_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """How long each kind of anomaly goes on before the spike-aware ensemble's first alert."""
    detected = ensemble.spike_aware_detection(tables.readings(spark, folder))
    return episodes.delays_by_type(detected, tables.reading_labels(spark, folder))


def compare_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Which anomaly types rules, statistics and machine learning each catch, and at what precision."""
    found = detection.all_approaches(spark, tables.readings(spark, folder), tables.channel_limits(spark, folder))
    judged = evaluate.attach_labels(found, quality.first_label(tables.reading_labels(spark, folder)))
    return approaches.compare_approaches(judged, detection.APPROACH_DETECTORS, tables.detector_families(spark, folder))
