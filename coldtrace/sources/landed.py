"""Legacy loggers deliver daily CSV files, landed one row per line (file_name, line_no, line).

Parsing stays in Spark expressions: a quote-aware split (commas inside double quotes do not
separate fields), strict checks of the time and number formats, and typed casts. Every line
that is neither the header nor empty becomes exactly one typed reading or one quarantined
line with the first reason it failed: ``field_count``, ``bad_timestamp`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.schema import LANDED_HEADER
from coldtrace.session import materialize

TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_PATTERN = r"^[+-]?\d+$"
# A comma separates fields only when an even number of quotes follows it.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Landed column order (the file header, lower-cased) and the typed reading columns.
FIELD_NAMES = [
    "ts",
    "sensor_id",
    "facility",
    "temperature_c",
    "humidity_pct",
    "door_status",
    "power_consumption_kwh",
    "co2_level_ppm",
    "compressor_vibration_mms",
    "airflow_ms",
    "refrigerant_pressure_psi",
]
NUMBER_FIELDS = [
    "temperature_c",
    "humidity_pct",
    "power_consumption_kwh",
    "co2_level_ppm",
    "compressor_vibration_mms",
    "airflow_ms",
    "refrigerant_pressure_psi",
]
READING_COLUMNS = ["file_name", "line_no", *FIELD_NAMES]


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field written in double quotes loses them (a doubled quote inside stands for one)."""
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (null when valid) and its typed fields.

    Header lines and empty lines are dropped.
    """
    text = clean_line(F.col("line"))
    rows = lines.select("file_name", "line_no", "line", text.alias("_text")).filter(
        (F.col("_text") != "") & (F.col("_text") != LANDED_HEADER)
    )
    rows = rows.withColumn("_f", F.transform(F.split("_text", FIELD_SPLIT, -1), unquote))
    field = {name: F.get(F.col("_f"), i) for i, name in enumerate(FIELD_NAMES)}

    ts_text = field["ts"]
    parts = [F.regexp_extract(ts_text, TS_PATTERN, i).cast("int") for i in range(1, 7)]
    ts_ok = ts_text.rlike(TS_PATTERN) & F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    ts_value = F.when(ts_ok, F.try_make_timestamp_ntz(*parts))

    numbers_ok = None
    typed = {}
    for name in NUMBER_FIELDS:
        x = field[name]
        ok = (x == "") | (x == "NaN") | (x.rlike(NUMBER_PATTERN) & x.try_cast("double").isNotNull())
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
        typed[name] = F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))
    door = F.trim(field["door_status"])
    door_ok = (door == "") | (door.rlike(INTEGER_PATTERN) & door.try_cast("int").isNotNull())
    typed["door_status"] = F.when(door != "", door.try_cast("int"))

    reason = (
        F.when(F.size("_f") != len(FIELD_NAMES), F.lit("field_count"))
        .when(~ts_ok, F.lit("bad_timestamp"))
        .when(~(numbers_ok & door_ok), F.lit("bad_number"))
    )
    return rows.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        ts_value.alias("ts"),
        field["sensor_id"].alias("sensor_id"),
        field["facility"].alias("facility"),
        *[typed[n].alias(n) if n in typed else field[n].alias(n) for n in FIELD_NAMES[3:]],
    )


def ingest_landed_lines(
    spark: SparkSession, lines: DataFrame, readings_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed readings and invalid ones to a quarantine table.

    The parsed lines are materialised once, so both tables come from one scan of the landing.
    Returns the two written tables as read back.
    """
    parsed = materialize(parse_landed_lines(lines))
    parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS).write.parquet(readings_path)
    parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.parquet(
        quarantine_path
    )
    return spark.read.parquet(readings_path), spark.read.parquet(quarantine_path)
