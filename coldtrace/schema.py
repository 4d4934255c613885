"""Column names and table schemas shared by every operator."""

from pyspark.sql import types as T

# The seven measurement channels of a reading, in the order they are reported and explained.
CHANNELS = [
    "temperature_c",
    "humidity_pct",
    "power_consumption_kwh",
    "co2_level_ppm",
    "compressor_vibration_mms",
    "airflow_ms",
    "refrigerant_pressure_psi",
]

# Multivariate model features: the seven channels plus the door contact.
FEATURES = CHANNELS + ["door_status"]

# Channels whose trailing slope is watched for drift, with the short names used in flag columns.
DRIFT_CHANNELS = {
    "refrigerant_pressure_psi": "pressure",
    "compressor_vibration_mms": "vibration",
    "co2_level_ppm": "co2",
}

KEY = "sensor_id"
TS = "ts"
ROW_ID = "reading_id"

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("facility", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("door_status", T.IntegerType()),
        T.StructField("power_consumption_kwh", T.DoubleType()),
        T.StructField("co2_level_ppm", T.DoubleType()),
        T.StructField("compressor_vibration_mms", T.DoubleType()),
        T.StructField("airflow_ms", T.DoubleType()),
        T.StructField("refrigerant_pressure_psi", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Header of the CSV files written by legacy loggers, in file order.
LANDED_HEADER = (
    "timestamp,sensor_id,facility,temperature_C,humidity_pct,door_status,"
    "power_consumption_kWh,co2_level_ppm,compressor_vibration_mms,airflow_ms,"
    "refrigerant_pressure_psi"
)
