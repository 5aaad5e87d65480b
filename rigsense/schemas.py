"""Declared schemas for every table the jobs read or write.

Raw feeds are always read with these schemas: inference costs an extra pass
over the data and guesses wrong types for all-null columns.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

METADATA_TYPE = StructType([
    StructField("firmware", StringType()),
    StructField("protocol", StringType()),
])

METRICS_TYPE = StructType([
    StructField("engine_temp_c", DoubleType()),
    StructField("hydraulic_psi", DoubleType()),
    StructField("rpm", DoubleType()),
])

# Log record as it lands: raw time text, id, two nested structs.
LOG_RECORD_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("equipment_id", StringType()),
    StructField("metadata", METADATA_TYPE),
    StructField("metrics", METRICS_TYPE),
])

# Log table of the lake: the record plus the landing date folder.
SENSOR_LOGS_SCHEMA = StructType(LOG_RECORD_SCHEMA.fields + [StructField("file_date", StringType())])

# Vibration CSV row as it lands; every field is text until parsed.
VIBRATION_RECORD_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("equipment_id", StringType()),
    StructField("vibration_hz", StringType()),
])

VIBRATION_READINGS_SCHEMA = StructType(
    VIBRATION_RECORD_SCHEMA.fields + [StructField("file_date", StringType())])

# Typed columnar layer of both feeds.
COMPACTED_SCHEMA = StructType([
    StructField("feed", StringType()),
    StructField("event_time", TimestampType()),
    StructField("equipment_id", StringType()),
    StructField("engine_temp", DoubleType()),
    StructField("hydraulic_psi", DoubleType()),
    StructField("rpm", DoubleType()),
    StructField("vibration_hz", DoubleType()),
    StructField("file_date", DateType()),
])

EQUIPMENT_SCHEMA = StructType([
    StructField("equipment_id", StringType()),
    StructField("asset_no", LongType()),
    StructField("equipment_type", StringType()),
    StructField("model", StringType()),
    StructField("site_id", StringType()),
    StructField("commissioned_on", DateType()),
    StructField("decommissioned_on", DateType()),
])

SITES_SCHEMA = StructType([
    StructField("site_id", StringType()),
    StructField("site_name", StringType()),
    StructField("region_code", StringType()),
    StructField("utc_offset_minutes", IntegerType()),
    StructField("elevation_m", DoubleType()),
])

# Workshop orders: a failure has a code, a planned service has none.
MAINTENANCE_EVENTS_SCHEMA = StructType([
    StructField("event_no", LongType()),
    StructField("equipment_id", StringType()),
    StructField("opened_at", TimestampType()),
    StructField("closed_at", TimestampType()),
    StructField("failure_code", StringType()),
])

TIME_WINDOW_TYPE = StructType([
    StructField("start", TimestampType()),
    StructField("end", TimestampType()),
])

# The eight-column hourly feature table (curated, staging and target).
FEATURE_SCHEMA = StructType([
    StructField("equipment_id", StringType()),
    StructField("time_window", TIME_WINDOW_TYPE),
    StructField("avg_temp", DoubleType()),
    StructField("avg_psi", DoubleType()),
    StructField("avg_rpm", DoubleType()),
    StructField("avg_vib", DoubleType()),
    StructField("z_score_temp", DoubleType()),
    StructField("is_temp_anomaly", BooleanType()),
])

FEATURE_KEYS = ["equipment_id", "time_window"]
FEATURE_VALUES = ["avg_temp", "avg_psi", "avg_rpm", "avg_vib", "z_score_temp", "is_temp_anomaly"]
FEATURE_COLUMNS = FEATURE_KEYS + FEATURE_VALUES

# Flat, typed reading layers produced by the scans.
LOG_READING_COLUMNS = ["event_time", "equipment_id", "engine_temp", "hydraulic_psi", "rpm", "file_date"]
VIBRATION_READING_COLUMNS = ["event_time", "equipment_id", "vibration_hz", "file_date"]

# Metric name in the raw feed -> flat column name in the typed layer.
LOG_METRICS = {"engine_temp_c": "engine_temp", "hydraulic_psi": "hydraulic_psi", "rpm": "rpm"}
