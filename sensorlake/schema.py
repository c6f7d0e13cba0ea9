"""Declared schemas of the telemetry tables and the rules they obey.

Every source is read with one of these schemas, never by inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLANTS = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
])

ASSETS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("calibrated_at", T.TimestampNTZType()),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

MAINTENANCE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("description", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("temp_sensor_id", T.LongType()),
    T.StructField("aux_sensor_id", T.LongType()),
    T.StructField("interval_sec", T.IntegerType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

WIDE_SAMPLES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
])

# The wide CSV a serial capture converts to: text columns, as written.
WIDE_CSV = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("aux_sensor_id", T.LongType()),
    T.StructField("aux_label", T.StringType()),
])

TABLES = {
    "plants": PLANTS,
    "assets": ASSETS,
    "sensors": SENSORS,
    "readings": READINGS,
    "maintenance_events": MAINTENANCE_EVENTS,
    "log_files": LOG_FILES,
    "log_lines": LOG_LINES,
    "wide_samples": WIDE_SAMPLES,
}

# The five tables of the plant, asset and sensor model, in schema order.
SCHEMA_TABLES = ("plants", "assets", "sensors", "readings", "maintenance_events")

# First column (primary key) of each schema table.
PRIMARY_KEYS = {
    "plants": "plant_id",
    "assets": "asset_id",
    "sensors": "sensor_id",
    "readings": "reading_id",
    "maintenance_events": "event_id",
}

# Allowed values of the enumerated columns, compared exactly.
SENSOR_TYPES = ("TEMPERATURA", "VIBRACAO", "UMIDADE")
SENSOR_UNITS = ("C", "MM_S", "PCT")
EVENT_TYPES = ("INSPECAO", "REPARO", "FALHA")

# Inclusive severity range of a maintenance event.
SEVERITY_RANGE = (1.0, 5.0)

# Required (NOT NULL) columns per table, besides the primary key.
REQUIRED = {
    "plants": ("name",),
    "assets": ("plant_id", "name", "asset_type"),
    "sensors": ("asset_id", "sensor_type", "unit"),
    "readings": ("sensor_id", "ts", "value"),
    "maintenance_events": ("asset_id", "ts", "event_type"),
}

# Maximum UTF-8 byte length of text columns.
MAX_BYTES = {
    "plants": {"name": 80, "location": 120},
    "assets": {"name": 80, "asset_type": 40},
    "sensors": {"sensor_type": 40, "unit": 20},
    "maintenance_events": {"event_type": 40, "description": 400},
}

# Child column -> (parent table) for every foreign key.
FOREIGN_KEYS = (
    ("assets", "plant_id", "plants"),
    ("sensors", "asset_id", "assets"),
    ("maintenance_events", "asset_id", "assets"),
    ("readings", "sensor_id", "sensors"),
)
