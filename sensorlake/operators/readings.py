"""Loadable readings, their enrichment with sensor and asset, anomalies and minute means.

A reading is *loadable* when its value is a number (not NULL, not NaN)
strictly between -200 and 1000 and its sensor exists. Readings repeated by
a second load are distinct rows and are kept.

Aggregating operators pre-aggregate readings per sensor before joining the
sensor dimension, so the join sees one row per sensor and group instead of
one per reading; at fleet scale that is the difference between shuffling
the fact table and shuffling a summary of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import exact_mean, in_value_domain
from sensorlake.functions.time import floor_minute

READING_COLUMNS = ("reading_id", "sensor_id", "ts", "value")

# Loadable readings, as SQL over tables named readings and sensors.
LOADABLE_READINGS_SQL = """
SELECT r.reading_id, r.sensor_id, r.ts, r.value
FROM readings r
WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.value > -200 AND r.value < 1000
  AND r.sensor_id IN (SELECT sensor_id FROM sensors)
"""

# Loadable readings with their sensor type and asset.
ENRICHED_READINGS_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT l.reading_id, l.sensor_id, s.asset_id, a.name AS asset_name, s.sensor_type, l.ts, l.value
FROM loadable l
JOIN sensors s ON s.sensor_id = l.sensor_id
JOIN assets a ON a.asset_id = s.asset_id
"""

# Loadable readings outside their sensor's limits.
ANOMALIES_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT l.reading_id, l.sensor_id, s.sensor_type, l.ts, l.value
FROM loadable l JOIN sensors s ON s.sensor_id = l.sensor_id
WHERE (s.min_value IS NOT NULL AND l.value < s.min_value)
   OR (s.max_value IS NOT NULL AND l.value > s.max_value)
"""

# Mean of every sensor's loadable readings per minute.
MINUTE_MEAN_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT sensor_id, date_trunc('minute', ts) AS minute,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) AS DOUBLE) / COUNT(value) AS value
FROM loadable GROUP BY 1, 2
"""


def valid_values(readings: DataFrame) -> DataFrame:
    """Readings whose value is a number inside the storable domain."""
    return readings.where(in_value_domain("value"))


def loadable_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings that would load: a numeric in-domain value and a known sensor.

    The sensor test is a left-semi join, so a sensor row never multiplies
    readings; Spark broadcasts the sensor ids when they are small and
    shuffles both sides otherwise.
    """
    known = sensors.select("sensor_id")
    return valid_values(readings).join(known, "sensor_id", "left_semi").select(*READING_COLUMNS)


def enrich_readings(readings: DataFrame, sensors: DataFrame, assets: DataFrame) -> DataFrame:
    """Attach sensor type and asset to every loadable reading (inner joins)."""
    dims = sensors.select("sensor_id", "asset_id", "sensor_type").join(
        assets.select("asset_id", F.col("name").alias("asset_name")), "asset_id"
    )
    return valid_values(readings).join(dims, "sensor_id").select(
        "reading_id", "sensor_id", "asset_id", "asset_name", "sensor_type", "ts", "value"
    )


def anomalies(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Loadable readings strictly outside a non-NULL limit of their sensor.

    Only sensors that have a limit can produce an anomaly, so the join's
    build side is cut to those before the readings meet it.
    """
    limited = sensors.where(F.col("min_value").isNotNull() | F.col("max_value").isNotNull()).select(
        "sensor_id", "sensor_type", "min_value", "max_value"
    )
    outside = (F.col("min_value").isNotNull() & (F.col("value") < F.col("min_value"))) | (
        F.col("max_value").isNotNull() & (F.col("value") > F.col("max_value"))
    )
    return (
        valid_values(readings)
        .join(limited, "sensor_id")
        .where(outside)
        .select("reading_id", "sensor_id", "sensor_type", "ts", "value")
    )


def minute_mean(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Mean of each sensor's loadable readings per minute; empty minutes are absent."""
    return (
        valid_values(readings)
        .join(sensors.select("sensor_id"), "sensor_id", "left_semi")
        .groupBy("sensor_id", floor_minute("ts").alias("minute"))
        .agg(exact_mean("value").alias("value"))
    )
