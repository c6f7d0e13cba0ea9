"""A stored table of every sensor's minute means, kept current load by load.

The monitor reads it instead of the readings, so it can refresh often. After
a load only the calendar days that the load touches are computed again, late
rows included; they replace their partitions and all other days stay as they
are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import exact_mean_of
from sensorlake.functions.time import floor_minute, minutes_interval, ntz_literal
from sensorlake.operators import monitor, series
from sensorlake.operators.readings import loadable_readings
from sensorlake.sources.files import readings_table_scan

MINUTES = "sensor_id long, minute timestamp_ntz, n long, total decimal(28,15), value double, refreshed_by string, day date"
READINGS_PER_TASK = 1 << 19


def refresh_minute_table(
    spark: SparkSession, readings_table: str, load: str, sensors: DataFrame, target: str, readings_per_task: int = READINGS_PER_TASK
) -> None:
    """Bring the minute table ``target`` up to date after ``load`` was added to ``readings_table``.

    Refreshing again after the same load changes nothing. The days of a load
    are counted in calendar days, so their list is short.

    A sensor often has one reading a minute, so there are nearly as many
    minutes as readings. The readings are therefore dealt to tasks of about
    ``readings_per_task`` before they are added up, and a task's memory does
    not grow with the table.
    """
    readings = readings_table_scan(spark, readings_table)
    touched = loadable_readings(readings.where(F.col("load") == F.lit(load)), sensors).select(F.to_date("ts").alias("day")).distinct()
    days = [row["day"] for row in touched.collect()]
    if not days:
        return
    of_days = readings.where(F.col("day").isin(days))
    tasks = max(1, -(-of_days.count() // readings_per_task))
    valid = loadable_readings(of_days, sensors).withColumn("day", F.to_date("ts"))
    totals = series.sensor_minutes(valid.repartitionByRange(tasks, "day", "sensor_id", floor_minute("ts")), "day")
    fresh = totals.select(
        "sensor_id", "minute", "n", F.col("total").cast("decimal(28,15)").alias("total"), exact_mean_of(F.col("total"), F.col("n")).alias("value"),
        F.lit(load).alias("refreshed_by"), "day",
    )
    sorted_days = fresh.sortWithinPartitions("day", "sensor_id", "minute")
    sorted_days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target)


def read_minute_table(spark: SparkSession, target: str) -> DataFrame:
    """Rows of sensor_id and minute with n loadable readings, their total and mean; none before the first refresh."""
    try:
        return spark.read.schema(MINUTES).parquet(target)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], MINUTES)


def fleet_monitor_from_minutes(
    minute_table: DataFrame,
    sensors: DataFrame,
    as_of: str,
    minutes: int = 180,
    threshold: float = monitor.DEFAULT_THRESHOLD,
    aux_type: str = "VIBRACAO",
) -> DataFrame:
    """The rows of ``jobs.fleet_monitor_refresh`` without reading the readings, for an ``as_of`` on a whole minute."""
    start = ntz_literal(as_of) - minutes_interval(minutes)
    recent = minute_table.where((F.col("day") >= F.to_date(start)) & (F.col("minute") >= floor_minute(start)))
    return monitor.window_summary(series.fleet_minutes_of(recent, sensors, aux_type), ["asset_id"], threshold)
