"""File sinks and sources: wide CSVs, the metrics record and the readings table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.columns import parse_decimal_text
from sensorlake.functions.time import parse_wall_clock
from sensorlake.schema import METRICS, READINGS, WIDE_CSV
from sensorlake.sources.loads import read_loads, write_load


def wide_csv_write(rows: DataFrame, path: str) -> None:
    """Write one CSV per capture file, header ts,temperature,humidity.

    ``rows`` holds file_id, sample_no and the three text columns. Each file
    lands in ``path/file_id=<id>/`` and replaces an earlier CSV of the same
    file only (dynamic partition overwrite). Rows of one file go to one
    task, so each file is a single CSV in sample order.
    """
    (
        rows.repartition("file_id")
        .sortWithinPartitions("file_id", "sample_no")
        .select("file_id", "ts", "temperature", "humidity")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("file_id")
        .csv(path)
    )


def wide_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read wide CSVs as text: ts, temperature, humidity and the file_id of the folder name.

    Every file names its columns in a header line of its own, so files may
    order them differently.
    """
    names = WIDE_CSV.fieldNames()
    cells = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
    lines = spark.read.schema(T.StructType([*cells.fields, T.StructField("file_id", T.LongType())])).csv(path).select(
        F.col("_metadata.file_path").alias("file"), "file_id", F.array(*cells.fieldNames()).alias("cells")
    )
    is_header = F.coalesce(F.array_sort(F.transform("cells", F.trim)) == F.array(*map(F.lit, sorted(names))), F.lit(False))
    headers = lines.where(is_header).select("file", F.transform("cells", F.trim).alias("names")).distinct()
    cell = lambda name: F.get("cells", F.array_position("names", name) - 1)
    return lines.where(~is_header).join(headers, "file").select(*(cell(n).alias(n) for n in names), "file_id")


def wide_csv_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read wide CSVs as typed samples; text that does not parse becomes NULL."""
    return wide_csv_scan(spark, path).select(
        "file_id",
        parse_wall_clock("ts").alias("ts"),
        parse_decimal_text("temperature").alias("temperature"),
        parse_decimal_text("humidity").alias("humidity"),
    )


def metrics_write(metrics: DataFrame, path: str) -> None:
    """Overwrite the metrics record: one JSON object in one file."""
    metrics.coalesce(1).write.mode("overwrite").json(path)


def metrics_scan(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the metrics record; absent fields default to '-', 'MAE' and 0.

    ``trained`` is false when there is no record (``path`` None or absent).
    """
    defaults = spark.createDataFrame(
        [("-", "MAE", 0.0, None, None, False)],
        "model string, metric string, value double, aux_sensor_id long, aux_label string, trained boolean",
    )
    if path is None:
        return defaults
    try:
        record = spark.read.schema(METRICS).json(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return defaults
    return record.select(
        F.coalesce("model", F.lit("-")).alias("model"),
        F.coalesce("metric", F.lit("MAE")).alias("metric"),
        F.coalesce("value", F.lit(0.0)).alias("value"),
        "aux_sensor_id",
        "aux_label",
        F.lit(True).alias("trained"),
    )


def readings_append(readings: DataFrame, target: str, load: str | None = None) -> None:
    """Add readings to a Parquet table partitioned by load and calendar day of ts.

    Rows are range-partitioned on (day, sensor_id, ts) so that each task
    writes few files per day and every file is sorted by sensor and time,
    which lets row-group statistics skip data for sensor and time filters.
    Range sampling splits a heavy day over several tasks. A named ``load``
    is there once, however often it runs.
    """
    by_day = (
        readings.withColumn("day", F.to_date("ts"))
        .repartitionByRange("day", "sensor_id", "ts")
        .sortWithinPartitions("day", "sensor_id", "ts")
    )
    write_load(by_day, target, load, ["day"])


def readings_table_scan(
    spark: SparkSession,
    target: str,
    sensor_ids: list[int] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read a table that readings_append wrote, optionally one set of sensors and a period.

    ``start`` and ``end`` (inclusive) bound ts; the same bounds on ``day``
    prune whole folders, and the sensor and ts predicates are pushed into
    the Parquet scan, where the sorted files let row-group statistics skip
    data.
    """
    df = read_loads(spark, target, T.StructType([*READINGS.fields, T.StructField("day", T.DateType())]))
    if sensor_ids is not None:
        df = df.where(F.col("sensor_id").isin(list(sensor_ids)))
    if start is not None:
        lower = F.lit(start).cast("timestamp_ntz")
        df = df.where((F.col("day") >= F.to_date(lower)) & (F.col("ts") >= lower))
    if end is not None:
        upper = F.lit(end).cast("timestamp_ntz")
        df = df.where((F.col("day") <= F.to_date(upper)) & (F.col("ts") <= upper))
    return df
