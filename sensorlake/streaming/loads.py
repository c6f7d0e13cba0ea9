"""Continuous loads that resume from saved progress without loss or repeats.

Progress lives in each query's checkpoint folder. Loads hand every
micro-batch to the tables under a name made of that folder and the batch
number. A batch that is run again after a stop replaces what its first run
wrote, so it neither repeats nor loses a row.

Captures are ingested whole, because the time of a sample depends on how
many follow it. Device logs may land as lines in Parquet or as the raw files
themselves; a file stream hands over each file complete, provided that
writers rename files into the landing folder when they are finished. Names
that start with a dot or an underscore are ignored until then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import ingest
from sensorlake.plans.jobs import append_captured, append_checked, last_reading_id, reading_rule_failures
from sensorlake.schema import LOG_LINES, READINGS
from sensorlake.session import stored
from sensorlake.sources.loads import read_loads, write_load
from sensorlake.sources.serial import capture_text, landed_lines, number_lines

CAPTURES = T.StructType([T.StructField(c, T.LongType()) for c in ("file_id", "n_lines", "n_accepted")])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_table(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Process everything available into a Parquet table, then stop.

    Runs with the available-now trigger; the checkpoint keeps progress, so
    the next call resumes with the files that landed since.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def load_name(checkpoint: str, batch_id: int) -> str:
    """The name of a micro-batch's load, short enough for a folder's name."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def run_loads(stream: DataFrame, load_batch: Callable[[DataFrame, str], None], checkpoint: str) -> None:
    """Process everything available, giving ``load_batch`` each micro-batch and a name for its load.

    A batch that runs again after a stop gets the same name, so it replaces
    what it wrote to a table before.
    """
    (
        stream.writeStream.foreachBatch(lambda batch, batch_id: load_batch(batch, load_name(checkpoint, batch_id)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def readings_stream_load(
    spark: SparkSession,
    landing: str,
    sensors: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Check landed readings as they arrive; accepted ones go to the day-partitioned target.

    Rejected rows go to ``quarantine`` with their rule, one row per failed
    rule. Readings repeated by a second load are distinct and kept. Batch
    loads may add to the same tables.
    """

    def load_batch(batch: DataFrame, load: str) -> None:
        append_checked(batch, sensors, target, quarantine, load)

    run_loads(read_stream(spark, landing, READINGS, max_files_per_trigger), load_batch, checkpoint)


def ingest_captures(
    lines: DataFrame,
    log_files: DataFrame,
    existing_readings: DataFrame,
    target: str,
    load: str | None = None,
    sensors: DataFrame | None = None,
) -> None:
    """Ingest the captures whose ``lines`` (file_id, line_no, raw) are given, unless an earlier load had them.

    Readings go to the table ``target``, with ids after the largest one there
    and in ``existing_readings``. With ``sensors`` the load rules apply, and
    what fails them goes to ``target_rejected``. ``target_files`` gets one row
    per capture with its numbers of lines and accepted lines.
    """
    spark = lines.sparkSession
    # Not the rows of this load: it may have failed after writing some, and does all of them again.
    earlier = read_loads(spark, f"{target}_files", CAPTURES).where(~F.col("load").eqNullSafe(F.lit(load)))
    new = stored(lines.select("file_id", "line_no", "raw").join(earlier.select("file_id"), "file_id", "left_anti"), "captured-lines")
    samples = stored(ingest.serial_samples(new, log_files), "captured-samples")
    long = ingest.serial_readings(samples, log_files)
    checked = long.withColumn("rules", F.array().cast("array<string>")) if sensors is None else reading_rule_failures(long, sensors, needs_ts=True)
    append_captured(checked, last_reading_id(existing_readings, target, load), target, f"{target}_rejected", load)
    delivered = log_files.join(new.select("file_id").distinct(), "file_id", "left_semi")
    write_load(ingest.input_summary(new, delivered, samples).select(*CAPTURES.fieldNames()), f"{target}_files", load)


def empty_captures(spark: SparkSession, target: str) -> DataFrame:
    """The captures ingested into ``target`` that held no accepted line: file_id, n_lines."""
    return read_loads(spark, f"{target}_files", CAPTURES).where("n_accepted = 0").select("file_id", "n_lines")


def serial_log_stream_ingest(
    spark: SparkSession,
    landing: str,
    log_files: DataFrame,
    existing_readings: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    sensors: DataFrame | None = None,
) -> None:
    """Ingest serial log lines that land as Parquet files; each capture once.

    Every micro-batch has to hold whole captures. One delivered again adds
    nothing. The outputs are those of :func:`ingest_captures`.
    """

    def ingest_batch(batch: DataFrame, load: str) -> None:
        ingest_captures(batch, log_files, existing_readings, target, load, sensors)

    run_loads(read_stream(spark, landing, LOG_LINES, max_files_per_trigger), ingest_batch, checkpoint)


def capture_folder_ingest(
    spark: SparkSession,
    folder: str,
    log_files: DataFrame,
    existing_readings: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    sensors: DataFrame | None = None,
) -> None:
    """Ingest raw captures as they are dropped at ``folder/<file_id>/<path>``; each once.

    Captures that ``log_files`` does not list under that id and path, or not
    as serial ones, are passed over. A file dropped again adds nothing. Fails
    if the folder does not exist. The outputs are those of
    :func:`ingest_captures`.
    """

    def ingest_batch(batch: DataFrame, load: str) -> None:
        _ingest_landed(batch, folder, log_files, existing_readings, target, load, sensors)

    run_loads(capture_text(spark.readStream, folder, max_files_per_trigger), ingest_batch, checkpoint)


def capture_ingest(
    spark: SparkSession,
    folder: str,
    capture: str,
    log_files: DataFrame,
    existing_readings: DataFrame,
    target: str,
    sensors: DataFrame | None = None,
) -> None:
    """Ingest the single raw capture at ``folder/capture`` in one run, as :func:`capture_folder_ingest` would."""
    _ingest_landed(capture_text(spark.read, f"{folder}/{capture}"), folder, log_files, existing_readings, target, None, sensors)


def _ingest_landed(
    text: DataFrame, folder: str, log_files: DataFrame, existing_readings: DataFrame, target: str, load: str | None, sensors: DataFrame | None
) -> None:
    listed = log_files.where("format = 'serial'").select("file_id", F.col("path").alias("listed"))
    lines = landed_lines(number_lines(text), folder).join(listed, "file_id").where("path = listed")
    ingest_captures(lines, log_files, existing_readings, target, load, sensors)
