"""End-to-end jobs: ingest, checked loads, forecast training, monitor refresh, reviews.

Each job composes operators into one plan, writes what it must write, and
returns DataFrames. Where a result feeds several outputs it is cut from its
lineage into the shared checkpoint folder, by ``checkpoint()`` or, for a
whole fleet's rows, as compressed Parquet, so the outputs agree with each
other and a lost executor re-reads the files instead of recomputing the
whole plan.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.columns import exact_mean, in_value_domain, is_number
from sensorlake.functions.ordering import exclusive_running_sum, positions
from sensorlake.functions.time import clock, minutes_interval
from sensorlake.operators import forecast, ingest, integrity, monitor, reports, series, upkeep
from sensorlake.operators.readings import LOADABLE_READINGS_SQL
from sensorlake.schema import READINGS
from sensorlake.session import checkpoint_dir, stored
from sensorlake.sources import files
from sensorlake.sources.loads import read_loads, write_load
from sensorlake.sources.tables import register_views

log = logging.getLogger(__name__)

READING_OUTPUT = ("file_id", "sample_no", "sensor_id", "ts", "value")
REJECTED = T.StructType([*READINGS.fields, T.StructField("rule", T.StringType())])

# Loadable readings of the 180 minutes before the monitor's clock (no upper bound).
_RECENT_SQL = f"""
SELECT * FROM ({LOADABLE_READINGS_SQL}) WHERE ts >= TIMESTAMP '2026-03-29 00:00:00' - INTERVAL 180 MINUTE
"""

# The monitor's KPIs for sensors 1 (temperature) and 2 (aux) over that window.
MONITOR_REFRESH_SQL = f"""
WITH m AS (
  SELECT date_trunc('minute', ts) AS minute,
         CAST(SUM(CAST(value AS DECIMAL(18,15))) FILTER (WHERE sensor_id = 1) AS DOUBLE)
           / COUNT(value) FILTER (WHERE sensor_id = 1) AS temp,
         CAST(SUM(CAST(value AS DECIMAL(18,15))) FILTER (WHERE sensor_id = 2) AS DOUBLE)
           / COUNT(value) FILTER (WHERE sensor_id = 2) AS aux
  FROM ({_RECENT_SQL}) WHERE sensor_id IN (1, 2) GROUP BY 1)
SELECT COUNT(*) AS n_minutes, avg(temp) AS mean_temp, avg(aux) AS mean_aux,
       COUNT(*) FILTER (WHERE temp > 28.0) AS n_alerts, min(temp) AS min_temp, max(temp) AS max_temp,
       28.0::DOUBLE AS threshold
FROM m
"""

# The panels of every asset over that window.
FLEET_MONITOR_PANELS_SQL = f"""
WITH readings AS (SELECT * FROM main.readings WHERE ts >= TIMESTAMP '2026-03-29 00:00:00' - INTERVAL 180 MINUTE)
SELECT * FROM ({monitor.FLEET_PANELS_SQL})
"""

# The same KPIs for every asset's TEMPERATURA and VIBRACAO series.
FLEET_MONITOR_REFRESH_SQL = f"""
WITH m AS (
  SELECT s.asset_id, date_trunc('minute', l.ts) AS minute,
         CAST(SUM(CAST(l.value AS DECIMAL(18,15))) FILTER (WHERE s.sensor_type = 'TEMPERATURA') AS DOUBLE)
           / COUNT(l.value) FILTER (WHERE s.sensor_type = 'TEMPERATURA') AS temp,
         CAST(SUM(CAST(l.value AS DECIMAL(18,15))) FILTER (WHERE s.sensor_type = 'VIBRACAO') AS DOUBLE)
           / COUNT(l.value) FILTER (WHERE s.sensor_type = 'VIBRACAO') AS aux
  FROM ({_RECENT_SQL}) l JOIN sensors s ON s.sensor_id = l.sensor_id
  WHERE s.sensor_type IN ('TEMPERATURA', 'VIBRACAO') GROUP BY 1, 2)
SELECT asset_id, COUNT(*) AS n_minutes, avg(temp) AS mean_temp, avg(aux) AS mean_aux,
       COUNT(*) FILTER (WHERE temp > 28.0) AS n_alerts, min(temp) AS min_temp, max(temp) AS max_temp
FROM m GROUP BY asset_id
"""

# The 20 newest anomalies once every TEMPERATURA sensor's maximum is 72.
SENSOR_LIMITS_ANOMALY_REVIEW_SQL = f"""
WITH s2 AS (SELECT sensor_id, sensor_type, min_value,
                   CASE WHEN sensor_type = 'TEMPERATURA' THEN 72.0 ELSE max_value END AS max_value FROM sensors)
SELECT l.reading_id, l.sensor_id, s2.sensor_type, l.ts, l.value
FROM ({LOADABLE_READINGS_SQL}) l JOIN s2 ON s2.sensor_id = l.sensor_id
WHERE (s2.min_value IS NOT NULL AND l.value < s2.min_value) OR (s2.max_value IS NOT NULL AND l.value > s2.max_value)
ORDER BY l.ts DESC, l.reading_id DESC LIMIT 20
"""


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def assign_reading_ids(
    new_readings: DataFrame, last_id: int, seq_col: str, dense_pairs: bool = False, block: int = 1 << 16
) -> DataFrame:
    """Number new readings after ``last_id`` in (file_id, seq_col, channel) order.

    reading_id = last_id + position from 1.
    The position is a file's offset (a running sum over a one-row-per-file
    table) plus the row's position inside its file. With ``dense_pairs``
    every sequence number 0..n-1 carries both channels 0 and 1, so the
    position inside the file is 2 * seq + channel + 1 and needs no window;
    otherwise it is numbered in blocks of the sequence. Neither a long file
    nor many files meet in one task.
    """
    if dense_pairs:
        inside = new_readings.withColumn("_in_file", F.col(seq_col) * F.lit(2) + F.col("channel") + F.lit(1))
    else:
        inside = positions(
            new_readings,
            [F.col(seq_col), F.col("channel")],
            F.floor(F.col(seq_col) / F.lit(block)),
            ["file_id"],
            name="_in_file",
        )
    per_file = new_readings.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    offsets = exclusive_running_sum(per_file, "file_id", "rows")
    return (
        inside.join(offsets.select("file_id", "offset"), "file_id")
        .withColumn("reading_id", F.lit(last_id) + F.col("offset") + F.col("_in_file"))
        .drop("offset", "_in_file")
    )


def reading_rule_failures(landed: DataFrame, sensors: DataFrame, needs_ts: bool = False) -> DataFrame:
    """Landed readings with ``rules``, the array of load rules each one fails.

    value_required: value NULL or NaN. value_range: a number not strictly
    between -200 and 1000. sensor_fk: sensor_id is not a known sensor. With
    ``needs_ts`` also ts_required: there is no time, or its text was none.
    """
    known = sensors.select("sensor_id").distinct().withColumn("_known", F.lit(True))
    value = F.col("value")
    rules = F.array_compact(
        F.array(
            F.when(~is_number(value), F.lit("value_required")),
            F.when(is_number(value) & ~in_value_domain(value), F.lit("value_range")),
            F.when(F.col("_known").isNull(), F.lit("sensor_fk")),
            F.when(F.col("ts").isNull() & F.lit(needs_ts), F.lit("ts_required")),
        )
    )
    return landed.join(known, "sensor_id", "left").withColumn("rules", rules).drop("_known")


def last_reading_id(existing_readings: DataFrame, target: str, load: str | None = None) -> int:
    """The largest reading_id of ``existing_readings`` and of all loads in ``target`` but ``load``; 0 for none.

    A load that runs again gets its former ids. Only the ids are read.
    """
    loads = read_loads(existing_readings.sparkSession, target, T.StructType([READINGS["reading_id"]]))
    others = loads.where(~F.col("load").eqNullSafe(F.lit(load))).select("reading_id")
    return existing_readings.select("reading_id").unionAll(others).agg(F.max("reading_id")).first()[0] or 0


def append_captured(checked: DataFrame, last_id: int, target: str, quarantine_path: str, load: str | None = None) -> None:
    """Add captured readings that fail no rule to the readings table; quarantine the others.

    ``checked`` has file_id, sample_no, channel, sensor_id, ts, value and
    rules. New ids follow ``last_id``. A rejected reading is written once for
    each rule that it fails.
    """
    accepted = checked.where(F.size("rules") == 0).drop("rules")
    numbered = assign_reading_ids(accepted, last_id, "sample_no")
    files.readings_append(numbered.select(*READINGS.fieldNames(), "file_id", "sample_no"), target, load)
    write_load(checked.where(F.size("rules") > 0).withColumn("rule", F.explode("rules")).drop("rules"), quarantine_path, load)


@dataclass
class IngestResult:
    readings: DataFrame
    empty_files: DataFrame


def serial_log_ingest(
    spark: SparkSession,
    log_lines: DataFrame,
    log_files: DataFrame,
    sensors: DataFrame,
    existing_readings: DataFrame,
    out: str,
    start_now: bool = False,
) -> IngestResult:
    """Serial captures to long readings, with the side outputs of an ingest run under ``out``.

    wide_csv holds one CSV per file; readings, the accepted readings with
    fresh ids; rejected, those that fail a load rule; empty_files, the files
    without an accepted line. Noise and malformed lines are skipped.
    """
    samples = _checkpointed(spark, ingest.serial_samples(log_lines, log_files, start_now))
    long = ingest.serial_readings(samples, log_files)
    files.wide_csv_write(ingest.wide_csv_rows(samples), f"{out}/wide_csv")
    append_captured(reading_rule_failures(long, sensors, needs_ts=True), last_reading_id(existing_readings, f"{out}/readings"), f"{out}/readings", f"{out}/rejected")
    summary = ingest.input_summary(log_lines, log_files, samples)
    summary.where("is_empty").select("file_id", "n_lines").write.parquet(f"{out}/empty_files")
    return IngestResult(readings=long.select(*READING_OUTPUT), empty_files=spark.read.parquet(f"{out}/empty_files"))


@dataclass
class WideLoadResult:
    readings: DataFrame
    quarantine: DataFrame


def _wide_values(wide_samples: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every number cell of the wide files, in the columns of serial readings and with its text."""
    cells = ingest.wide_csv_cells(wide_samples, log_files)
    channel = F.when(F.col("channel") == F.lit("temperature"), 0).otherwise(1)
    return cells.select("file_id", F.col("row_no").alias("sample_no"), channel.alias("channel"), "sensor_id", "ts", "value", "raw")


def wide_csv_load(
    spark: SparkSession,
    wide_samples: DataFrame,
    log_files: DataFrame,
    sensors: DataFrame,
    existing_readings: DataFrame,
    out: str,
) -> WideLoadResult:
    """Landed wide CSV rows to long readings, with the outputs of the load under ``out``.

    readings holds the accepted readings with fresh ids; rejected, those
    that fail a load rule; cells, the cells that are no number, with
    file_id, row_no, column and raw text.
    """
    values = _checkpointed(spark, _wide_values(wide_samples, log_files))
    parsed = values.where(F.col("value").isNotNull())
    column = F.when(F.col("channel") == 0, F.lit("temperature")).otherwise(F.lit("humidity"))
    bad = values.where(F.col("value").isNull()).select("file_id", F.col("sample_no").alias("row_no"), column.alias("column"), "raw")
    write_load(bad, f"{out}/cells")
    append_captured(reading_rule_failures(parsed, sensors, needs_ts=True), last_reading_id(existing_readings, f"{out}/readings"), f"{out}/readings", f"{out}/rejected")
    readings = parsed.select("file_id", F.col("sample_no").alias("row_no"), "sensor_id", "ts", "value")
    return WideLoadResult(readings=readings, quarantine=bad)


def captures_load(
    spark: SparkSession,
    log_files: DataFrame,
    log_lines: DataFrame,
    wide_samples: DataFrame,
    sensors: DataFrame,
    existing_readings: DataFrame,
    target: str,
    out: str,
    load: str | None = None,
) -> DataFrame:
    """Load all serial and wide captures into the readings table ``target`` and account for every value.

    One row per file: format, n_samples, then how many of its values were
    loaded, rejected by a rule, or missing (a cell that is no number), the
    period of the loaded readings and their mean per channel. Under ``out``
    stand the rejected values with their rules and the serial files' wide
    CSVs. A missing value is quarantined as value_required, with its text.
    """
    samples = _checkpointed(spark, ingest.serial_samples(log_lines, log_files))
    files.wide_csv_write(ingest.wide_csv_rows(samples), f"{out}/wide_csv")
    serial = ingest.serial_readings(samples, log_files).withColumn("raw", F.lit(None).cast("string"))
    offered = serial.unionByName(_wide_values(wide_samples, log_files))
    checked = _checkpointed(spark, reading_rule_failures(offered, sensors, needs_ts=True))
    append_captured(checked, last_reading_id(existing_readings, target, load), target, f"{out}/rejected", load)
    loaded, missing = F.size("rules") == 0, F.col("value").isNull()
    mean_of = lambda channel: exact_mean(F.when(loaded & (F.col("channel") == channel), F.col("value")))
    per_file = checked.groupBy("file_id").agg(
        F.count_if(F.col("channel") == 0).alias("n_samples"),
        F.count_if(loaded).alias("n_loaded"),
        F.count_if(~loaded & ~missing).alias("n_rejected"),
        F.count_if(missing).alias("n_missing"),
        F.min(F.when(loaded, F.col("ts"))).alias("first_ts"),
        F.max(F.when(loaded, F.col("ts"))).alias("last_ts"),
        mean_of(0).alias("mean_temperature"),
        mean_of(1).alias("mean_aux"),
    )
    counts = ["n_samples", "n_loaded", "n_rejected", "n_missing"]
    return log_files.select("file_id", "format").join(per_file, "file_id", "left").fillna(0, counts)


def append_checked(landed: DataFrame, sensors: DataFrame, target: str, quarantine_path: str, load: str) -> None:
    """Append accepted landed readings to the day-partitioned table and quarantine the others, once per failed rule."""
    checked = reading_rule_failures(landed, sensors)
    files.readings_append(checked.where(F.size("rules") == 0).select(*READINGS.fieldNames()), target, load)
    rejected = checked.where(F.size("rules") > 0).select(*READINGS.fieldNames(), F.explode("rules").alias("rule"))
    write_load(rejected, quarantine_path, load)


def readings_checked_load(
    spark: SparkSession, landed: DataFrame, sensors: DataFrame, target: str, quarantine_path: str, load: str | None = None
) -> DataFrame:
    """Append accepted landed readings to the day-partitioned table; return rejections.

    Every landed row is either accepted unchanged or rejected, once per
    failed rule; nothing is deduplicated, so the same batch loaded twice
    is appended twice, unless both runs carry the same ``load`` name. The
    rejections are returned as written.
    """
    load = load or uuid.uuid4().hex
    append_checked(landed, sensors, target, quarantine_path, load)
    return read_loads(spark, quarantine_path, REJECTED).where(F.col("load") == F.lit(load)).select("reading_id", "rule")


def pair_split(readings: DataFrame, sensors: DataFrame, temp_id: int = 1, aux_id: int = 2) -> DataFrame:
    """Paired, labelled and split minute series of one temperature and one aux sensor."""
    pairs = series.pair_series(series.pair_minutes(readings, sensors, temp_id, aux_id))
    return series.chronological_split(series.next_step_label(pairs))


def fleet_pair_split(readings: DataFrame, sensors: DataFrame, aux_type: str = "VIBRACAO") -> DataFrame:
    """Per asset: paired, labelled and split minute series."""
    keys = ["asset_id"]
    pairs = series.pair_series(series.fleet_minutes(readings, sensors, aux_type), keys)
    return series.chronological_split(series.next_step_label(pairs, keys), keys)


@dataclass
class TrainResult:
    metrics: DataFrame
    scored: DataFrame
    tail: DataFrame


def forecast_train(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    temp_id: int = 1,
    aux_id: int = 2,
    aux_label: str = "VIBRACAO",
    trees: int = 200,
    seed: int = 42,
    max_depth: int = 10,
    metrics_path: str | None = None,
    tail_path: str | None = None,
) -> TrainResult:
    """Pair, label, split, train on the earlier rows and score the held-out rows.

    Raises ValueError when no complete pair exists. Writes the metrics
    record (one JSON object) and the prediction tail when paths are given.
    """
    split = _checkpointed(spark, pair_split(readings, sensors, temp_id, aux_id))
    if split.isEmpty():
        raise ValueError("no complete temperature and aux pair: nothing to train on")
    model = forecast.forecast_fit(split, trees=trees, seed=seed, max_depth=max_depth)
    scored = _checkpointed(spark, forecast.forecast_predict(model, split))
    record = forecast.forecast_mae(scored, aux_id, aux_label)
    tail = forecast.prediction_tail(scored)
    if metrics_path is not None:
        files.metrics_write(record, metrics_path)
    if tail_path is not None:
        tail.write.mode("overwrite").parquet(tail_path)
    counts = split.agg(F.count_if("is_train").alias("n_train"), F.count_if("is_eval").alias("n_eval"))
    metrics = _with_counts(record, counts)
    return TrainResult(metrics=metrics, scored=scored, tail=tail)


def _with_counts(record: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach the one-row counts to the one-row record through scalar subqueries."""
    return record.select(
        "*",
        counts.select("n_train").scalar().alias("n_train"),
        counts.select("n_eval").scalar().alias("n_eval"),
    )


def fleet_forecast_train(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    aux_type: str = "VIBRACAO",
    trees: int = 200,
    seed: int = 42,
    max_depth: int = 10,
    metrics_path: str | None = None,
) -> DataFrame:
    """One pooled forest over every asset's training rows; held-out MAE per asset.

    Splits are made per asset in time order; the pooled model's metrics
    record is written when ``metrics_path`` is given.
    """
    keys = ["asset_id"]
    split = stored(fleet_pair_split(readings, sensors, aux_type), "fleet-split")
    model = forecast.forecast_fit(split, trees=trees, seed=seed, max_depth=max_depth)
    scored = stored(forecast.forecast_predict(model, split, keys), "fleet-scored")
    if metrics_path is not None:
        files.metrics_write(forecast.forecast_mae(scored, None, aux_type), metrics_path)
    return forecast.mae_per_key(scored, split, keys)


@dataclass
class FleetRun:
    figures: DataFrame
    model: DataFrame


def captures_to_monitor_run(
    spark: SparkSession,
    log_files: DataFrame,
    log_lines: DataFrame,
    wide_samples: DataFrame,
    sensors: DataFrame,
    existing_readings: DataFrame,
    out: str,
    aux_type: str = "VIBRACAO",
    trees: int = 200,
    seed: int = 42,
) -> FleetRun:
    """Load captures beside the stored readings, then compute KPIs and forecast errors of every asset.

    The readings table and the metrics record are written under ``out``, and
    all figures are computed from what was written. Raises ValueError when no
    asset has a complete pair.
    """
    keys, table = ["asset_id"], f"{out}/readings"
    readings_checked_load(spark, existing_readings, sensors, table, f"{out}/rejected_readings")
    captures_load(spark, log_files, log_lines, wide_samples, sensors, existing_readings, table, out)
    readings = files.readings_table_scan(spark, table)
    minutes = stored(series.fleet_minutes(readings, sensors, aux_type), "fleet-minutes")
    pairs = series.pair_series(minutes, keys)
    split = stored(series.chronological_split(series.next_step_label(pairs, keys), keys), "fleet-split")
    if split.isEmpty():
        raise ValueError("no asset has a complete temperature and aux pair")
    model = forecast.forecast_fit(split, trees=trees, seed=seed)
    scored = stored(forecast.forecast_predict(model, split, keys), "fleet-scored")
    files.metrics_write(forecast.forecast_mae(scored, None, aux_type), f"{out}/metrics")

    # Captured readings were numbered after all existing ones.
    last_stored = existing_readings.select(F.coalesce(F.max("reading_id"), F.lit(0))).scalar()
    per_sensor = readings.where(F.col("reading_id") > last_stored).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    typed = sensors.where(F.col("sensor_type").isin("TEMPERATURA", aux_type)).select("sensor_id", *keys)
    captured = per_sensor.join(typed, "sensor_id").groupBy(*keys).agg(F.sum("n").alias("n_captured"))
    baseline = split.where("is_eval").groupBy(*keys).agg(F.avg(F.abs(F.col("temp_next") - F.col("temp"))).alias("baseline_mae"))
    figures = (
        monitor.window_kpis(minutes, keys)
        .join(captured, keys, "left")
        .join(forecast.mae_per_key(scored, split, keys), keys, "left")
        .join(baseline, keys, "left")
        .fillna(0, ["n_captured", "n_eval"])
        .select(*keys, "n_captured", "n_minutes", "mean_temp", "mean_aux", "n_alerts", "n_eval", "baseline_mae", "mae")
    )
    return FleetRun(figures=figures, model=files.metrics_scan(spark, f"{out}/metrics"))


@dataclass
class MonitorView:
    kpis: DataFrame
    alerts: DataFrame
    histogram: DataFrame
    series: DataFrame
    model: DataFrame


def monitor_refresh(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    as_of: str | None,
    minutes: int = 180,
    temp_id: int = 1,
    aux_id: int = 2,
    threshold: float = monitor.DEFAULT_THRESHOLD,
    aux_label: str = "VIBRACAO",
    metrics_path: str | None = None,
    out: str | None = None,
) -> MonitorView:
    """The monitor's numbers for two sensors over ``minutes`` before ``as_of`` (None: now).

    KPIs, alert feed, histogram and chart series all derive from one minute
    frame, whose readings are cut at the scan by the pushed time filter. The
    model panel reads the metrics record, defaulting when it does not exist.
    With ``out`` every panel is written there as a table of its own.
    """
    frame = series.pair_minutes(readings.where(F.col("ts") >= clock(as_of) - minutes_interval(minutes)), sensors, temp_id, aux_id)
    if out is not None:
        frame = _checkpointed(spark, frame)
    kpis = monitor.window_summary(frame, threshold=threshold).withColumn("threshold", F.lit(float(threshold)))
    model = files.metrics_scan(spark, metrics_path)
    view = MonitorView(
        kpis=kpis,
        alerts=monitor.alert_minutes(frame, threshold=threshold),
        histogram=monitor.temperature_histogram(frame),
        series=series.pivot_series(frame, aux_label),
        model=model,
    )
    if out is not None:
        for name in ("alerts", "histogram", "series", "model"):
            getattr(view, name).write.parquet(f"{out}/{name}")
    return view


def fleet_monitor_refresh(
    readings: DataFrame,
    sensors: DataFrame,
    as_of: str | None,
    minutes: int = 180,
    threshold: float = monitor.DEFAULT_THRESHOLD,
    aux_type: str = "VIBRACAO",
) -> DataFrame:
    """Trailing-window KPIs and temperature range for every asset."""
    recent = readings.where(F.col("ts") >= clock(as_of) - minutes_interval(minutes))
    return monitor.window_summary(series.fleet_minutes(recent, sensors, aux_type), ["asset_id"], threshold)


def fleet_monitor_panels(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    as_of: str | None = None,
    minutes: int = 180,
    threshold: float = monitor.DEFAULT_THRESHOLD,
    aux_type: str = "VIBRACAO",
) -> DataFrame:
    """Every asset's monitor panels as rows: both minute series, alerts and histogram.

    The window is that of :func:`fleet_monitor_refresh`; without ``as_of`` it
    ends now. A warning is logged when it holds no data.
    """
    recent = readings.where(F.col("ts") >= clock(as_of) - minutes_interval(minutes))
    frame = _checkpointed(spark, series.fleet_minutes(recent, sensors, aux_type))
    if frame.isEmpty():
        log.warning("no readings in the %d minutes before %s", minutes, as_of or "now")
    return monitor.panels(frame, ["asset_id"], threshold)


def sensor_limits_anomaly_review(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    target: str,
    sensor_type: str = "TEMPERATURA",
    max_value: float | None = 72.0,
    n: int = 20,
) -> DataFrame:
    """Rewrite sensor limits to a new location, then list the n newest anomalies under them.

    The source sensors stay unchanged; the review reads the written table.
    """
    sensor_limits_update(sensors, target, sensor_type, max_value)
    updated = spark.read.schema(sensors.schema).parquet(target)
    return reports.latest_anomalies(readings, updated, n)


def sensor_limits_update(
    sensors: DataFrame, target: str, sensor_type: str = "TEMPERATURA", max_value: float | None = 72.0
) -> DataFrame:
    """Write the sensors with the new maxima to ``target``, never over the source."""
    updated = reports.set_sensor_limits(sensors, sensor_type, max_value)
    updated.write.mode("errorifexists").parquet(target)
    return updated


def sensor_limits_from_history(readings: DataFrame, sensors: DataFrame, target: str, share: float = 0.01) -> DataFrame:
    """Write the sensors with their missing limits filled to ``target``, never over the source; return what was filled."""
    filled = _checkpointed(sensors.sparkSession, upkeep.limits_from_history(readings, sensors, share))
    filled.select(*sensors.columns).write.mode("errorifexists").parquet(target)
    return filled.select("sensor_id", "min_value", "max_value", "min_filled", "max_filled", "n")


def next_temperature_warnings(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    model_path: str,
    aux_type: str = "VIBRACAO",
    threshold: float = monitor.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Each asset's newest pair with the saved model's forecast of the next temperature, and whether to warn.

    The model is one that :func:`save_fleet_forecast` saved; nothing is
    trained here.
    """
    pairs = series.pair_series(series.fleet_minutes(readings, sensors, aux_type), ["asset_id"])
    newest = pairs.groupBy("asset_id").agg(F.max(F.struct("minute", "temp", "aux")).alias("pair")).select("asset_id", "pair.*")
    predicted = PipelineModel.load(model_path).transform(newest)
    return predicted.select("asset_id", "minute", "temp", "aux", "predicted", (F.col("predicted") > F.lit(threshold)).alias("warning"))


def save_fleet_forecast(
    spark: SparkSession, readings: DataFrame, sensors: DataFrame, model_path: str, aux_type: str = "VIBRACAO", trees: int = 200, seed: int = 42
) -> None:
    """Train one forest on all assets' training rows and save it. Raises ValueError if there are none."""
    split = stored(fleet_pair_split(readings, sensors, aux_type), "fleet-split")
    forecast.forecast_fit(split, trees=trees, seed=seed).write().save(model_path)


def failure_risk_train(
    spark: SparkSession,
    readings: DataFrame,
    sensors: DataFrame,
    assets: DataFrame,
    events: DataFrame,
    first_day: str,
    last_training_day: str,
    last_day: str,
    out: str,
    trees: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Learn from the days up to ``last_training_day`` which assets fail the next day, and rate the later days.

    Returns asset_id, day, failed and risk of the later days. The model and
    its metrics record (mean squared error) are written under ``out``.
    """
    samples = _checkpointed(spark, upkeep.failure_samples(readings, sensors, assets, events, first_day, last_day))
    trains = F.col("day") <= F.lit(last_training_day).cast("date")
    model = upkeep.failure_risk_fit(samples.where(trains), trees, seed)
    model.write().save(f"{out}/model")
    rated = _checkpointed(spark, model.transform(samples.where(~trains)).select("asset_id", "day", "failed", "risk"))
    error = F.avg(F.pow(F.col("risk") - F.col("failed").cast("double"), F.lit(2.0)))
    files.metrics_write(rated.agg(error.alias("value")).select(F.lit(forecast.MODEL_NAME).alias("model"), F.lit("MSE").alias("metric"), "value"), f"{out}/metrics")
    return rated


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Expose the five tables to SQL under their names and list every rule violation."""
    register_views(tables)
    return integrity.integrity_report(tables)
