"""Named queries over a folder of telemetry tables.

Every function here takes a SparkSession and the folder that holds the
tables (``<name>.parquet`` each) and returns a DataFrame, applying the
operators with the plant's default parameters. Queries that must write
(CSV exports, rewritten dimensions, loads, models) write under the
session's shared checkpoint folder, in a fresh location per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import derived_temperature as derived_temperature_of
from sensorlake.operators import ingest, integrity, monitor, readings as rd, reports, series, upkeep
from sensorlake.plans import jobs
from sensorlake.schema import SCHEMA_TABLES
from sensorlake.session import stored, work_path
from sensorlake.sources import files
from sensorlake.sources.tables import catalog_views, read_table, read_tables

# Clock instant the time-window reports are evaluated at.
AS_OF = "2026-03-29 00:00:00"
# When the stored readings begin.
HISTORY_START = "2026-03-01"
# Four-hour morning period listed by readings_between.
PERIOD_START = "2026-03-10 08:00:00"
PERIOD_END = "2026-03-10 12:00:00"
TEMP_SENSOR = 1
AUX_SENSOR = 2
AUX_LABEL = "VIBRACAO"
FLEET = ["asset_id"]


def _rs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "readings"), read_table(spark, root, "sensors")


def _rsa(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, root, "readings"), read_table(spark, root, "sensors"), read_table(spark, root, "assets")


def _schema_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, SCHEMA_TABLES)


def _pair_minutes(spark: SparkSession, root: str) -> DataFrame:
    return series.pair_minutes(*_rs(spark, root), TEMP_SENSOR, AUX_SENSOR)


def _fleet_minutes(spark: SparkSession, root: str) -> DataFrame:
    return series.fleet_minutes(*_rs(spark, root), AUX_LABEL)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parsed_serial_lines(read_table(spark, root, "log_lines"))


# Reports over the stored readings.


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return rd.enrich_readings(*_rsa(spark, root))


def anomalies(spark: SparkSession, root: str) -> DataFrame:
    return rd.anomalies(*_rs(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_counts(_schema_tables(spark, root))


def time_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.time_range(*_rs(spark, root))


def readings_last_24h_of_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.readings_last_24h_of_data(*_rs(spark, root))


def hourly_asset_mean(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_asset_mean(*_rsa(spark, root))


def asset_summary_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.asset_summary_view(*_rsa(spark, root), grain="second")


def asset_summary_head(spark: SparkSession, root: str) -> DataFrame:
    return reports.asset_summary_head(reports.asset_summary_view(*_rsa(spark, root), grain="second"), 1, 24)


def last_day_vibration(spark: SparkSession, root: str) -> DataFrame:
    return reports.last_day_vibration(*_rs(spark, root))


def top_assets_by_vibration(spark: SparkSession, root: str) -> DataFrame:
    r, s, a = _rsa(spark, root)
    return reports.top_assets_by_vibration(reports.last_day_vibration(r, s), a, 3)


def sensor_catalog(spark: SparkSession, root: str) -> DataFrame:
    return reports.sensor_catalog(read_table(spark, root, "sensors"), read_table(spark, root, "assets"))


def readings_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.readings_by_type(*_rs(spark, root))


def latest_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_per_sensor(*_rs(spark, root), 5)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.moving_average(*_rs(spark, root), sensor_id=TEMP_SENSOR, size=5, n=20)


def fleet_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.fleet_moving_average(*_rs(spark, root), size=5)


def latest_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_anomalies(*_rs(spark, root), 20)


def readings_between(spark: SparkSession, root: str) -> DataFrame:
    return reports.readings_between(rd.enrich_readings(*_rsa(spark, root)), PERIOD_START, PERIOD_END)


def readings_last_24h_clock(spark: SparkSession, root: str) -> DataFrame:
    return reports.readings_last_24h_clock(*_rs(spark, root), AS_OF)


def latest_readings_24h(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_readings_24h(*_rs(spark, root), AS_OF, 50)


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_readings(*_rsa(spark, root), 10)


def sensor_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.sensor_history(*_rs(spark, root), sensor_id=TEMP_SENSOR)


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_readings(*_rs(spark, root), (TEMP_SENSOR, AUX_SENSOR), 180, AS_OF)


def minute_mean(spark: SparkSession, root: str) -> DataFrame:
    return rd.minute_mean(*_rs(spark, root))


def sensor_limits_update(spark: SparkSession, root: str) -> DataFrame:
    target = work_path(spark, "sensors_limits")
    jobs.sensor_limits_update(read_table(spark, root, "sensors"), target, "TEMPERATURA", 72.0)
    return spark.read.parquet(target)


def sensor_limits_anomaly_review(spark: SparkSession, root: str) -> DataFrame:
    r, s = _rs(spark, root)
    return jobs.sensor_limits_anomaly_review(spark, r, s, work_path(spark, "sensors_limits"), "TEMPERATURA", 72.0, 20)


# Series alignment, monitor numbers and forecasting for one sensor pair.


def pair_exact(spark: SparkSession, root: str) -> DataFrame:
    return series.pair_exact(_pair_minutes(spark, root))


def pair_nearest(spark: SparkSession, root: str) -> DataFrame:
    return series.pair_nearest(_pair_minutes(spark, root))


def pair_series(spark: SparkSession, root: str) -> DataFrame:
    return series.pair_series(_pair_minutes(spark, root))


def next_step_label(spark: SparkSession, root: str) -> DataFrame:
    return series.next_step_label(series.pair_series(_pair_minutes(spark, root)))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return jobs.pair_split(*_rs(spark, root), TEMP_SENSOR, AUX_SENSOR)


def pivot_series(spark: SparkSession, root: str) -> DataFrame:
    return series.pivot_series(_pair_minutes(spark, root), AUX_LABEL)


def window_kpis(spark: SparkSession, root: str) -> DataFrame:
    return monitor.window_kpis(_pair_minutes(spark, root))


def window_range(spark: SparkSession, root: str) -> DataFrame:
    return monitor.window_range(_pair_minutes(spark, root))


def alert_minutes(spark: SparkSession, root: str) -> DataFrame:
    return monitor.alert_minutes(_pair_minutes(spark, root))


def temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    return monitor.temperature_histogram(_pair_minutes(spark, root))


def _trained(spark: SparkSession, root: str) -> jobs.TrainResult:
    return jobs.forecast_train(spark, *_rs(spark, root), TEMP_SENSOR, AUX_SENSOR, AUX_LABEL)


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).scored


def forecast_mae(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).metrics.select("model", "metric", "value", "aux_sensor_id", "aux_label")


def prediction_tail(spark: SparkSession, root: str) -> DataFrame:
    return _trained(spark, root).tail


def forecast_train_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and score, writing the metrics record and the prediction tail."""
    out = work_path(spark, "forecast")
    result = jobs.forecast_train(
        spark, *_rs(spark, root), TEMP_SENSOR, AUX_SENSOR, AUX_LABEL,
        metrics_path=f"{out}/metrics", tail_path=f"{out}/prediction_tail",
    )
    return result.metrics


# The same numbers for every asset of the fleet.


def fleet_pair_series(spark: SparkSession, root: str) -> DataFrame:
    return series.pair_series(_fleet_minutes(spark, root), FLEET)


def fleet_next_step_label(spark: SparkSession, root: str) -> DataFrame:
    return series.next_step_label(series.pair_series(_fleet_minutes(spark, root), FLEET), FLEET)


def fleet_chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fleet_pair_split(*_rs(spark, root), AUX_LABEL)


def fleet_window_kpis(spark: SparkSession, root: str) -> DataFrame:
    return monitor.window_kpis(_fleet_minutes(spark, root), FLEET)


def fleet_window_range(spark: SparkSession, root: str) -> DataFrame:
    return monitor.window_range(_fleet_minutes(spark, root), FLEET)


def fleet_alert_minutes(spark: SparkSession, root: str) -> DataFrame:
    return monitor.alert_minutes(_fleet_minutes(spark, root), FLEET)


def fleet_temperature_histogram(spark: SparkSession, root: str) -> DataFrame:
    return monitor.temperature_histogram(_fleet_minutes(spark, root), FLEET)


def fleet_monitor_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fleet_monitor_refresh(*_rs(spark, root), AS_OF, 180, 28.0, AUX_LABEL)


def fleet_monitor_panels(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fleet_monitor_panels(spark, *_rs(spark, root), AS_OF, 180, 28.0, AUX_LABEL)


def fleet_forecast_train_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "fleet_forecast")
    return jobs.fleet_forecast_train(spark, *_rs(spark, root), AUX_LABEL, metrics_path=f"{out}/metrics")


# Serial captures and wide CSVs.


def serial_log_scan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.serial_log_scan(read_table(spark, root, "log_lines"))


def serial_noise_filter(spark: SparkSession, root: str) -> DataFrame:
    return ingest.serial_noise_filter(ingest.serial_log_scan(read_table(spark, root, "log_lines")))


def serial_parse(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def serial_timestamps(spark: SparkSession, root: str) -> DataFrame:
    timed = ingest.serial_timestamps(_parsed(spark, root), read_table(spark, root, "log_files"))
    return timed.select("file_id", "line_no", "sample_no", "ts")


def derived_temperature(spark: SparkSession, root: str) -> DataFrame:
    return ingest.derived_temperature(_parsed(spark, root))


def derived_temperature_jitter(spark: SparkSession, root: str) -> DataFrame:
    return ingest.derived_temperature_jitter(_parsed(spark, root), seed=42)


def wide_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Format accepted samples as wide CSV rows and write one CSV per file."""
    timed = ingest.serial_timestamps(_parsed(spark, root), read_table(spark, root, "log_files"))
    rows = ingest.wide_csv_rows(timed.withColumn("temperature", derived_temperature_of("ph", "humidity")))
    files.wide_csv_write(rows, work_path(spark, "wide_csv"))
    return rows


def wide_samples_coerce(spark: SparkSession, root: str) -> DataFrame:
    return ingest.wide_samples_coerce(read_table(spark, root, "wide_samples"))


def wide_unpivot(spark: SparkSession, root: str) -> DataFrame:
    typed = ingest.wide_samples_coerce(read_table(spark, root, "wide_samples"))
    return ingest.wide_unpivot(typed, read_table(spark, root, "log_files"))


def input_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.input_summary(read_table(spark, root, "log_lines"), read_table(spark, root, "log_files"))


def serial_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest serial captures: wide CSVs, readings appended with fresh ids, empty files."""
    tables = [read_table(spark, root, t) for t in ("log_lines", "log_files", "sensors", "readings")]
    return jobs.serial_log_ingest(spark, *tables, work_path(spark, "serial_ingest")).readings


def ingest_reading_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serial-ingest readings numbered after the largest stored reading_id."""
    log_lines, log_files = read_table(spark, root, "log_lines"), read_table(spark, root, "log_files")
    long = ingest.serial_readings(ingest.serial_samples(log_lines, log_files), log_files)
    numbered = jobs.assign_reading_ids(long, read_table(spark, root, "readings").agg(F.max("reading_id")).first()[0] or 0, "sample_no", dense_pairs=True)
    return numbered.select("reading_id", "file_id", "sample_no", "sensor_id", "ts", "value")


def wide_csv_load(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("wide_samples", "log_files", "sensors", "readings")]
    return jobs.wide_csv_load(spark, *tables, work_path(spark, "wide_load")).readings


def wide_csv_files_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the serial captures as wide CSVs and read those files back as typed samples."""
    out = work_path(spark, "wide_csv")
    samples = ingest.serial_samples(read_table(spark, root, "log_lines"), read_table(spark, root, "log_files"))
    files.wide_csv_write(ingest.wide_csv_rows(samples), out)
    return files.wide_csv_samples(spark, out)


def readings_checked_load(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "checked_load")
    return jobs.readings_checked_load(spark, *_rs(spark, root), f"{out}/readings", f"{out}/rejected")


def readings_table_day_scan(spark: SparkSession, root: str) -> DataFrame:
    """Load the readings into a day-partitioned table, then read two sensors over three days from it."""
    out = work_path(spark, "day_scan")
    jobs.readings_checked_load(spark, *_rs(spark, root), f"{out}/readings", f"{out}/rejected")
    return files.readings_table_scan(spark, f"{out}/readings", [TEMP_SENSOR, AUX_SENSOR], PERIOD_START, "2026-03-12 12:00:00").drop("load")


def captures_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all captures beside the stored readings and account for every value of every file."""
    out = work_path(spark, "captures")
    readings, sensors = _rs(spark, root)
    jobs.readings_checked_load(spark, readings, sensors, f"{out}/readings", f"{out}/rejected_readings")
    captures = [read_table(spark, root, t) for t in ("log_files", "log_lines", "wide_samples")]
    return jobs.captures_load(spark, *captures, sensors, readings, f"{out}/readings", out)


def captures_to_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain for every asset: captures, monitor figures, forecast and baseline."""
    tables = [read_table(spark, root, t) for t in ("log_files", "log_lines", "wide_samples", "sensors", "readings")]
    return jobs.captures_to_monitor_run(spark, *tables, work_path(spark, "fleet_run"), AUX_LABEL).figures


# Integrity rules.


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_required(_schema_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domains(_schema_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_schema_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_schema_tables(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return jobs.integrity_report(_schema_tables(spark, root))


def maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.maintenance_summary(read_table(spark, root, "maintenance_events"), read_table(spark, root, "assets"))


def maintenance_event_context(spark: SparkSession, root: str) -> DataFrame:
    events, assets = read_table(spark, root, "maintenance_events"), read_table(spark, root, "assets")
    return reports.maintenance_event_context(events, assets, *_rs(spark, root))


def asset_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Every asset's latest state, asked in SQL over the registered views."""
    catalog_views(spark, root, AS_OF)
    return spark.sql(reports.ASSET_HEALTH)


def repeated_load_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Write the readings without repeats to a new location, and return each repeat with the reading kept for it."""
    marked = stored(integrity.repeated_readings(read_table(spark, root, "readings")), "marked-readings")
    files.readings_append(marked.where("reading_id = kept_id").drop("kept_id"), work_path(spark, "readings-without-repeats"))
    return marked.where("reading_id <> kept_id").select("reading_id", "kept_id")


# Upkeep of the fleet.


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    events, assets = read_table(spark, root, "maintenance_events"), read_table(spark, root, "assets")
    return upkeep.alert_incidents(_fleet_minutes(spark, root), events, assets)


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.sensor_outages(*_rs(spark, root), start=HISTORY_START, as_of=AS_OF)


def plant_daily_report(spark: SparkSession, root: str) -> DataFrame:
    tables = (read_table(spark, root, t) for t in ("plants", "assets", "sensors", "readings", "maintenance_events"))
    return upkeep.plant_daily_report(*tables)


def sensor_limits_from_history(spark: SparkSession, root: str) -> DataFrame:
    return jobs.sensor_limits_from_history(*_rs(spark, root), work_path(spark, "sensor_limits"))


def next_temperature_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the fleet's forecast, then warn with the saved model."""
    model = f"{work_path(spark, 'fleet_forecast')}/model"
    jobs.save_fleet_forecast(spark, *_rs(spark, root), model, AUX_LABEL)
    return jobs.next_temperature_warnings(spark, *_rs(spark, root), model, AUX_LABEL)


def failure_risk_train_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on the days to 20 March and rate those of the last week for failures on the day after."""
    readings, sensors, assets = _rsa(spark, root)
    days = (HISTORY_START, "2026-03-20", "2026-03-27")
    return jobs.failure_risk_train(spark, readings, sensors, assets, read_table(spark, root, "maintenance_events"), *days, work_path(spark, "failure_risk"))
