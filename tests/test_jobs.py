"""Jobs do their side work: CSVs, appends with fresh ids, quarantines, new locations."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import jobs
from sensorlake.sources import files
from sensorlake.sources.tables import read_table

import builders as b


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_serial_ingest_writes_csvs_and_appends_numbered_readings(spark, data_dir, out):
    root = os.path.join(data_dir, "sf0.01")
    lines, logs, sensors, readings = (read_table(spark, root, t) for t in ("log_lines", "log_files", "sensors", "readings"))
    result = jobs.serial_log_ingest(spark, lines, logs, sensors, readings, out)
    new = result.readings.count()
    serial_ids = {r.file_id for r in logs.where("format = 'serial'").collect()}
    written = {int(d.split("=")[1]) for d in os.listdir(f"{out}/wide_csv") if d.startswith("file_id=")}
    assert written <= serial_ids and written
    for d in written:
        assert len([f for f in os.listdir(f"{out}/wide_csv/file_id={d}") if f.endswith(".csv")]) == 1
    csv_rows = files.wide_csv_scan(spark, f"{out}/wide_csv").count()
    assert csv_rows * 2 == new
    stored = files.readings_table_scan(spark, f"{out}/readings")
    top = readings.agg(F.max("reading_id")).first()[0]
    ids = [r.reading_id for r in stored.select("reading_id").collect()]
    assert len(ids) == new and len(set(ids)) == new and min(ids) == top + 1 and max(ids) == top + new
    empty = {r.file_id for r in result.empty_files.collect()}
    assert empty == serial_ids - written


def test_wide_load_quarantines_unparsable_cells(spark, out):
    logs = b.log_files(spark, [(7, "w.csv", "wide", 1, 1, 2, 120, datetime(2026, 3, 1)),
                               (8, "s.log", "serial", 1, 1, 2, 120, datetime(2026, 3, 1))])
    rows = [(7, 1, "2026-03-01 10:00:00", "23,5", "nan"), (7, 1, "2026-03-01 10:00:00", "23,5", "nan"),
            (7, 2, "2026-03-01 10:02:00", " 24.00 ", "1.234,5"), (8, 1, "2026-03-01 10:00:00", "1", "2")]
    existing = b.readings(spark, [(10, 1, "2026-03-01 00:00:00", 1.0)])
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "UMIDADE", "PCT", None, None)])
    result = jobs.wide_csv_load(spark, b.wide_samples(spark, rows), logs, sensors, existing, out)
    assert sorted((r.file_id, r.row_no, r.sensor_id, r.value) for r in result.readings.collect()) == [(7, 1, 1, 23.5), (7, 2, 1, 24.0)]
    bad = sorted((r.file_id, r.row_no, r.column, r.raw) for r in spark.read.parquet(f"{out}/cells").collect())
    assert bad == [(7, 1, "humidity", "nan"), (7, 2, "humidity", "1.234,5")]
    stored = sorted((r.reading_id, r.sensor_id, r.value) for r in files.readings_table_scan(spark, f"{out}/readings").collect())
    assert stored == [(11, 1, 23.5), (12, 1, 24.0)]


def test_limits_review_writes_a_new_table_and_keeps_the_source(spark, data_dir, out):
    root = os.path.join(data_dir, "sf0.01")
    readings, sensors = read_table(spark, root, "readings"), read_table(spark, root, "sensors")
    before = sorted(sensors.collect())
    top = jobs.sensor_limits_anomaly_review(spark, readings, sensors, f"{out}/sensors", "TEMPERATURA", 72.0, 20).collect()
    assert sorted(read_table(spark, root, "sensors").collect()) == before
    written = spark.read.parquet(f"{out}/sensors")
    assert written.where("sensor_type = 'TEMPERATURA' AND (max_value IS NULL OR max_value <> 72)").count() == 0
    assert len(top) == 20 and [r.ts for r in top] == sorted((r.ts for r in top), reverse=True)
    with pytest.raises(Exception):
        jobs.sensor_limits_update(sensors, f"{out}/sensors")


def test_checked_load_covers_every_row_once(spark, data_dir, out):
    root = os.path.join(data_dir, "odd")
    readings, sensors = read_table(spark, root, "readings"), read_table(spark, root, "sensors")
    rejected = jobs.readings_checked_load(spark, readings, sensors, f"{out}/r", f"{out}/q")
    stored = files.readings_table_scan(spark, f"{out}/r")
    rejected_ids = {r.reading_id for r in rejected.collect()}
    stored_ids = [r.reading_id for r in stored.select("reading_id").collect()]
    assert len(stored_ids) + len(rejected_ids) == readings.count()
    assert not rejected_ids & set(stored_ids)
    days = {d for part in os.listdir(f"{out}/r") if part.startswith("load=") for d in os.listdir(f"{out}/r/{part}") if d.startswith("day=")}
    assert days == {f"day={r.day}" for r in stored.select("day").distinct().collect()}


def test_monitor_panel_reads_a_written_record(spark, out):
    r, s = b.golden_readings(spark, aux_type="VIBRACAO")
    trained = jobs.forecast_train(spark, r, s, trees=10, metrics_path=f"{out}/m")
    view = jobs.monitor_refresh(spark, r, s, b.GOLDEN_AS_OF, metrics_path=f"{out}/m")
    panel = view.model.first()
    assert panel.trained and panel.model == "RandomForestRegressor"
    assert panel.value == pytest.approx(trained.metrics.first().value)


def _captures(spark):
    """Made-up captures: one serial file, wide files with every kind of fault, and an empty file."""
    at = datetime(2026, 3, 1, 12)
    logs = b.log_files(spark, [(1, "s.log", "serial", 1, 1, 2, 60, at), (2, "w.csv", "wide", 1, 1, 2, None, at),
                               (3, "x.csv", "wide", 1, 99, 2, None, at), (4, "e.log", "serial", 1, 1, 2, None, at)])
    lines = b.log_lines(spark, 1, [b"1,0,0,7.0,50.0,1", b"junk", b"2,0,0,7.0,60.0,1"])
    wide = b.wide_samples(spark, [(2, 1, "2026-03-01 10:00:00", "20,5", "nan"), (2, 1, "2026-03-01 10:00:00", "20,5", "nan"),
                                  (2, 2, "2026-03-01 10:01:00", "5000", "41"), (2, 3, "2026-02-30 10:00:00", "21", "42"),
                                  (3, 1, "2026-03-01 10:00:00", "20", "40")])
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    return logs, lines, wide, sensors


def test_captures_load_accounts_for_every_value(spark, out):
    existing = b.readings(spark, [(10, 1, "2026-03-01 00:00:00", 1.0), (11, 1, "2026-03-01 00:00:00", None)])
    logs, lines, wide, sensors = _captures(spark)
    jobs.readings_checked_load(spark, existing, sensors, f"{out}/readings", f"{out}/rejected_readings")
    got = {r.file_id: tuple(r)[1:] for r in jobs.captures_load(spark, logs, lines, wide, sensors, existing, f"{out}/readings", out).collect()}
    ten = datetime(2026, 3, 1, 10)
    assert got == {
        1: ("serial", 2, 4, 0, 0, datetime(2026, 3, 1, 11, 58), datetime(2026, 3, 1, 11, 59), 27.5, 55.0),
        2: ("wide", 3, 2, 3, 1, ten, ten.replace(minute=1), 20.5, 41.0),
        3: ("wide", 1, 1, 1, 0, ten, ten, None, 40.0),
        4: ("serial", 0, 0, 0, 0, None, None, None, None),
    }
    stored = sorted(r.reading_id for r in files.readings_table_scan(spark, f"{out}/readings").collect())
    assert stored == [10, *range(12, 19)]
    rejected = sorted((r.file_id, r.sample_no, r.channel, r.rule) for r in spark.read.parquet(f"{out}/rejected").collect())
    assert rejected == [(2, 1, 1, "value_required"), (2, 2, 0, "value_range"), (2, 3, 0, "ts_required"), (2, 3, 1, "ts_required"),
                        (3, 1, 0, "sensor_fk")]


def test_whole_chain_computes_from_stored_and_captured_readings(spark, out):
    logs, lines, wide, sensors = _captures(spark)
    rows = [(2 * i + s, s, datetime(2026, 3, 1, 8, i), 20.0 + i % 3) for i in range(16) for s in (1, 2)]
    run = jobs.captures_to_monitor_run(spark, logs, lines, wide, sensors, b.readings(spark, rows), out, trees=5)
    (got,) = run.figures.collect()
    # 16 stored minutes, then 2 of the serial file and 2 of the wide ones.
    assert (got.asset_id, got.n_captured, got.n_minutes, got.n_alerts) == (1, 7, 20, 1)
    assert got.n_eval > 0 and got.mae >= 0 and got.baseline_mae > 0
    assert run.model.first().trained
    with pytest.raises(ValueError):
        jobs.captures_to_monitor_run(spark, *(t.limit(0) for t in (logs, lines, wide)), sensors, b.readings(spark, []), f"{out}/none")
