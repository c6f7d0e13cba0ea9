"""Streams equal batch on closed windows, and loads resume without loss or repeats."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import monitor, series
from sensorlake.plans import jobs
from sensorlake.schema import LOG_LINES, READINGS
from sensorlake.sources.files import readings_table_scan
from sensorlake.streaming import loads, monitor as stream_monitor

import builders as b


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _sensors(spark):
    return b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None),
                             (3, 2, "TEMPERATURA", "C", None, None)])


def _batches():
    """Readings in load order: three batches, the last holding one late reading."""
    start = datetime(2026, 3, 1, 10, 0)
    first = [(i + 1, 1 + (i % 3 == 1), start + timedelta(seconds=20 * i), 25.0 + (i % 7)) for i in range(30)]
    second = [(100 + i, 3 - 2 * (i % 2), start + timedelta(minutes=10, seconds=20 * i), 27.0 + (i % 5)) for i in range(30)]
    late = [(200, 1, start + timedelta(minutes=1, seconds=5), 90.0), (201, 3, start + timedelta(minutes=40), 20.0)]
    return [first, second, late]


def test_alert_feed_equals_batch_on_closed_minutes(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in _batches():
        _land(spark, rows, READINGS, f"{base}/landing")
    sensors = _sensors(spark)
    stream = loads.read_stream(spark, f"{base}/landing", READINGS, max_files_per_trigger=1)
    loads.run_to_table(stream_monitor.stream_alert_feed(stream, sensors), f"{base}/out", f"{base}/ck")
    got = {(r.asset_id, r.minute): r.temperature for r in spark.read.parquet(f"{base}/out").collect()}
    on_time = spark.createDataFrame([r for batch in _batches()[:2] for r in batch] + [_batches()[2][1]], READINGS)
    batch = monitor.alert_minutes(series.fleet_minutes(on_time, sensors), ["asset_id"]).collect()
    watermark = datetime(2026, 3, 1, 10, 38)
    want = {(r.asset_id, r.minute): r.temperature for r in batch if r.minute + timedelta(minutes=1) <= watermark}
    assert got == want


def test_window_kpis_stream_emits_closed_windows_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in _batches()[:2]:
        _land(spark, rows, READINGS, f"{base}/landing")
    stream = loads.read_stream(spark, f"{base}/landing", READINGS, max_files_per_trigger=1)
    kpis = stream_monitor.stream_window_kpis(stream, _sensors(spark), minutes=30, slide_minutes=10)
    loads.run_to_table(kpis, f"{base}/out", f"{base}/ck")
    out = spark.read.parquet(f"{base}/out").collect()
    keys = [(r.asset_id, r.window_start) for r in out]
    assert len(keys) == len(set(keys))
    first = [r for r in out if r.asset_id == 1 and r.window_start == datetime(2026, 3, 1, 9, 40)]
    assert first and first[0].n_minutes == 10 and first[0].window_end == datetime(2026, 3, 1, 10, 10)


def test_minutes_of_an_asset_and_day_meet_before_they_count_in_windows(spark):
    stream = loads.read_stream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), READINGS)
    plan = stream_monitor.stream_window_kpis(stream, _sensors(spark))._jdf.queryExecution().analyzed().toString()
    windows, dealt = plan.index("n_minutes"), plan.index("RepartitionByExpression [asset_id")
    assert windows < dealt < plan.index("EventTimeWatermark") and "date_trunc(day" in plan[dealt:].splitlines()[0]


def test_checked_load_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors = _sensors(spark)
    args = (f"{base}/landing", sensors, f"{base}/readings", f"{base}/rejected", f"{base}/ck")
    batches = _batches()
    batches[1] = batches[1] + [(900, 1, datetime(2026, 3, 1), None), (901, 8, datetime(2026, 3, 1), 2000.0)]
    _land(spark, batches[0], READINGS, f"{base}/landing")
    loads.readings_stream_load(spark, *args)
    for rows in batches[1:]:
        _land(spark, rows, READINGS, f"{base}/landing")
    loads.readings_stream_load(spark, *args)
    loads.readings_stream_load(spark, *args)
    stored = sorted(r.reading_id for r in spark.read.parquet(f"{base}/readings").collect())
    assert stored == sorted(r[0] for rows in batches for r in rows if r[0] not in (900, 901))
    rejected = sorted((r.reading_id, r.rule) for r in spark.read.parquet(f"{base}/rejected").collect())
    assert rejected == [(900, "value_required"), (901, "sensor_fk"), (901, "value_range")]


def test_serial_stream_ingests_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = b.log_files(spark, [(1, "a", "serial", 1, 1, 2, 60, datetime(2026, 3, 1, 12)),
                                (2, "b", "serial", 1, 1, 2, None, datetime(2026, 3, 1, 13))])
    existing = b.readings(spark, [(41, 1, "2026-03-01 00:00:00", 1.0)])
    first = [(1, 1, b"1,0,0,7.0,50.0,1"), (1, 2, b"junk"), (1, 3, b"2,0,0,7.5,40.0,0")]
    again = first + [(2, 1, b"#contador,fosforo,potassio,ph,umidade,bomba"), (2, 2, b"3,1,1,7.0,60.0,1")]
    args = (f"{base}/landing", files, existing, f"{base}/readings", f"{base}/ck")
    _land(spark, first, LOG_LINES, f"{base}/landing")
    loads.serial_log_stream_ingest(spark, *args)
    _land(spark, again, LOG_LINES, f"{base}/landing")
    loads.serial_log_stream_ingest(spark, *args)
    out = sorted((r.file_id, r.sample_no, r.sensor_id, r.reading_id) for r in spark.read.parquet(f"{base}/readings").collect())
    assert [o[:3] for o in out] == [(1, 0, 1), (1, 0, 2), (1, 1, 1), (1, 1, 2), (2, 0, 1), (2, 0, 2)]
    assert sorted(o[3] for o in out) == [42, 43, 44, 45, 46, 47]


def test_readings_of_any_sensor_or_value_close_minutes(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2026, 3, 1, 10, 0)
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "UMIDADE", "PCT", None, None)])
    # The newest reading is of another type in one run, and not loadable in the other.
    for run, newest in enumerate([(2, at + timedelta(hours=1), 50.0), (2, at + timedelta(hours=1), 9999.0)]):
        _land(spark, [(1, 1, at, 30.0), (2, 1, at, float("nan"))], READINGS, f"{base}/{run}/landing")
        _land(spark, [(3, *newest)], READINGS, f"{base}/{run}/landing")
        stream = loads.read_stream(spark, f"{base}/{run}/landing", READINGS, max_files_per_trigger=1)
        loads.run_to_table(stream_monitor.stream_alert_feed(stream, sensors), f"{base}/{run}/out", f"{base}/{run}/ck")
        assert [tuple(r) for r in spark.read.parquet(f"{base}/{run}/out").collect()] == [(1, at, 30.0)]


def test_serial_ingest_replaces_what_a_failed_write_left(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = b.log_files(spark, [(1, "a", "serial", 1, 1, 2, 60, datetime(2026, 3, 1, 12))])
    existing = b.readings(spark, [(41, 1, "2026-03-01 00:00:00", 1.0)])
    _land(spark, [(1, 1, b"1,0,0,7.0,50.0,1"), (1, 2, b"2,0,0,7.5,40.0,0")], LOG_LINES, f"{base}/landing")
    # One of the four readings was written before the first batch failed.
    left = b.readings(spark, [(42, 1, "2026-03-01 11:58:00", 25.0)])
    left.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(f"{base}/readings/load={loads.load_name(f'{base}/ck', 0)}")
    loads.serial_log_stream_ingest(spark, f"{base}/landing", files, existing, f"{base}/readings", f"{base}/ck")
    out = sorted((r.reading_id, r.sensor_id) for r in readings_table_scan(spark, f"{base}/readings").collect())
    assert out == [(42, 1), (43, 2), (44, 1), (45, 2)]


def test_batch_and_stream_loads_share_a_table(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors, (first, second, late) = _sensors(spark), _batches()
    batch = lambda rows, load=None: jobs.readings_checked_load(
        spark, spark.createDataFrame(rows, READINGS), sensors, f"{base}/readings", f"{base}/rejected", load
    )
    ids = lambda: sorted(r.reading_id for r in readings_table_scan(spark, f"{base}/readings").collect())
    batch(first)
    _land(spark, second, READINGS, f"{base}/landing")
    loads.readings_stream_load(spark, f"{base}/landing", sensors, f"{base}/readings", f"{base}/rejected", f"{base}/ck")
    batch(late, "late")
    assert ids() == sorted(r[0] for r in first + second + late)
    batch(late, "late")
    # The stream's first batch runs again, as after a stop before its progress was saved.
    batch(second, loads.load_name(f"{base}/ck", 0))
    assert ids() == sorted(r[0] for r in first + second + late)


def _drop(folder, file_id, path, raw):
    """Write a made-up capture under another name and rename it when complete, as devices do."""
    place = os.path.join(folder, str(file_id), path)
    os.makedirs(os.path.dirname(place), exist_ok=True)
    with open(f"{os.path.dirname(place)}/.{os.path.basename(place)}.tmp", "wb") as out:
        out.write(raw)
    os.rename(out.name, place)


def test_dropped_captures_are_ingested_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime(2026, 3, 1, 12)
    logs = b.log_files(spark, [(1, "a/x+1 ã.log", "serial", 1, 1, 2, 60, at), (2, "a/y.log", "serial", 1, 1, 2, 60, at),
                               (3, "z.log", "serial", 1, 9, 2, 60, at), (4, "w.csv", "wide", 1, 1, 2, 60, at)])
    existing = b.readings(spark, [(41, 1, "2026-03-01 00:00:00", 1.0)])
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "UMIDADE", "PCT", None, None)])
    run = lambda: loads.capture_folder_ingest(spark, f"{base}/in", logs, existing, f"{base}/readings", f"{base}/ck", 2, sensors)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run()
    two = b"1,0,0,7.0,50.0,1\r\njunk\n2,0,0,7.0,60.0,1"
    _drop(f"{base}/in", 1, "a/x+1 ã.log", two)
    run()
    _drop(f"{base}/in", 2, "a/y.log", b"nothing\n\n")
    _drop(f"{base}/in", 3, "z.log", two)
    for file_id, path in ((4, "w.csv"), (2, "unlisted.log"), (77, "a/y.log")):
        _drop(f"{base}/in", file_id, path, two)
    run()
    _drop(f"{base}/in", 1, "a/x+1 ã.log", two)
    run()
    loads.capture_ingest(spark, f"{base}/in", "1/a/x+1 ã.log", logs, existing, f"{base}/readings", sensors)
    out = spark.read.parquet(f"{base}/readings").select("reading_id", "file_id", "sample_no", "sensor_id", "ts", "value").collect()
    first, second = at - timedelta(minutes=2), at - timedelta(minutes=1)
    assert sorted(map(tuple, out)) == [(42, 1, 0, 1, first, 25.0), (43, 1, 0, 2, first, 50.0), (44, 1, 1, 1, second, 30.0),
                                       (45, 1, 1, 2, second, 60.0), (46, 3, 0, 2, first, 50.0), (47, 3, 1, 2, second, 60.0)]
    assert [tuple(r) for r in loads.empty_captures(spark, f"{base}/readings").collect()] == [(2, 2)]
    assert {(r.file_id, r.sensor_id, r.rule) for r in spark.read.parquet(f"{base}/readings_rejected").collect()} == {(3, 9, "sensor_fk")}


def test_a_single_capture_is_ingested_in_one_run(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = b.log_files(spark, [(1, "a.log", "serial", 1, 1, 2, 60, datetime(2026, 3, 1, 12))])
    _drop(f"{base}/in", 1, "a.log", b"1,0,0,7.0,50.0,1\n")
    ingest = lambda name: loads.capture_ingest(spark, f"{base}/in", name, logs, b.readings(spark, []), f"{base}/readings")
    ingest("1/a.log")
    assert sorted(r.reading_id for r in readings_table_scan(spark, f"{base}/readings").collect()) == [1, 2]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest("1/b.log")
