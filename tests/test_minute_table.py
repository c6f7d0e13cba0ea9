"""A stored minute table equals one computation over all loads, and touches few days."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sensorlake.operators.readings import minute_mean
from sensorlake.plans import jobs, minute_table
from sensorlake.sources import files
from sensorlake.sources.tables import read_table

import builders as b
from conftest import assert_same_rows


def test_loads_refresh_only_their_days(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, "VIBRACAO", "MM_S", None, None)])
    loads = {
        "a": [(1, 1, "2026-03-01 10:00:10", 20.0), (2, 1, "2026-03-02 10:00:10", 30.0), (3, 2, "2026-03-02 10:00:20", 1.0)],
        # A late row, a value that is not loadable on a day of its own, and an unknown sensor.
        "b": [(4, 1, "2026-03-01 10:00:50", 21.0), (5, 1, "2026-03-03 10:00:00", 5000.0), (6, 9, "2026-03-02 10:00:00", 1.0)],
    }
    stored = lambda: sorted((r.sensor_id, str(r.minute), r.n, r.value, r.refreshed_by) for r in minute_table.read_minute_table(spark, f"{base}/m").collect())
    assert stored() == []
    for load, rows in loads.items():
        files.readings_append(b.readings(spark, rows), f"{base}/r", load)
        minute_table.refresh_minute_table(spark, f"{base}/r", load, sensors, f"{base}/m")
    want = [(1, "2026-03-01 10:00:00", 2, 20.5, "b"), (1, "2026-03-02 10:00:00", 1, 30.0, "a"), (2, "2026-03-02 10:00:00", 1, 1.0, "a")]
    assert stored() == want
    untouched = os.listdir(f"{base}/m/day=2026-03-02")
    minute_table.refresh_minute_table(spark, f"{base}/r", "b", sensors, f"{base}/m")
    assert stored() == want and os.listdir(f"{base}/m/day=2026-03-02") == untouched


def test_monitor_from_minutes_equals_monitor_from_readings(spark, data_dir):
    base, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(data_dir, "sf0.01")
    readings, sensors = read_table(spark, root, "readings"), read_table(spark, root, "sensors")
    files.readings_append(readings, f"{base}/r", "all")
    minute_table.refresh_minute_table(spark, f"{base}/r", "all", sensors, f"{base}/m")
    stored = minute_table.read_minute_table(spark, f"{base}/m")
    assert_same_rows(stored.select("sensor_id", "minute", "value"), minute_mean(readings, sensors).collect())
    as_of = "2026-03-29 00:00:00"
    assert_same_rows(minute_table.fleet_monitor_from_minutes(stored, sensors, as_of), jobs.fleet_monitor_refresh(readings, sensors, as_of).collect())


def test_no_task_adds_up_more_than_its_share_of_readings(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors = b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None)])
    readings = b.readings(spark, [(i, 1, f"2026-03-01 {i // 60:02}:{i % 60:02}:30", float(i % 50)) for i in range(1000)])
    files.readings_append(readings, f"{base}/r", "all")
    minute_table.refresh_minute_table(spark, f"{base}/r", "all", sensors, f"{base}/m", readings_per_task=100)
    stored = minute_table.read_minute_table(spark, f"{base}/m")
    assert_same_rows(stored.select("sensor_id", "minute", "value"), minute_mean(readings, sensors).collect())
    # Each task writes one file of a day; the ranges are sampled, so they are only nearly equal.
    assert max(row["count"] for row in stored.groupBy(F.input_file_name()).count().collect()) <= 200
