"""Sources and sinks round-trip: capture files, wide CSVs, metrics, readings table, views."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from sensorlake.operators import ingest
from sensorlake.sources import files
from sensorlake.sources.tables import catalog_views

import builders as b


def test_wide_csv_round_trip_one_file_per_capture(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wide")
    samples = spark.createDataFrame(
        [(1, 0, b.ts("2026-03-01 10:00:00"), 18.0, 75.0), (1, 1, b.ts("2026-03-01 10:02:00"), 23.3, 45.5),
         (2, 0, b.ts("2026-03-02 10:00:00"), 90.0, 5.0)],
        "file_id long, sample_no long, ts timestamp_ntz, temperature double, humidity double",
    )
    files.wide_csv_write(ingest.wide_csv_rows(samples), out)
    files.wide_csv_write(ingest.wide_csv_rows(samples.where("file_id = 2")), out)
    back = files.wide_csv_scan(spark, out).orderBy("file_id", "ts").collect()
    assert [(r.file_id, r.ts, r.temperature, r.humidity) for r in back] == [
        (1, "2026-03-01 10:00:00", "18.00", "75.00"),
        (1, "2026-03-01 10:02:00", "23.30", "45.50"),
        (2, "2026-03-02 10:00:00", "90.00", "5.00"),
    ]
    for d in ("file_id=1", "file_id=2"):
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]) == 1


def test_metrics_round_trip_and_defaults(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "metrics")
    assert files.metrics_scan(spark, out).first().trained is False
    record = spark.createDataFrame([("RandomForestRegressor", "MAE", 1.5, 2, "VIBRACAO")], files.METRICS)
    files.metrics_write(record, out)
    got = files.metrics_scan(spark, out).first()
    assert (got.model, got.metric, got.value, got.aux_sensor_id, got.aux_label, got.trained) == (
        "RandomForestRegressor", "MAE", 1.5, 2, "VIBRACAO", True)
    parts = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(parts) == 1


def test_readings_table_is_partitioned_by_day(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "readings")
    r = b.readings(spark, [(1, 1, "2026-03-01 10:00:00", 1.0), (2, 1, "2026-03-02 10:00:00", 2.0)])
    files.readings_append(r, out)
    (load,) = [p for p in os.listdir(out) if p.startswith("load=")]
    assert sorted(d for d in os.listdir(f"{out}/{load}") if d.startswith("day=")) == ["day=2026-03-01", "day=2026-03-02"]
    one_day = files.readings_table_scan(spark, out).where(F.col("day") == F.lit("2026-03-02").cast("date"))
    assert [x.reading_id for x in one_day.collect()] == [2]


def test_catalog_views_answer_sql(spark, data_dir):
    catalog_views(spark, os.path.join(data_dir, "sf0.001"), "2026-03-29 00:00:00")
    n = spark.sql("SELECT COUNT(*) AS n FROM readings_24h r JOIN sensors s USING (sensor_id)").first().n
    assert n > 0
    assert spark.sql("SELECT COUNT(*) AS n FROM anomalies").first().n == (
        spark.sql("SELECT COUNT(*) AS n FROM readings r JOIN sensors s USING (sensor_id) WHERE NOT isnan(r.value) AND r.value > -200"
                  " AND r.value < 1000 AND (r.value < s.min_value OR r.value > s.max_value)").first().n)
    assert spark.sql("SELECT COUNT(*) AS n FROM asset_summary_hour").first().n > 0


def test_readings_table_scan_prunes_days_and_pushes_filters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "readings")
    r = b.readings(spark, [(1, 1, "2026-03-01 10:00:00", 1.0), (2, 1, "2026-03-02 10:00:00", 2.0),
                           (3, 2, "2026-03-02 11:00:00", 3.0), (4, 1, "2026-03-03 00:00:00", 4.0)])
    files.readings_append(r, out)
    df = files.readings_table_scan(spark, out, [1, 2], "2026-03-02 00:00:00", "2026-03-02 10:30:00")
    assert sorted(x.reading_id for x in df.collect()) == [2]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(day" in plan and "GreaterThanOrEqual(ts" in plan and "In(sensor_id" in plan


def test_session_helpers(spark):
    from sensorlake.session import checkpoint_dir, shuffle_partitions_for, work_path

    assert shuffle_partitions_for(10**6) == 200
    assert shuffle_partitions_for(100 * 2**40) == 819200
    shared = checkpoint_dir(spark)
    assert shared in (spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir())
    a, b_ = work_path(spark, "x"), work_path(spark, "x")
    assert a != b_ and a.startswith(checkpoint_dir(spark))


def test_wide_csv_columns_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for file_id, text in ((1, "ts,temperature,humidity\n2026-03-08 02:30:00,18.00,75.00\n"), (2, "humidity,ts,temperature\n5.00,2026-03-01 10:00:00,90.00\n")):
        os.makedirs(f"{folder}/file_id={file_id}")
        with open(f"{folder}/file_id={file_id}/a.csv", "w") as f:
            f.write(text)
    got = sorted(tuple(r) for r in files.wide_csv_samples(spark, folder).collect())
    assert got == [(1, b.ts("2026-03-08 02:30:00"), 18.0, 75.0), (2, b.ts("2026-03-01 10:00:00"), 90.0, 5.0)]
