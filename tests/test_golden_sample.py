"""The 15-sample device log and its two saved outputs, through every operator family."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import ingest, monitor, readings as rd, reports, series
from sensorlake.plans import jobs

import builders as b


@pytest.fixture(scope="module")
def golden(spark):
    r, s = b.golden_readings(spark)
    return r, s, b.assets(spark), b.plants(spark)


def test_ingest_gives_saved_timestamps_and_humidity(spark):
    files = b.log_files(spark, [(1, "log.csv", "serial", 1, 1, 2, None, b.ts(b.GOLDEN_AS_OF))])
    lines = b.log_lines(spark, 1, b.golden_log_bytes())
    samples = ingest.serial_samples(lines, files).orderBy("sample_no").collect()
    assert [s.sample_no for s in samples] == list(range(15))
    assert [s.ts for s in samples] == [b.GOLDEN_START + timedelta(seconds=120 * i) for i in range(15)]
    assert [s.humidity for s in samples] == [float(x[4]) for x in b.GOLDEN_SAMPLES]
    no_jitter = {1: 23.3, 2: 18.0, 3: 36.7, 4: 18.0, 5: 31.0, 6: 27.5}
    assert [s.temperature for s in samples] == [no_jitter[(i % 6) + 1] for i in range(15)]


def test_saved_temperatures_lie_within_the_jitter_bounds(spark):
    files = b.log_files(spark, [(1, "log.csv", "serial", 1, 1, 2, 120, b.ts(b.GOLDEN_AS_OF))])
    lines = b.log_lines(spark, 1, b.golden_log_bytes())
    parsed = ingest.parsed_serial_lines(lines)
    for seed in (1, 42):
        got = [r.temperature for r in ingest.derived_temperature_jitter(parsed, seed).orderBy("line_no").collect()]
        for value, (_, _, _, ph, hum, _) in zip(got, b.GOLDEN_SAMPLES):
            base = 25 + (float(hum) - 50) / 2 + (float(ph) - 7) * 4
            assert max(18.0, min(90.0, base - 1)) - 0.01 <= value <= max(18.0, min(90.0, base + 1.5)) + 0.01
    for saved, (_, _, _, ph, hum, _) in zip(b.GOLDEN_TEMPERATURES, b.GOLDEN_SAMPLES):
        base = 25 + (float(hum) - 50) / 2 + (float(ph) - 7) * 4
        assert max(18.0, min(90.0, base - 1)) - 0.01 <= saved <= max(18.0, min(90.0, base + 1.5)) + 0.01


def test_counts_and_time_range(spark, golden):
    r, s, a, p = golden
    counts = {x.table_name: x.n for x in reports.table_counts(
        {"plants": p, "assets": a, "sensors": s, "readings": r, "maintenance_events": b.events(spark)}
    ).collect()}
    assert counts == {"plants": 1, "assets": 1, "sensors": 2, "readings": 30, "maintenance_events": 0}
    first, last = reports.time_range(r, s).first()
    assert (first, last) == (b.ts("2025-10-01 21:17:02"), b.ts("2025-10-01 21:45:02"))


def test_hourly_and_summary_views(spark, golden):
    r, s, a, _ = golden
    hourly = reports.hourly_asset_mean(r, s, a).collect()
    assert len(hourly) == 1
    assert (hourly[0].asset_id, hourly[0].day, hourly[0].hour) == (1, date(2025, 10, 1), 21)
    assert hourly[0].mean_value == pytest.approx(1112.12 / 30)
    view = reports.asset_summary_view(r, s, a).orderBy("period").collect()
    assert len(view) == 15 and view[0].mean_value == pytest.approx(34.29)
    assert reports.asset_summary_view(r, s, a, grain="day").count() == 1


def test_catalog_type_counts_and_windows(spark, golden):
    r, s, a, _ = golden
    assert reports.sensor_catalog(s, a).first().sensor_types == "TEMPERATURA, UMIDADE"
    assert {x.sensor_type: x.n for x in reports.readings_by_type(r, s).collect()} == {"TEMPERATURA": 15, "UMIDADE": 15}
    assert reports.readings_last_24h_clock(r, s, b.GOLDEN_AS_OF).count() == 30
    assert reports.readings_last_24h_of_data(r, s).count() == 30
    enriched = rd.enrich_readings(r, s, a)
    assert reports.readings_between(enriched, "2025-07-01 08:00:00", "2025-07-01 12:00:00").count() == 0


def test_top_assets_by_vibration(spark):
    r, s = b.golden_readings(spark)
    assert reports.top_assets_by_vibration(reports.last_day_vibration(r, s), b.assets(spark)).count() == 0
    r, s = b.golden_readings(spark, aux_type="VIBRACAO")
    top = reports.top_assets_by_vibration(reports.last_day_vibration(r, s), b.assets(spark)).collect()
    assert [(t.asset_id, round(t.mean_vibration, 6)) for t in top] == [(1, round(725 / 15, 6))]


def test_latest_per_sensor_and_moving_average(spark, golden):
    r, s, _, _ = golden
    latest = reports.latest_per_sensor(r, s).collect()
    assert len(latest) == 10
    assert min(x.ts for x in latest) == b.ts("2025-10-01 21:37:02")
    assert max(x.ts for x in latest) == b.ts("2025-10-01 21:45:02")
    moving = [round(x.moving_avg, 3) for x in reports.moving_average(r, s, sensor_id=1, n=20).orderBy("position").collect()]
    assert moving[:6] == [23.58, 20.79, 25.8, 23.85, 25.554, 26.286]
    assert moving[-1] == 26.886 and len(moving) == 15


def test_limits_and_anomalies(spark, golden):
    r, s, _, _ = golden
    assert rd.anomalies(r, reports.set_sensor_limits(s, "TEMPERATURA", 72.0)).count() == 0
    ids = sorted(x.reading_id for x in rd.anomalies(r, reports.set_sensor_limits(s, "TEMPERATURA", 35.0)).collect())
    assert ids == [5, 17, 29]
    cleared = reports.set_sensor_limits(reports.set_sensor_limits(s, "TEMPERATURA", 35.0), "TEMPERATURA", None)
    assert rd.anomalies(r, cleared).count() == 0


def test_monitor_numbers(spark, golden):
    r, s, _, _ = golden
    minutes = series.pair_minutes(r, s)
    k = monitor.window_kpis(minutes).first()
    assert (k.n_minutes, k.n_alerts) == (15, 5)
    assert k.mean_temp == pytest.approx(25.808) and k.mean_aux == pytest.approx(725 / 15)
    rng = monitor.window_range(minutes).first()
    assert (rng.min_temp, rng.max_temp) == (18.0, 37.27)
    alerts = [x.minute.strftime("%H:%M") for x in monitor.alert_minutes(minutes).orderBy("minute").collect()]
    assert alerts == ["21:21", "21:25", "21:33", "21:37", "21:45"]


def test_forecast_job_on_the_sample(spark, golden, tmp_path):
    r, s, _, _ = golden
    result = jobs.forecast_train(spark, r, s, trees=20, metrics_path=str(tmp_path / "m"), tail_path=str(tmp_path / "t"))
    m = result.metrics.first()
    assert (m.model, m.metric, m.aux_sensor_id, m.aux_label, m.n_train, m.n_eval) == (
        "RandomForestRegressor", "MAE", 2, "VIBRACAO", 10, 4
    )
    assert m.value >= 0
    record = spark.read.json(str(tmp_path / "m")).first()
    assert record.model == "RandomForestRegressor" and record.aux_sensor_id == 2
    tail = spark.read.parquet(str(tmp_path / "t")).orderBy("position").collect()
    assert [t.position for t in tail] == [0, 1, 2, 3]
    assert [t.actual for t in tail] == [26.65, 23.22, 18.0, 35.94]


def test_monitor_refresh_job(spark, golden, tmp_path):
    r, s, _, _ = golden
    view = jobs.monitor_refresh(spark, r, s, b.GOLDEN_AS_OF, minutes=180)
    k = view.kpis.first()
    assert (k.n_minutes, k.n_alerts, k.min_temp, k.max_temp, k.threshold) == (15, 5, 18.0, 37.27, 28.0)
    assert view.alerts.count() == 5 and view.series.count() == 15
    assert view.histogram.agg(F.sum("n")).first()[0] == 15
    panel = view.model.first()
    assert (panel.model, panel.metric, panel.value, panel.trained) == ("-", "MAE", 0.0, False)
