"""Incidents, limits and forecasts on made-up histories with known answers."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import upkeep
from sensorlake.plans import jobs
from sensorlake.sources.files import metrics_scan

import builders as b


def test_incidents_end_at_cool_minutes_and_long_gaps(spark):
    at = lambda minute: datetime(2026, 3, 1) + timedelta(minutes=minute)
    temps = [(0, 29.0), (1, None), (2, 31.0), (3, 28.0), (4, 30.0), (184, 30.5), (365, 29.0), (366, 20.0)]
    minutes = spark.createDataFrame([(1, at(m), t, 1.0) for m, t in temps], "asset_id long, minute timestamp_ntz, temp double, aux double")
    # Two events at the very start of the second incident, keyed in any order, and none after the third.
    events = b.events(spark, [(9, 1, at(4), "REPARO", None, None), (8, 1, at(4), "FALHA", 1.0, None), (7, 1, at(3), "unknown", 1.0, None)])
    got = sorted(tuple(r)[1:] for r in upkeep.alert_incidents(minutes, events, b.assets(spark)).collect())
    assert got == [(at(0), at(2), 2, 31.0, 8, "FALHA", at(4)), (at(4), at(184), 2, 30.5, 8, "FALHA", at(4)), (at(365), at(365), 1, 29.0, None, None, None)]


def test_filled_limits_leave_their_share_outside(spark):
    draw = random.Random(5)
    values = {1: [round(draw.gauss(50, 9), 2) for _ in range(5000)], 2: [1.0] * 300 + [2.0], 3: []}
    rows = [(i, s, "2026-03-01 10:00:00", v) for i, (s, v) in enumerate((s, v) for s, own in values.items() for v in [*own, None, 5000.0])]
    sensors = b.sensors(spark, [(s, 1, "TEMPERATURA", "C", None, None) for s in values] + [(4, 1, "TEMPERATURA", "C", 9.0, 3.0)])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.sensor_id: r for r in jobs.sensor_limits_from_history(b.readings(spark, rows), sensors, f"{out}/sensors").collect()}
    for sensor in (1, 2):
        own, n = values[sensor], len(values[sensor])
        for limit, beyond in ((got[sensor].min_value, lambda v, x: v < x), (got[sensor].max_value, lambda v, x: v > x)):
            assert limit in own and sum(beyond(v, limit) for v in own) / n <= 0.011 and sum(beyond(v, limit) or v == limit for v in own) / n >= 0.009
        assert got[sensor].n == n and got[sensor].min_filled and got[sensor].max_filled
    assert [tuple(got[s])[1:] for s in (3, 4)] == [(None, None, False, False, 0), (9.0, 3.0, False, False, 0)]
    assert spark.read.parquet(f"{out}/sensors").columns == sensors.columns


def test_warnings_come_from_the_saved_model(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sensors = b.sensors(spark, [(s, s % 2, "TEMPERATURA" if s < 3 else "VIBRACAO", "C", None, None) for s in (1, 2, 3, 4)])
    rows = [(s, datetime(2026, 3, 1, 8, i), (20.0 if s % 2 else 35.0) if s < 3 else 1.0) for i in range(30) for s in (1, 2, 3, 4)]
    readings = b.readings(spark, [(i, *r) for i, r in enumerate(rows)])
    jobs.save_fleet_forecast(spark, readings, sensors, f"{out}/model", trees=5)
    got = sorted(map(tuple, jobs.next_temperature_warnings(spark, readings, sensors, f"{out}/model").collect()))
    newest = datetime(2026, 3, 1, 8, 29)
    assert got == [(0, newest, 35.0, 1.0, 35.0, True), (1, newest, 20.0, 1.0, 20.0, False)]
    with pytest.raises(ValueError):
        jobs.save_fleet_forecast(spark, readings.limit(0), sensors, f"{out}/none", trees=5)


def test_failures_after_strong_vibration_are_foreseen(spark):
    draw, out = random.Random(7), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assets = b.assets(spark, [(a, 1, f"Bomba {a}", "BOMBA", None) for a in range(60)])
    sensors = b.sensors(spark, [(a, a, "VIBRACAO", "MM_S", None, None) for a in range(60)])
    readings, events = [], []
    for day in range(1, 28):
        for asset in range(60):
            vibration = draw.uniform(0, 10)
            readings.append((len(readings), asset, datetime(2026, 3, day, 12), vibration))
            if vibration > 6:
                events.append((len(events), asset, datetime(2026, 3, day, 9) + timedelta(days=1), "FALHA", 3.0, None))
    tables = (b.readings(spark, readings), sensors, assets, b.events(spark, events))
    rated = jobs.failure_risk_train(spark, *tables, "2026-03-01", "2026-03-20", "2026-03-27", out, trees=30).collect()
    failed, fine = ([r.risk for r in rated if r.failed == kind] for kind in (True, False))
    assert len(failed) + len(fine) == 7 * 60 and all(0 <= r.risk <= 1 for r in rated)
    assert sum(x > y for x in failed for y in fine) / (len(failed) * len(fine)) >= 0.95
    assert metrics_scan(spark, f"{out}/metrics").first().metric == "MSE"
    none = jobs.failure_risk_train(spark, *tables[:3], tables[3].limit(0), "2026-03-01", "2026-03-20", "2026-03-27", f"{out}/none", trees=5)
    assert none.agg(F.min("risk"), F.max("risk")).first() == (0.0, 0.0)
