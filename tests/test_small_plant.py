"""Every figure of a plant small enough to work out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sensorlake.plans import queries as q

import builders as b
from conftest import assert_same_rows

EVE = "2026-03-28 23:00"


@pytest.fixture(scope="module")
def plant(spark, tmp_path_factory):
    """Two machines with three sensors. Readings 6 and 7 and events 3 and 4 break a rule."""
    root = str(tmp_path_factory.mktemp("plant"))
    readings = [
        (1, 1, f"{EVE}:10", 30.0), (2, 1, f"{EVE}:50", 27.0), (3, 2, f"{EVE}:20", 4.0), (4, 1, "2026-03-28 23:01:00", 60.0),
        (5, 3, "2026-03-27 08:00:00", 5.0), (6, 3, "2026-03-27 08:00:01", 9999.0), (7, 9, "2026-03-28 10:00:00", 1.0),
    ]
    events = [
        (1, 1, b.ts(f"{EVE}:40"), "FALHA", 2.5, "parou"), (2, 1, b.ts("2026-03-27 00:00:00"), "REPARO", None, None),
        (3, 1, b.ts("2026-03-27 00:00:00"), "falha", 1.0, None), (4, 2, b.ts("2026-03-27 08:00:00"), "FALHA", 6.0, None),
    ]
    wide = [(7, 1, "2026-03-01 10:00:00", "20,5", "nan"), (7, 1, "2026-03-01 10:00:00", "20,5", "nan")]
    tables = {
        "plants": b.plants(spark), "assets": b.assets(spark, [(1, 1, "Bomba 1", "BOMBA", None), (2, 1, "Motor 2", "MOTOR", None)]),
        "sensors": b.sensors(spark, [(1, 1, "TEMPERATURA", "C", None, 50.0), (2, 1, "VIBRACAO", "MM_S", None, None), (3, 2, "TEMPERATURA", "C", 10.0, None)]),
        "readings": b.readings(spark, readings), "maintenance_events": b.events(spark, events), "wide_samples": b.wide_samples(spark, wide),
        "log_files": b.log_files(spark, [(7, "w.csv", "wide", 1, 1, 2, 120, datetime(2026, 3, 1))]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


PUMP, ENGINE = (1, "Bomba 1"), (2, "Motor 2")
AT = {1: b.ts(f"{EVE}:10"), 2: b.ts(f"{EVE}:50"), 3: b.ts(f"{EVE}:20"), 4: b.ts("2026-03-28 23:01:00"), 5: b.ts("2026-03-27 08:00:00")}
FAILED, START, NOW = b.ts(f"{EVE}:40"), b.ts("2026-03-01 00:00:00"), b.ts("2026-03-29 00:00:00")
ELEVEN = b.ts(f"{EVE}:00")
EXPECTED = {
    "enriched_readings": [
        (1, 1, *PUMP, "TEMPERATURA", AT[1], 30.0), (2, 1, *PUMP, "TEMPERATURA", AT[2], 27.0), (3, 2, *PUMP, "VIBRACAO", AT[3], 4.0),
        (4, 1, *PUMP, "TEMPERATURA", AT[4], 60.0), (5, 3, *ENGINE, "TEMPERATURA", AT[5], 5.0),
    ],
    "latest_readings": [
        (4, "Bomba 1", "TEMPERATURA", AT[4], 60.0), (2, "Bomba 1", "TEMPERATURA", AT[2], 27.0), (3, "Bomba 1", "VIBRACAO", AT[3], 4.0),
        (1, "Bomba 1", "TEMPERATURA", AT[1], 30.0), (5, "Motor 2", "TEMPERATURA", AT[5], 5.0),
    ],
    "latest_anomalies": [(4, 1, "TEMPERATURA", AT[4], 60.0), (5, 3, "TEMPERATURA", AT[5], 5.0)],
    # The summary view groups by the whole second.
    "asset_summary_head": [(1, AT[1], 23, 30.0), (1, AT[3], 23, 4.0), (1, AT[2], 23, 27.0), (1, AT[4], 23, 60.0)],
    "wide_unpivot": [(7, 1, "temperature", 1, b.ts("2026-03-01 10:00:00"), 20.5), (7, 1, "humidity", 2, b.ts("2026-03-01 10:00:00"), None)],
    "maintenance_summary": [(1, "FALHA", 2, 1), (1, "REPARO", None, 1)],
    # After the failure come 27 and 60 degrees.
    "maintenance_event_context": [
        (1, 1, "FALHA", FAILED, 30.0, 43.5, 4.0, None, 0), (2, 1, "REPARO", b.ts("2026-03-27 00:00:00"), None, None, None, None, 0),
    ],
    "asset_health_report": [(*PUMP, 4, AT[4], 60.0, 1, 1, FAILED), (*ENGINE, 0, AT[5], 5.0, 1, 0, None)],
    # Minute means of 28.5 and 60 degrees; a bin is a twentieth of their distance.
    "fleet_monitor_panels": [
        (1, "temperature", 1, ELEVEN, 28.5, None, None, None), (1, "temperature", 2, AT[4], 60.0, None, None, None),
        (1, "aux", 1, ELEVEN, 4.0, None, None, None), (1, "alerts", 1, ELEVEN, 28.5, None, None, None), (1, "alerts", 2, AT[4], 60.0, None, None, None),
        (1, "histogram", 1, None, None, 28.5, 30.075, 1), (1, "histogram", 20, None, None, 58.425, 60.0, 1),
    ],
    "fleet_monitor_refresh": [(1, 2, 44.25, 4.0, 2, 28.5, 60.0)],
    "alert_incidents": [(1, ELEVEN, AT[4], 2, 60.0, 1, "FALHA", FAILED)],
    "sensor_outages": [(1, START, AT[1], False), (2, START, AT[3], False), (3, START, AT[5], False), (3, AT[5], NOW, True)],
    "plant_daily_report": [
        (1, date(2026, 3, 27), "Planta 1", 1, 5.0, None, 1, 0), (1, date(2026, 3, 28), "Planta 1", 1, 39.0, 4.0, 1, 1),
        (1, None, "Planta 1", 2, 30.5, 4.0, 2, 1), (None, None, None, 2, 30.5, 4.0, 2, 1),
    ],
    "sensor_limits_from_history": [(1, 27.0, 50.0, True, False, 3), (2, 4.0, 4.0, True, True, 1), (3, 10.0, 5.0, False, True, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_figures_worked_out_by_hand(spark, plant, name):
    assert_same_rows(getattr(q, name)(spark, plant), EXPECTED[name])
