"""Small tables built in the tests, with the library's declared schemas."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorlake.schema import ASSETS, LOG_FILES, LOG_LINES, MAINTENANCE_EVENTS, PLANTS, READINGS, SENSORS, WIDE_SAMPLES


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def plants(spark, rows=((1, "Planta 1", None),)):
    return frame(spark, PLANTS, list(rows))


def assets(spark, rows=((1, 1, "Bomba 1", "BOMBA", None),)):
    return frame(spark, ASSETS, list(rows))


def sensors(spark, rows):
    """Rows of (sensor_id, asset_id, sensor_type, unit, min_value, max_value)."""
    return frame(spark, SENSORS, [(*r, None) for r in rows])


def readings(spark, rows):
    """Rows of (reading_id, sensor_id, ts text, value)."""
    return frame(spark, READINGS, [(rid, sid, ts(t) if isinstance(t, str) else t, v) for rid, sid, t, v in rows])


def events(spark, rows=()):
    return frame(spark, MAINTENANCE_EVENTS, list(rows))


def log_files(spark, rows):
    return frame(spark, LOG_FILES, list(rows))


def log_lines(spark, file_id: int, lines: list[bytes]):
    return frame(spark, LOG_LINES, [(file_id, i + 1, raw) for i, raw in enumerate(lines)])


def wide_samples(spark, rows):
    return frame(spark, WIDE_SAMPLES, list(rows))


# The 15-sample device log: counter, phosphorus, potassium, ph, humidity, pump.
GOLDEN_SAMPLES = [
    (1, 0, 0, "7.20", "45.0", 1),
    (2, 1, 0, "7.00", "25.0", 1),
    (3, 0, 1, "6.80", "75.0", 1),
    (4, 1, 1, "5.50", "40.0", 0),
    (5, 1, 1, "8.50", "50.0", 0),
    (6, 1, 1, "7.00", "55.0", 0),
    (7, 0, 0, "7.20", "45.0", 1),
    (8, 1, 0, "7.00", "25.0", 1),
    (9, 0, 1, "6.80", "75.0", 1),
    (10, 1, 1, "5.50", "40.0", 0),
    (11, 1, 1, "8.50", "50.0", 0),
    (12, 1, 1, "7.00", "55.0", 0),
    (13, 0, 0, "7.20", "45.0", 1),
    (14, 1, 0, "7.00", "25.0", 1),
    (15, 0, 1, "6.80", "75.0", 1),
]

# Temperatures saved for those samples (they include random jitter).
GOLDEN_TEMPERATURES = [23.58, 18.00, 35.82, 18.00, 32.37, 27.24, 24.41, 18.00, 37.27, 18.00, 30.62, 26.65, 23.22, 18.00, 35.94]

GOLDEN_START = ts("2025-10-01 21:17:02")
GOLDEN_AS_OF = "2025-10-01 21:47:02"


def golden_log_bytes() -> list[bytes]:
    """The raw log: a header and 15 samples with CRLF endings, no final newline."""
    text = ["#contador,fosforo,potassio,ph,umidade,bomba"] + [",".join(str(x) for x in s) for s in GOLDEN_SAMPLES]
    return [(line + "\r").encode() for line in text[:-1]] + [text[-1].encode()]


def golden_readings(spark, aux_type: str = "UMIDADE"):
    """Sensor 1 holds the saved temperatures, sensor 2 the humidity, numbered 1 to 30."""
    rows = []
    for i, (sample, temp) in enumerate(zip(GOLDEN_SAMPLES, GOLDEN_TEMPERATURES)):
        at = GOLDEN_START + timedelta(seconds=120 * i)
        rows.append((2 * i + 1, 1, at, temp))
        rows.append((2 * i + 2, 2, at, float(sample[4])))
    unit = "PCT" if aux_type == "UMIDADE" else "MM_S"
    dims = sensors(spark, [(1, 1, "TEMPERATURA", "C", None, None), (2, 1, aux_type, unit, None, None)])
    return readings(spark, rows), dims
