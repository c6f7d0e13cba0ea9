"""The plant's reporting queries: counts, recent readings, hourly means, rankings.

Each function takes DataFrames and parameters and returns a DataFrame.
Top-n reports sort with a unique tie-break (reading_id, or the group key)
so their result is deterministic; Spark plans ``orderBy(...).limit(n)`` as
a per-partition top-n followed by a final merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import EXACT, EXACT_TOTAL, exact_mean, exact_mean_of
from sensorlake.functions.ordering import ROWS_PER_TASK, numbered, positions
from sensorlake.functions.time import clock, floor_day, floor_hour, floor_minute, floor_second, floor_to, minutes_interval, ntz_literal
from sensorlake.operators.readings import (
    ANOMALIES_SQL,
    ENRICHED_READINGS_SQL,
    LOADABLE_READINGS_SQL,
    anomalies,
    enrich_readings,
    loadable_readings,
    valid_values,
)
from sensorlake.schema import EVENT_TYPES, SCHEMA_TABLES


def newest_first() -> tuple:
    """Sort order newest first; equal ts go to the higher reading_id."""
    return (F.desc("ts"), F.desc("reading_id"))


def oldest_first() -> tuple:
    return (F.asc("ts"), F.asc("reading_id"))


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n FROM {t}" for t in SCHEMA_TABLES
)

TIME_RANGE_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM loadable
"""

READINGS_LAST_24H_OF_DATA_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT reading_id, sensor_id, ts, value FROM loadable
WHERE ts >= (SELECT MAX(ts) FROM loadable) - INTERVAL 24 HOUR
ORDER BY ts DESC, reading_id DESC LIMIT 50
"""

HOURLY_ASSET_MEAN_SQL = f"""
WITH enriched AS ({ENRICHED_READINGS_SQL})
SELECT asset_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) AS DOUBLE) / COUNT(value) AS mean_value
FROM enriched GROUP BY 1, 2, 3
"""

ASSET_SUMMARY_VIEW_SQL = f"""
WITH enriched AS ({ENRICHED_READINGS_SQL})
SELECT asset_id, date_trunc('second', ts) AS period, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) AS DOUBLE) / COUNT(value) AS mean_value
FROM enriched GROUP BY 1, 2, 3
"""

ASSET_SUMMARY_HEAD_SQL = f"""
SELECT * FROM ({ASSET_SUMMARY_VIEW_SQL}) WHERE asset_id = 1 ORDER BY period, hour LIMIT 24
"""

LAST_DAY_VIBRATION_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT l.reading_id, l.sensor_id, s.asset_id, l.ts, l.value
FROM loadable l JOIN sensors s ON s.sensor_id = l.sensor_id AND s.sensor_type = 'VIBRACAO'
WHERE CAST(l.ts AS DATE) = (SELECT CAST(MAX(ts) AS DATE) FROM loadable)
"""

TOP_ASSETS_BY_VIBRATION_SQL = f"""
SELECT v.asset_id, a.name, CAST(SUM(CAST(v.value AS DECIMAL(18,15))) AS DOUBLE) / COUNT(v.value) AS mean_vibration
FROM ({LAST_DAY_VIBRATION_SQL}) v JOIN assets a ON a.asset_id = v.asset_id
GROUP BY v.asset_id, a.name ORDER BY mean_vibration DESC, v.asset_id LIMIT 3
"""

SENSOR_CATALOG_SQL = """
SELECT a.asset_id, a.name, string_agg(s.sensor_type, ', ' ORDER BY s.sensor_type) AS sensor_types
FROM sensors s JOIN assets a ON a.asset_id = s.asset_id
GROUP BY a.asset_id, a.name
"""

READINGS_BY_TYPE_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT s.sensor_type, COUNT(*) AS n FROM loadable l JOIN sensors s ON s.sensor_id = l.sensor_id
GROUP BY s.sensor_type
"""

LATEST_PER_SENSOR_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL}),
ranked AS (SELECT sensor_id, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) AS INTEGER) AS rank,
                  reading_id, ts, value FROM loadable)
SELECT * FROM ranked WHERE rank <= 5
"""

MOVING_AVERAGE_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL}),
ordered AS (
  SELECT CAST(row_number() OVER w AS INTEGER) AS position, reading_id, ts, value,
         CAST(SUM(CAST(value AS DECIMAL(18,15))) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE)
           / COUNT(value) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
  FROM loadable WHERE sensor_id = 1
  WINDOW w AS (ORDER BY ts, reading_id))
SELECT * FROM ordered WHERE position <= 20
"""

FLEET_MOVING_AVERAGE_SQL = f"""
WITH loadable AS ({LOADABLE_READINGS_SQL})
SELECT reading_id, sensor_id, ts, value,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) OVER w AS DOUBLE) / COUNT(value) OVER w AS moving_avg
FROM loadable
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

LATEST_ANOMALIES_SQL = f"""
SELECT * FROM ({ANOMALIES_SQL}) ORDER BY ts DESC, reading_id DESC LIMIT 20
"""

READINGS_BETWEEN_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, reading_id) AS position, reading_id, asset_name, sensor_type, ts, value
FROM ({ENRICHED_READINGS_SQL})
WHERE ts BETWEEN TIMESTAMP '2026-03-10 08:00:00' AND TIMESTAMP '2026-03-10 12:00:00'
"""

READINGS_LAST_24H_CLOCK_SQL = f"""
SELECT reading_id, sensor_id, ts, value FROM ({LOADABLE_READINGS_SQL})
WHERE ts >= TIMESTAMP '2026-03-29 00:00:00' - INTERVAL 24 HOUR
"""

LATEST_READINGS_24H_SQL = f"""
SELECT * FROM ({READINGS_LAST_24H_CLOCK_SQL}) ORDER BY ts DESC, reading_id DESC LIMIT 50
"""

LATEST_READINGS_SQL = f"""
SELECT reading_id, asset_name, sensor_type, ts, value FROM ({ENRICHED_READINGS_SQL})
ORDER BY ts DESC, reading_id DESC LIMIT 10
"""

SENSOR_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY ts, reading_id) AS position, reading_id, ts, value
FROM ({LOADABLE_READINGS_SQL}) WHERE sensor_id = 1
"""

RECENT_READINGS_SQL = f"""
SELECT reading_id, sensor_id, ts, value FROM ({LOADABLE_READINGS_SQL})
WHERE sensor_id IN (1, 2) AND ts >= TIMESTAMP '2026-03-29 00:00:00' - INTERVAL 180 MINUTE
"""

SENSOR_LIMITS_UPDATE_SQL = """
SELECT sensor_id, asset_id, sensor_type, unit, min_value,
       CASE WHEN sensor_type = 'TEMPERATURA' THEN 72.0 ELSE max_value END AS max_value, calibrated_at
FROM sensors
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each schema table, faulty and repeated rows included."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n") for t in SCHEMA_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_range(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """First and last timestamp of loadable readings; NULLs when there are none."""
    return loadable_readings(readings, sensors).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def readings_last_24h_of_data(readings: DataFrame, sensors: DataFrame, hours: int = 24, n: int = 50) -> DataFrame:
    """The n newest loadable readings within ``hours`` of the newest one.

    The newest timestamp is an uncorrelated scalar subquery, run once.
    """
    loadable = loadable_readings(readings, sensors)
    newest = loadable.select(F.max("ts")).scalar()
    lower = newest - F.make_dt_interval(F.lit(0), F.lit(hours))
    return loadable.where(F.col("ts") >= lower).orderBy(*newest_first()).limit(n)


def _asset_mean(readings: DataFrame, sensors: DataFrame, assets: DataFrame, period, pre_aggregate: bool = True) -> DataFrame:
    """Mean of each asset's loadable readings per (period, hour of ts).

    With ``pre_aggregate`` (coarse periods) readings are first summed per
    sensor and group, which map-side partial aggregation shrinks to one row
    per sensor and group, then joined to the sensor and asset dimensions
    and combined per asset. For fine periods (a second) that first
    aggregation would not shrink anything, so readings join the dimensions
    first and are aggregated once.
    """
    dims = sensors.select("sensor_id", "asset_id").join(assets.select("asset_id"), "asset_id", "left_semi")
    if not pre_aggregate:
        return (
            valid_values(readings)
            .join(dims, "sensor_id")
            .groupBy("asset_id", period.alias("period"), F.hour("ts").alias("hour"))
            .agg(exact_mean("value").alias("mean_value"))
        )
    per_sensor = valid_values(readings).groupBy(
        "sensor_id", period.alias("period"), F.hour("ts").alias("hour")
    ).agg(F.sum(F.col("value").cast(EXACT)).alias("total"), F.count("value").alias("n"))
    return (
        per_sensor.join(dims, "sensor_id")
        .groupBy("asset_id", "period", "hour")
        .agg(exact_mean_of(F.sum("total"), F.sum("n")).alias("mean_value"))
    )


def hourly_asset_mean(readings: DataFrame, sensors: DataFrame, assets: DataFrame) -> DataFrame:
    """Mean of every asset's readings per calendar day and hour, mixing sensor types."""
    out = _asset_mean(readings, sensors, assets, F.to_date("ts"))
    return out.select("asset_id", F.col("period").alias("day"), "hour", "mean_value")


def asset_summary_view(readings: DataFrame, sensors: DataFrame, assets: DataFrame, grain: str = "second") -> DataFrame:
    """The asset summary view: labelled hourly, it groups by ts cut to ``grain``.

    ``grain='second'`` reproduces the view as defined; ``grain='day'`` gives
    one row per asset, day and hour.
    """
    if grain not in ("second", "day"):
        raise ValueError("grain must be 'second' or 'day'")
    period = floor_second("ts") if grain == "second" else floor_day("ts")
    out = _asset_mean(readings, sensors, assets, period, pre_aggregate=grain != "second")
    return out.select("asset_id", "period", "hour", "mean_value")


def asset_summary_head(summary: DataFrame, asset_id: int = 1, n: int = 24) -> DataFrame:
    """One asset's n earliest rows of the summary view."""
    return summary.where(F.col("asset_id") == F.lit(asset_id)).orderBy("period", "hour").limit(n)


def last_day_vibration(readings: DataFrame, sensors: DataFrame, sensor_type: str = "VIBRACAO") -> DataFrame:
    """Loadable readings of ``sensor_type`` on the calendar day of the newest loadable reading.

    The day comes from all loadable readings, whatever their type, so the
    result is empty when no vibration was read that day.
    """
    loadable = loadable_readings(readings, sensors)
    last_day = loadable.select(F.to_date(F.max("ts"))).scalar()
    typed = sensors.where(F.col("sensor_type") == F.lit(sensor_type)).select("sensor_id", "asset_id")
    day_start = last_day.cast("timestamp_ntz")
    on_day = (F.col("ts") >= day_start) & (F.col("ts") < day_start + F.make_dt_interval(F.lit(1)))
    return (
        valid_values(readings)
        .where(on_day)
        .join(typed, "sensor_id")
        .select("reading_id", "sensor_id", "asset_id", "ts", "value")
    )


def top_assets_by_vibration(last_day: DataFrame, assets: DataFrame, k: int = 3) -> DataFrame:
    """The k assets with the highest mean vibration; ties go to the lower asset_id."""
    return (
        last_day.groupBy("asset_id")
        .agg(exact_mean("value").alias("mean_vibration"))
        .join(assets.select("asset_id", "name"), "asset_id")
        .orderBy(F.desc("mean_vibration"), F.asc("asset_id"))
        .limit(k)
        .select("asset_id", "name", "mean_vibration")
    )


def sensor_catalog(sensors: DataFrame, assets: DataFrame) -> DataFrame:
    """Each asset's sensor types, sorted by code point and joined by ', '.

    Repeats are kept and NULL types left out; an asset whose sensors all
    lack a type gets NULL. Sensors are first counted per (asset, type), so
    the per-asset aggregate holds one entry per distinct type however many
    sensors an asset carries; the repeats are restored when the text is built.
    """
    per_type = sensors.where(F.col("sensor_type").isNotNull()).groupBy("asset_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    typed = (
        sensors.select("asset_id")
        .distinct()
        .join(per_type, "asset_id", "left")
        .groupBy("asset_id")
        .agg(F.array_sort(F.collect_list(F.struct("sensor_type", "n"))).alias("types"))
    )
    listed = F.flatten(F.transform("types", lambda t: F.array_repeat(t["sensor_type"], t["n"].cast("int"))))
    return (
        typed.join(assets.select("asset_id", "name"), "asset_id")
        .select("asset_id", "name", F.when(F.size("types") > 0, F.array_join(listed, ", ")).alias("sensor_types"))
    )


def readings_by_type(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count of loadable readings per stored sensor type (NULL is its own group).

    Counted per sensor first, so only one row per sensor meets the join.
    """
    per_sensor = valid_values(readings).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sensor.join(sensors.select("sensor_id", "sensor_type"), "sensor_id").groupBy("sensor_type").agg(
        F.sum("n").alias("n")
    )


def latest_per_sensor(readings: DataFrame, sensors: DataFrame, n: int = 5) -> DataFrame:
    """The n newest loadable readings of every sensor, rank 1 for the newest.

    A rank filter over a window lets Spark apply the limit per partition
    before the shuffle, so a busy sensor ships at most n rows per task.
    """
    w = Window.partitionBy("sensor_id").orderBy(*newest_first())
    return (
        loadable_readings(readings, sensors)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select("sensor_id", "rank", "reading_id", "ts", "value")
    )


def _moving_mean(window: Window) -> F.Column:
    return exact_mean_of(F.sum(F.col("value").cast(EXACT)).over(window), F.count("value").over(window))


def moving_average(readings: DataFrame, sensors: DataFrame, sensor_id: int = 1, size: int = 5, n: int = 20) -> DataFrame:
    """Moving average over ``size`` readings of one sensor's first n readings.

    The first n rows' averages depend only on those rows, so the top n are
    taken first and the window runs over n rows.
    """
    first = (
        loadable_readings(readings, sensors)
        .where(F.col("sensor_id") == F.lit(sensor_id))
        .orderBy(*oldest_first())
        .limit(n)
    )
    order = Window.orderBy(*oldest_first())
    frame = order.rowsBetween(-(size - 1), 0)
    return first.select(
        F.row_number().over(order).alias("position"), "reading_id", "ts", "value", _moving_mean(frame).alias("moving_avg")
    )


def fleet_moving_average(readings: DataFrame, sensors: DataFrame, size: int = 5, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Moving average over ``size`` readings for every loadable reading of every sensor.

    A sensor can hold a large share of the table, so its window is not run
    in one task. Each sensor's readings are numbered and cut into blocks of
    ``rows_per_task``. The last size-1 readings of a block also open the next
    one, so every frame is whole within its block.
    """
    back = size - 1
    rows = loadable_readings(readings, sensors).select("reading_id", "sensor_id", "ts", "value")
    placed = numbered(rows, list(oldest_first()), ["sensor_id"], "_at", rows_per_task).withColumn("_at", F.col("_at") - F.lit(1))
    own = F.floor(F.col("_at") / F.lit(rows_per_task))
    opens_next = F.col("_at") % F.lit(rows_per_task) >= F.lit(rows_per_task - back)
    spread = placed.withColumn("_block", F.explode(F.when(opens_next, F.array(own, own + F.lit(1))).otherwise(F.array(own))))
    frame = Window.partitionBy("sensor_id", "_block").orderBy("_at").rowsBetween(-back, 0)
    averaged = spread.withColumn("moving_avg", _moving_mean(frame)).where(F.col("_block") == own)
    return averaged.select("reading_id", "sensor_id", "ts", "value", "moving_avg")


def latest_anomalies(readings: DataFrame, sensors: DataFrame, n: int = 20) -> DataFrame:
    """The n newest anomalies under the sensors' limits as given."""
    return anomalies(readings, sensors).orderBy(*newest_first()).limit(n)


def readings_between(enriched: DataFrame, start: str, end: str) -> DataFrame:
    """Enriched readings with start <= ts <= end, numbered oldest first.

    The filter is on raw ``ts`` with literals, so it reaches the Parquet
    scan; the numbering runs per minute bucket with offsets.
    """
    inside = enriched.where(F.col("ts").between(ntz_literal(start), ntz_literal(end)))
    numbered = positions(inside, oldest_first(), floor_minute("ts"))
    return numbered.select("position", "reading_id", "asset_name", "sensor_type", "ts", "value")


def readings_since(readings: DataFrame, sensors: DataFrame, as_of: str | None, minutes: int) -> DataFrame:
    """Loadable readings with ts >= as_of - minutes; there is no upper bound. None means now."""
    lower = clock(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return loadable_readings(readings.where(F.col("ts") >= lower), sensors)


def readings_last_24h_clock(readings: DataFrame, sensors: DataFrame, as_of: str | None = None) -> DataFrame:
    """The last-24-hours view, with ``as_of`` standing for the clock."""
    return readings_since(readings, sensors, as_of, 24 * 60)


def latest_readings_24h(readings: DataFrame, sensors: DataFrame, as_of: str | None = None, n: int = 50) -> DataFrame:
    return readings_last_24h_clock(readings, sensors, as_of).orderBy(*newest_first()).limit(n)


def latest_readings(readings: DataFrame, sensors: DataFrame, assets: DataFrame, n: int = 10) -> DataFrame:
    """The n newest enriched readings with asset name and sensor type."""
    return (
        enrich_readings(readings, sensors, assets)
        .orderBy(*newest_first())
        .limit(n)
        .select("reading_id", "asset_name", "sensor_type", "ts", "value")
    )


def sensor_history(readings: DataFrame, sensors: DataFrame, sensor_id: int = 1, grain: str = "hour") -> DataFrame:
    """One sensor's whole loadable history, numbered by ts then reading_id.

    The numbering is split into time buckets, so a sensor with a large
    share of the table is not sorted in a single task.
    """
    one = loadable_readings(readings.where(F.col("sensor_id") == F.lit(sensor_id)), sensors)
    numbered = positions(one, oldest_first(), floor_to("ts", grain))
    return numbered.select("position", "reading_id", "ts", "value")


def recent_readings(readings: DataFrame, sensors: DataFrame, sensor_ids=(1, 2), minutes: int = 180, as_of: str | None = None) -> DataFrame:
    """Loadable readings of the listed sensors in a trailing window before ``as_of``, or before now."""
    chosen = readings.where(F.col("sensor_id").isin(list(sensor_ids)))
    return readings_since(chosen, sensors, as_of, minutes)


def set_sensor_limits(sensors: DataFrame, sensor_type: str = "TEMPERATURA", max_value: float | None = 72.0) -> DataFrame:
    """Sensors with ``max_value`` set for every sensor of exactly ``sensor_type``.

    A NULL ``max_value`` clears those maxima; nothing else changes.
    """
    new_max = F.lit(max_value).cast("double")
    return sensors.withColumn(
        "max_value", F.when(F.col("sensor_type") == F.lit(sensor_type), new_max).otherwise(F.col("max_value"))
    )


# Maintenance events of known assets whose fields are valid.
LOADABLE_EVENTS_SQL = """
SELECT * FROM maintenance_events
WHERE asset_id IN (SELECT asset_id FROM assets) AND event_type IN ('INSPECAO', 'REPARO', 'FALHA')
  AND (severity IS NULL OR isnan(severity) OR severity BETWEEN 1 AND 5)
  AND (description IS NULL OR octet_length(encode(description)) <= 400)
"""

MAINTENANCE_SUMMARY_SQL = f"""
SELECT asset_id, event_type, CAST(floor(CASE WHEN NOT isnan(severity) THEN severity END) AS INTEGER) AS severity_band, COUNT(*) AS n
FROM ({LOADABLE_EVENTS_SQL}) GROUP BY ALL
"""

# Each loadable event beside the readings of its asset one day before and after.
MAINTENANCE_EVENT_CONTEXT_SQL = f"""
WITH e AS ({LOADABLE_EVENTS_SQL}),
r AS (SELECT s.asset_id, s.sensor_type, l.ts, CAST(l.value AS DECIMAL(18,15)) AS value,
             coalesce(l.value < s.min_value, false) OR coalesce(l.value > s.max_value, false) AS anomaly
      FROM ({LOADABLE_READINGS_SQL}) l JOIN sensors s ON s.sensor_id = l.sensor_id),
j AS (SELECT e.event_id, e.asset_id, e.event_type, e.ts, r.sensor_type, r.value, r.anomaly, r.ts < e.ts AS earlier, r.ts >= e.ts AS later
      FROM e LEFT JOIN r ON r.asset_id = e.asset_id AND r.ts >= e.ts - INTERVAL 24 HOUR AND r.ts < e.ts + INTERVAL 24 HOUR)
SELECT event_id, asset_id, event_type, ts,
       CAST(SUM(value) FILTER (WHERE sensor_type = 'TEMPERATURA' AND earlier) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_type = 'TEMPERATURA' AND earlier) AS temp_before,
       CAST(SUM(value) FILTER (WHERE sensor_type = 'TEMPERATURA' AND later) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_type = 'TEMPERATURA' AND later) AS temp_after,
       CAST(SUM(value) FILTER (WHERE sensor_type = 'VIBRACAO' AND earlier) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_type = 'VIBRACAO' AND earlier) AS vibration_before,
       CAST(SUM(value) FILTER (WHERE sensor_type = 'VIBRACAO' AND later) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_type = 'VIBRACAO' AND later) AS vibration_after,
       COUNT(*) FILTER (WHERE anomaly AND earlier) AS n_anomalies_before
FROM j GROUP BY event_id, asset_id, event_type, ts
"""

# The state of every asset, over the views readings_24h, asset_summary_hour, anomalies and loadable_events.
ASSET_HEALTH = """
SELECT a.asset_id, a.name AS asset_name, coalesce(r.n, 0) AS n_readings_24h, p.last_period, p.last_mean,
       coalesce(x.n, 0) AS n_anomalies, coalesce(f.n, 0) AS n_failures, f.last_failure
FROM assets a
LEFT JOIN (SELECT s.asset_id, COUNT(*) AS n FROM readings_24h v JOIN sensors s ON s.sensor_id = v.sensor_id GROUP BY s.asset_id) r
       ON r.asset_id = a.asset_id
LEFT JOIN (SELECT asset_id, MAX(period) AS last_period, max_by(mean_value, period) AS last_mean FROM asset_summary_hour GROUP BY asset_id) p
       ON p.asset_id = a.asset_id
LEFT JOIN (SELECT s.asset_id, COUNT(*) AS n FROM anomalies v JOIN sensors s ON s.sensor_id = v.sensor_id GROUP BY s.asset_id) x
       ON x.asset_id = a.asset_id
LEFT JOIN (SELECT asset_id, COUNT(*) AS n, MAX(ts) AS last_failure FROM loadable_events WHERE event_type = 'FALHA' GROUP BY asset_id) f
       ON f.asset_id = a.asset_id
"""

ASSET_HEALTH_REPORT_SQL = f"""
WITH readings_24h AS ({READINGS_LAST_24H_CLOCK_SQL}), asset_summary_hour AS ({ASSET_SUMMARY_VIEW_SQL}),
     anomalies AS ({ANOMALIES_SQL}), loadable_events AS ({LOADABLE_EVENTS_SQL})
{ASSET_HEALTH}
"""


def loadable_events(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Events of known assets with a valid type, a severity of 1 to 5 or none, and at most 400 bytes of description."""
    severity = F.when(~F.isnan("severity"), F.col("severity"))
    return (
        events.where(F.col("event_type").isin(*EVENT_TYPES))
        .where(severity.isNull() | severity.between(1, 5))
        .where(F.col("description").isNull() | (F.octet_length("description") <= 400))
        .join(assets.select("asset_id"), "asset_id", "left_semi")
    )


def maintenance_summary(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Loadable maintenance events per asset, type and whole severity; a missing severity is a band of its own."""
    severity = F.when(~F.isnan("severity"), F.col("severity"))
    return (
        loadable_events(events, assets)
        .groupBy("asset_id", "event_type", F.floor(severity).cast("int").alias("severity_band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def maintenance_event_context(events: DataFrame, assets: DataFrame, readings: DataFrame, sensors: DataFrame, hours: int = 24) -> DataFrame:
    """Each loadable event beside its asset's readings in the ``hours`` before and after it.

    Readings are summed per asset and hour. An event takes the sums of the
    whole hours in its periods, and single readings only from the three
    hours that the periods' ends cut, so a busy asset with many events does
    not meet all its readings once per event. The events' hours are many more
    than the events, by whose size Spark would choose to broadcast them.
    """
    outside = F.coalesce(F.col("value") < F.col("min_value"), F.lit(False)) | F.coalesce(F.col("value") > F.col("max_value"), F.lit(False))
    measured = (
        valid_values(readings)
        .join(sensors.select("sensor_id", "asset_id", "sensor_type", "min_value", "max_value"), "sensor_id")
        .select("asset_id", "ts", floor_hour("ts").alias("hour"), "sensor_type", F.col("value").cast(EXACT).alias("value"), outside.alias("anomaly"))
    )
    of_type = lambda name: F.when(F.col("sensor_type") == F.lit(name), F.col("value"))
    hourly = measured.groupBy("asset_id", "hour").agg(
        F.sum(of_type("TEMPERATURA")).alias("temp"), F.count(of_type("TEMPERATURA")).alias("temp_n"),
        F.sum(of_type("VIBRACAO")).alias("vibration"), F.count(of_type("VIBRACAO")).alias("vibration_n"),
        F.count_if("anomaly").alias("anomalies"),
    )
    day, hour = minutes_interval(60 * hours), minutes_interval(60)
    chosen = loadable_events(events, assets)
    moments = chosen.select("asset_id", F.col("ts").alias("at")).distinct()
    ends = [floor_hour(F.col("at") - day), floor_hour("at"), floor_hour(F.col("at") + day)]
    each_hour = moments.select("asset_id", "at", F.explode(F.sequence(ends[0], ends[2], hour)).alias("hour"))
    whole = each_hour.where(~F.col("hour").isin(*ends)).hint("merge").join(hourly, ["asset_id", "hour"]).withColumn("earlier", F.col("hour") < F.col("at"))
    cut = (
        moments.select("asset_id", "at", F.explode(F.array(*ends)).alias("hour"))
        .hint("merge")
        .join(measured, ["asset_id", "hour"])
        .where((F.col("ts") >= F.col("at") - day) & (F.col("ts") < F.col("at") + day))
        .select(
            "asset_id", "hour", "at",
            of_type("TEMPERATURA").cast(EXACT_TOTAL).alias("temp"), of_type("TEMPERATURA").isNotNull().cast("long").alias("temp_n"),
            of_type("VIBRACAO").cast(EXACT_TOTAL).alias("vibration"), of_type("VIBRACAO").isNotNull().cast("long").alias("vibration_n"),
            F.col("anomaly").cast("long").alias("anomalies"), (F.col("ts") < F.col("at")).alias("earlier"),
        )
    )
    when = lambda name, earlier: F.sum(F.when(F.col("earlier") == F.lit(earlier), F.col(name)))
    mean = lambda name, earlier: exact_mean_of(when(name, earlier), F.nullif(when(f"{name}_n", earlier), F.lit(0)))
    found = whole.unionByName(cut).groupBy("asset_id", "at").agg(
        mean("temp", True).alias("temp_before"), mean("temp", False).alias("temp_after"),
        mean("vibration", True).alias("vibration_before"), mean("vibration", False).alias("vibration_after"),
        when("anomalies", True).alias("n_anomalies_before"),
    )
    return (
        chosen.select("event_id", "asset_id", "event_type", "ts")
        .join(found.withColumnRenamed("at", "ts"), ["asset_id", "ts"], "left")
        .select(
            "event_id", "asset_id", "event_type", "ts", "temp_before", "temp_after", "vibration_before", "vibration_after",
            F.coalesce("n_anomalies_before", F.lit(0)).alias("n_anomalies_before"),
        )
    )
