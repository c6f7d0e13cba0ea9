"""What maintenance planning asks of the fleet: incidents, silences, daily totals, limits and failure risk."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import EXACT, exact_mean_of
from sensorlake.functions.time import clock, epoch_micros, ntz_literal
from sensorlake.operators.monitor import DEFAULT_THRESHOLD
from sensorlake.operators.readings import ANOMALIES_SQL, ENRICHED_READINGS_SQL, LOADABLE_READINGS_SQL, anomalies, valid_values
from sensorlake.operators.reports import LOADABLE_EVENTS_SQL, loadable_events
from sensorlake.operators.series import FLEET_MINUTES_SQL

MINUTE_MICROS = 60_000_000
DAY_FIGURES = ("temp", "vibration", "n_readings", "n_anomalies", "n_failures", "failures_7d", "days_since_event")

# Runs of minute means above 28 degrees with gaps of at most 180 minutes, each with the first event from its start on.
ALERT_INCIDENTS_SQL = f"""
WITH m AS (SELECT asset_id, minute, temp, temp > 28.0 AS hot FROM ({FLEET_MINUTES_SQL}) WHERE temp IS NOT NULL),
p AS (SELECT *, lag(minute) OVER w AS before, lag(hot) OVER w AS was_hot FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY minute)),
r AS (SELECT *, SUM(CASE WHEN hot AND was_hot AND minute <= before + INTERVAL 180 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY asset_id ORDER BY minute) AS run FROM p),
i AS (SELECT asset_id, min(minute) AS started, max(minute) AS ended, COUNT(*) AS n_minutes, max(temp) AS peak FROM r WHERE hot GROUP BY asset_id, run),
e AS (SELECT i.asset_id, i.started, e.event_id, e.event_type, e.ts,
             row_number() OVER (PARTITION BY i.asset_id, i.started ORDER BY e.ts, e.event_id) AS k
      FROM i JOIN ({LOADABLE_EVENTS_SQL}) e ON e.asset_id = i.asset_id AND e.ts >= i.started)
SELECT i.*, e.event_id, e.event_type, e.ts AS event_ts
FROM i LEFT JOIN e ON e.asset_id = i.asset_id AND e.started = i.started AND e.k = 1
"""

# Times of over 180 minutes without a loadable reading, from 2026-03-01 to 2026-03-29.
SENSOR_OUTAGES_SQL = f"""
WITH t AS (
  SELECT sensor_id, ts FROM ({LOADABLE_READINGS_SQL}) WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-29'
  UNION SELECT sensor_id, unnest([TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-29']) FROM sensors),
g AS (SELECT sensor_id, ts AS silent_from, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS silent_until FROM t)
SELECT g.*, silent_until = TIMESTAMP '2026-03-29' AS ongoing
FROM g JOIN sensors s ON s.sensor_id = g.sensor_id WHERE silent_until > silent_from + INTERVAL 180 MINUTE
"""

# Readings, anomalies and failures per plant and day, with totals.
PLANT_DAILY_REPORT_SQL = f"""
WITH r AS (SELECT e.asset_id, e.sensor_type, CAST(e.ts AS DATE) AS day, CAST(e.value AS DECIMAL(18,15)) AS value, x.reading_id IS NOT NULL AS anomaly
           FROM ({ENRICHED_READINGS_SQL}) e LEFT JOIN (SELECT DISTINCT reading_id FROM ({ANOMALIES_SQL})) x ON x.reading_id = e.reading_id),
rows AS (
  SELECT asset_id, day, asset_id AS heard, CASE WHEN sensor_type = 'TEMPERATURA' THEN value END AS temp,
         CASE WHEN sensor_type = 'VIBRACAO' THEN value END AS vibration, anomaly, false AS failure FROM r
  UNION ALL
  SELECT asset_id, CAST(ts AS DATE), NULL, NULL, NULL, false, event_type = 'FALHA' FROM ({LOADABLE_EVENTS_SQL})),
t AS (SELECT p.plant_id, day, COUNT(DISTINCT heard) AS n_assets, CAST(SUM(temp) AS DOUBLE) / COUNT(temp) AS mean_temp,
             CAST(SUM(vibration) AS DOUBLE) / COUNT(vibration) AS mean_vibration,
             COUNT(*) FILTER (WHERE anomaly) AS n_anomalies, COUNT(*) FILTER (WHERE failure) AS n_failures
      FROM rows JOIN assets a ON a.asset_id = rows.asset_id JOIN plants p ON p.plant_id = a.plant_id
      GROUP BY ROLLUP (p.plant_id, day))
SELECT t.plant_id, t.day, p.name AS plant_name, t.* EXCLUDE (plant_id, day) FROM t LEFT JOIN plants p ON p.plant_id = t.plant_id
"""


def alert_incidents(minutes: DataFrame, events: DataFrame, assets: DataFrame, threshold: float = DEFAULT_THRESHOLD, window_minutes: int = 180) -> DataFrame:
    """Runs of alert minutes per asset, each with the first loadable maintenance event from its start on.

    ``minutes`` is the fleet's minute frame. A run ends at a mean that is not
    above ``threshold``, or where more than ``window_minutes`` pass without
    one. Incidents and events of an asset are put in one order, so each
    incident finds its event in one pass.
    """
    in_time = Window.partitionBy("asset_id").orderBy("minute")
    hot = F.col("temp") > F.lit(threshold)
    gap = F.timestamp_diff("MINUTE", F.lag("minute").over(in_time), F.col("minute"))
    goes_on = hot & F.lag(hot).over(in_time) & (gap <= F.lit(window_minutes))
    measured = minutes.where(F.col("temp").isNotNull()).select("asset_id", "minute", "temp", hot.alias("hot"), F.coalesce(goes_on, F.lit(False)).alias("goes_on"))
    runs = measured.withColumn("run", F.sum((~F.col("goes_on")).cast("int")).over(in_time)).where("hot")
    incidents = runs.groupBy("asset_id", "run").agg(
        F.min("minute").alias("started"), F.max("minute").alias("ended"), F.count(F.lit(1)).alias("n_minutes"), F.max("temp").alias("peak")
    )
    event = F.struct("event_id", "event_type", "ts")
    both = incidents.select("asset_id", F.col("started").alias("at"), F.struct("started", "ended", "n_minutes", "peak").alias("incident")).unionByName(
        loadable_events(events, assets).select("asset_id", F.col("ts").alias("at"), event.alias("event")), allowMissingColumns=True
    )
    # At one time the incident comes first, as an event at its very start answers it.
    following = F.expr("lead(event) IGNORE NULLS OVER (PARTITION BY asset_id ORDER BY at, event IS NOT NULL, event.event_id)")
    return both.withColumn("answer", following).where(F.col("incident").isNotNull()).select(
        "asset_id", "incident.*", "answer.event_id", "answer.event_type", F.col("answer.ts").alias("event_ts")
    )


def sensor_outages(readings: DataFrame, sensors: DataFrame, start: str, as_of: str | None = None, minutes: int = 180) -> DataFrame:
    """Times of more than ``minutes`` without a loadable reading, for every sensor, from ``start`` to ``as_of`` (None: now).

    Readings are first cut to the earliest and latest of each stretch of
    ``minutes``, within which no silence fits, so a busy sensor's readings
    never meet in one task.
    """
    opening, closing = ntz_literal(start), clock(as_of)
    heard = valid_values(readings).where((F.col("ts") >= opening) & (F.col("ts") < closing))
    stretch = F.floor(epoch_micros("ts") / F.lit(minutes * MINUTE_MICROS))
    spans = heard.groupBy("sensor_id", stretch.alias("stretch")).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("stretch")
    edge = F.explode(F.array(opening, closing))
    edges = sensors.select("sensor_id").distinct().select("sensor_id", edge.alias("first")).withColumn("last", F.col("first"))
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("first", "last"))
    silences = spans.unionByName(edges).select("sensor_id", before.alias("silent_from"), F.col("first").alias("silent_until"))
    long = silences.where(epoch_micros("silent_until") - epoch_micros("silent_from") > F.lit(minutes * MINUTE_MICROS))
    return long.join(sensors.select("sensor_id"), "sensor_id").withColumn("ongoing", F.col("silent_until") == closing)


def _asset_days(readings: DataFrame, sensors: DataFrame, assets: DataFrame, events: DataFrame) -> DataFrame:
    """Exact totals per asset and day with a reading or a loadable event.

    Readings and anomalies are counted per sensor and day before they meet
    the sensors, so no join sees single readings but that of the anomalies.
    """
    sums = valid_values(readings).groupBy("sensor_id", F.to_date("ts").alias("day")).agg(F.sum(F.col("value").cast(EXACT)).alias("total"), F.count("value").alias("n"))
    outside = anomalies(readings, sensors).groupBy("sensor_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_anomalies"))
    per_sensor = sums.join(outside, ["sensor_id", "day"], "left").join(sensors.select("sensor_id", "asset_id", "sensor_type"), "sensor_id")
    of_type = lambda name, what: F.sum(F.when(F.col("sensor_type") == F.lit(name), F.col(what)))
    measured = per_sensor.join(assets.select("asset_id"), "asset_id", "left_semi").groupBy("asset_id", "day").agg(
        of_type("TEMPERATURA", "total").alias("temp"), of_type("TEMPERATURA", "n").alias("temp_n"),
        of_type("VIBRACAO", "total").alias("vibration"), of_type("VIBRACAO", "n").alias("vibration_n"),
        F.sum("n").alias("n_readings"), F.coalesce(F.sum("n_anomalies"), F.lit(0)).alias("n_anomalies"),
    )
    upkeep = loadable_events(events, assets).groupBy("asset_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event_type") == "FALHA").alias("n_failures")
    )
    return measured.join(upkeep, ["asset_id", "day"], "full").fillna(0, ["n_readings", "n_anomalies", "n_events", "n_failures"])


def plant_daily_report(plants: DataFrame, assets: DataFrame, sensors: DataFrame, readings: DataFrame, events: DataFrame) -> DataFrame:
    """Assets heard, means, anomalies and failures per plant and day, per plant, and over everything.

    Totals have a NULL day; the last one has no plant either.
    """
    placed = assets.select("asset_id", "plant_id").join(plants.select("plant_id"), "plant_id", "left_semi")
    days = _asset_days(readings, sensors, assets, events).join(placed, "asset_id")
    mean = lambda name: exact_mean_of(F.sum(name), F.nullif(F.sum(f"{name}_n"), F.lit(0)))
    totals = days.rollup("plant_id", "day").agg(
        F.count_distinct(F.when(F.col("n_readings") > 0, F.col("asset_id"))).alias("n_assets"),
        mean("temp").alias("mean_temp"), mean("vibration").alias("mean_vibration"),
        F.sum("n_anomalies").alias("n_anomalies"), F.sum("n_failures").alias("n_failures"),
    )
    named = totals.join(plants.select("plant_id", F.col("name").alias("plant_name")), "plant_id", "left")
    return named.select("plant_id", "day", "plant_name", "n_assets", "mean_temp", "mean_vibration", "n_anomalies", "n_failures")


def limits_from_history(readings: DataFrame, sensors: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensors whose missing limits leave about ``share`` of their own loadable readings outside on each side.

    Limits that are set stay. Adds min_filled, max_filled and n, the number
    of loadable readings. The limits are values that the sensor gave, found
    from partial sketches with a rank error of at most 0.0001.
    """
    history = valid_values(readings).groupBy("sensor_id").agg(
        F.percentile_approx("value", [share, 1 - share], 10_000).alias("ends"), F.count(F.lit(1)).alias("n")
    )
    known = sensors.join(history, "sensor_id", "left")
    filled = lambda name, end: F.col(name).isNull() & F.col("ends")[end].isNotNull()
    return known.select(
        *[c for c in sensors.columns if c not in ("min_value", "max_value")],
        F.coalesce("min_value", F.col("ends")[0]).alias("min_value"), F.coalesce("max_value", F.col("ends")[1]).alias("max_value"),
        F.coalesce(filled("min_value", 0), F.lit(False)).alias("min_filled"), F.coalesce(filled("max_value", 1), F.lit(False)).alias("max_filled"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def failure_samples(readings: DataFrame, sensors: DataFrame, assets: DataFrame, events: DataFrame, first: str, last: str) -> DataFrame:
    """One sample per asset and day with a reading from ``first`` to ``last``: what is known at the day's end, and failed.

    ``failed`` tells whether the asset has a failure on the next calendar
    day. A missing mean counts as a value below all others.
    """
    days = _asset_days(readings, sensors, assets, events)
    by_day = Window.partitionBy("asset_id").orderBy(F.unix_date("day"))
    mean = lambda name: F.coalesce(exact_mean_of(F.col(name), F.nullif(F.col(f"{name}_n"), F.lit(0))), F.lit(-1000.0))
    last_event = F.max(F.when(F.col("n_events") > 0, F.unix_date("day"))).over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    known = days.select(
        "asset_id", "day", mean("temp").alias("temp"), mean("vibration").alias("vibration"), "n_readings", "n_anomalies", "n_failures",
        F.sum("n_failures").over(by_day.rangeBetween(-6, 0)).alias("failures_7d"),
        F.coalesce(F.unix_date("day") - last_event, F.lit(1000)).alias("days_since_event"),
        (F.coalesce(F.sum("n_failures").over(by_day.rangeBetween(1, 1)), F.lit(0)) > 0).alias("failed"),
    )
    return known.where((F.col("n_readings") > 0) & F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def failure_risk_fit(samples: DataFrame, trees: int = 100, seed: int = 42) -> PipelineModel:
    """A forest that gives the share of failures among similar days, from 0 to 1.

    Days are dealt by their values, so the model depends on them and the
    seed, not on the cluster. Raises ValueError without samples.
    """
    row = ["asset_id", "day", *DAY_FIGURES]
    if samples.isEmpty():
        raise ValueError("no day with readings to learn from")
    train = samples.select(*row, F.col("failed").cast("double").alias("label")).repartition(8, *row).sortWithinPartitions(*row)
    forest = RandomForestRegressor(predictionCol="risk", numTrees=trees, maxDepth=8, maxBins=128, minInstancesPerNode=5, featureSubsetStrategy="0.7", seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(DAY_FIGURES), outputCol="features"), forest]).fit(train)
