"""Minute series of temperature and aux sensors, and their alignment into pairs.

A *minute frame* has one row per series key and minute in which either
series has data, with columns ``temp`` and ``aux`` (each NULL where that
series has no reading). Series keys are optional columns such as
``asset_id``; with none, the operators treat the whole input as one series.

Nothing here branches on a count: whether a key falls back to nearest-minute
matching is a window aggregate over that key's minutes, so the plan stays
lazy and distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import EXACT, exact_mean, exact_mean_of
from sensorlake.functions.time import floor_minute
from sensorlake.operators.readings import LOADABLE_READINGS_SQL, valid_values

# Minute means of sensors 1 (temperature) and 2 (aux), side by side.
PAIR_MINUTES_SQL = f"""
SELECT date_trunc('minute', ts) AS minute,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) FILTER (WHERE sensor_id = 1) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_id = 1) AS temp,
       CAST(SUM(CAST(value AS DECIMAL(18,15))) FILTER (WHERE sensor_id = 2) AS DOUBLE)
         / COUNT(value) FILTER (WHERE sensor_id = 2) AS aux
FROM ({LOADABLE_READINGS_SQL}) WHERE sensor_id IN (1, 2)
GROUP BY 1
"""

PAIR_EXACT_SQL = PAIR_MINUTES_SQL

PIVOT_SERIES_SQL = f"""
SELECT minute, temp AS temperature, aux, 'VIBRACAO' AS aux_label FROM ({PAIR_MINUTES_SQL})
"""

PAIR_NEAREST_SQL = f"""
WITH m AS ({PAIR_MINUTES_SQL}),
t AS (SELECT minute, temp FROM m WHERE temp IS NOT NULL),
a AS (SELECT minute, aux FROM m WHERE aux IS NOT NULL),
c AS (SELECT t.minute, a.aux, row_number() OVER (PARTITION BY t.minute
        ORDER BY abs(epoch(a.minute) - epoch(t.minute)), a.minute) AS k
      FROM t JOIN a ON a.minute BETWEEN t.minute - INTERVAL 2 MINUTE AND t.minute + INTERVAL 2 MINUTE)
SELECT t.minute, t.temp, c.aux FROM t LEFT JOIN c ON c.minute = t.minute AND c.k = 1
"""

PAIR_SERIES_SQL = f"""
WITH e AS (SELECT minute, temp, aux FROM ({PAIR_EXACT_SQL}) WHERE temp IS NOT NULL AND aux IS NOT NULL)
SELECT * FROM e
UNION ALL
SELECT minute, temp, aux FROM ({PAIR_NEAREST_SQL}) WHERE aux IS NOT NULL AND NOT EXISTS (SELECT 1 FROM e)
"""

NEXT_STEP_LABEL_SQL = f"""
SELECT * FROM (SELECT minute, temp, aux, lead(temp) OVER (ORDER BY minute) AS temp_next FROM ({PAIR_SERIES_SQL}))
WHERE temp_next IS NOT NULL
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH l AS ({NEXT_STEP_LABEL_SQL}),
r AS (SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY minute DESC) AS back FROM l)
SELECT minute, temp, aux, temp_next,
       n < 10 OR back > greatest(1, round_even(n * 0.25, 0)) AS is_train,
       n < 10 OR back <= greatest(1, round_even(n * 0.25, 0)) AS is_eval
FROM r
"""

# Per-asset minute means of the TEMPERATURA and VIBRACAO series.
FLEET_MINUTES_SQL = f"""
SELECT s.asset_id, date_trunc('minute', l.ts) AS minute,
       CAST(SUM(CAST(l.value AS DECIMAL(18,15))) FILTER (WHERE s.sensor_type = 'TEMPERATURA') AS DOUBLE)
         / COUNT(l.value) FILTER (WHERE s.sensor_type = 'TEMPERATURA') AS temp,
       CAST(SUM(CAST(l.value AS DECIMAL(18,15))) FILTER (WHERE s.sensor_type = 'VIBRACAO') AS DOUBLE)
         / COUNT(l.value) FILTER (WHERE s.sensor_type = 'VIBRACAO') AS aux
FROM ({LOADABLE_READINGS_SQL}) l JOIN sensors s ON s.sensor_id = l.sensor_id
WHERE s.sensor_type IN ('TEMPERATURA', 'VIBRACAO')
GROUP BY 1, 2
"""

FLEET_PAIR_SERIES_SQL = f"""
WITH m AS ({FLEET_MINUTES_SQL}),
e AS (SELECT asset_id, minute, temp, aux FROM m WHERE temp IS NOT NULL AND aux IS NOT NULL),
f AS (SELECT * FROM m WHERE asset_id NOT IN (SELECT asset_id FROM e)),
t AS (SELECT asset_id, minute, temp FROM f WHERE temp IS NOT NULL),
a AS (SELECT asset_id, minute, aux FROM f WHERE aux IS NOT NULL),
c AS (SELECT t.asset_id, t.minute, t.temp, a.aux, row_number() OVER (PARTITION BY t.asset_id, t.minute
        ORDER BY abs(epoch(a.minute) - epoch(t.minute)), a.minute) AS k
      FROM t JOIN a ON a.asset_id = t.asset_id
        AND a.minute BETWEEN t.minute - INTERVAL 2 MINUTE AND t.minute + INTERVAL 2 MINUTE)
SELECT * FROM e
UNION ALL
SELECT asset_id, minute, temp, aux FROM c WHERE k = 1
"""

FLEET_NEXT_STEP_LABEL_SQL = f"""
SELECT * FROM (SELECT asset_id, minute, temp, aux,
                      lead(temp) OVER (PARTITION BY asset_id ORDER BY minute) AS temp_next
               FROM ({FLEET_PAIR_SERIES_SQL}))
WHERE temp_next IS NOT NULL
"""

FLEET_CHRONOLOGICAL_SPLIT_SQL = f"""
WITH l AS ({FLEET_NEXT_STEP_LABEL_SQL}),
r AS (SELECT *, count(*) OVER (PARTITION BY asset_id) AS n,
             row_number() OVER (PARTITION BY asset_id ORDER BY minute DESC) AS back FROM l)
SELECT asset_id, minute, temp, aux, temp_next,
       n < 10 OR back > greatest(1, round_even(n * 0.25, 0)) AS is_train,
       n < 10 OR back <= greatest(1, round_even(n * 0.25, 0)) AS is_eval
FROM r
"""


def pair_minutes(readings: DataFrame, sensors: DataFrame, temp_id: int = 1, aux_id: int = 2) -> DataFrame:
    """Minute frame of two sensors: minute, temp (sensor temp_id), aux (sensor aux_id).

    One aggregation with conditional means gives the full outer join of the
    two minute series in a single shuffle.
    """
    chosen = valid_values(readings.where(F.col("sensor_id").isin(temp_id, aux_id))).join(
        sensors.select("sensor_id"), "sensor_id", "left_semi"
    )
    return chosen.groupBy(floor_minute("ts").alias("minute")).agg(
        exact_mean(F.when(F.col("sensor_id") == F.lit(temp_id), F.col("value"))).alias("temp"),
        exact_mean(F.when(F.col("sensor_id") == F.lit(aux_id), F.col("value"))).alias("aux"),
    )


def fleet_minutes(
    readings: DataFrame,
    sensors: DataFrame,
    aux_type: str = "VIBRACAO",
    temp_type: str = "TEMPERATURA",
) -> DataFrame:
    """Minute frame of every asset: asset_id, minute, temp, aux.

    The asset's sensors typed exactly ``temp_type`` form its temperature
    series and those typed ``aux_type`` its aux series; several sensors of a
    type pool. Readings are summed per sensor and minute before the join to
    the sensor dimension, so the join and the final shuffle see one row per
    sensor-minute, however many readings a busy sensor emits.
    """
    return fleet_minutes_of(sensor_minutes(valid_values(readings)), sensors, aux_type, temp_type)


def sensor_minutes(valid: DataFrame, *keys: str) -> DataFrame:
    """Exact totals and counts of valid readings: any further ``keys``, sensor_id, minute, total, n."""
    return valid.groupBy(*keys, "sensor_id", floor_minute("ts").alias("minute")).agg(
        F.sum(F.col("value").cast(EXACT)).alias("total"), F.count("value").alias("n")
    )


def fleet_minutes_of(per_sensor_minute: DataFrame, sensors: DataFrame, aux_type: str = "VIBRACAO", temp_type: str = "TEMPERATURA") -> DataFrame:
    """The minute frame of every asset, from the sensors' totals per minute."""
    typed = sensors.where(F.col("sensor_type").isin(temp_type, aux_type)).select("sensor_id", "asset_id", "sensor_type")
    is_temp = F.col("sensor_type") == F.lit(temp_type)
    is_aux = F.col("sensor_type") == F.lit(aux_type)
    return (
        per_sensor_minute.join(typed, "sensor_id")
        .groupBy("asset_id", "minute")
        .agg(
            exact_mean_of(F.sum(F.when(is_temp, F.col("total"))), F.sum(F.when(is_temp, F.col("n")))).alias("temp"),
            exact_mean_of(F.sum(F.when(is_aux, F.col("total"))), F.sum(F.when(is_aux, F.col("n")))).alias("aux"),
        )
    )


def pair_exact(minutes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both minute series on equal minutes, keeping minutes seen by either."""
    return minutes.select(*keys, "minute", "temp", "aux")


def _series_window(keys: Sequence[str]) -> Window:
    """Each key's minutes in time order.

    Pairing, labels and the split all order by ``minute`` within the key, so
    after the one shuffle by key Spark sorts once and every later window
    reuses that order. ``minute`` values are whole minutes, one row per key
    and minute.
    """
    return Window.partitionBy(*keys).orderBy("minute")


def _with_nearest_aux(minutes: DataFrame, keys: Sequence[str], tolerance_minutes: int) -> DataFrame:
    """Add ``_near``, the aux mean of the nearest aux minute within the tolerance, or NULL.

    The last aux minute before each row and the next one after it are carried
    along the key's sorted minutes, so the cost does not depend on the tolerance.
    """
    partition = f"PARTITION BY {', '.join(f'`{k}`' for k in keys)} " if keys else ""
    heard = "CASE WHEN aux IS NOT NULL THEN struct(minute, aux) END"
    carried = lambda move: F.expr(f"{move}({heard}) IGNORE NULLS OVER ({partition}ORDER BY minute)")
    away = minutes.withColumns({"_before": carried("lag"), "_after": carried("lead")})
    before = F.timestamp_diff("MINUTE", F.col("_before.minute"), F.col("minute"))
    after = F.timestamp_diff("MINUTE", F.col("minute"), F.col("_after.minute"))
    earlier_wins = F.coalesce(before <= after, before.isNotNull())
    nearest = (
        F.when(F.col("aux").isNotNull(), F.col("aux"))
        .when(earlier_wins & (before <= F.lit(tolerance_minutes)), F.col("_before.aux"))
        .when(~earlier_wins & (after <= F.lit(tolerance_minutes)), F.col("_after.aux"))
    )
    return away.withColumn("_near", nearest).drop("_before", "_after")


def pair_nearest(minutes: DataFrame, keys: Sequence[str] = (), tolerance_minutes: int = 2) -> DataFrame:
    """Each temperature minute with the aux mean of the nearest aux minute.

    The nearest aux minute lies within ``tolerance_minutes`` either way, the
    bound included; at equal distance the earlier one wins, and one aux
    minute may serve several temperature minutes. aux is NULL without a
    match. One shuffle by key and one sorted pass, with no join, whatever the
    tolerance. A key's minute series is bounded by its time span (525,600
    minutes a year), not by its reading volume.
    """
    k = list(keys)
    return (
        _with_nearest_aux(minutes, k, tolerance_minutes)
        .where(F.col("temp").isNotNull())
        .select(*k, "minute", "temp", F.col("_near").alias("aux"))
    )


def pair_series(minutes: DataFrame, keys: Sequence[str] = (), tolerance_minutes: int = 2) -> DataFrame:
    """Complete (temp, aux) pairs for forecasting.

    Per key: if any minute has both series, the pairs are those minutes;
    otherwise nearest matching within the tolerance, dropping unmatched
    minutes. One exact pair disables the fallback for its key. The choice,
    like the matching, is a window over the key's minutes, so the whole
    operator is a single shuffle by key.
    """
    k = list(keys)
    both = F.col("temp").isNotNull() & F.col("aux").isNotNull()
    whole = _series_window(k).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = _with_nearest_aux(minutes, k, tolerance_minutes).withColumn("_exact_key", F.max(both).over(whole))
    keep = F.when(F.col("_exact_key"), both).otherwise(F.col("temp").isNotNull() & F.col("_near").isNotNull())
    return marked.where(keep).select(
        *k, "minute", "temp", F.when(F.col("_exact_key"), F.col("aux")).otherwise(F.col("_near")).alias("aux")
    )


def next_step_label(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each pair with the temp of its key's next pair, however far; drop the last.

    A minute series holds at most 525,600 rows a year, so one window
    partition per series key is bounded by time, not by data volume.
    """
    k = list(keys)
    w = _series_window(k)
    out = pairs.withColumn("temp_next", F.lead("temp").over(w)).where(F.col("temp_next").isNotNull())
    return out.select(*k, "minute", "temp", "aux", "temp_next")


def chronological_split(
    labelled: DataFrame, keys: Sequence[str] = (), test_fraction: float = 0.25, min_rows: int = 10
) -> DataFrame:
    """Hold out each series' latest rows, without shuffling the order.

    With N rows, the last max(1, round_half_even(N * test_fraction)) rows
    are evaluation rows and the rest training rows. With N < min_rows every
    row is in both sets. The window uses the same partitioning and order as
    the labels, so no new shuffle or sort is needed after them.
    """
    k = list(keys)
    w = _series_window(k)
    n = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = labelled.select("*", n.alias("_n"), F.row_number().over(w).alias("_pos"))
    back = F.col("_n") - F.col("_pos") + F.lit(1)
    held = F.greatest(F.lit(1), F.bround(F.col("_n") * F.lit(test_fraction), 0).cast("long"))
    small = F.col("_n") < F.lit(min_rows)
    return marked.select(
        *k,
        "minute",
        "temp",
        "aux",
        "temp_next",
        (small | (back > held)).alias("is_train"),
        (small | (back <= held)).alias("is_eval"),
    )


def pivot_series(minutes: DataFrame, aux_label: str = "VIBRACAO", keys: Sequence[str] = ()) -> DataFrame:
    """The minute frame with label-named columns, as the monitor charts it."""
    return minutes.select(
        *keys, "minute", F.col("temp").alias("temperature"), "aux", F.lit(aux_label).alias("aux_label")
    )
