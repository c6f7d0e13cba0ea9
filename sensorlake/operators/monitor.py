"""Monitor numbers over a minute frame: KPIs, range, alert minutes and histogram.

KPIs count minutes, not readings: means are unweighted means of minute
means, and an alert is a minute whose temperature mean is strictly above
the threshold. NULL minute means never alert. All of them work per series
key, or over the whole frame when no key is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.series import FLEET_MINUTES_SQL, PAIR_MINUTES_SQL

DEFAULT_THRESHOLD = 28.0

WINDOW_KPIS_SQL = f"""
SELECT COUNT(*) AS n_minutes, avg(temp) AS mean_temp, avg(aux) AS mean_aux,
       COUNT(*) FILTER (WHERE temp > 28.0) AS n_alerts
FROM ({PAIR_MINUTES_SQL})
"""

WINDOW_RANGE_SQL = f"""
SELECT COUNT(*) AS n_minutes, min(temp) AS min_temp, max(temp) AS max_temp, 28.0::DOUBLE AS threshold
FROM ({PAIR_MINUTES_SQL})
"""

ALERT_MINUTES_SQL = f"""
SELECT minute, temp AS temperature FROM ({PAIR_MINUTES_SQL}) WHERE temp > 28.0
"""

TEMPERATURE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT temp AS x FROM ({PAIR_MINUTES_SQL}) WHERE temp IS NOT NULL),
s AS (SELECT min(x) AS lo0, (max(x) - min(x)) / 20 AS w FROM v),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((v.x - s.lo0) / s.w) + 1, 20) END AS INTEGER) AS bin,
             s.lo0, s.w FROM v, s)
SELECT bin, lo0 + (bin - 1) * w AS lo, lo0 + bin * w AS hi, COUNT(*) AS n FROM b GROUP BY bin, lo0, w
"""

FLEET_WINDOW_KPIS_SQL = f"""
SELECT asset_id, COUNT(*) AS n_minutes, avg(temp) AS mean_temp, avg(aux) AS mean_aux,
       COUNT(*) FILTER (WHERE temp > 28.0) AS n_alerts
FROM ({FLEET_MINUTES_SQL}) GROUP BY asset_id
"""

FLEET_WINDOW_RANGE_SQL = f"""
SELECT asset_id, COUNT(*) AS n_minutes, min(temp) AS min_temp, max(temp) AS max_temp, 28.0::DOUBLE AS threshold
FROM ({FLEET_MINUTES_SQL}) GROUP BY asset_id
"""

FLEET_ALERT_MINUTES_SQL = f"""
SELECT asset_id, minute, temp AS temperature FROM ({FLEET_MINUTES_SQL}) WHERE temp > 28.0
"""

FLEET_TEMPERATURE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT asset_id, temp AS x FROM ({FLEET_MINUTES_SQL}) WHERE temp IS NOT NULL),
s AS (SELECT asset_id, min(x) AS lo0, (max(x) - min(x)) / 20 AS w FROM v GROUP BY asset_id),
b AS (SELECT v.asset_id,
             CAST(CASE WHEN s.w = 0 THEN 1 ELSE least(floor((v.x - s.lo0) / s.w) + 1, 20) END AS INTEGER) AS bin,
             s.lo0, s.w FROM v JOIN s ON s.asset_id = v.asset_id)
SELECT asset_id, bin, lo0 + (bin - 1) * w AS lo, lo0 + bin * w AS hi, COUNT(*) AS n
FROM b GROUP BY asset_id, bin, lo0, w
"""

# Minute series, alerts and histogram of every asset, one row per panel and item.
FLEET_PANELS_SQL = f"""
WITH m AS ({FLEET_MINUTES_SQL}),
items AS (SELECT asset_id, 'temperature' AS panel, minute, temp AS value FROM m WHERE temp IS NOT NULL
          UNION ALL SELECT asset_id, 'aux', minute, aux FROM m WHERE aux IS NOT NULL
          UNION ALL SELECT asset_id, 'alerts', minute, temp FROM m WHERE temp > 28.0)
SELECT asset_id, panel, CAST(row_number() OVER (PARTITION BY asset_id, panel ORDER BY minute) AS INTEGER) AS position,
       minute, value, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, NULL::BIGINT AS n FROM items
UNION ALL
SELECT asset_id, 'histogram', bin, NULL, NULL, lo, hi, n FROM ({FLEET_TEMPERATURE_HISTOGRAM_SQL})
"""


def _alert(threshold: float):
    return F.col("temp") > F.lit(threshold)


def window_kpis(minutes: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """n_minutes, mean_temp, mean_aux and n_alerts per key (one row without keys).

    Without keys an empty frame still gives one row: 0 minutes, NULL means
    and 0 alerts.
    """
    return minutes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.avg("temp").alias("mean_temp"),
        F.avg("aux").alias("mean_aux"),
        F.count_if(_alert(threshold)).alias("n_alerts"),
    )


def window_range(minutes: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """n_minutes and the range of temperature minute means, beside the threshold."""
    return minutes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.lit(float(threshold)).alias("threshold"),
    )


def window_summary(minutes: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """KPIs and temperature range in one aggregation, as the monitor shows them."""
    return minutes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.avg("temp").alias("mean_temp"),
        F.avg("aux").alias("mean_aux"),
        F.count_if(_alert(threshold)).alias("n_alerts"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )


def alert_minutes(minutes: DataFrame, keys: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Minutes whose temperature mean is strictly above the threshold, no debounce."""
    return minutes.where(_alert(threshold)).select(*keys, "minute", F.col("temp").alias("temperature"))


def temperature_histogram(minutes: DataFrame, keys: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """Temperature minute means counted in ``bins`` equal bins from min to max.

    A value x lands in bin floor((x - lo0) / w) + 1 with w = (hi0 - lo0) /
    bins; the maximum goes to the last bin, and every value to bin 1 when
    all are equal. Only non-empty bins are returned. The per-key range is a
    one-row-per-key aggregate joined back (broadcast by Spark when small);
    without keys the range is two scalar subqueries.
    """
    k = list(keys)
    values = minutes.where(F.col("temp").isNotNull())
    lo0 = F.min("temp")
    width = (F.max("temp") - F.min("temp")) / F.lit(float(bins))
    if k:
        ranged = values.join(values.groupBy(*k).agg(lo0.alias("lo0"), width.alias("w")), k)
    else:
        ranged = values.select(
            "*", values.select(lo0).scalar().alias("lo0"), values.select(width).scalar().alias("w")
        )
    raw_bin = F.floor((F.col("temp") - F.col("lo0")) / F.col("w")) + F.lit(1)
    binned = ranged.withColumn(
        "bin", F.when(F.col("w") == F.lit(0.0), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    )
    return binned.groupBy(*k, "bin", "lo0", "w").agg(F.count(F.lit(1)).alias("n")).select(
        *k,
        "bin",
        (F.col("lo0") + (F.col("bin") - F.lit(1)) * F.col("w")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
        "n",
    )


def panels(minutes: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The monitor's panels as rows: keys, panel, position, minute, value, lo, hi, n.

    ``temperature`` and ``aux`` hold the minute means, ``alerts`` the minutes
    above the threshold, numbered from the oldest. ``histogram`` holds the
    non-empty bins. Columns that a panel does not use are NULL.
    """
    items = F.array(
        F.struct(F.lit("temperature").alias("panel"), F.col("temp").alias("value")),
        F.struct(F.lit("aux").alias("panel"), F.col("aux").alias("value")),
        F.struct(F.lit("alerts").alias("panel"), F.when(_alert(threshold), F.col("temp")).alias("value")),
    )
    oldest_first = Window.partitionBy(*keys, "panel").orderBy("minute")
    timed = (
        minutes.select(*keys, "minute", F.explode(items).alias("item")).select(*keys, "minute", "item.*")
        .where(F.col("value").isNotNull())
        .withColumn("position", F.row_number().over(oldest_first))
    )
    binned = temperature_histogram(minutes, keys).withColumnRenamed("bin", "position").withColumn("panel", F.lit("histogram"))
    columns = ["panel", "position", "minute", "value", "lo", "hi", "n"]
    return timed.unionByName(binned, allowMissingColumns=True).select(*keys, *columns)


__all__ = [
    "DEFAULT_THRESHOLD",
    "alert_minutes",
    "panels",
    "temperature_histogram",
    "window_kpis",
    "window_range",
    "window_summary",
]
