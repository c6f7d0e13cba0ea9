"""The monitor kept current as readings arrive, with Structured Streaming.

Readings arrive in load order; a watermark of ``lateness`` behind the
largest event time seen lets Spark finalise a minute (or a trailing
window) once no more on-time readings can reach it, emit it once in
append mode and drop its state. Readings behind the watermark are late
and may be left out of an already emitted minute.

Watermarks need zoned timestamps, so wall-clock ``ts`` is mapped to an
instant at UTC with zone-free arithmetic and mapped back on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import EXACT, exact_mean_of, in_value_domain
from sensorlake.functions.time import from_event_time, to_event_time

DEFAULT_LATENESS = "2 minutes"


def _typed_stream(stream: DataFrame, sensors: DataFrame, types: tuple[str, ...], lateness: str) -> DataFrame:
    """Readings of the given sensor types, with values that are not loadable made NULL.

    Every reading moves the watermark, whatever its sensor or value. A
    filter on the value would be pushed below the watermark and hold it back.
    """
    typed = sensors.where(F.col("sensor_type").isin(*types)).select("sensor_id", "asset_id", "sensor_type")
    return (
        stream.withColumn("event_time", to_event_time("ts"))
        .withWatermark("event_time", lateness)
        .withColumn("value", F.when(in_value_domain("value"), F.col("value")))
        .join(typed, "sensor_id")
    )


def stream_alert_feed(
    stream: DataFrame,
    sensors: DataFrame,
    threshold: float = 28.0,
    lateness: str = DEFAULT_LATENESS,
    temp_type: str = "TEMPERATURA",
) -> DataFrame:
    """Per asset, minutes whose temperature mean is strictly above the threshold.

    ``stream`` is a streaming DataFrame of readings; ``sensors`` is static.
    Each minute is emitted once, after the lateness allowance has passed.
    """
    rows = _typed_stream(stream, sensors, (temp_type,), lateness)
    per_minute = rows.groupBy("asset_id", F.window("event_time", "1 minute")).agg(
        F.sum(F.col("value").cast(EXACT)).alias("total"), F.count("value").alias("n")
    )
    return (
        per_minute.select(
            "asset_id",
            from_event_time(F.col("window.start")).alias("minute"),
            exact_mean_of(F.col("total"), F.col("n")).alias("temperature"),
        )
        .where(F.col("temperature") > F.lit(threshold))
    )


def stream_window_kpis(
    stream: DataFrame,
    sensors: DataFrame,
    minutes: int = 180,
    slide_minutes: int = 10,
    threshold: float = 28.0,
    lateness: str = DEFAULT_LATENESS,
    temp_type: str = "TEMPERATURA",
    aux_type: str = "VIBRACAO",
) -> DataFrame:
    """Per asset, KPIs of minute means over trailing windows that advance every slide.

    Two chained stateful aggregations: minute means per asset, then
    windows [start, start + minutes) on every slide boundary over those
    minutes. Windows are emitted once the watermark passes their end.
    """
    rows = _typed_stream(stream, sensors, (temp_type, aux_type), lateness)
    is_temp = F.col("sensor_type") == F.lit(temp_type)
    is_aux = F.col("sensor_type") == F.lit(aux_type)
    value = F.col("value").cast(EXACT)
    per_minute = rows.groupBy("asset_id", F.window("event_time", "1 minute")).agg(
        exact_mean_of(F.sum(F.when(is_temp, value)), F.count(F.when(is_temp, value))).alias("temp"),
        exact_mean_of(F.sum(F.when(is_aux, value)), F.count(F.when(is_aux, value))).alias("aux"),
    )
    # A minute counts in many windows. An asset's minutes of a day meet in one task,
    # which adds them up before they are shuffled and reach the state.
    together = per_minute.where("temp is not null or aux is not null").repartition("asset_id", F.date_trunc("day", F.col("window.start")))
    trailing = together.groupBy(
        "asset_id", F.window(F.window_time("window"), f"{minutes} minutes", f"{slide_minutes} minutes")
    ).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.avg("temp").alias("mean_temp"),
        F.avg("aux").alias("mean_aux"),
        F.count_if(F.col("temp") > F.lit(threshold)).alias("n_alerts"),
    )
    return trailing.select(
        "asset_id",
        from_event_time(F.col("window.start")).alias("window_start"),
        from_event_time(F.col("window.end")).alias("window_end"),
        "n_minutes",
        "mean_temp",
        "mean_aux",
        "n_alerts",
    )
