"""Reading the telemetry tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import SCHEMA_TABLES, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so no scan infers types."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables to Spark SQL under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def catalog_views(spark: SparkSession, root: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """Register the five schema tables and the views derived from them for SQL.

    The views are ``readings_24h`` (readings no older than 24 hours before
    ``as_of``, by default the current local time), ``asset_summary_hour``
    (the asset summary view), ``anomalies`` (readings outside their sensor's
    limits) and ``loadable_events`` (valid maintenance events).
    """
    from sensorlake.operators.readings import anomalies
    from sensorlake.operators.reports import asset_summary_view, loadable_events, readings_last_24h_clock

    tables = read_tables(spark, root, SCHEMA_TABLES)
    r, s, a = tables["readings"], tables["sensors"], tables["assets"]
    views = {
        **tables,
        "readings_24h": readings_last_24h_clock(r, s, as_of),
        "asset_summary_hour": asset_summary_view(r, s, a),
        "anomalies": anomalies(r, s),
        "loadable_events": loadable_events(tables["maintenance_events"], a),
    }
    register_views(views)
    return views
