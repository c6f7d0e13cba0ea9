"""Schema rules of the plant, asset and sensor model, checked as Spark jobs.

Parquet tables cannot enforce NOT NULL, CHECK, primary or foreign keys,
so the rules run here and report violations as rows ``(table_name, rule,
row_id)``, ``row_id`` being the row's first column. The row rules
(required, length, domain) of a table are checked in one pass: the failed
rules of a row are gathered in an array and exploded, rather than one scan
per rule. Key rules need a shuffle by key; foreign keys are anti-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.columns import octet_length_over
from sensorlake.functions.ordering import ROWS_PER_TASK, numbered
from sensorlake.schema import (
    EVENT_TYPES,
    FOREIGN_KEYS,
    MAX_BYTES,
    PRIMARY_KEYS,
    REQUIRED,
    SCHEMA_TABLES,
    SENSOR_TYPES,
    SENSOR_UNITS,
    SEVERITY_RANGE,
    TABLES,
)

VIOLATION_COLUMNS = ("table_name", "rule", "row_id")


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    kind = df.schema[column].dataType
    if isinstance(kind, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows of (table, rule, row_id) for every check that a row fails."""
    key = PRIMARY_KEYS[table]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        df.select(F.col(key).alias("row_id"), failed.alias("rules"))
        .where(F.size("rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row_id")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _required_checks(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    checks = [(f"required:{c}", _missing(df, c)) for c in REQUIRED[table]]
    return checks + [(f"length:{c}", octet_length_over(c, n)) for c, n in MAX_BYTES.get(table, {}).items()]


def _outside(c: Column, allowed: tuple[str, ...]) -> Column:
    """A non-empty value outside the allowed set; NULL and '' pass."""
    return c.isNotNull() & (c != F.lit("")) & ~c.isin(*allowed)


def _outside_range(c: Column, low: float, high: float, inclusive: bool) -> Column:
    """A number outside the range; NULL and NaN pass."""
    out = ((c < F.lit(low)) | (c > F.lit(high))) if inclusive else ((c <= F.lit(low)) | (c >= F.lit(high)))
    return c.isNotNull() & ~F.isnan(c) & out


def _domain_checks(table: str) -> list[tuple[str, Column]]:
    low, high = SEVERITY_RANGE
    return {
        "sensors": [
            ("domain:sensor_type", _outside(F.col("sensor_type"), SENSOR_TYPES)),
            ("domain:unit", _outside(F.col("unit"), SENSOR_UNITS)),
        ],
        "readings": [("domain:value", _outside_range(F.col("value"), -200.0, 1000.0, inclusive=False))],
        "maintenance_events": [
            ("domain:event_type", _outside(F.col("event_type"), EVENT_TYPES)),
            ("domain:severity", _outside_range(F.col("severity"), low, high, inclusive=True)),
        ],
    }.get(table, [])


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required values (NULL, '' or NaN) and text over its byte limit."""
    return _union([_violations(tables[t], t, _required_checks(tables[t], t)) for t in SCHEMA_TABLES])


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Enumerations and ranges: NULL, NaN and empty strings pass every rule."""
    return _union([_violations(tables[t], t, _domain_checks(t)) for t in ("sensors", "readings", "maintenance_events")])


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Required, length and domain rules together: one pass over each table."""
    return _union([_violations(tables[t], t, _required_checks(tables[t], t) + _domain_checks(t)) for t in SCHEMA_TABLES])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys, and repeated (asset_id, sensor_type) pairs in sensors.

    A repeated key gives one row per value. In a repeated (asset, type)
    group every sensor_id but the lowest is reported; groups with a NULL
    type are ignored.
    """
    parts = []
    for table in SCHEMA_TABLES:
        key = PRIMARY_KEYS[table]
        parts.append(
            tables[table]
            .where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(f"unique:{key}").alias("rule"), F.col(key).alias("row_id"))
        )
    typed = tables["sensors"].where(F.col("sensor_type").isNotNull()).select("asset_id", "sensor_type", "sensor_id")
    lowest = typed.groupBy("asset_id", "sensor_type").agg(F.min("sensor_id").alias("_lowest"))
    pairs = (
        typed.join(lowest, ["asset_id", "sensor_type"])
        .where(F.col("sensor_id") > F.col("_lowest"))
        .select(
            F.lit("sensors").alias("table_name"),
            F.lit("unique:asset_id,sensor_type").alias("rule"),
            F.col("sensor_id").alias("row_id"),
        )
        .distinct()
    )
    parts.append(pairs)
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference is absent from the parent's first column."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
        parts.append(
            tables[child]
            .where(F.col(column).isNotNull())
            .select(PRIMARY_KEYS[child], column)
            .join(parent_keys, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(f"fk:{column}").alias("rule"),
                F.col(PRIMARY_KEYS[child]).alias("row_id"),
            )
        )
    return _union(parts)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule family, each (table, rule, row) once."""
    return _union([check_rows(tables), check_unique(tables), check_foreign_keys(tables)]).distinct()


def assign_ids(
    df: DataFrame, id_col: str, order_cols: Sequence[str | Column], start: int | None = None, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Fill absent ids after ``start`` in ``order_cols`` order, keeping explicit ones.

    ``start`` defaults to the largest explicit id, or 0. Rows without an id
    are numbered in ranges of at most about ``rows_per_task`` rows, however
    densely they lie. NULL order values take part.
    """
    if start is None:
        start = df.agg(F.max(id_col)).first()[0] or 0
    absent = numbered(df.where(F.col(id_col).isNull()), order_cols, name="_ordinal", rows_per_task=rows_per_task)
    filled = absent.withColumn(id_col, F.lit(start) + F.col("_ordinal")).drop("_ordinal")
    return df.where(F.col(id_col).isNotNull()).unionByName(filled)


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Readings with kept_id, the lowest reading_id of equal sensor_id, ts and value.

    NULL equals NULL and NaN equals NaN. A reading is a repeat when its own
    id is another.
    """
    same = Window.partitionBy("sensor_id", "ts", "value")
    return readings.withColumn("kept_id", F.min("reading_id").over(same))


# SQL of each rule family, over the five tables registered under their names.
def _required_sql() -> str:
    parts = []
    for table in SCHEMA_TABLES:
        key = PRIMARY_KEYS[table]
        schema = TABLES[table]
        for c in REQUIRED[table]:
            kind = schema[c].dataType
            cond = f"{c} IS NULL"
            if isinstance(kind, T.StringType):
                cond += f" OR {c} = ''"
            elif isinstance(kind, T.DoubleType):
                cond += f" OR isnan({c})"
            parts.append(f"SELECT '{table}' AS table_name, 'required:{c}' AS rule, {key} AS row_id FROM {table} WHERE {cond}")
        for c, n in MAX_BYTES.get(table, {}).items():
            parts.append(
                f"SELECT '{table}', 'length:{c}', {key} FROM {table} WHERE octet_length(encode({c})) > {n}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_REQUIRED_SQL = _required_sql()

CHECK_DOMAINS_SQL = """
SELECT 'sensors' AS table_name, 'domain:sensor_type' AS rule, sensor_id AS row_id FROM sensors
 WHERE sensor_type IS NOT NULL AND sensor_type <> '' AND sensor_type NOT IN ('TEMPERATURA', 'VIBRACAO', 'UMIDADE')
UNION ALL
SELECT 'sensors', 'domain:unit', sensor_id FROM sensors
 WHERE unit IS NOT NULL AND unit <> '' AND unit NOT IN ('C', 'MM_S', 'PCT')
UNION ALL
SELECT 'readings', 'domain:value', reading_id FROM readings
 WHERE value IS NOT NULL AND NOT isnan(value) AND (value <= -200 OR value >= 1000)
UNION ALL
SELECT 'maintenance_events', 'domain:event_type', event_id FROM maintenance_events
 WHERE event_type IS NOT NULL AND event_type <> '' AND event_type NOT IN ('INSPECAO', 'REPARO', 'FALHA')
UNION ALL
SELECT 'maintenance_events', 'domain:severity', event_id FROM maintenance_events
 WHERE severity IS NOT NULL AND NOT isnan(severity) AND (severity < 1 OR severity > 5)
"""

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'unique:{k}' AS rule, {k} AS row_id FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        """SELECT DISTINCT 'sensors', 'unique:asset_id,sensor_type', sensor_id FROM (
  SELECT sensor_id, min(sensor_id) OVER (PARTITION BY asset_id, sensor_type) AS lowest
  FROM sensors WHERE sensor_type IS NOT NULL) WHERE sensor_id > lowest"""
    ]
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, 'fk:{column}' AS rule, {PRIMARY_KEYS[child]} AS row_id FROM {child} c "
    f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{PRIMARY_KEYS[parent]} = c.{column})"
    for child, column, parent in FOREIGN_KEYS
)

INTEGRITY_REPORT_SQL = (
    f"SELECT DISTINCT * FROM ({CHECK_REQUIRED_SQL}\nUNION ALL\n{CHECK_DOMAINS_SQL}\nUNION ALL\n"
    f"{CHECK_UNIQUE_SQL}\nUNION ALL\n{CHECK_FOREIGN_KEYS_SQL})"
)
