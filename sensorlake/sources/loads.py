"""Parquet tables that grow load by load, written by batch jobs and streams alike.

Every load has a partition of its own, ``load=<name>``, and readers just
read the table. A load that runs again under its name, after a failed write
or as a restarted stream does, replaces its own partitions, so its rows are
there once. A name stands for one batch of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_load(rows: DataFrame, table: str, load: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Add ``rows`` to ``table`` as the load of that name, in place of what it wrote before.

    Without a name the load is a new one each time.
    """
    named = rows.withColumn("load", F.lit(load or uuid.uuid4().hex))
    writer = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load", *partition_by).parquet(table)


def read_loads(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows with the name of their ``load``; none if nothing was ever loaded."""
    columns = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
    try:
        # Partition columns that the schema does not name would come along.
        return spark.read.schema(columns).parquet(table).select(*columns.fieldNames())
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], columns)
