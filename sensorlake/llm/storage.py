"""Reading text tables, and writing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.session import work_path

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one text table with its declared schema."""
    return spark.read.schema(TEXT_TABLES[name]).parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back.

    Later jobs start from the files, so a lost executor costs only its own
    tasks, and a result used several times is computed once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])).parquet(path)
