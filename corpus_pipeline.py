"""The corpus pipeline: from raw documents to shards of clean, distinct, mixed text.

Every stage takes (spark, docs, folder of the tables) and works on all
documents that its predecessor kept. Each result is written as Parquet and
read again, so a stage starts from files.

Stages decide by doc_id. A row without one is decided by itself, under a
key made of its place in the stage's input; rows repeated under one doc_id
stay or go together. NULL and empty texts are documents like others. Other
columns pass through, whatever their names; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import decontamination, sharding, simhash, source_mixing, toxicity
from sensorlake.llm.storage import read_text_table, saved


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as one column doc, with a key: the doc_id, or a number of its own above 2^62 for a row without one.

    The number is a hash of the row's file and place in it, which every
    reading of the stored documents gives alike.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from Parquet
        docs = saved(docs, "corpus-input")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), place).alias("key"), F.struct("*").alias("doc"))


def by_key(rows: DataFrame) -> DataFrame:
    """What the operators read of keyed documents, under their keys."""
    return rows.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    rows = keyed(docs)
    scored = toxicity.toxic_documents(by_key(rows), read_text_table(spark, sf_dir, "labels"), threshold=0.7)
    toxic = saved(scored.where("predicted = 1").select(F.col("doc_id").alias("key")), "toxic-keys")
    return rows.join(toxic, "key", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, if any has one."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(by_key(rows), shingle_words=4, max_bits=4)
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")), "key", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item."""
    rows = keyed(docs)
    found = decontamination.benchmark_leaks(by_key(rows), read_text_table(spark, sf_dir, "benchmark"))
    leaks = saved(found.select(F.col("doc_id").alias("key")), "leak-keys")
    return rows.join(leaks, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix itself: each document as often as its source's target asks for, up to three times."""
    rows = keyed(docs)
    mix = source_mixing.mix_sources(by_key(rows), weights=(1, 2, 3), max_copies=3).where("copies > 0")
    copies = mix.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    return rows.join(copies, "key").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their size, shard and slot, in 16 shards of nearly equal bytes."""
    return sharding.assign_shards(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
