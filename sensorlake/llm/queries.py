"""The operators of this package over the text tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    decontamination,
    exact_dedup,
    lexical_search,
    secret_scan,
    sharding,
    simhash,
    source_mixing,
    token_counts,
    toxicity,
    vector_search,
)
from sensorlake.llm.storage import read_text_table


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    return secret_scan.secret_digests(secret_scan.scan_documents(read_text_table(spark, sf_dir, "documents")))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_text_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document gives to a mix of sources weighted 1, 2, 3 in turn."""
    mix = source_mixing.mix_sources(read_text_table(spark, sf_dir, "documents"), weights=(1, 2, 3), max_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_text_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)


def token_totals(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram tokens of every document, with the 32,000-piece vocabulary of the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = token_counts.read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    return token_counts.count_tokens(read_text_table(spark, sf_dir, "documents"), vocabulary)


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of nearly equal bytes."""
    docs = read_text_table(spark, sf_dir, "documents")
    placed = sharding.assign_shards(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model learned from the labelled ones."""
    return toxicity.toxic_documents(read_text_table(spark, sf_dir, "documents"), read_text_table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold test items, and which."""
    return decontamination.benchmark_leaks(read_text_table(spark, sf_dir, "documents"), read_text_table(spark, sf_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches by inner product of every hundredth embedding, among all others."""
    return vector_search.nearest_vectors(read_text_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match every test item best."""
    return lexical_search.rank_documents(read_text_table(spark, sf_dir, "documents"), read_text_table(spark, sf_dir, "benchmark"), k=50)
