"""Keeping the best few of very many scored rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def best_of(group: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of every group, by group and rank; equal scores by ascending ``tie``."""
    order = np.lexsort((tie, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def ranked_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every key in ``order``, with their rank from 1.

    Rows are first cut to ``k`` per key and task, then per key and one of
    64 parts, so no task gathers what all tasks found for a key.
    """
    salted = df.withColumn("_salt", F.spark_partition_id() % F.lit(SALTS))
    few = salted.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order))).where(F.col("_rank") <= k)
    return few.drop("_salt", "_rank").withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
