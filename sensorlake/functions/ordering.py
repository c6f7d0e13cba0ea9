"""Row positions and running offsets that never funnel a whole series into one task.

A plain ``row_number()`` over an unpartitioned window, or over a series that
holds a third of the table, sorts everything in one task. These helpers
split the order into buckets: each bucket is numbered by its own window
task, and a small table of bucket sizes supplies each bucket's offset.
The bucket expression must not decrease along the order.

Where no such bucket keeps its size whatever the data, ``numbered`` cuts
the order itself into ranges of a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import stored

ROWS_PER_TASK = 1 << 20
ROW_BITS = 33  # monotonically_increasing_id holds the partition above these bits and the row below

def positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket: Column,
    partition_cols: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in its partition's order.

    ``bucket`` is a coarse, order-preserving key (an hour of ``ts``, a block
    of line numbers). Only the bucket-size table, one row per partition and
    bucket, passes through a window per partition. With ``total_name`` the
    partition's row count is added too. Rows with a NULL bucket or NULL
    partition columns are numbered like others, a NULL bucket first.
    """
    # Inside a struct a NULL equals a NULL, so the join below loses no row.
    b = df.withColumn("_pos_key", F.struct(*partition_cols, bucket.alias("_pos_bucket")))
    sizes = b.groupBy("_pos_key").agg(F.count(F.lit(1)).alias("_pos_n"))
    ordered = Window.partitionBy(*(F.col("_pos_key")[c] for c in partition_cols)).orderBy(F.col("_pos_key")["_pos_bucket"])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    extra = []
    if total_name:
        extra.append(F.sum("_pos_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(total_name))
    offsets = sizes.select("_pos_key", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset"), *extra)
    inner = Window.partitionBy("_pos_key").orderBy(*order_cols)
    return (
        b.join(offsets, "_pos_key")
        .withColumn(name, F.col("_pos_offset") + F.row_number().over(inner))
        .drop("_pos_key", "_pos_offset")
    )


def sorted_ranges(df: DataFrame, order_cols: Sequence[str | Column], name: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt into sorted ranges of about half of ``rows_per_task`` rows, as stored.

    ``name`` holds the number of a row's range above its place in the range,
    which is what ``monotonically_increasing_id`` gives. The rows are counted
    and sampled, so ranges are even however the values cluster; equal rows
    can be parted, as their place in the input breaks ties.
    """
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, -(-2 * df.count() // rows_per_task))
    order = [*order_cols, "_tie"]
    dealt = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return stored(dealt.drop("_tie").withColumn(name, F.monotonically_increasing_id()), "sorted-ranges")


def numbered(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    partition_cols: Sequence[str] = (),
    name: str = "position",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in its partition's order, at any density.

    A position is the row's place in its sorted range after all earlier
    ranges, so only one row per range and partition passes through a window.
    NULL partition values are a partition of their own.
    """
    placed = sorted_ranges(df, [*partition_cols, *order_cols], "_num_at", rows_per_task)
    # Inside a struct a NULL equals a NULL, so the join below loses no row.
    keyed = placed.withColumn("_num_key", F.struct(F.shiftright("_num_at", ROW_BITS).alias("range"), *partition_cols))
    before = Window.partitionBy(*(F.col("_num_key")[c] for c in partition_cols)).orderBy(F.col("_num_key")["range"])
    sizes = keyed.groupBy("_num_key").agg(F.count(F.lit(1)).alias("rows"), F.min("_num_at").alias("_num_first"))
    earlier = F.coalesce(F.sum("rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_num_key", (earlier - F.col("_num_first") + F.lit(1)).alias("_num_start"))
    return keyed.join(starts, "_num_key").withColumn(name, F.col("_num_start") + F.col("_num_at")).drop("_num_key", "_num_start", "_num_at")


def exclusive_running_sum(df: DataFrame, order_col: str, value_col: str, name: str = "offset", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``name``, the sum of ``value_col`` over all rows before each row in the order of ``order_col``.

    ``order_col`` must be unique; its values may lie close or far apart. The
    rows are numbered and summed in blocks of ``rows_per_task``; only one
    total per block passes through a single window.
    """
    b = numbered(df, [order_col], name="_rs_at", rows_per_task=rows_per_task)
    b = b.withColumn("_rs_block", F.floor((F.col("_rs_at") - F.lit(1)) / F.lit(rows_per_task)))
    totals = b.groupBy("_rs_block").agg(F.sum(value_col).alias("_rs_total"))
    before_block = Window.orderBy("_rs_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_rs_block", F.coalesce(F.sum("_rs_total").over(before_block), F.lit(0)).alias("_rs_base"))
    inside = Window.partitionBy("_rs_block").orderBy("_rs_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.join(bases, "_rs_block")
        .withColumn(name, F.col("_rs_base") + F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
        .drop("_rs_block", "_rs_base", "_rs_at")
    )
