"""Skew-tolerant window operations for groups too large for a single task.

A standard window shuffles each group to one task. These operators range-partition the rows first, so a
large group spans multiple partitions. Windows run within each partition, and one summary row per group
and partition propagates totals or the last value across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.session import materialize

Order = Sequence[Column | str]

_SLICE_KEYS = ["_group", "_slice"]


def _range_partition(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them stable when the DataFrame is reused.
    return materialize(
        partitioned.withColumn("_group", F.struct(*by) if by else F.lit(0))
    )


def running_total(
    df: DataFrame, by: Sequence[str], order_by: Order, amount: Column | str
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the group's preceding rows, and ``group_total``."""
    partitioned = _range_partition(df, by, order_by)
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(_SLICE_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(_SLICE_KEYS)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *_SLICE_KEYS,
            F.zeroifnull(F.sum("_amount").over(offset_window)).alias("_offset"),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    prefix_sum = F.col("_offset") + F.zeroifnull(F.sum(amount).over(local_window))
    return (
        partitioned.join(offsets, _SLICE_KEYS)
        .withColumn("total_before", prefix_sum)
        .drop(*_SLICE_KEYS, "_offset")
    )


def with_row_number(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    running_counts = running_total(df, by, order_by, F.lit(1)).withColumnRenamed(
        "group_total", "group_size"
    )
    return running_counts.withColumn("position", F.expr("total_before + 1")).drop(
        "total_before"
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row within the group; null for the first row."""
    partitioned = _range_partition(df, by, order_by)
    values = F.struct(*columns)
    boundary_rows = (
        partitioned.groupBy(_SLICE_KEYS)
        .agg(F.max_by(values, F.struct(*order_by)).alias("_last"))
        .select(
            *_SLICE_KEYS,
            F.lag("_last")
            .over(Window.partitionBy("_group").orderBy("_slice"))
            .alias("_carried"),
        )
    )
    previous = F.coalesce(
        F.lag(values).over(Window.partitionBy(_SLICE_KEYS).orderBy(*order_by)),
        "_carried",
    )
    return (
        partitioned.join(boundary_rows, _SLICE_KEYS)
        .withColumn("previous", previous)
        .drop(*_SLICE_KEYS, "_carried")
    )


def most_common(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the weighted mode of ``columns`` per group, breaking ties in ascending order with nulls first."""
    frequencies = df.groupBy(*by, *columns).agg(F.expr(f"-sum({weight}) AS _rank"))
    modes = frequencies.groupBy(*by).agg(
        F.min(F.struct("_rank", *columns)).alias("_winner")
    )
    return modes.select(*by, "_winner.*").drop("_rank")
