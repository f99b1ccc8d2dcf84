"""Consecutive row numbering for groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlake.session import checkpointed


def add_row_numbers(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add zero-based row numbers per group. Expects few, non-null groups and no ordering ties.

    A window function would sort an entire group in one task. Instead, a range-partitioned sort
    spreads each group over many partitions, and rows are numbered within each partition and offset
    by the group's preceding row count. ``materialize`` persists the sorted rows, so counting and
    numbering see the same partitions even if executors are lost in between.
    """
    sorted_df = materialize(
        df.orderBy(group_col, *order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Sorting yields fewer (group, partition) pairs than partitions plus groups, bounding the broadcast.
    partition_stats = sorted_df.groupBy(group_col, "_partition").agg(
        F.count("*").alias("length"), F.min("_serial").alias("first_serial")
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("_partition")
    offset = (
        F.sum("length").over(cumulative_window)
        - F.col("length")
        - F.col("first_serial")
    )
    offsets = partition_stats.select(group_col, "_partition", offset.alias("_shift"))
    return sorted_df.join(F.broadcast(offsets), [group_col, "_partition"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
