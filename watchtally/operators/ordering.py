"""Distributed prefix sums over ordered data that is too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame, value_col: str, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` in each ``within`` group.

    Rows are range-partitioned, which also splits large groups. The partitions are materialized
    because Spark would sample different range boundaries on recomputation.
    """
    partitioned = df.repartitionByRange(*within, *order_cols).withColumn(
        "part", F.spark_partition_id()
    )
    return prefix_sum_across_partitions(
        materialize(partitioned), value_col, order_cols, within
    ).drop("part")


def prefix_sum_across_partitions(
    df: DataFrame, value_col: str, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_prefix_sum``, for rows that already have a range partition id in ``part``."""
    offset_window = Window.partitionBy(*within).orderBy("part")
    totals = df.groupBy("part", *within).agg(F.sum(value_col).alias("total"))
    offset = (F.sum("total").over(offset_window) - F.col("total")).alias("carried")
    # Only a partition's first group can span earlier partitions, so each has at most one offset.
    offsets = totals.select("part", *within, offset).filter("carried != 0")
    local_window = Window.partitionBy("part", *within).orderBy(*order_cols)
    local_sum = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = F.coalesce("carried", F.lit(0)) + local_sum - F.col(value_col)
    joined = df.join(F.broadcast(offsets), ["part", *within], "left")
    return joined.select(*df.columns, prefix_sum.alias("before"))
