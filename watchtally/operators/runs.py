"""Gaps-and-islands operators for merging overlapping or nearby time spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.times import HOUR


def with_run_start(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Group spans (``first`` to ``last``) into runs and add each run's start as ``run_start``.

    A span extends a run if it starts at most ``max_gap`` after the latest end of any earlier span.
    Each key is sorted in a single task, so pre-aggregate to a few spans per time bucket.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first", "last")
    max_prev_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(F.col("first") - max_prev_end <= max_gap, None).otherwise(
        F.col("first")
    )
    return spans.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window_spec)
    )


def contiguous_spans(points: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    """Group distinct grid times ``t`` into gap-free spans, split at hour boundaries.

    Each span has ``first`` and ``last`` in epoch seconds, and its input rows in ``points``.
    """
    value_cols = [name for name in points.columns if name not in keys]
    hour_window = Window.partitionBy(*keys, "hour").orderBy("second")
    return (
        points.selectExpr(
            "*", "unix_seconds(t) AS second", f"floor(second / {HOUR}) AS hour"
        )
        .withColumn("span", F.col("second") - F.row_number().over(hour_window) * step)
        .groupBy(*keys, "hour", "span")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.collect_list(F.struct(*value_cols)).alias("points"),
        )
        .drop("hour", "span")
    )
