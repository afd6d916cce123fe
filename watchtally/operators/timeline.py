"""Skew-resistant lag and as-of join operators.

A window partitioned only by key would sort a hot key, such as a shared account or a busy series,
in one task. These operators also partition by short time slices and exchange only one or two rows
per slice. Timestamps are epoch milliseconds; negate them to look forward instead of backward.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MILLIS = 15 * 60 * 1000


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    epoch_millis: Column,
    columns: Sequence[str],
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row (null for the first).

    ``epoch_millis`` and ``tiebreakers`` must define a total order within each key.
    """
    payload = F.struct(*columns)
    slice_window = Window.partitionBy("slice", *keys).orderBy("millis", *tiebreakers)
    key_window = Window.partitionBy(*keys).orderBy("millis", *tiebreakers)
    lagged = _with_time_slice(df, epoch_millis).withColumns(
        {
            "previous": F.lag(payload).over(slice_window),
            "closes_slice": F.lead("millis").over(slice_window).isNull(),
        }
    )
    slice_first_rows = (
        lagged.filter("previous IS NULL OR closes_slice")
        .withColumn("across", F.lag(payload).over(key_window))
        .filter("previous IS NULL")
        .select(*df.columns, F.col("across").alias("previous"))
    )
    remaining_rows = lagged.filter("previous IS NOT NULL").select(
        *df.columns, "previous"
    )
    return remaining_rows.unionByName(slice_first_rows)


def as_of(
    df: DataFrame, keys: Sequence[str], epoch_millis: Column, value: Column
) -> DataFrame:
    """As-of self-join rows with a null ``value`` (left) to rows with a non-null one (right).

    Return the left rows with a ``mark`` column holding the key's latest ``value`` at or before
    their timestamp. Ties resolve to the greatest value.
    """
    timeline = _with_time_slice(df, epoch_millis).withColumn(
        "found", F.when(value.isNotNull(), F.struct("millis", value.alias("mark")))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy("slice", *keys)
        .agg(F.max("found").alias("last"), F.expr("bool_or(found IS NULL) AS looks"))
        .withColumn("found", F.max("last").over(preceding_window))
        .filter("looks AND found IS NOT NULL")
        .select(*keys, "slice", "found.millis", "found")
    )
    slice_window = Window.partitionBy("slice", *keys).orderBy("millis")
    return (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("latest", F.max("found").over(slice_window))
        .filter("found IS NULL")
        .select(*df.columns, "latest.mark")
    )


def _with_time_slice(df: DataFrame, epoch_millis: Column) -> DataFrame:
    return df.withColumns(
        {"millis": epoch_millis, "slice": F.floor(epoch_millis / SLICE_MILLIS)}
    )
