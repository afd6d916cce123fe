"""Sessionization: group each user's events into visits using an inactivity timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE, period_number
from watchtally.operators.runs import with_run_start

INACTIVITY_TIMEOUT = 30 * MINUTE


def visit_pieces(events: DataFrame, silence: int = INACTIVITY_TIMEOUT) -> DataFrame:
    """Pre-aggregate deduplicated events into one partial visit per user and time bucket.

    Buckets are ``silence`` seconds wide, so no gap within a bucket can exceed the timeout.
    """
    return (
        events.groupBy("user_id", period_number("event_time", silence).alias("period"))
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("events"),
        )
        .drop("period")
    )


def merge_visits(
    visits: DataFrame, silence: int = INACTIVITY_TIMEOUT, *extra_aggs: Column
) -> DataFrame:
    """Merge partial or full visits at most ``silence`` seconds apart, adding any ``extra_aggs``."""
    intervals = visits.withColumns(
        {"first": F.unix_millis("visit_start"), "last": F.unix_millis("visit_end")}
    )
    return (
        with_run_start(intervals, ["user_id"], silence * 1000)
        .groupBy("user_id", "run_start")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("events").alias("events"),
            *extra_aggs,
        )
        .drop("run_start")
    )
