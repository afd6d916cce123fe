"""Event delivery metrics: topic health and latency from acknowledgement to ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE, utc_day
from watchtally.operators.hot_keys import look_up, prefilter_by_keys
from watchtally.operators.quantiles import exact_quantiles
from watchtally.operators.wire import decode_messages
from watchtally.sources.registry import Registry
from watchtally.sources.scratch import materialize

FRESHNESS_TARGET = MINUTE


def topic_health(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count messages and ordering or completeness issues per topic partition.

    A message is ``miskeyed`` if its key differs from the event's user id, and ``misplaced`` if it
    is outside the most common partition for its key. Either can reorder a user's events.
    """
    deduped = messages.groupBy(*messages.columns).agg(F.count("*").alias("deliveries"))
    count_exprs = {
        "messages": "count(*)",
        "redeliveries": "sum(deliveries - 1)",
        "undecodable": "count(error)",
        "miskeyed": "count_if(error IS NULL AND NOT msg_key <=> binary(user_id))",
    }
    key_window = Window.partitionBy("msg_key").orderBy(
        F.desc("messages"), "partition_no"
    )
    return (
        decode_messages(deduped, registry)
        .groupBy("partition_no", "msg_key")
        .agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
        .withColumn(
            "is_stray", F.isnotnull("msg_key") & (F.row_number().over(key_window) > 1)
        )
        .groupBy("partition_no")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.expr("sum(if(is_stray, messages, 0)) AS misplaced"),
            F.expr("max(last) - min(first) + 1 - sum(messages) AS skipped_offsets"),
        )
    )


def time_to_queryable(
    raw: DataFrame, receipts: DataFrame, target_seconds: int = FRESHNESS_TARGET
) -> DataFrame:
    """Report latency from acknowledgement to first ingestion, by acknowledgement date.

    ``on_time`` counts events ingested within ``target_seconds``; ``lost`` counts those never
    ingested. A resent event that was already in the raw table has zero latency.
    """
    first_arrivals = (
        prefilter_by_keys(raw, receipts, "event_id")
        .groupBy("event_id")
        .agg(F.min("ingested_at").alias("arrived_at"))
    )
    elapsed_ms = "unix_millis(arrived_at) - unix_millis(acked_at)"
    latencies = materialize(
        look_up(receipts, first_arrivals, "event_id", "receipt_id").select(
            utc_day("acked_at").alias("ack_date"),
            F.expr(f"if(arrived_at < acked_at, 0, {elapsed_ms}) AS wait"),
        )
    )
    counts = latencies.groupBy("ack_date").agg(
        F.expr("count(*) AS receipts"),
        F.expr(f"count_if(wait <= {target_seconds * 1000}) AS on_time"),
        F.expr("count_if(wait IS NULL) AS lost"),
    )
    quantiles = {"median_wait_ms": 0.5, "p95_wait_ms": 0.95}
    return counts.join(
        exact_quantiles(latencies, ["ack_date"], "wait", quantiles), "ack_date", "left"
    )
