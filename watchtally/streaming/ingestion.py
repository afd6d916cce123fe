"""Streaming intake, raw ingestion and deduplication.

These streams are stateless. They rely on the target tables to track what has been written, so
memory does not grow with history and a replayed batch is not double-counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.operators.wire import decode_messages
from watchtally.plans.ingestion import (
    keep_dead_letters,
    land_messages,
    load_lines,
    publish_checked,
    triage,
)
from watchtally.plans.maintenance import merge_events
from watchtally.session import cached
from watchtally.sources.inputs import read_json_lines
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.registry import Registry
from watchtally.sources.topics import Topic
from watchtally.streaming.runner import start_foreach_batch

_ACK_COLUMNS = ("given_id", "event_id", "user_id", "event_time")


def acknowledgements_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of post statuses: ``published`` with the event, or ``refused`` with a reason."""
    schema = (
        "post_id BIGINT, status STRING, reason STRING, given_id STRING, event_id STRING, "
        "user_id STRING, event_time TIMESTAMP, received_date DATE"
    )
    return PartitionedTable(spark, path, schema, "received_date", ["post_id"])


def stream_intake(
    posts: DataFrame,
    registry: Registry,
    topic: Topic,
    rejects: PartitionedTable,
    acknowledgements: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate and publish posts, acknowledging each after its message or rejection is written."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(triage(batch_df)) as validated_df:
            publish_checked(validated_df, registry, topic, rejects)
            acks_df = validated_df.selectExpr(
                "post_id",
                "if(reason IS NULL, 'published', 'refused') AS status",
                "reason",
                *(
                    f"if(reason IS NULL, {name}, NULL) AS {name}"
                    for name in _ACK_COLUMNS
                ),
                "received_date",
            )
            acknowledgements.append_missing(acks_df, ["post_id"])

    return start_foreach_batch(posts, process_batch, progress, interval)


def stream_ingest(
    messages: DataFrame,
    registry: Registry | Callable[[], Registry],
    raw_table: PartitionedTable,
    dead_letters: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a topic into the raw table, dead-lettering undecodable messages without failing.

    If ``registry`` is a callable, it is called for each batch to pick up newly registered schemas.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        land_messages(
            batch_df,
            registry() if callable(registry) else registry,
            raw_table,
            dead_letters,
        )

    raw_table.prepare()
    return start_foreach_batch(messages, process_batch, progress, interval)


def stream_json_lines(
    input_dir: str,
    raw_table: PartitionedTable,
    rejects: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest new JSON Lines files, using each file's modification time as its received time.

    A restart may write a file's lines again. These are exact duplicates and are counted only once.
    """
    lines_df = read_json_lines(
        raw_table.spark.readStream, input_dir, F.col("_metadata.file_modification_time")
    )
    return start_foreach_batch(
        lines_df, lambda df, _: load_lines(df, raw_table, rejects), progress, interval
    )


def stream_dead_letters(
    messages: DataFrame,
    registry: Registry,
    dead_letters: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a topic's undecodable messages to the dead-letter table without ingesting its events."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        keep_dead_letters(decode_messages(batch_df, registry), dead_letters)

    return start_foreach_batch(messages, process_batch, progress, interval)


def stream_current_events(
    events: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each event into ``table``, however late a correction arrives.

    ``dropDuplicates`` is unsuitable because it keeps the first version it sees.
    """
    return start_foreach_batch(
        events, lambda df, _: merge_events(df, table), progress, interval
    )
