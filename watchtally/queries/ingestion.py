"""Ingestion queries that convert posted JSON and topic messages into events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.text import lower_hex
from watchtally.operators import delivery, wire
from watchtally.operators.intake import filter_accepted, validate_posts, filter_rejected
from watchtally.operators.versions import current_events
from watchtally.plans.ingestion import publish_checked, triage
from watchtally.queries.loading import load_schema_registry
from watchtally.schemas import EVENT, EVENT_KEY, RAW_EVENT, parse_schema_fields
from watchtally.sources import tables
from watchtally.sources.inputs import EVENT_POSTS, TOPIC_MESSAGES, VIEW_EVENTS
from watchtally.sources.scratch import materialize, new_run_folder
from watchtally.sources.topics import FolderTopic
from watchtally.streaming import ingestion as streams

# A message starts with the header, a one-byte length prefix and the 36-character event id.
_BYTES_UP_TO_EVENT_ID = wire.HEADER_BYTES + 1 + 36


def check_post_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each post body against the event schema and list any invalid fields."""
    return validate_posts(EVENT_POSTS.read(spark, data_dir)).select(
        "post_id", "verdict", "bad_fields"
    )


def get_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected posts, each with the first validation rule it failed."""
    validated = validate_posts(EVENT_POSTS.read(spark, data_dir))
    return filter_rejected(validated).select("post_id", "received_at", "reason", "body")


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accepted posts into raw events with defaults, canonical ids and UTC timestamps."""
    validated = validate_posts(EVENT_POSTS.read(spark, data_dir))
    return filter_accepted(validated).select(
        "post_id", "given_id", *parse_schema_fields(RAW_EVENT)
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current events as keyed, framed Avro messages in hex, to replay history onto a topic."""
    events = current_events(VIEW_EVENTS.read(spark, data_dir))
    return wire.encode_events(events, load_schema_registry(spark, data_dir)).select(
        *EVENT_KEY,
        lower_hex("msg_key").alias("key_hex"),
        lower_hex("msg_value").alias("value_hex"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode topic messages, returning an event or a decoding error for each."""
    messages = TOPIC_MESSAGES.read(spark, data_dir).drop("appended_at", "msg_key")
    return wire.decode_messages(
        messages.distinct(), load_schema_registry(spark, data_dir)
    ).select(
        "partition_no", "msg_offset", "schema_id", "error", *parse_schema_fields(EVENT)
    )


def build_topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps, and undecodable or misrouted messages per partition."""
    return delivery.topic_health(
        TOPIC_MESSAGES.read(spark, data_dir), load_schema_registry(spark, data_dir)
    )


def ingest_and_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid posts to a topic, quarantine the rest and return the topic's messages.

    ``tail_hex`` holds the message bytes after the event id, so it is unaffected by generated ids.
    """
    root = new_run_folder(spark, "intake")
    topic = FolderTopic(spark, f"{root}/topic")
    rejects = tables.rejects_table(spark, f"{root}/rejects")
    validated = materialize(triage(EVENT_POSTS.read(spark, data_dir)))
    publish_checked(validated, load_schema_registry(spark, data_dir), topic, rejects)
    return (
        topic.read()
        .withColumnRenamed("msg_offset", "post_id")
        .join(validated.select("post_id", "given_id"), "post_id")
        .select(
            "post_id",
            "given_id",
            "partition_no",
            lower_hex("msg_key").alias("key_hex"),
            lower_hex("msg_value").alias("value_hex"),
            lower_hex(F.substr("msg_value", F.lit(_BYTES_UP_TO_EVENT_ID + 1))).alias(
                "tail_hex"
            ),
        )
    )


def stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming intake job and return each post's acknowledgement."""
    root = new_run_folder(spark, "stream-intake")
    acknowledgements = streams.acknowledgements_table(spark, f"{root}/acknowledgements")
    streams.stream_intake(
        EVENT_POSTS.stream(spark, data_dir),
        load_schema_registry(spark, data_dir),
        FolderTopic(spark, f"{root}/topic"),
        tables.rejects_table(spark, f"{root}/rejects"),
        acknowledgements,
        f"{root}/progress",
    ).awaitTermination()
    return acknowledgements.read().drop(acknowledgements.partition)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a raw table and return it. Bad messages go to the dead-letter table."""
    root = new_run_folder(spark, "stream-ingest")
    raw = tables.landed_table(spark, f"{root}/raw")
    streams.stream_ingest(
        TOPIC_MESSAGES.stream(spark, data_dir),
        load_schema_registry(spark, data_dir),
        raw,
        tables.dead_letters_table(spark, f"{root}/dead_letters"),
        f"{root}/progress",
    ).awaitTermination()
    return raw.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream undecodable messages to a dead-letter table and return them with hex-encoded bytes."""
    root = new_run_folder(spark, "stream-dead-letters")
    dead_letters = tables.dead_letters_table(spark, f"{root}/dead_letters")
    streams.stream_dead_letters(
        TOPIC_MESSAGES.stream(spark, data_dir),
        load_schema_registry(spark, data_dir),
        dead_letters,
        f"{root}/progress",
    ).awaitTermination()
    return dead_letters.read().select(
        "partition_no",
        "msg_offset",
        "appended_at",
        "reason",
        lower_hex("msg_key").alias("key_hex"),
        lower_hex("msg_value").alias("value_hex"),
    )
