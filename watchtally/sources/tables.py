"""Schema, partitioning and sort order of the tables shared across jobs."""

from pyspark.sql import SparkSession

from watchtally import schemas
from watchtally.schemas import EVENT_KEY, MESSAGE_KEY, SECTIONS, Section
from watchtally.sources.partitioned import PartitionedTable

AggregateTables = dict[Section, PartitionedTable]

# Sorting this many samples on write uses 100 to 200 MB of memory per task.
SAMPLES_PER_TASK = 400_000


def raw_table(spark: SparkSession, path: str) -> PartitionedTable:
    """All event versions, partitioned by event date and sorted by user, session, time and ID."""
    return PartitionedTable(spark, path, schemas.RAW_EVENT, "event_date", EVENT_KEY)


def landed_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The raw table with each row's source topic partition and offset, where available."""
    return PartitionedTable(spark, path, schemas.LANDED_EVENT, "event_date", EVENT_KEY)


def compacted_offsets_table(raw: PartitionedTable) -> PartitionedTable:
    """Topic offsets ingested into each date partition of ``raw`` before it was compacted.

    Stored in a subdirectory that readers of the raw table ignore.
    """
    schema = "partition_no INT, msg_offset BIGINT, event_date DATE"
    return PartitionedTable(
        raw.spark, f"{raw.path}/_positions", schema, "event_date", MESSAGE_KEY
    )


def aggregate_table(
    spark: SparkSession, root: str, section: Section
) -> PartitionedTable:
    """The analytical table for one daily aggregate."""
    path = f"{root}/{section.name}"
    return PartitionedTable(spark, path, section.schema, section.day, section.keys[1:])


def aggregate_tables(spark: SparkSession, root: str) -> AggregateTables:
    """The analytical tables for daily metrics, top movies and cohort retention."""
    return {section: aggregate_table(spark, root, section) for section in SECTIONS}


def rejects_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Rejected posts with their full body and rejection reason, partitioned by received date."""
    schema = f"{schemas.POST}, reason STRING, received_date DATE"
    return PartitionedTable(spark, path, schema, "received_date", ["post_id"])


def rejected_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Rejected event file lines with their text and rejection reason, partitioned by load date."""
    schema = "source_file STRING, body STRING, reason STRING, received_at TIMESTAMP"
    return PartitionedTable(
        spark, path, f"{schema}, received_date DATE", "received_date"
    )


def dead_letters_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Undecodable messages with raw bytes and failure reason, partitioned by broker append date."""
    schema = f"{schemas.MESSAGE}, reason STRING, appended_date DATE"
    return PartitionedTable(spark, path, schema, "appended_date", MESSAGE_KEY)


def replayed_offsets_table(dead_letters: PartitionedTable) -> PartitionedTable:
    """Topic offsets removed from ``dead_letters`` by a replay, stored in a subdirectory of it."""
    path = f"{dead_letters.path}/_replayed"
    schema = "partition_no INT, msg_offset BIGINT, appended_date DATE"
    return PartitionedTable(
        dead_letters.spark, path, schema, "appended_date", MESSAGE_KEY
    )


def watch_time_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Daily watch time, playback count and viewer count per movie."""
    schema = "watch_date DATE, movie_id STRING, watch_ms BIGINT, playbacks BIGINT, viewers BIGINT"
    return PartitionedTable(spark, path, schema, "watch_date", ["movie_id"])


def user_sketches_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Daily active user sketches. They are mergeable, so late data just appends another sketch."""
    return PartitionedTable(
        spark, path, "metric_date DATE, users BINARY", "metric_date"
    )


def sample_table(
    spark: SparkSession, path: str, field: str, order: list[str]
) -> PartitionedTable:
    """A stream's sample history, partitioned by an extra ``field`` given as ``name TYPE``."""
    (partition,), schema = (
        schemas.parse_schema_fields(field),
        f"{schemas.SAMPLE}, {field}",
    )
    return PartitionedTable(
        spark, path, schema, partition, order, rows_per_task=SAMPLES_PER_TASK
    )
