"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from watchtally import schemas

# Streams process a backlog in micro-batches of about this size, checkpointing after each.
BATCH_BYTES = 500 << 30


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like ``read_parquet``, but raise on missing columns instead of filling them with nulls."""
    if (
        missing := schemas.parse_schema_fields(schema).keys()
        - spark.read.parquet(path).columns
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return read_parquet(spark, path, schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or folder as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    parent, separator, basename = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def read_json_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str, received_at: Column
) -> DataFrame:
    """Read files recursively, returning each unparsed line as ``body`` with its ``source_file``."""
    return reader.text(input_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        received_at.alias("received_at"),
        F.col("value").alias("body"),
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = schemas.parse_schema_fields(schema).items()
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in fields
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


@dataclass(frozen=True)
class Input:
    """An input table stored at ``<data_dir>/<name>.parquet``, as a single file or a folder."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_parquet(spark, f"{data_dir}/{self.name}.parquet", self.schema)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, f"{data_dir}/{self.name}.parquet", self.schema)


VIEW_EVENTS = Input("view_events", schemas.VIEW_EVENT)
EVENT_POSTS = Input("event_posts", schemas.POST)
TOPIC_MESSAGES = Input("topic_messages", schemas.MESSAGE)
WRITER_SCHEMAS = Input("writer_schemas", schemas.WRITER_SCHEMA)
EVENT_RECEIPTS = Input("event_receipts", schemas.RECEIPT)
ERASURE_REQUESTS = Input("erasure_requests", schemas.ERASURE_REQUEST)
DAY_REQUESTS = Input("day_requests", schemas.DAY_REQUEST)
REQUEST_LOG = Input("request_log", schemas.REQUEST)
METRIC_SAMPLES = Input("metric_samples", schemas.SAMPLE)


def load_requested_days(spark: SparkSession, data_dir: str, kind: str) -> list[date]:
    """Return the sorted distinct dates requested for ``recompute``, ``export`` or ``purge``."""
    requests = DAY_REQUESTS.read(spark, data_dir).filter(F.col("request_kind") == kind)
    return sorted(
        row.target_date for row in requests.select("target_date").distinct().collect()
    )
