"""Event topic implementations backed by Kafka or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.schemas import MESSAGE, MESSAGE_KEY
from watchtally.sources.inputs import stream_parquet
from watchtally.sources.partitioned import PartitionedTable

DEFAULT_PARTITIONS = 3
# Maximum messages per micro-batch when a stream is catching up on a backlog.
BATCH_SIZE = 500_000_000
# Kafka producer settings: wait for acknowledgement from all replicas and retry failed sends.
PRODUCER_DEFAULTS = {
    "acks": "all",
    "enable.idempotence": "true",
    "retries": "10",
    "retry.backoff.ms": "500",
    "compression.type": "snappy",
    "linger.ms": "5",
}


class Topic(Protocol):
    """A partitioned message log. Messages with the same key go to the same partition."""

    def publish(self, messages: DataFrame) -> None:
        """Write ``msg_key`` and ``msg_value``, raising if any message can't be written.

        A broker may override the supplied ``msg_offset`` and ``appended_at``.
        """

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""


class FolderTopic:
    """A file-backed ``Topic`` that preserves supplied offsets and skips those already written.

    Each topic partition is a subdirectory written by many tasks, so hot keys cause no task skew.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.partitions = partitions
        self._table = PartitionedTable(
            spark, path, MESSAGE, "partition_no", ["msg_offset"], rebalance=False
        )

    def publish(self, messages: DataFrame) -> None:
        partition = F.pmod(F.hash("msg_key"), F.lit(self.partitions))
        self._table.append_missing(
            messages.withColumn("partition_no", partition), MESSAGE_KEY
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def stream(self) -> DataFrame:
        df = stream_parquet(self._table.spark, self._table.path, MESSAGE)
        partition = F.regexp_extract(
            "_metadata.file_path", r"/partition_no=(\d+)/[^/]+$", 1
        )
        return df.withColumn(
            "partition_no", F.coalesce("partition_no", partition.try_cast("int"))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed ``Topic``. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once. Messages resent after a failure carry the same event and are
    deduplicated like other event versions. ``settings`` override the default Kafka client config.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        options = self._client_options(PRODUCER_DEFAULTS)
        records.write.format("kafka").options(**options, topic=self.name).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", BATCH_SIZE
        )
        return from_kafka_records(reader.options(**self._subscription()).load())

    def _client_options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        settings = {**defaults, **self.settings, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def _subscription(self) -> dict[str, str]:
        return {
            **self._client_options({}),
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS partition_no",
        "timestamp AS appended_at",
        "key AS msg_key",
        "value AS msg_value",
    )
