"""End-to-end pipeline from posted JSON to exported daily documents, under one root folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchtally.operators.activity import METRIC_COLUMNS
from watchtally.operators.documents import document_headlines
from watchtally.operators.reports import lookup_metrics
from watchtally.plans.aggregation import recompute
from watchtally.plans.export import export_days
from watchtally.plans.ingestion import land_messages, publish_posts
from watchtally.schemas import METRICS
from watchtally.sources import tables
from watchtally.sources.exports import ExportFolder
from watchtally.sources.registry import Registry
from watchtally.sources.serving import FolderServingStore
from watchtally.sources.topics import FolderTopic


def run_pipeline(
    posts: DataFrame, registry: Registry, root: str, now: datetime
) -> DataFrame:
    """Publish, land, aggregate, serve and export ``posts``. The pipeline is idempotent.

    Returns one row per event date with the event count, the metrics from the serving store, and
    the ranked movies and returning user counts from the export.
    """
    spark = posts.sparkSession
    topic = FolderTopic(spark, f"{root}/topic")
    raw = tables.landed_table(spark, f"{root}/raw")
    dead_letters = tables.dead_letters_table(spark, f"{root}/dead_letters")
    aggregates = tables.aggregate_tables(spark, f"{root}/aggregates")
    serving = FolderServingStore(spark, f"{root}/serving")
    exports = ExportFolder(spark, f"{root}/exports")

    publish_posts(
        posts, registry, topic, tables.rejects_table(spark, f"{root}/rejects")
    )
    land_messages(topic.read(), registry, raw, dead_letters)
    days = raw.partitions()
    summary = recompute(raw.read(), days, now, aggregates, serving)
    export_days(serving, exports, days, now)

    served = lookup_metrics(serving.read()[METRICS]).withColumnRenamed(
        "metric_date", "event_date"
    )
    exported = document_headlines(exports.read()).selectExpr(
        "export_date AS event_date", "object_key", "movie_ids", "users_returned"
    )
    return (
        summary.selectExpr("target_date AS event_date", "processed_rows")
        .join(served, "event_date")
        .join(exported, "event_date")
        .select(
            "event_date",
            "processed_rows",
            "object_key",
            *METRIC_COLUMNS.values(),
            "movie_ids",
            "users_returned",
        )
    )
