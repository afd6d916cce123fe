"""Queries that store, recompute, serve and export the three daily aggregates.

The recompute queries replay two runs. The initial run covers all dates but reads only events
ingested before ``EARLIER_RUN``. The recompute run, at ``NOW``, reads all events but covers only the
dates that operators requested.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.times import timestamp_literal
from watchtally.operators import reports
from watchtally.operators.documents import (
    DOCUMENT_SCHEMA,
    document_headlines,
    document_rows,
)
from watchtally.operators.versions import upsert
from watchtally.plans.aggregation import (
    compute_aggregates,
    compute_together,
    read_days,
    recompute,
)
from watchtally.plans.end_to_end import run_pipeline
from watchtally.plans.export import export_days
from watchtally.plans.incremental import IncrementalAggregates
from watchtally.plans.maintenance import purge_days
from watchtally.queries.clock import EARLIER_RUN, EXPORTED_AT, NOW, TODAY
from watchtally.queries.loading import load_schema_registry
from watchtally.schemas import (
    COHORTS,
    METRICS,
    SERVING_COLUMN_RENAMES,
    TOP_MOVIES,
    Section,
)
from watchtally.session import run_concurrently
from watchtally.sources.exports import ExportFolder
from watchtally.sources.inputs import EVENT_POSTS, VIEW_EVENTS, load_requested_days
from watchtally.sources.scratch import materialize, new_run_folder
from watchtally.sources.serving import FolderServingStore
from watchtally.sources.tables import aggregate_table, aggregate_tables
from watchtally.streaming import refresh


def _compute_initial_and_recompute_runs(
    spark: SparkSession, data_dir: str, compute: Callable = compute_aggregates
) -> tuple[dict[Section, DataFrame], dict[Section, DataFrame]]:
    raw_df = VIEW_EVENTS.read(spark, data_dir)
    initial_run = compute(
        raw_df.filter(F.col("ingested_at") < timestamp_literal(EARLIER_RUN)),
        EARLIER_RUN,
    )
    return initial_run, compute(
        raw_df, NOW, load_requested_days(spark, data_dir, "recompute")
    )


def _compute_all_aggregates(
    spark: SparkSession, data_dir: str
) -> dict[Section, DataFrame]:
    return compute_together(VIEW_EVENTS.read(spark, data_dir), NOW)


def recompute_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute requested dates in the analytical and serving tables; return daily row counts."""
    run_dir = new_run_folder(spark, "recompute")
    return recompute(
        VIEW_EVENTS.read(spark, data_dir),
        load_requested_days(spark, data_dir, "recompute"),
        NOW,
        aggregate_tables(spark, f"{run_dir}/aggregates"),
        FolderServingStore(spark, f"{run_dir}/serving"),
    )


def _publish_runs(spark: SparkSession, data_dir: str) -> dict[Section, DataFrame]:
    serving_store = FolderServingStore(spark, new_run_folder(spark, "serving"))
    for run in _compute_initial_and_recompute_runs(spark, data_dir, compute_together):
        serving_store.publish(run)
    return serving_store.read()


def publish_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both runs into the serving tables, one commit per run, and return all served rows."""
    return reports.union_sections(_publish_runs(spark, data_dir))


def serving_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both runs and return the dates where served rows differ from a full recompute."""
    return reports.detect_serving_drift(
        _publish_runs(spark, data_dir), _compute_all_aggregates(spark, data_dir)
    )


def lookup_metric(
    spark: SparkSession, data_dir: str, day: date = TODAY, name: str = "VIEW_CONVERSION"
) -> DataFrame:
    """Publish all daily metrics to the serving store and look up one by its full key."""
    serving_store = FolderServingStore(spark, new_run_folder(spark, "serving"))
    serving_store.publish({METRICS: _compute_all_aggregates(spark, data_dir)[METRICS]})
    return reports.lookup_metric(serving_store.read()[METRICS], day, name)


def _get_upsert_results(
    spark: SparkSession, data_dir: str, section: Section
) -> DataFrame:
    serving_store = FolderServingStore(spark, new_run_folder(spark, "serving"))
    initial_run, recompute_run = _compute_initial_and_recompute_runs(spark, data_dir)
    serving_store.publish({section: initial_run[section]})
    existing_df = serving_store.read()[section]
    updates_df = materialize(
        recompute_run[section].withColumnsRenamed(SERVING_COLUMN_RENAMES)
    )
    serving_store.publish({section: updates_df})
    changes_df = upsert(existing_df, updates_df, section.keys).select(
        *section.keys, "change"
    )
    return serving_store.read()[section].join(changes_df, list(section.keys))


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both runs and return the served metrics, labeled inserted, updated or kept."""
    return _get_upsert_results(spark, data_dir, METRICS)


def upsert_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both runs and return the served movie ranks, labeled inserted, updated or kept."""
    return _get_upsert_results(spark, data_dir, TOP_MOVIES)


def upsert_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both runs and return the served retention rows, labeled inserted, updated or kept."""
    return _get_upsert_results(spark, data_dir, COHORTS)


def replace_cohort_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort table after overwriting the recomputed dates, which drops obsolete rows."""
    table = aggregate_table(spark, new_run_folder(spark, "aggregates"), COHORTS)
    initial_run, recompute_run = _compute_initial_and_recompute_runs(spark, data_dir)
    table.append(initial_run[COHORTS])
    table.replace(
        recompute_run[COHORTS], load_requested_days(spark, data_dir, "recompute")
    )
    return table.read()


def dau_conversion_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both runs to one metrics table and return the latest DAU and conversion per day."""
    table = aggregate_table(spark, new_run_folder(spark, "aggregates"), METRICS)
    for run in _compute_initial_and_recompute_runs(spark, data_dir):
        table.append(run[METRICS])
    return reports.dau_conversion_series(table.read())


def top_movies_panel(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Write the top movies for all dates and read back the leaderboard for ``day``."""
    table = aggregate_table(spark, new_run_folder(spark, "aggregates"), TOP_MOVIES)
    table.append(compute_aggregates(VIEW_EVENTS.read(spark, data_dir), NOW)[TOP_MOVIES])
    return reports.leaderboard(table.read([day]), day)


def purge_aggregate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all aggregates, purge the requested dates and return row counts before and after."""
    tables = aggregate_tables(spark, new_run_folder(spark, "aggregates"))
    aggregates = _compute_all_aggregates(spark, data_dir)
    run_concurrently(
        spark,
        [partial(tables[section].append, aggregates[section]) for section in tables],
    )
    return purge_days(tables, load_requested_days(spark, data_dir, "purge"))


def _run_export(spark: SparkSession, data_dir: str) -> ExportFolder:
    run_dir = new_run_folder(spark, "export")
    serving_store = FolderServingStore(spark, f"{run_dir}/serving")
    serving_store.publish(_compute_all_aggregates(spark, data_dir))
    export_folder = ExportFolder(spark, f"{run_dir}/exports")
    export_days(
        serving_store,
        export_folder,
        load_requested_days(spark, data_dir, "export"),
        EXPORTED_AT,
    )
    return export_folder


def export_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all aggregates, export requested dates and return each file with its key metrics."""
    files_df = _run_export(spark, data_dir).read_files()
    return files_df.withColumn(
        "parsed", F.from_json("document", DOCUMENT_SCHEMA)
    ).selectExpr(
        "date(parsed.date) AS target_date",
        "object_key",
        "parsed.metrics.value_numeric AS metric_values",
        "parsed.top_movies.movie_id AS movie_ids",
        "parsed.retention_cohort.users_returned AS users_returned",
        "document",
        "size_bytes",
    )


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requested dates and read the documents back as flattened rows."""
    return document_rows(_run_export(spark, data_dir).read())


def run_posts_to_export_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from event POSTs to exported documents; return daily metrics."""
    registry = load_schema_registry(spark, data_dir)
    posts_df = EVENT_POSTS.read(spark, data_dir)
    return run_pipeline(
        posts_df, registry, new_run_folder(spark, "posts-to-exports"), NOW
    )


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the three aggregate tables and return all stored rows."""
    run_dir = new_run_folder(spark, "stream-refresh")
    aggregates = IncrementalAggregates(spark, run_dir)
    events_stream = VIEW_EVENTS.stream(spark, data_dir)
    refresh.stream_refresh(
        events_stream, aggregates, f"{run_dir}/progress", interval=None
    ).awaitTermination()
    return reports.union_sections(read_days(aggregates.tables)).drop("computed_at")


def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into daily export documents and return the key metrics of each file."""
    run_dir = new_run_folder(spark, "stream-export")
    export_folder = ExportFolder(spark, f"{run_dir}/exports")
    refresh.stream_export(
        VIEW_EVENTS.stream(spark, data_dir),
        IncrementalAggregates(spark, run_dir),
        export_folder,
        f"{run_dir}/progress",
        interval=None,
    ).awaitTermination()
    return document_headlines(export_folder.read())
