"""CLI commands. Each opens the tables at the given paths and runs the corresponding job."""

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.times import utc_now
from watchtally.operators import panels
from watchtally.operators.audits import days_to_restate
from watchtally.operators.digests import DigestPolicy
from watchtally.operators.grid import DEFAULT_STEP, Grid
from watchtally.plans import aggregation, erasure, ingestion, maintenance, monitoring
from watchtally.plans.end_to_end import run_pipeline
from watchtally.plans.export import export_days
from watchtally.plans.incremental import IncrementalAggregates
from watchtally.plans.viewing import store_watch_time
from watchtally.schemas import (
    ERASURE_REQUEST,
    POST,
    REQUEST,
    SAMPLE,
    VIEW_EVENT,
    WRITER_SCHEMA,
)
from watchtally.sources import tables
from watchtally.sources.exports import DEFAULT_PREFIX, ExportFolder
from watchtally.sources.inputs import read_validated_parquet, stream_parquet
from watchtally.sources.jdbc import JdbcServingStore
from watchtally.sources.registry import Registry, load_registry
from watchtally.sources.serving import FolderServingStore, ServingStore
from watchtally.sources.topics import FolderTopic, KafkaTopic, Topic
from watchtally.streaming import dashboards, engagement, refresh
from watchtally.streaming import ingestion as live_ingestion
from watchtally.streaming import monitoring as live_monitoring

STREAM_INTERVAL = "30 seconds"

COMMANDS: list[Callable] = []


def _register_command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for a ``kafka://SERVERS/TOPIC`` URI, otherwise a folder-backed topic."""
    if uri.startswith("kafka://"):
        servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(
            spark, servers, topic_name, _connector_settings(spark, "kafka")
        )
    return FolderTopic(spark, uri)


def open_serving(spark: SparkSession, uri: str) -> ServingStore:
    """Open a JDBC serving store for a ``jdbc:`` URL, otherwise a folder-backed store."""
    if uri.startswith("jdbc:"):
        return JdbcServingStore(spark, uri, _connector_settings(spark, "jdbc"))
    return FolderServingStore(spark, uri)


def _connector_settings(spark: SparkSession, connector: str) -> dict[str, str]:
    """Read the ``spark.watchtally.CONNECTOR.*`` config, which keeps passwords out of CLI args."""
    prefix = f"spark.watchtally.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def _open_live_aggregates(
    spark: SparkSession, root: str, serving: str | None
) -> IncrementalAggregates:
    return IncrementalAggregates(
        spark, root, open_serving(spark, serving) if serving else None
    )


def _open_existing_aggregates(spark: SparkSession, root: str) -> tables.AggregateTables:
    return {
        s: table.existing() for s, table in tables.aggregate_tables(spark, root).items()
    }


def _read_registry(spark: SparkSession, path: str) -> Registry:
    return load_registry(read_validated_parquet(spark, path, WRITER_SCHEMA))


def _read_samples_and_grid(
    spark: SparkSession,
    path: str,
    start: datetime | None,
    end: datetime | None,
    step: int,
) -> tuple[DataFrame, Grid]:
    samples_df = read_validated_parquet(spark, path, SAMPLE)
    return samples_df, Grid.covering(samples_df, start, end, step)


@_register_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    day: date | None = None,
    since: datetime | None = None,
    cutoff: datetime | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame | None:
    """Run a predefined query on a data folder, and show the result or write it as Parquet."""
    query_fn = pkgutil.resolve_name(f"watchtally.queries.{name}")
    time_options = {
        "day": day,
        "since": since,
        "cutoff": cutoff,
        "start": start,
        "end": end,
    }
    kwargs = {option: value for option, value in time_options.items() if value}
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{name} takes no --{' or --'.join(sorted(unsupported))}")
    result_df = query_fn(spark, data, **kwargs)
    return result_df.write.parquet(output) if output else result_df


@_register_command
def publish(
    spark: SparkSession, posts: str, schemas: str, topic: str, rejects: str
) -> None:
    """Publish valid posts to the topic and quarantine invalid ones."""
    ingestion.publish_posts(
        read_validated_parquet(spark, posts, POST),
        _read_registry(spark, schemas),
        open_topic(spark, topic),
        tables.rejects_table(spark, rejects),
    )


@_register_command
def load_files(
    spark: SparkSession, files: str, raw: str, rejects: str, now: datetime | None = None
) -> None:
    """Load JSON-lines event files into the raw table."""
    targets = tables.raw_table(spark, raw), tables.rejected_lines_table(spark, rejects)
    ingestion.load_json_lines(spark, files, *targets, now or utc_now())


@_register_command
def replay(spark: SparkSession, dead_letters: str, schemas: str, raw: str) -> None:
    """Replay dead-letter messages into the raw table if their writer schema is now registered."""
    dead_letters_table = tables.dead_letters_table(spark, dead_letters).existing()
    landed_table = tables.landed_table(spark, raw)
    ingestion.replay_dead_letters(
        dead_letters_table, _read_registry(spark, schemas), landed_table
    )


@_register_command
def recompute(
    spark: SparkSession,
    raw: str,
    aggregates: str,
    serving: str,
    days: Sequence[date],
    now: datetime | None = None,
    starts_from: str | None = None,
    replace_served: bool = False,
) -> DataFrame:
    """Recompute aggregates for the given days in the analytical and serving tables."""
    stores = tables.aggregate_tables(spark, aggregates), open_serving(spark, serving)
    events_df = tables.raw_table(spark, raw).existing().read()
    first_starts = (
        IncrementalAggregates(spark, starts_from).first_starts()
        if starts_from
        else None
    )
    report_df = aggregation.recompute(
        events_df, days, now or utc_now(), *stores, first_starts, replace_served
    )
    return report_df.orderBy("target_date")


@_register_command
def restate(
    spark: SparkSession,
    raw: str,
    aggregates: str,
    serving: str,
    since: datetime,
    now: datetime | None = None,
) -> DataFrame:
    """Recompute every day that may be affected by rows ingested since the given time."""
    affected_days_df = days_to_restate(
        tables.raw_table(spark, raw).existing().read(), since
    )
    days = [row.restate_date for row in affected_days_df.collect()]
    return recompute(spark, raw, aggregates, serving, days, now, replace_served=True)


@_register_command
def export(
    spark: SparkSession,
    serving: str,
    exports: str,
    days: Sequence[date],
    prefix: str = DEFAULT_PREFIX,
    now: datetime | None = None,
) -> DataFrame:
    """Write one JSON document per day from the serving tables."""
    folder = ExportFolder(spark, exports, prefix)
    export_days(open_serving(spark, serving), folder, days, now or utc_now())
    return folder.read_files(days).drop("document").orderBy("object_key")


@_register_command
def end_to_end(
    spark: SparkSession,
    posts: str,
    schemas: str,
    root: str,
    now: datetime | None = None,
) -> DataFrame:
    """Run the full pipeline on posts: topic, raw table, aggregates, serving and daily exports."""
    posts_df = read_validated_parquet(spark, posts, POST)
    report_df = run_pipeline(
        posts_df, _read_registry(spark, schemas), root, now or utc_now()
    )
    return report_df.orderBy("event_date")


@_register_command
def watch_time(
    spark: SparkSession, raw: str, output: str, days: Sequence[date] | None = None
) -> None:
    """Write watch time per movie, overwriting the given days (all days by default)."""
    events_df = tables.raw_table(spark, raw).existing().read()
    store_watch_time(events_df, tables.watch_time_table(spark, output), days)


@_register_command
def compact(spark: SparkSession, raw: str, days: Sequence[date]) -> None:
    """Remove duplicates and superseded versions from the raw table for the given days."""
    maintenance.compact_days(tables.landed_table(spark, raw).existing(), days)


@_register_command
def erase(spark: SparkSession, raw: str, erasures: str) -> DataFrame:
    """Delete events for the requested users and days from the raw table."""
    requests_df = read_validated_parquet(spark, erasures, ERASURE_REQUEST)
    table = tables.landed_table(spark, raw).existing()
    return maintenance.erase_user_days(table, requests_df).orderBy("event_date")


@_register_command
def erase_everywhere(
    spark: SparkSession,
    erasures: str,
    raw: str,
    aggregates: str,
    serving: str,
    exports: str,
    prefix: str = DEFAULT_PREFIX,
    now: datetime | None = None,
) -> DataFrame:
    """Apply erasure requests to the raw table, aggregates, serving tables and exports."""
    requests_df = read_validated_parquet(spark, erasures, ERASURE_REQUEST)
    table = tables.landed_table(spark, raw).existing()
    stores = _open_existing_aggregates(spark, aggregates), open_serving(spark, serving)
    folder = ExportFolder(spark, exports, prefix)
    metrics_before = erasure.exported_figures(folder)
    erasure.propagate_erasures(requests_df, table, *stores, folder, now or utc_now())
    return (
        erasure.erasure_report(table, folder, metrics_before)
        .filter("changed")
        .orderBy("export_date")
    )


@_register_command
def purge(
    spark: SparkSession,
    aggregates: str,
    days: Sequence[date],
    serving: str | None = None,
) -> DataFrame:
    """Delete whole days from the three analytical tables and, optionally, the serving tables."""
    aggregate_tables = _open_existing_aggregates(spark, aggregates)
    report_df = maintenance.purge_days(aggregate_tables, days)
    if serving:
        aggregation.serve_days(aggregate_tables, open_serving(spark, serving), days)
    return report_df.filter("rows_after < rows_before")


@_register_command
def rederive(
    spark: SparkSession,
    root: str,
    days: Sequence[date],
    serving: str | None = None,
    now: datetime | None = None,
) -> None:
    """Recompute a stopped stream-refresh job's tables after raw data changed on the given days."""
    live_aggregates = _open_live_aggregates(spark, root, serving)
    live_aggregates.raw.existing()
    live_aggregates.restate(days, now or utc_now())


@_register_command
def scrape(
    spark: SparkSession, requests: str, output: str, step: int = DEFAULT_STEP
) -> None:
    """Convert a request log into counter and histogram samples."""
    monitoring.scrape_requests(
        read_validated_parquet(spark, requests, REQUEST), output, step
    )


@_register_command
def downsample(spark: SparkSession, samples: str, output: str) -> None:
    """Downsample every time series to five-minute buckets."""
    monitoring.downsample_samples(
        read_validated_parquet(spark, samples, SAMPLE), output
    )


@_register_command
def service_dashboard(
    spark: SparkSession,
    samples: str,
    output: str,
    jobs: Sequence[str] = panels.SERVICES,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = DEFAULT_STEP,
) -> None:
    """Write each service's throughput, error rate, availability, latency and health over time."""
    monitoring.build_service_dashboard(
        *_read_samples_and_grid(spark, samples, start, end, step), output, jobs
    )


@_register_command
def infra_dashboard(
    spark: SparkSession,
    samples: str,
    output: str,
    group: str = panels.CONSUMER_GROUP,
    database: str = panels.DATABASE,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = DEFAULT_STEP,
) -> None:
    """Write the time series for the broker and database panels."""
    samples_df, grid = _read_samples_and_grid(spark, samples, start, end, step)
    monitoring.build_infra_dashboard(samples_df, grid, output, group, database)


@_register_command
def alerts(
    spark: SparkSession,
    samples: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = DEFAULT_STEP,
) -> None:
    """Evaluate the standard alert rules and write every alert episode."""
    monitoring.evaluate_alerts(
        *_read_samples_and_grid(spark, samples, start, end, step), output
    )


@_register_command
def incidents(
    spark: SparkSession,
    samples: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = DEFAULT_STEP,
) -> None:
    """Write every alert that fired, with total and failed request counts while it was active."""
    monitoring.review_incidents(
        *_read_samples_and_grid(spark, samples, start, end, step), output
    )


@_register_command
def digests(
    spark: SparkSession,
    samples: str,
    output: str,
    wait: int = DigestPolicy.wait,
    check_every: int = DigestPolicy.interval,
    repeat: int = DigestPolicy.repeat,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = DEFAULT_STEP,
) -> None:
    """Write notification digests for firing alerts without sending them."""
    policy = DigestPolicy(wait, check_every, repeat)
    monitoring.digest_alerts(
        *_read_samples_and_grid(spark, samples, start, end, step), output, policy
    )


@_register_command
def sli_gate(
    spark: SparkSession, samples: str, output: str, end: datetime | None = None
) -> None:
    """Write the SLI report, and fail if any indicator breaches its failure threshold."""
    report_df = monitoring.run_gate(
        read_validated_parquet(spark, samples, SAMPLE), output, end
    )
    if failed_slis := sorted(
        row.name for row in report_df.filter("NOT passed").collect()
    ):
        raise SystemExit(f"the gate failed on {', '.join(failed_slis)}")


@_register_command
def load_gate(spark: SparkSession, requests: str, output: str) -> None:
    """Write the load report, and fail if overall intake traffic breaches a threshold."""
    report_df = monitoring.check_load(
        read_validated_parquet(spark, requests, REQUEST), output
    )
    if overall := report_df.filter("scope = 'all' AND NOT passed").first():
        summary = f"{overall.failure_rate:.2%} failures, 95th percentile {overall.p95_ms:.0f} ms"
        raise SystemExit(f"the load gate failed: {summary}")


@_register_command
def stream_intake(
    spark: SparkSession,
    posts: str,
    schemas: str,
    topic: str,
    rejects: str,
    acknowledgements: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Validate, publish and acknowledge posts as they arrive."""
    return live_ingestion.stream_intake(
        stream_parquet(spark, posts, POST),
        _read_registry(spark, schemas),
        open_topic(spark, topic),
        tables.rejects_table(spark, rejects),
        live_ingestion.acknowledgements_table(spark, acknowledgements),
        progress,
        interval,
    )


@_register_command
def stream_ingest(
    spark: SparkSession,
    topic: str,
    schemas: str,
    raw: str,
    dead_letters: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Stream the topic into the raw table, routing decode failures to the dead-letter table."""
    return live_ingestion.stream_ingest(
        open_topic(spark, topic).stream(),
        lambda: _read_registry(spark, schemas),
        tables.landed_table(spark, raw),
        tables.dead_letters_table(spark, dead_letters),
        progress,
        interval,
    )


@_register_command
def stream_files(
    spark: SparkSession,
    files: str,
    raw: str,
    rejects: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Load JSON-lines event files into the raw table as they arrive."""
    targets = tables.raw_table(spark, raw), tables.rejected_lines_table(spark, rejects)
    return live_ingestion.stream_json_lines(files, *targets, progress, interval)


@_register_command
def stream_refresh(
    spark: SparkSession,
    events: str,
    root: str,
    progress: str,
    serving: str | None = None,
    interval: str | None = refresh.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Incrementally refresh the daily aggregates, restating days affected by late events."""
    live_aggregates = _open_live_aggregates(spark, root, serving)
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    return refresh.stream_refresh(stream_df, live_aggregates, progress, interval)


@_register_command
def stream_export(
    spark: SparkSession,
    events: str,
    root: str,
    exports: str,
    progress: str,
    prefix: str = DEFAULT_PREFIX,
    interval: str | None = refresh.EXPORT_INTERVAL,
) -> StreamingQuery:
    """Incrementally refresh the daily aggregates and their JSON exports."""
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    live_aggregates = IncrementalAggregates(spark, root)
    folder = ExportFolder(spark, exports, prefix)
    return refresh.stream_export(stream_df, live_aggregates, folder, progress, interval)


@_register_command
def stream_dedup(
    spark: SparkSession,
    events: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Maintain a deduplicated table with the latest version of each event."""
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    table = tables.raw_table(spark, output)
    return live_ingestion.stream_current_events(stream_df, table, progress, interval)


@_register_command
def stream_trending(
    spark: SparkSession,
    events: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Maintain the top ten movies by start count for each one-hour sliding window."""
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    table = engagement.trending_table(spark, output)
    return engagement.stream_trending(stream_df, table, progress, interval)


@_register_command
def stream_visits(
    spark: SparkSession,
    events: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Sessionize the event stream into visits per user."""
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    table = engagement.visits_table(spark, output)
    return engagement.stream_visits(stream_df, table, progress, interval)


@_register_command
def stream_matches(
    spark: SparkSession,
    events: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Match each start event in the stream to its finish event."""
    stream_df = stream_parquet(spark, events, VIEW_EVENT)
    table = engagement.matches_table(spark, output)
    return engagement.stream_finish_matches(stream_df, table, progress, interval)


@_register_command
def stream_health(
    spark: SparkSession,
    requests: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Maintain per-minute traffic, error and latency metrics for each instance."""
    stream_df = stream_parquet(spark, requests, REQUEST)
    table = live_monitoring.health_table(spark, output)
    return live_monitoring.stream_request_health(stream_df, table, progress, interval)


@_register_command
def stream_alerts(
    spark: SparkSession,
    samples: str,
    output: str,
    progress: str,
    interval: str | None = STREAM_INTERVAL,
) -> StreamingQuery:
    """Record state transitions of the standard alerts as samples arrive."""
    stream_df = stream_parquet(spark, samples, SAMPLE)
    table = live_monitoring.alert_changes_table(spark, output)
    return live_monitoring.stream_alerts(stream_df, table, progress, interval)


@_register_command
def stream_dashboards(
    spark: SparkSession,
    samples: str,
    output: str,
    progress: str,
    last: int = dashboards.DISPLAY_WINDOW_SECONDS,
    step: int = DEFAULT_STEP,
    jobs: Sequence[str] = panels.SERVICES,
    group: str = panels.CONSUMER_GROUP,
    database: str = panels.DATABASE,
    interval: str | None = dashboards.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the service and infrastructure dashboards over a trailing time window."""
    stream_df = stream_parquet(spark, samples, SAMPLE)
    table = dashboards.panel_table(spark, output)
    return dashboards.stream_dashboards(
        stream_df, table, progress, interval, last, step, jobs, group, database
    )
