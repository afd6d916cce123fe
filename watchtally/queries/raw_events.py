"""Queries that store, compact, read, audit and erase raw events."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import audits, delivery
from watchtally.operators.versions import compacted_events, with_event_date
from watchtally.plans import maintenance
from watchtally.queries.clock import START_OF_TODAY
from watchtally.schemas import EVENT_KEY, RAW_EVENT
from watchtally.sources.inputs import ERASURE_REQUESTS, EVENT_RECEIPTS, VIEW_EVENTS
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.scratch import new_run_folder
from watchtally.sources.tables import raw_table
from watchtally.streaming.ingestion import stream_current_events

FIRST_WEEK_OF_APRIL = tuple(date(2025, 4, day) for day in range(1, 8))


def _build_raw_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    table = raw_table(spark, new_run_folder(spark, "raw"))
    table.append(with_event_date(VIEW_EVENTS.read(spark, data_dir)))
    return table


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated table with each event's latest version and its stored version count."""
    schema = f"{RAW_EVENT}, versions BIGINT"
    table = PartitionedTable(
        spark, new_run_folder(spark, "compacted"), schema, "event_date", EVENT_KEY
    )
    table.append(compacted_events(VIEW_EVENTS.read(spark, data_dir)))
    return table.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a table, keeping only the latest version of each event."""
    run_dir = new_run_folder(spark, "stream-dedup")
    table = raw_table(spark, f"{run_dir}/events")
    events_stream = VIEW_EVENTS.stream(spark, data_dir)
    stream_current_events(
        events_stream, table, f"{run_dir}/progress"
    ).awaitTermination()
    return table.read()


def scan_events(
    spark: SparkSession,
    data_dir: str,
    days: Collection[date] = FIRST_WEEK_OF_APRIL,
    types: Collection[str] = ("VIEW_STARTED", "VIEW_FINISHED"),
) -> DataFrame:
    """Write events partitioned by date, then read the latest versions for ``days`` and ``types``."""
    return maintenance.scan_events(_build_raw_table(spark, data_dir), days, types)


def erase_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by date, erase the requested user-days and report daily counts."""
    erasure_requests_df = ERASURE_REQUESTS.read(spark, data_dir)
    return maintenance.erase_user_days(
        _build_raw_table(spark, data_dir), erasure_requests_df
    )


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile acknowledged event IDs against raw events to find those never ingested."""
    raw_df = VIEW_EVENTS.read(spark, data_dir)
    return audits.reconcile_receipts(raw_df, EVENT_RECEIPTS.read(spark, data_dir))


def time_to_queryable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ack-to-queryable latency and the number of events queryable within a minute."""
    raw_df = VIEW_EVENTS.read(spark, data_dir)
    return delivery.time_to_queryable(raw_df, EVENT_RECEIPTS.read(spark, data_dir))


def late_data_dates(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_TODAY
) -> DataFrame:
    """Return the dates to recompute because of rows ingested at or after ``since``."""
    return audits.days_to_restate(VIEW_EVENTS.read(spark, data_dir), since)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, corrected, late and future-dated rows per ingestion date and device."""
    return audits.ingest_quality(VIEW_EVENTS.read(spark, data_dir))


def stale_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's end-of-day metrics with their current values."""
    return audits.compare_day_end_to_current(VIEW_EVENTS.read(spark, data_dir))
