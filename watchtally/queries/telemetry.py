"""Series, rate and dashboard queries over scraped metric samples, evaluated every five seconds.

Panels cover the full time range of the samples unless ``start`` or ``end`` is given.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchtally.functions.times import MICROS_PER_SECOND, MINUTE
from watchtally.operators import panels, series, series_reports
from watchtally.operators.grid import time_range
from watchtally.operators.series import Matcher
from watchtally.plans import monitoring
from watchtally.queries.loading import load_samples_and_grid
from watchtally.schemas import REQUESTS_METRIC
from watchtally.sources.inputs import METRIC_SAMPLES
from watchtally.sources.scratch import new_run_folder
from watchtally.streaming.dashboards import panel_table, stream_dashboards

SUCCESSFUL_POSTS = (
    Matcher("job", "=~", "|".join(panels.SERVICES)),
    Matcher("method", "=", "POST"),
    Matcher("status", "!~", "5.."),
    Matcher("error_type", "=", ""),
)


def select_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = REQUESTS_METRIC,
    matchers: Sequence[Matcher] = SUCCESSFUL_POSTS,
) -> DataFrame:
    """Return the sample count and time range of each series matching the metric and matchers."""
    matched_samples = series.select_series(
        METRIC_SAMPLES.read(spark, data_dir), metric, *matchers
    )
    return series_reports.series_extents(matched_samples).select(
        "job",
        "instance_name",
        "labels",
        *(series.label(name).alias(name) for name in ("endpoint", "status")),
        "samples",
        "first_ts",
        "last_ts",
    )


def counter_increase(
    spark: SparkSession, data_dir: str, window: int = MINUTE
) -> DataFrame:
    """Return each request counter's sliding-window increase and rate, adjusted for resets."""
    samples, grid = load_samples_and_grid(spark, data_dir)
    counters = series.select_series(samples, REQUESTS_METRIC)
    return series.counter_increase(counters, grid, window).selectExpr(
        "job",
        "instance_name",
        "labels",
        "t",
        "value AS increase",
        f"value / {window} AS rate",
    )


def series_last_values(
    spark: SparkSession, data_dir: str, seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return each series' latest value in the last ``seconds``, as shown in a stat panel."""
    samples = METRIC_SAMPLES.read(spark, data_dir)
    _, end_micros = time_range(samples) or (0, 0)
    return series_reports.last_values(
        samples, end_micros - seconds * MICROS_PER_SECOND, end_micros
    )


def target_up(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each scrape target's latest health status over time, with a five-minute lookback."""
    return panels.target_up(*load_samples_and_grid(spark, data_dir, start, end))


def latency_percentiles(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each service's p50, p95 and p99 latency over a one-minute sliding window."""
    return panels.latency_percentiles(
        *load_samples_and_grid(spark, data_dir, start, end)
    )


def requests_by_endpoint_status(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return request counts by service, endpoint and status over a ten-minute sliding window."""
    return panels.requests_by_endpoint_status(
        *load_samples_and_grid(spark, data_dir, start, end)
    )


def throughput(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each service's requests per second over a one-minute sliding window."""
    return panels.throughput(*load_samples_and_grid(spark, data_dir, start, end))


def error_rate(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each service's errors per request over a one-minute sliding window."""
    return panels.error_rate(*load_samples_and_grid(spark, data_dir, start, end))


def availability(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each service's fraction of non-5xx requests over a five-minute sliding window."""
    return panels.availability(*load_samples_and_grid(spark, data_dir, start, end))


def brokers_online(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the broker count reported by each exporter over time."""
    return panels.brokers_online(*load_samples_and_grid(spark, data_dir, start, end))


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the raw table consumer's lag in messages per topic over time."""
    return panels.consumer_lag(*load_samples_and_grid(spark, data_dir, start, end))


def connections_by_state(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the serving database's open connection count by state over time."""
    return panels.connections_by_state(
        *load_samples_and_grid(spark, data_dir, start, end)
    )


def transaction_rate(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the serving database's commits plus rollbacks per second over time."""
    return panels.transaction_rate(*load_samples_and_grid(spark, data_dir, start, end))


def cache_hit_ratio(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the serving database's cache hit ratio for block reads over time."""
    return panels.cache_hit_ratio(*load_samples_and_grid(spark, data_dir, start, end))


def current_status(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Return the latest stat panel values: availability per service and brokers online.

    Only the ``seconds`` up to ``end`` are evaluated, so stale sources produce no row.
    """
    samples, grid = load_samples_and_grid(spark, data_dir, end, end)
    return panels.current_status(samples, replace(grid, first=grid.last - seconds))


def service_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write each service's throughput, error rate, availability, latency and health time series."""
    output_dir = new_run_folder(spark, "service-dashboard")
    return monitoring.build_service_dashboard(
        *load_samples_and_grid(spark, data_dir, start, end), output_dir
    )


def infra_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write the broker, consumer lag, connection, transaction and cache hit ratio time series."""
    output_dir = new_run_folder(spark, "infra-dashboard")
    return monitoring.build_infra_dashboard(
        *load_samples_and_grid(spark, data_dir, start, end), output_dir
    )


def live_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into the four dashboards and return the last 15 minutes of data points."""
    run_dir = new_run_folder(spark, "live-dashboards")
    table = panel_table(spark, f"{run_dir}/panels")
    samples = METRIC_SAMPLES.stream(spark, data_dir)
    stream_dashboards(
        samples, table, f"{run_dir}/progress", interval=None
    ).awaitTermination()
    return table.read().drop(table.partition)


def instance_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uptime, outages, scrape gaps and restarts for each scraped instance."""
    return series_reports.instance_health(METRIC_SAMPLES.read(spark, data_dir))


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series in five-minute buckets, with counter increases adjusted for resets."""
    samples = METRIC_SAMPLES.read(spark, data_dir)
    return monitoring.downsample_samples(samples, new_run_folder(spark, "blocks"))


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per metric and label to identify high-cardinality labels."""
    return series_reports.label_cardinality(METRIC_SAMPLES.read(spark, data_dir))
