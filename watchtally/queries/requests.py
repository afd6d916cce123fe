"""Service traffic, error and latency metrics derived from the request log."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import requests
from watchtally.plans import monitoring
from watchtally.sources.inputs import REQUEST_LOG
from watchtally.sources.scratch import new_run_folder
from watchtally.streaming import monitoring as streams


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by service, method, endpoint and status."""
    return requests.request_counts(REQUEST_LOG.read(spark, data_dir))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by service, method, endpoint and type; unhandled exceptions count twice."""
    return requests.error_counts(REQUEST_LOG.read(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of request durations for each endpoint."""
    return requests.latency_histogram(REQUEST_LOG.read(spark, data_dir))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SLO error budget burn rate per service and minute."""
    return requests.error_budget_burn(REQUEST_LOG.read(spark, data_dir))


def load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ingestion requests stayed under a 1% failure rate and a 3-second p95 latency."""
    return requests.check_load_thresholds(REQUEST_LOG.read(spark, data_dir))


def scrape_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate scraping the services every five seconds and store the resulting metric samples."""
    request_log_df = REQUEST_LOG.read(spark, data_dir)
    return monitoring.scrape_requests(
        request_log_df, new_run_folder(spark, "samples")
    ).selectExpr(
        "metric", *requests.ENDPOINT_KEY, "detail", "ts AS t", "sample_value AS value"
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log into per-minute traffic, error and latency metrics per instance."""
    run_dir = new_run_folder(spark, "stream-health")
    table = streams.health_table(spark, f"{run_dir}/minutes")
    request_log_stream = REQUEST_LOG.stream(spark, data_dir)
    streams.stream_request_health(
        request_log_stream, table, f"{run_dir}/progress"
    ).awaitTermination()
    return table.read().drop(table.partition)
