"""Queries for alerts, notification digests and the SLI gate."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import alerts
from watchtally.operators.objectives import indicator_results
from watchtally.plans import monitoring
from watchtally.queries.loading import load_samples_and_grid
from watchtally.sources.inputs import METRIC_SAMPLES
from watchtally.sources.scratch import new_run_folder
from watchtally.streaming import monitoring as streams

_STATE_COLUMNS = ("active_since", "state", "severity")


def _states(spark: SparkSession, data_dir: str, rule: alerts.AlertRule) -> DataFrame:
    return alerts.alert_states(*load_samples_and_grid(spark, data_dir), [rule])


def alert_service_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for service instances that can't be scraped (fires after 30 seconds)."""
    states = _states(spark, data_dir, alerts.SERVICE_DOWN)
    return states.select("job", "instance_name", "t", *_STATE_COLUMNS, "summary")


def alert_high_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for a combined service error rate above 5% (fires after a minute)."""
    return _states(spark, data_dir, alerts.HIGH_ERROR_RATE).select(
        "t", "value", *_STATE_COLUMNS
    )


def alert_high_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for services with p95 latency above one second (fires after a minute)."""
    states = _states(spark, data_dir, alerts.HIGH_LATENCY)
    return states.select("job", "t", "value", *_STATE_COLUMNS, "summary")


def alert_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for consumer lag above 100 messages (fires after a minute)."""
    return _states(spark, data_dir, alerts.CONSUMER_LAG).select(
        "t", "value", *_STATE_COLUMNS
    )


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every episode of the four standard rules, from pending through firing to resolved."""
    output_path = new_run_folder(spark, "episodes")
    return monitoring.evaluate_alerts(
        *load_samples_and_grid(spark, data_dir), output_path
    ).drop("description")


def alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incident review: each fired alert with its total and failed request counts."""
    output_path = new_run_folder(spark, "incidents")
    return monitoring.review_incidents(
        *load_samples_and_grid(spark, data_dir), output_path
    )


def digest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firing alerts into notification digests and write them."""
    output_path = new_run_folder(spark, "digests")
    return monitoring.digest_alerts(
        *load_samples_and_grid(spark, data_dir), output_path
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four standard rules on the sample stream and return the state change log."""
    root = new_run_folder(spark, "stream-alerts")
    table = streams.alert_changes_table(spark, f"{root}/changes")
    samples = METRIC_SAMPLES.stream(spark, data_dir)
    streams.stream_alerts(samples, table, f"{root}/progress").awaitTermination()
    return table.read().drop(table.partition)


def sli_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three SLIs at the latest time and report whether the gate passes."""
    return monitoring.run_gate(
        METRIC_SAMPLES.read(spark, data_dir), new_run_folder(spark, "gate")
    )


def sli_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SLI at every evaluation time, and whether it met its SLO and gate threshold."""
    results = indicator_results(*load_samples_and_grid(spark, data_dir))
    return results.select("name", "t", "value", "passed", "met_slo")
