"""Telemetry jobs that process samples or requests, write a table and return the stored result.

Jobs never overwrite existing output, so use a separate output path for each run.
"""

import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators import panels
from watchtally.operators.alerts import (
    STANDARD_RULES,
    AlertRule,
    alert_episodes,
    with_description,
)
from watchtally.operators.digests import DigestPolicy, alert_digests
from watchtally.operators.grid import DEFAULT_STEP, Grid
from watchtally.operators.incidents import with_impact
from watchtally.operators.objectives import (
    STANDARD_INDICATORS,
    Indicator,
    indicator_results,
)
from watchtally.operators.requests import check_load_thresholds, simulate_scrapes
from watchtally.operators.series_reports import DOWNSAMPLE_SECONDS, downsample
from watchtally.sources.files import Folder
from watchtally.sources.scratch import materialize, materialized

GATE_REPORT = "sli-report.json"


def scrape_requests(
    request_log: DataFrame, output_path: str, step: int = DEFAULT_STEP
) -> DataFrame:
    """Convert a request log into a table of metric samples."""
    return materialize(simulate_scrapes(request_log, step), output_path)


def check_load(request_log: DataFrame, output_path: str) -> DataFrame:
    """Check intake traffic against the load thresholds and write the results."""
    return materialize(check_load_thresholds(request_log), output_path)


def build_service_dashboard(
    samples: DataFrame,
    grid: Grid,
    output_path: str,
    jobs: Sequence[str] = panels.SERVICES,
) -> DataFrame:
    """Write each job's throughput, error rate, availability, latency and health over time."""
    return materialize(panels.service_dashboard(samples, grid, jobs), output_path)


def build_infra_dashboard(
    samples: DataFrame,
    grid: Grid,
    output_path: str,
    consumer_group: str = panels.CONSUMER_GROUP,
    database: str = panels.DATABASE,
) -> DataFrame:
    """Write the broker and database panel time series for a consumer group and a database."""
    return materialize(
        panels.infra_dashboard(samples, grid, consumer_group, database), output_path
    )


def evaluate_alerts(
    samples: DataFrame,
    grid: Grid,
    output_path: str,
    rules: Sequence[AlertRule] = STANDARD_RULES,
) -> DataFrame:
    """Evaluate the alert rules and write every episode with its description."""
    return materialize(
        with_description(alert_episodes(samples, grid, rules), rules), output_path
    )


def review_incidents(
    samples: DataFrame,
    grid: Grid,
    output_path: str,
    rules: Sequence[AlertRule] = STANDARD_RULES,
    pooled_jobs: Sequence[str] = panels.SERVICES,
) -> DataFrame:
    """Write each fired alert with its description and the request counts while it was active."""
    fired = alert_episodes(samples, grid, rules).filter("firing_since IS NOT NULL")
    incidents = with_description(fired.drop("severity", "summary"), rules)
    return materialize(with_impact(incidents, samples, grid, pooled_jobs), output_path)


def digest_alerts(
    samples: DataFrame,
    grid: Grid,
    output_path: str,
    policy: DigestPolicy = DigestPolicy(),
    rules: Sequence[AlertRule] = STANDARD_RULES,
) -> DataFrame:
    """Write the notification digests for the alert rules without sending them."""
    with materialized(alert_episodes(samples, grid, rules)) as episodes:
        return materialize(alert_digests(episodes, grid, policy), output_path)


def downsample_samples(
    samples: DataFrame, output_path: str, seconds: int = DOWNSAMPLE_SECONDS
) -> DataFrame:
    """Downsample every series into time buckets and write the result for long-term retention."""
    return materialize(downsample(samples, seconds), output_path)


def run_gate(
    samples: DataFrame,
    output_path: str,
    eval_time: datetime | None = None,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
) -> DataFrame:
    """Evaluate the SLIs at ``eval_time`` (the latest by default) and report whether all passed.

    A JSON report with one record per indicator is written to the ``output_path`` folder whether or
    not the gate passed.
    """
    grid = Grid.covering(samples, eval_time, eval_time).only_last()
    results = materialize(
        indicator_results(samples, grid, indicators).drop("t", "met_slo")
    )
    records = {row["name"]: row.asDict() for row in sorted(results.collect())}
    passed = all(record["passed"] for record in records.values())
    evaluated_at = datetime.fromtimestamp(grid.last, timezone.utc).isoformat()
    report = {
        "evaluated_at": evaluated_at,
        "gate_passed": passed,
        "indicators": records,
    }
    Folder(samples.sparkSession, output_path).write_text(
        GATE_REPORT, json.dumps(report, indent=2)
    )
    return results.withColumn("gate_passed", F.lit(passed))
