"""Alert rule definitions and evaluation of pending, firing and resolved alert states."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE
from watchtally.operators import panels
from watchtally.operators.grid import Grid
from watchtally.operators.runs import contiguous_spans, with_run_start
from watchtally.schemas import (
    DURATION_BUCKET_METRIC,
    REQUEST_ERRORS_METRIC,
    REQUESTS_METRIC,
)

ALERT_KEY = ("alertname", "job", "instance_name")
RULE_WINDOW = 5 * MINUTE
# Round before comparing to thresholds so floating-point summation order can't affect the result.
COMPARED_DECIMALS = 9

MAX_ERROR_RATIO = 0.05
MAX_P95_SECONDS = 1.0
MAX_LAG_MESSAGES = 100

_ALERT_COLUMNS = (*ALERT_KEY, "hold", "severity", "summary")


@dataclass(frozen=True)
class AlertRule:
    """A rule whose alerts start as pending and fire after ``hold`` consecutive active seconds.

    ``condition`` returns one row with ``t`` and ``value`` for each alert and time at which it is
    met, plus ``job`` and ``instance_name`` if alerts are keyed by them. It may read ``lookback``
    seconds of history for the listed ``metrics`` (all metrics if empty). ``summary`` and
    ``description`` may contain a ``{job}`` placeholder.
    """

    name: str
    condition: Callable[[DataFrame, Grid], DataFrame]
    hold: int
    severity: str
    summary: str
    lookback: int = RULE_WINDOW
    description: str = ""
    metrics: tuple[str, ...] = ()


def _service_down_condition(samples: DataFrame, grid: Grid) -> DataFrame:
    down_targets = panels.target_up(panels.filter_by_jobs(samples), grid).filter(
        "value = 0"
    )
    return down_targets.select("job", "instance_name", "t", "value").distinct()


def _high_error_rate_condition(samples: DataFrame, grid: Grid) -> DataFrame:
    overall_error_rate = panels.error_rate(
        panels.filter_by_jobs(samples), grid, RULE_WINDOW, by=()
    )
    return _filter_above_threshold(overall_error_rate, MAX_ERROR_RATIO)


def _high_latency_condition(samples: DataFrame, grid: Grid) -> DataFrame:
    return _filter_above_threshold(
        panels.p95_latency(panels.filter_by_jobs(samples), grid, RULE_WINDOW),
        MAX_P95_SECONDS,
    )


def _consumer_lag_condition(samples: DataFrame, grid: Grid) -> DataFrame:
    return _filter_above_threshold(
        panels.consumer_lag(samples, grid, by=()), MAX_LAG_MESSAGES
    )


def _filter_above_threshold(points: DataFrame, threshold: float) -> DataFrame:
    return points.filter(F.round("value", COMPARED_DECIMALS) > threshold)


# Standard rules, with hold durations in seconds and operator-facing messages.
SERVICE_DOWN = AlertRule(
    "ServiceDown",
    _service_down_condition,
    hold=30,
    severity="critical",
    summary="{job} is unavailable",
    description="Prometheus cannot scrape {job} for 30 seconds.",
    metrics=("up",),
)
HIGH_ERROR_RATE = AlertRule(
    "HighErrorRate",
    _high_error_rate_condition,
    hold=60,
    severity="warning",
    summary="High API error rate",
    description="More than 5% of API requests have failed during the last 5 minutes.",
    metrics=(REQUESTS_METRIC, REQUEST_ERRORS_METRIC),
)
HIGH_LATENCY = AlertRule(
    "HighLatency",
    _high_latency_condition,
    hold=60,
    severity="warning",
    summary="{job} p95 latency is high",
    description="p95 latency is above 1 second for {job}.",
    metrics=(DURATION_BUCKET_METRIC,),
)
CONSUMER_LAG = AlertRule(
    "KafkaConsumerLag",
    _consumer_lag_condition,
    hold=60,
    severity="warning",
    summary="ClickHouse Kafka consumer is lagging",
    description="movie-events consumer lag is above 100 messages.",
    metrics=("kafka_consumergroup_lag",),
)
STANDARD_RULES = (SERVICE_DOWN, HIGH_ERROR_RATE, HIGH_LATENCY, CONSUMER_LAG)


def is_rule_input(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate matching the samples that any of the rules may read."""
    if not all(rule.metrics for rule in rules):
        return F.lit(True)
    return F.col("metric").isin([metric for rule in rules for metric in rule.metrics])


def with_description(
    alerts: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Add a ``description`` column rendered from each alert's rule."""
    templates = F.create_map(
        *(F.lit(s) for rule in rules for s in (rule.name, rule.description))
    )
    description = F.replace(templates[F.col("alertname")], F.lit("{job}"), "job")
    return alerts.withColumn("description", description)


def alert_states(
    samples: DataFrame, grid: Grid, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per active alert and time ``t``, with state ``pending`` or ``firing``."""
    points = _active_spans(samples, grid, rules).select("*", F.inline("points"))
    return points.selectExpr(
        *ALERT_KEY,
        "t",
        "value",
        "timestamp_seconds(run_start) AS active_since",
        "if(unix_seconds(t) >= run_start + hold, 'firing', 'pending') AS state",
        "severity",
        "summary",
    )


def alert_episodes(
    samples: DataFrame, grid: Grid, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Return each contiguous active run with its start time and any firing and resolution times."""
    runs = _active_spans(samples, grid, rules).groupBy(*_ALERT_COLUMNS, "run_start")
    return runs.agg(F.max("last").alias("last")).selectExpr(
        *ALERT_KEY,
        "timestamp_seconds(run_start) AS active_since",
        "if(last >= run_start + hold, timestamp_seconds(run_start + hold), NULL) AS firing_since",
        f"if(last < {grid.last}, timestamp_seconds(last + {grid.step}), NULL) AS resolved_at",
        "severity",
        "summary",
    )


def state_changes(episodes: DataFrame) -> DataFrame:
    """Unpivot episodes into a log of transitions to pending, firing and inactive."""
    stack_args = (
        "active_since, 'pending', firing_since, 'firing', resolved_at, 'inactive'"
    )
    changes = episodes.selectExpr(
        *ALERT_KEY, f"stack(3, {stack_args}) AS (t, state)", "severity"
    )
    return changes.filter("t IS NOT NULL")


def _active_spans(
    samples: DataFrame, grid: Grid, rules: Sequence[AlertRule]
) -> DataFrame:
    active = reduce(
        DataFrame.unionByName, (_active_points(samples, grid, rule) for rule in rules)
    )
    return with_run_start(
        contiguous_spans(active, _ALERT_COLUMNS, grid.step), ALERT_KEY, grid.step
    )


def _active_points(samples: DataFrame, grid: Grid, rule: AlertRule) -> DataFrame:
    points = rule.condition(samples, grid)
    job, instance = (
        F.col(name) if name in points.columns else F.lit("") for name in ALERT_KEY[1:]
    )
    hold_steps = -(-rule.hold // grid.step)
    return points.select(
        F.lit(rule.name).alias("alertname"),
        job.alias("job"),
        instance.alias("instance_name"),
        F.lit(hold_steps * grid.step).alias("hold"),
        F.lit(rule.severity).alias("severity"),
        F.replace(F.lit(rule.summary), F.lit("{job}"), job).alias("summary"),
        "t",
        "value",
    )
