"""Detect anomalous periods in which a service deviates from its own baseline."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.operators import alerts, panels
from watchtally.operators.grid import Grid
from watchtally.operators.runs import with_run_start
from watchtally.operators.series import select_series
from watchtally.schemas import REQUESTS_METRIC

# Modified z-score threshold for outliers (Iglewicz and Hoaglin, 1993).
MAX_SCORE = 3.5
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_SCALE_FACTOR = 1.4826
# Lower bound on the spread of low-variance signals, as a fraction of the baseline.
MIN_RELATIVE_SPREAD = 0.05

# Signal name -> (metric function, minimum spread, corresponding alert rule).
_SIGNALS = {
    "throughput": (panels.throughput, 0.01, alerts.SERVICE_DOWN),
    "error_rate": (panels.error_rate, 0.005, alerts.HIGH_ERROR_RATE),
    "p95_seconds": (panels.p95_latency, 0.005, alerts.HIGH_LATENCY),
}
_SIGNAL_KEY = ("job", "signal")


def signal_scores(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute the ``value``, baseline (``normal``) and ``score`` per job, signal and ``t``.

    The baseline is the job's median and the score is a modified z-score, so incidents in the data
    do not skew the baseline. A window that starts before a job's first sample underestimates
    throughput, so it can indicate a spike but not a drop. Error rate and latency are ratios and
    remain valid for partial windows.
    """
    signals = (
        metric_fn(samples, grid).selectExpr(
            "*", f"'{name}' AS signal", f"{min_spread}D AS least_spread"
        )
        for name, (metric_fn, min_spread, _) in _SIGNALS.items()
    )
    signal_window = Window.partitionBy(*_SIGNAL_KEY)
    spread_sql = (
        f"greatest(least_spread, deviation * {MAD_SCALE_FACTOR}, "
        f"normal * {MIN_RELATIVE_SPREAD})"
    )
    first_seen = (
        select_series(samples, REQUESTS_METRIC)
        .groupBy("job")
        .agg(F.min("ts").alias("began"))
    )
    is_warmup_drop = (
        "signal = 'throughput' AND value < normal AND t < began + INTERVAL 1 MINUTE"
    )
    score_sql = f"if({is_warmup_drop}, 0, (value - normal) / {spread_sql}) AS score"
    return (
        reduce(DataFrame.unionByName, signals)
        .filter("value IS NOT NULL")
        .join(first_seen, "job", "left")
        .withColumn("normal", F.median("value").over(signal_window))
        .withColumn(
            "deviation", F.expr("median(abs(value - normal))").over(signal_window)
        )
        .selectExpr(*_SIGNAL_KEY, "t", "value", "normal", score_sql)
    )


def detect_anomalous_periods(
    samples: DataFrame,
    grid: Grid,
    jobs: Sequence[str] = panels.SERVICES,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Find contiguous periods of abnormally high errors or latency, or high or low throughput.

    ``alerted`` is true if the corresponding static alert rule fired at any point in the period.
    """
    samples = panels.filter_by_jobs(samples, jobs)
    outliers = signal_scores(samples, grid).filter(
        F.expr("if(signal = 'throughput', abs(score), score)") > max_score
    )
    intervals = outliers.join(
        _firing_signals(samples, grid, jobs), [*_SIGNAL_KEY, "t"], "left"
    ).selectExpr("*", "unix_seconds(t) AS first", "first AS last")
    return (
        with_run_start(intervals, _SIGNAL_KEY, grid.step)
        .groupBy(*_SIGNAL_KEY, "run_start")
        .agg(
            F.expr("min(t) AS period_start"),
            F.expr("max(t) AS period_end"),
            F.expr("max(normal) AS normal_value"),
            F.expr("max_by(value, struct(abs(score), t)) AS peak_value"),
            F.expr("max_by(score, struct(abs(score), t)) AS peak_score"),
            F.expr("count(firing) > 0 AS alerted"),
        )
        .drop("run_start")
    )


def _firing_signals(samples: DataFrame, grid: Grid, jobs: Sequence[str]) -> DataFrame:
    """Return each job, signal and time at which a static alert rule was firing.

    A rule aggregated across jobs applies to every job.
    """
    rules = {name: rule for name, (_, _, rule) in _SIGNALS.items()}
    alert_to_signal = F.create_map(
        *(F.lit(x) for name, rule in rules.items() for x in (rule.name, name))
    )
    affected_jobs = F.when(F.col("job") == "", F.lit(list(jobs))).otherwise(
        F.array("job")
    )
    return (
        alerts.alert_states(samples, grid, list(rules.values()))
        .filter("state = 'firing'")
        .select(
            F.explode(affected_jobs).alias("job"),
            alert_to_signal[F.col("alertname")].alias("signal"),
            "t",
        )
        .distinct()
        .withColumn("firing", F.lit(True))
    )
