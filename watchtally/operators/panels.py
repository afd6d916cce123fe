"""Service and infrastructure dashboard panels, computed as time series over a grid.

Rates are always computed per series before summing, so a counter reset on one instance does not
affect the others. A sum with no input series produces no row.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE
from watchtally.operators.grid import Grid
from watchtally.operators.series import (
    Matcher,
    combine_series,
    counter_increase,
    counter_rate,
    histogram_quantiles,
    instant_values,
    latest_points,
    select_series,
    sum_by,
)
from watchtally.schemas import (
    DURATION_BUCKET_METRIC,
    REQUEST_ERRORS_METRIC,
    REQUESTS_METRIC,
)

# Default monitoring targets.
SERVICES = ("producer", "aggregation-service", "export-service")
CONSUMER_GROUP = "clickhouse-movie-events"
DATABASE = "postgres"

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Lower bound for a request rate used as a denominator, to avoid division by zero.
MIN_REQUEST_RATE = 0.001

# All metrics that the panels read, and their longest default lookback window in seconds.
PANEL_METRICS = (
    REQUESTS_METRIC,
    REQUEST_ERRORS_METRIC,
    DURATION_BUCKET_METRIC,
    "up",
    "kafka_brokers",
    "kafka_consumergroup_lag",
    "pg_stat_activity_count",
    "pg_stat_database_xact_commit",
    "pg_stat_database_xact_rollback",
    "pg_stat_database_blks_hit",
    "pg_stat_database_blks_read",
)
LONGEST_WINDOW = 10 * MINUTE
# Name of the broker and database dashboard. Service dashboards are named after their job.
INFRASTRUCTURE = "infrastructure"
NUMBER_PANELS = ("availability", "brokers")

_TARGET = ("job", "instance_name", "labels")


def filter_by_jobs(samples: DataFrame, jobs: Sequence[str] = SERVICES) -> DataFrame:
    """Filter samples to the given jobs."""
    return samples.filter(F.col("job").isin(*jobs))


def throughput(
    samples: DataFrame, grid: Grid, window: int = MINUTE, by: Sequence[str] = ("job",)
) -> DataFrame:
    """Compute requests per second."""
    return sum_by(
        counter_rate(select_series(samples, REQUESTS_METRIC), grid, window), by
    )


def error_rate(
    samples: DataFrame, grid: Grid, window: int = MINUTE, by: Sequence[str] = ("job",)
) -> DataFrame:
    """Compute errors per request. Unhandled exceptions count twice, so this may exceed 1."""
    return _known(_traffic(samples, grid, window, by), "error_rate", by)


def availability(
    samples: DataFrame,
    grid: Grid,
    window: int = 5 * MINUTE,
    by: Sequence[str] = ("job",),
) -> DataFrame:
    """Compute the fraction of requests with a non-5xx status; a 4xx counts as available."""
    rates = counter_rate(
        select_series(samples, REQUESTS_METRIC), grid, window, ["status"]
    )
    return _known(
        _rate_ratio(rates, ~F.col("status").like("5__"), F.lit(True), by), "share", by
    )


def _traffic(
    samples: DataFrame, grid: Grid, window: int, by: Sequence[str]
) -> DataFrame:
    """Compute the ``throughput`` and ``error_rate`` columns in a single pass over the counters."""
    counters = samples.filter(
        F.col("metric").isin(REQUESTS_METRIC, REQUEST_ERRORS_METRIC)
    )
    rates = counter_rate(counters, grid, window)
    is_error = F.col("metric") == REQUEST_ERRORS_METRIC
    renames = {"whole": "throughput", "share": "error_rate"}
    return _rate_ratio(rates, is_error, ~is_error, by).withColumnsRenamed(renames)


def _rate_ratio(
    rates: DataFrame, in_numerator: Column, in_denominator: Column, by: Sequence[str]
) -> DataFrame:
    """Compute the ratio of two summed rates (``share``) and its denominator (``whole``).

    The ratio is null if either side has no series.
    """
    sums = rates.groupBy(*by, "t").agg(
        F.sum(F.when(in_numerator, F.col("value"))).alias("part"),
        F.sum(F.when(in_denominator, F.col("value"))).alias("whole"),
    )
    ratio_sql = (
        f"nvl2(whole, part / greatest(whole, {MIN_REQUEST_RATE}D), NULL) AS share"
    )
    return sums.selectExpr(*by, "t", "whole", ratio_sql)


def _known(points: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return points.selectExpr(*by, "t", f"{value_col} AS value").filter(
        "value IS NOT NULL"
    )


def latency_percentiles(
    samples: DataFrame,
    grid: Grid,
    window: int = MINUTE,
    by: Sequence[str] = ("job",),
    quantiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Estimate request latency in seconds from histogram buckets, one column per named quantile."""
    rates = counter_rate(
        select_series(samples, DURATION_BUCKET_METRIC), grid, window, ["le"]
    )
    return histogram_quantiles(rates, quantiles, by)


def p95_latency(
    samples: DataFrame, grid: Grid, window: int = MINUTE, by: Sequence[str] = ("job",)
) -> DataFrame:
    """Return the p95 request latency as ``value``, which is null when there is no traffic."""
    return latency_percentiles(samples, grid, window, by, {"value": PERCENTILES["p95"]})


def requests_by_endpoint_status(
    samples: DataFrame, grid: Grid, window: int = LONGEST_WINDOW
) -> DataFrame:
    """Count the requests within the window per job, endpoint and status."""
    labels = ("endpoint", "status")
    increases = counter_increase(
        select_series(samples, REQUESTS_METRIC), grid, window, labels
    )
    return sum_by(increases, ["job", *labels]).withColumnRenamed("value", "requests")


def target_up(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return each target's scrape status (1 if up, 0 if down) with the sample's timestamp."""
    return instant_values(select_series(samples, "up"), grid).drop("metric")


def brokers_online(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return the broker count reported by each exporter."""
    counts = instant_values(select_series(samples, "kafka_brokers"), grid)
    return counts.select(*_TARGET, "t", "value")


def consumer_lag(
    samples: DataFrame,
    grid: Grid,
    group: str = CONSUMER_GROUP,
    by: Sequence[str] = ("topic",),
) -> DataFrame:
    """Return a consumer group's lag in messages."""
    lags = select_series(
        samples, "kafka_consumergroup_lag", Matcher("consumergroup", "=", group)
    )
    return sum_by(instant_values(lags, grid, by), by)


def connections_by_state(
    samples: DataFrame, grid: Grid, database: str = DATABASE
) -> DataFrame:
    """Count a database's open connections per state."""
    counts = _select_database_series(samples, "pg_stat_activity_count", database)
    return sum_by(instant_values(counts, grid, ["state"]), ["state"])


def transaction_rate(
    samples: DataFrame, grid: Grid, database: str = DATABASE, window: int = MINUTE
) -> DataFrame:
    """Compute transactions (commits plus rollbacks) per second for each exporter."""
    commits, rollbacks = (
        counter_rate(_select_database_series(samples, metric, database), grid, window)
        for metric in ("pg_stat_database_xact_commit", "pg_stat_database_xact_rollback")
    )
    return combine_series(commits, rollbacks, _TARGET, operator.add)


def cache_hit_ratio(
    samples: DataFrame, grid: Grid, database: str = DATABASE
) -> DataFrame:
    """Compute the buffer cache hit ratio since database startup for each exporter."""
    hits, reads = (
        instant_values(_select_database_series(samples, metric, database), grid)
        for metric in ("pg_stat_database_blks_hit", "pg_stat_database_blks_read")
    )
    return combine_series(
        hits, reads, _TARGET, lambda hit, read: hit / F.greatest(hit + read, F.lit(1.0))
    )


def _select_database_series(
    samples: DataFrame, metric: str, database: str
) -> DataFrame:
    return select_series(samples, metric, Matcher("datname", "=", database))


def service_dashboard(
    samples: DataFrame, grid: Grid, jobs: Sequence[str] = SERVICES
) -> DataFrame:
    """Return one row per job and ``t`` with a column per service panel; missing values are null."""
    samples = filter_by_jobs(samples, jobs)
    panels = (
        _traffic(samples, grid, MINUTE, ["job"]),
        availability(samples, grid).withColumnRenamed("value", "availability"),
        p95_latency(samples, grid).withColumnRenamed("value", "p95_seconds"),
        sum_by(target_up(samples, grid), ["job"]).withColumnRenamed(
            "value", "targets_up"
        ),
    )
    points = grid.times(samples.sparkSession).withColumn(
        "job", F.explode(F.lit(list(jobs)))
    )
    for panel in panels:
        points = points.unionByName(panel, allowMissingColumns=True)
    agg_exprs = (F.max(name).alias(name) for name in points.drop("job", "t").columns)
    return points.groupBy("job", "t").agg(*agg_exprs)


def infra_dashboard(
    samples: DataFrame,
    grid: Grid,
    group: str = CONSUMER_GROUP,
    database: str = DATABASE,
) -> DataFrame:
    """Return broker and database panels in long format: ``panel``, ``legend``, ``t``, ``value``."""
    return _stack_panels(
        brokers=(brokers_online(samples, grid), _TARGET),
        consumer_lag=(consumer_lag(samples, grid, group), ["topic"]),
        connections=(connections_by_state(samples, grid, database), ["state"]),
        transactions=(transaction_rate(samples, grid, database), _TARGET),
        cache_hit_ratio=(cache_hit_ratio(samples, grid, database), _TARGET),
    )


def current_status(samples: DataFrame, grid: Grid) -> DataFrame:
    """Return the single-stat panels: the latest availability per job and online broker count."""
    points = _stack_panels(
        availability=(availability(samples, grid), ["job"]),
        brokers=(brokers_online(samples, grid), _TARGET),
    )
    return latest_points(points, ["panel", "legend"])


def dashboard_charts(
    samples: DataFrame,
    grid: Grid,
    jobs: Sequence[str] = SERVICES,
    group: str = CONSUMER_GROUP,
    database: str = DATABASE,
) -> DataFrame:
    """Return the per-job and infrastructure charts in long format, labeled by ``dashboard``."""
    service_samples = filter_by_jobs(samples, jobs)
    traffic = _traffic(service_samples, grid, MINUTE, ["job"]).selectExpr(
        "job",
        "t",
        "stack(2, 'throughput', throughput, 'error_rate', error_rate) AS (panel, value)",
    )
    latency = latency_percentiles(service_samples, grid).unpivot(
        ["job", "t"], None, "quantile", "value"
    )
    counts = requests_by_endpoint_status(service_samples, grid).withColumnRenamed(
        "requests", "value"
    )
    infrastructure = infra_dashboard(samples, grid, group, database).filter(
        "panel != 'brokers'"
    )
    return (
        _stack_panels(
            "job",
            latency=(latency, ["quantile"]),
            requests=(counts, ["endpoint", "status"]),
            up=(target_up(service_samples, grid), _TARGET),
        )
        .unionByName(traffic.withColumn("legend", F.col("job")))
        .unionByName(infrastructure.withColumn("job", F.lit(INFRASTRUCTURE)))
        .withColumnRenamed("job", "dashboard")
        .filter("value IS NOT NULL")
    )


def dashboard_numbers(
    samples: DataFrame, grid: Grid, jobs: Sequence[str] = SERVICES
) -> DataFrame:
    """Return ``current_status`` with the same schema as ``dashboard_charts``."""
    filtered = samples.filter(
        (F.col("metric") != REQUESTS_METRIC) | F.col("job").isin(*jobs)
    )
    return current_status(filtered, grid).selectExpr(
        f"if(panel = 'brokers', '{INFRASTRUCTURE}', legend) AS dashboard",
        "panel",
        "if(panel = 'brokers', legend, panel) AS legend",
        "t",
        "value",
    )


def _stack_panels(
    *id_cols: str, **panels: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Union ``(points, legend_cols)`` panels into long format, with ``id_cols`` first."""
    panel_dfs = (
        points.select(
            *id_cols, F.lit(name), F.concat_ws(" ", *legend_cols), "t", "value"
        )
        for name, (points, legend_cols) in panels.items()
    )
    return reduce(DataFrame.union, panel_dfs).toDF(
        *id_cols, "panel", "legend", "t", "value"
    )
