"""Request counts, latency histograms and SLO metrics computed from the HTTP request log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE, period_start
from watchtally.operators.grid import DEFAULT_STEP, step_micros, time_range
from watchtally.operators.quantiles import exact_quantiles
from watchtally.schemas import (
    DURATION_BUCKET_METRIC,
    DURATION_COUNT_METRIC,
    DURATION_SUM_METRIC,
    REQUEST_ERRORS_METRIC,
    REQUESTS_METRIC,
)
from watchtally.session import get_shuffle_partitions
from watchtally.sources.scratch import materialize

ENDPOINT_KEY = ("job", "http_method", "endpoint")
# Upper bounds of the request-duration histogram in seconds, formatted as `le` label values.
BUCKET_BOUNDS = "0.005 0.01 0.025 0.05 0.1 0.25 0.5 1.0 2.5 5.0 10.0 +Inf".split()
SLOW_SECONDS = 1.0
# Fraction of requests allowed to fail under a 99% availability SLO.
ERROR_BUDGET = 0.01
# A load test passes if its failure rate and p95 latency (ms) are both below these thresholds.
MAX_FAILURE_RATE = 0.01
MAX_P95_MILLIS = 3000

# Error types per request: one for a 4xx or 5xx status, plus one for an unhandled exception.
_ERROR_TYPES = "array_compact(array(if(status BETWEEN 400 AND 599, 'http_' || status, NULL), exception_type))"


def with_outcome(log: DataFrame) -> DataFrame:
    """Add ``endpoint`` (route, else raw path) and ``status`` (500 if missing or on exception)."""
    return log.selectExpr(
        "*",
        "nvl(route, url_path) AS endpoint",
        "if(exception_type IS NULL, nvl(status_code, 500), 500) AS status",
    )


def deduplicate_requests(log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct ``request_id`` and ``columns``. Rows sharing an ID are assumed identical."""
    return with_outcome(log).select("request_id", *columns).distinct()


def request_counts(log: DataFrame) -> DataFrame:
    """Count requests per job, method, endpoint and status."""
    keys = (*ENDPOINT_KEY, "status")
    return (
        deduplicate_requests(log, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("requests"))
    )


def error_counts(log: DataFrame) -> DataFrame:
    """Count errors per job, method, endpoint and error type."""
    return (
        deduplicate_requests(log, *ENDPOINT_KEY, "status", "exception_type")
        .filter("status BETWEEN 400 AND 599")
        .selectExpr(*ENDPOINT_KEY, f"explode({_ERROR_TYPES}) AS error_type")
        .groupBy(*ENDPOINT_KEY, "error_type")
        .agg(F.count("*").alias("errors"))
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    """Return cumulative request counts per endpoint and ``le`` bucket, with endpoint totals."""
    return (
        deduplicate_requests(log, *ENDPOINT_KEY, "duration_seconds")
        .groupBy(*ENDPOINT_KEY)
        .agg(*_duration_totals())
        .selectExpr(
            *ENDPOINT_KEY,
            "explode(buckets) AS (le, bucket_count)",
            "total_count",
            "total_seconds",
        )
    )


def _duration_totals() -> list[Column]:
    counts = (
        f"'{le}', count_if(duration_seconds <= double('{le}'))" for le in BUCKET_BOUNDS
    )
    return [
        F.expr(f"map({', '.join(counts)}) AS buckets"),
        F.expr("count(*) AS total_count"),
        F.expr("sum(duration_seconds) AS total_seconds"),
    ]


def simulate_scrapes(log: DataFrame, step: int = DEFAULT_STEP) -> DataFrame:
    """Generate counter and histogram samples as if each job were scraped every ``step`` seconds.

    The result uses the sample table schema, so panels and alerts can query it. Labels are also
    exposed as top-level columns; ``detail`` holds the status, error type or bucket bound.
    """
    step_us = step_micros(step)
    _, max_ts = time_range(log) or (0, 0)
    series_keys = ("metric", *ENDPOINT_KEY, "detail_name", "detail")
    window_spec = Window.partitionBy(*series_keys).orderBy("tick")
    labels_sql = """to_json(map_from_entries(sort_array(filter(array(
        named_struct('key', 'endpoint', 'value', endpoint),
        named_struct('key', 'method', 'value', http_method),
        named_struct('key', detail_name, 'value', detail)), entry -> entry.key != ''))))"""
    # Forward-filling greatly expands sparse series, so fix the partition count to avoid coalescing.
    num_partitions = get_shuffle_partitions(log.sparkSession)
    return (
        _counter_growth(log, step_us)
        .groupBy(*series_keys, "tick")
        .agg(F.sum("growth").alias("growth"))
        .repartition(num_partitions, *series_keys)
        .select(
            "*",
            F.expr(labels_sql).alias("labels"),
            F.sum("growth").over(window_spec).alias("sample_value"),
            F.lead("tick", default=-(-max_ts // step_us) + 1)
            .over(window_spec)
            .alias("next_tick"),
        )
        .withColumn("scrape", F.expr("explode(sequence(tick, next_tick - 1))"))
        .selectExpr(
            "metric",
            "job",
            "'' AS instance_name",
            "labels",
            f"timestamp_micros(scrape * {step_us}) AS ts",
            "sample_value",
            "http_method",
            "endpoint",
            "detail",
        )
    )


def _counter_growth(log: DataFrame, step_us: int) -> DataFrame:
    """Compute counter increments per scrape, aggregating requests before exploding to series."""

    def increment_sql(
        metric: str, label_name: str, label_value: str, amount: str
    ) -> str:
        return (
            f"struct('{metric}' AS metric, '{label_name}' AS detail_name, string({label_value}) AS detail, "
            f"double({amount}) AS growth)"
        )

    increments = f"""
        array({increment_sql(REQUESTS_METRIC, "status", "status", "total_count")},
              {increment_sql(DURATION_COUNT_METRIC, "", "''", "total_count")},
              {increment_sql(DURATION_SUM_METRIC, "", "''", "total_seconds")})
        || transform({_ERROR_TYPES}, e -> {increment_sql(REQUEST_ERRORS_METRIC, "error_type", "e", "total_count")})
        || transform(map_entries(buckets), b -> {increment_sql(DURATION_BUCKET_METRIC, "le", "b.key", "b.value")})
    """
    keys = (*ENDPOINT_KEY, "tick", "status", "exception_type")
    next_scrape = (
        f"(unix_micros(ts) + pmod(-unix_micros(ts), {step_us})) div {step_us} AS tick"
    )
    return (
        deduplicate_requests(
            log.selectExpr("*", next_scrape), *keys, "duration_seconds"
        )
        .groupBy(*keys)
        .agg(*_duration_totals())
        .selectExpr(*ENDPOINT_KEY, "tick", f"inline({increments})")
    )


def minute_health(requests: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests into health metrics per instance and minute."""
    return (
        with_outcome(requests)
        .groupBy(
            "job", "instance_name", period_start("ts", MINUTE).alias("minute_start")
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.expr(
                "count_if(status BETWEEN 400 AND 599) + count(exception_type) AS errors"
            ),
            F.expr(
                "count_if(status NOT BETWEEN 500 AND 599) / count(*) AS availability"
            ),
            F.expr(f"count_if(duration_seconds > {SLOW_SECONDS}) AS slow_requests"),
            F.expr("avg(duration_seconds) AS mean_seconds"),
        )
    )


def error_budget_burn(log: DataFrame, budget: float = ERROR_BUDGET) -> DataFrame:
    """Compute the burn rate (failure rate divided by ``budget``) per job and minute.

    Rates cover the trailing 5 minutes, the trailing 60 minutes and the whole log to date. A value
    above 1 means the failure rate exceeds what the SLO allows.
    """
    minute = period_start("ts", MINUTE).alias("minute_start")
    minute_counts = (
        deduplicate_requests(log.select("*", minute), "job", "minute_start", "status")
        .groupBy("job", "minute_start")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status BETWEEN 500 AND 599) AS failed"),
        )
    )
    job_window = Window.partitionBy("job").orderBy(F.unix_seconds("minute_start"))

    def compute_burn_rate(frame_start: int) -> Column:
        frame = job_window.rangeBetween(frame_start, Window.currentRow)
        return F.sum("failed").over(frame) / F.sum("requests").over(frame) / budget

    return minute_counts.withColumns(
        {
            "burn_rate_5m": compute_burn_rate(-4 * MINUTE),
            "burn_rate_60m": compute_burn_rate(-59 * MINUTE),
            "budget_used": compute_burn_rate(Window.unboundedPreceding),
        }
    )


def check_load_thresholds(
    log: DataFrame,
    job: str = "producer",
    method: str = "POST",
    endpoint: str = "/events",
) -> DataFrame:
    """Check an endpoint's requests against the load test thresholds, per instance and overall."""
    keys = ["scope", "instance_name"]
    requests = with_outcome(log).filter(
        (F.col("job") == job)
        & (F.col("http_method") == method)
        & (F.col("endpoint") == endpoint)
    )
    columns = ("instance_name", "status", "duration_seconds")
    scoped = materialize(
        requests.select("request_id", *columns).distinct().select(*columns)
    )
    scoped = scoped.selectExpr(
        "stack(2, 'instance', instance_name, 'all', '') AS (scope, instance_name)",
        *columns[1:],
    )
    counts = scoped.groupBy(*keys).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(status NOT BETWEEN 200 AND 399) AS failed"),
    )
    p95 = exact_quantiles(
        scoped, keys, "duration_seconds", {"p95": 0.95}, interpolate=True
    )
    return counts.join(p95, keys).selectExpr(
        *keys,
        "requests",
        "failed",
        "failed / requests AS failure_rate",
        "p95 * 1000 AS p95_ms",
        f"failure_rate < {MAX_FAILURE_RATE}D AND p95_ms < {MAX_P95_MILLIS} AS passed",
    )
