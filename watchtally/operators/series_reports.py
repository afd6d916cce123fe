"""Reports on stored series: extents, last values, downsampling, cardinality and scrape health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import with_shuffle_reuse
from watchtally.functions.times import HOUR, MINUTE, period_number, period_start
from watchtally.operators.series import TARGET_LABELS, label
from watchtally.schemas import SERIES_KEY

DOWNSAMPLE_SECONDS = 5 * MINUTE
COUNTER_PREFIXES = ("http_", "pg_stat_database_")
# Every process exports one of these counters, so a reset indicates a restart.
RESTART_COUNTERS = ("http_requests_total", "pg_stat_database_xact_commit")

_INSTANCE = ("job", "instance_name")


def series_extents(series: DataFrame) -> DataFrame:
    """Return the distinct sample count and the first and last sample timestamps per series."""
    sampled_at = F.expr("if(sample_value IS NULL, NULL, ts)")
    return series.groupBy(*SERIES_KEY).agg(
        F.count_distinct(sampled_at).alias("samples"),
        F.min(sampled_at).alias("first_ts"),
        F.max(sampled_at).alias("last_ts"),
    )


def last_values(series: DataFrame, start_micros: int, end_micros: int) -> DataFrame:
    """Return each series' last value in a time range; ``ended`` flags a trailing stale marker."""
    start, end = (
        F.timestamp_micros(F.lit(micros)) for micros in (start_micros, end_micros)
    )
    non_null_filter = "FILTER (WHERE sample_value IS NOT NULL)"
    return (
        series.filter(F.col("ts").between(start, end))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(f"max(ts) {non_null_filter} AS last_ts"),
            F.expr(f"max_by(sample_value, ts) {non_null_filter} AS last_value"),
            F.expr(f"max(ts) > max(ts) {non_null_filter} AS ended"),
        )
        .filter("last_ts IS NOT NULL")
    )


def downsample(series: DataFrame, seconds: int = DOWNSAMPLE_SECONDS) -> DataFrame:
    """Compute statistics per series and time block, with the increase of counters as ``growth``.

    The increase includes the delta from the previous sample, even if it is in an earlier block, so
    per-block increases sum to the counter's total increase, accounting for resets.
    """
    is_counter = " OR ".join(
        f"startswith(metric, '{prefix}')" for prefix in COUNTER_PREFIXES
    )
    boundary_delta = _counter_increase_sql("value_before", "first.value")
    return _block_summaries(series, seconds).selectExpr(
        *SERIES_KEY,
        "block_start",
        "samples",
        "min_value",
        "max_value",
        "avg_value",
        "last_value",
        f"if({is_counter}, {boundary_delta} + inner_growth, NULL) AS growth",
    )


def counter_growth(counters: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return each distinct sample's ``ts`` and its increase over the previous one as ``growth``.

    The increase is zero for a series' first sample and the full value after a reset. Only each
    block's first and last samples are compared across blocks. ``labels`` are returned as columns.
    """
    keys = (*SERIES_KEY, *labels)
    blocks = with_shuffle_reuse(
        _point_blocks(counters, DOWNSAMPLE_SECONDS)
    ).withColumns({name: label(name) for name in labels})
    delta = f"struct(p.ts AS ts, {_counter_increase_sql('points[i].value', 'p.value')} AS growth)"
    intra_block_deltas = (
        f"inline(transform(slice(points, 2, size(points)), (p, i) -> {delta}))"
    )
    boundary_samples = blocks.selectExpr(
        *keys,
        "block_start",
        "points[0] AS first",
        "element_at(points, -1).value AS last_value",
    )
    boundary_deltas = _with_previous_value(boundary_samples).selectExpr(
        *keys,
        "first.ts",
        f"{_counter_increase_sql('value_before', 'first.value')} AS growth",
    )
    return blocks.selectExpr(*keys, intra_block_deltas).unionByName(boundary_deltas)


def label_cardinality(samples: DataFrame) -> DataFrame:
    """Return the series count, distinct value count and most common value per metric and label."""
    parsed_labels = "nvl(from_json(labels, 'MAP<STRING, STRING>'), map())"
    metric_labels = f"map_filter({parsed_labels}, (name, value) -> name NOT IN {tuple(TARGET_LABELS)})"
    target_labels = ", ".join(
        f"'{name}', {column}" for name, column in TARGET_LABELS.items()
    )
    return (
        samples.select(*SERIES_KEY)
        .distinct()
        .selectExpr(
            "metric",
            f"explode(map_concat({metric_labels}, map({target_labels}))) AS (label_name, value)",
        )
        .groupBy("metric", "label_name", "value")
        .agg(F.count("*").alias("holders"))
        .groupBy("metric", "label_name")
        .agg(
            F.expr("sum(holders) AS series"),
            F.expr("count(*) AS distinct_values"),
            F.expr("min_by(value, struct(-holders, value)) AS top_value"),
            F.expr("max(holders) AS top_series"),
        )
    )


def instance_health(samples: DataFrame) -> DataFrame:
    """Summarize uptime, outages, longest scrape gap and restarts per scraped instance."""
    health = (
        _scrape_runs(samples)
        .groupBy(*_INSTANCE)
        .agg(
            F.expr("sum(scrapes) AS scrapes"),
            F.expr("sum(if(failed, 0, scrapes)) / sum(scrapes) AS up_share"),
            F.expr("count_if(failed) AS outages"),
            F.expr("max(if(failed, scrapes, 0)) AS longest_outage_scrapes"),
            F.expr("max(gap) AS longest_gap_ms"),
        )
    )
    counters = samples.filter(F.col("metric").isin(*RESTART_COUNTERS))
    reset_times = (
        "if(first.value < value_before, array(first.ts), array()) || inner_drops"
    )
    resets = (
        _block_summaries(counters, DOWNSAMPLE_SECONDS)
        .selectExpr(*_INSTANCE, f"explode({reset_times}) AS ts")
        .groupBy(*_INSTANCE)
        .agg(F.count_distinct("ts").alias("resets"))
    )
    return health.join(resets, list(_INSTANCE), "left").fillna({"resets": 0})


def _scrape_runs(samples: DataFrame) -> DataFrame:
    """Find runs of consecutive failed or successful scrapes per instance, with their max ``gap``.

    Runs are computed per hour and then merged, so no task sorts an instance's full history.
    """
    scrapes = (
        samples.filter("metric = 'up' AND sample_value IS NOT NULL")
        .groupBy(*_INSTANCE, "ts")
        .agg(F.expr("bool_or(sample_value = 0) AS failed"))
        .withColumn("hour", period_number("ts", HOUR))
        .selectExpr(
            "*",
            "unix_millis(ts) AS first",
            "first AS last",
            "1 AS scrapes",
            "NULL AS gap",
        )
    )
    return _merge_runs(_merge_runs(scrapes, (*_INSTANCE, "hour")), _INSTANCE)


def _merge_runs(partial_runs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("first")
    status_changed = F.col("failed") != F.lag("failed").over(window_spec)
    gap_before = F.col("first") - F.lag("last").over(window_spec)
    return (
        partial_runs.withColumns(
            {"turns": status_changed, "gap": F.greatest("gap", gap_before)}
        )
        .withColumn("run", F.count_if("turns").over(window_spec))
        .groupBy(*keys, "run", "failed")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("scrapes").alias("scrapes"),
            F.max("gap").alias("gap"),
        )
    )


def _block_summaries(series: DataFrame, seconds: int) -> DataFrame:
    """Summarize each series per time block; ``value_before`` is the previous block's last value."""
    previous = "get(points, i - 1).value"
    current = "p.value"
    deltas = f"transform(points, (p, i) -> {_counter_increase_sql(previous, current)})"
    return (
        _point_blocks(series, seconds)
        .selectExpr(
            *SERIES_KEY,
            "block_start",
            "bigint(size(points)) AS samples",
            "array_min(points.value) AS min_value",
            "array_max(points.value) AS max_value",
            "aggregate(points.value, 0D, (total, x) -> total + x) / size(points) AS avg_value",
            "points[0] AS first",
            "element_at(points, -1).value AS last_value",
            f"aggregate({deltas}, 0D, (total, x) -> total + x) AS inner_growth",
            f"filter(points, (p, i) -> {current} < {previous}).ts AS inner_drops",
        )
        .transform(_with_previous_value)
    )


def _point_blocks(series: DataFrame, seconds: int) -> DataFrame:
    """Collect sorted, distinct ``points`` per series and time block, excluding stale markers."""
    return (
        series.filter("sample_value IS NOT NULL")
        .groupBy(*SERIES_KEY, period_start("ts", seconds).alias("block_start"))
        .agg(
            F.expr(
                "sort_array(collect_set(struct(ts, sample_value AS value))) AS points"
            )
        )
    )


def _with_previous_value(blocks: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*SERIES_KEY).orderBy("block_start")
    return blocks.withColumn("value_before", F.lag("last_value").over(window_spec))


def _counter_increase_sql(previous: str, current: str) -> str:
    """Build SQL for the increase between two samples, using the full new value after a reset."""
    return f"if({current} < {previous}, {current}, nvl({current} - {previous}, 0))"
