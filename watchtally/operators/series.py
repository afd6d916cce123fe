"""Labelled time series: selection, instant values, counter rates and histogram quantiles.

Lookback windows are evaluated in blocks. Each block collects 30 minutes of one series' samples,
plus the preceding lookback, into an array. This single shuffle also deduplicates samples and
carries labels once per block instead of once per sample. Within a block, each grid time locates
its window by index, so the cost is independent of the window length. Blocks cover a fixed
duration, so they stay small even for long or high-traffic series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arrays import build_count_index, count_up_to, running_sums
from watchtally.functions.columns import compute_once
from watchtally.functions.times import MICROS_PER_SECOND, MINUTE
from watchtally.operators.grid import Grid
from watchtally.schemas import SERIES_KEY

LOOKBACK = 5 * MINUTE
BLOCK_SECONDS = 30 * MINUTE
# Relative tolerance for reaching a target rank, as bucket counts are floating-point sums of rates.
QUANTILE_TOLERANCE = 1e-9

# Target labels attached by the scraper, mapped to their column names.
TARGET_LABELS = {"job": "job", "instance": "instance_name"}

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def label(name: str) -> Column:
    """Return a label's value, or an empty string if the label is missing."""
    if name in TARGET_LABELS:
        return F.col(TARGET_LABELS[name])
    return F.coalesce(F.get_json_object("labels", f"$['{name}']"), F.lit(""))


@dataclass(frozen=True)
class Matcher:
    """A label matcher using equality (``=``, ``!=``) or a fully anchored regex (``=~``, ``!~``)."""

    name: str
    operator: str
    value: str

    def __post_init__(self):
        if self.operator not in ("=", "!=", "=~", "!~"):
            raise ValueError(f"unknown label operator {self.operator!r}")

    def holds(self) -> Column:
        if self.operator.endswith("~"):
            is_match = label(self.name).rlike(rf"(?d)\A(?:{self.value})\z")
        else:
            is_match = label(self.name) == self.value
        return ~is_match if self.operator.startswith("!") else is_match


def select_series(samples: DataFrame, metric: str, *matchers: Matcher) -> DataFrame:
    """Return the samples of ``metric`` that satisfy all label matchers."""
    selected = samples.filter(F.col("metric") == metric)
    for matcher in matchers:
        selected = selected.filter(matcher.holds())
    return selected


def instant_values(
    series: DataFrame, grid: Grid, labels: Sequence[str] = (), lookback: int = LOOKBACK
) -> DataFrame:
    """Return the latest sample's ``value`` and ``sample_ts`` per series and grid time ``t``.

    No row is emitted if that sample is older than ``lookback`` seconds or is a stale marker.
    ``labels`` are returned as separate columns.
    """
    keys = (*SERIES_KEY, *labels)
    step_us = grid.step * MICROS_PER_SECOND
    samples_with_next = "arrays_zip(times, readings, slice(times, 2, size(times)))"
    valid_intervals = (
        _sample_blocks(series, grid, lookback, labels)
        .selectExpr(
            *keys,
            "origin",
            "ticks",
            f"inline({samples_with_next}) AS (at, value, next_at)",
        )
        .selectExpr(
            "*",
            f"(greatest(at, 0) + {step_us - 1}) div {step_us} * {step_us} AS first",
            f"least(at + {lookback * MICROS_PER_SECOND}, next_at - 1, (ticks - 1) * {step_us}) AS last",
        )
        .filter("value IS NOT NULL AND first <= last")
    )
    return valid_intervals.selectExpr(
        "*", f"explode(sequence(first, last, {step_us})) AS seen"
    ).selectExpr(
        *keys,
        "timestamp_micros(origin + seen) AS t",
        "value",
        "timestamp_micros(origin + at) AS sample_ts",
    )


def counter_increase(
    series: DataFrame, grid: Grid, window: int, labels: Sequence[str] = ()
) -> DataFrame:
    """Return each counter's increase over ``window`` seconds as ``value``, per grid time ``t``.

    A decrease is treated as a counter reset. The increase between the first and last sample is
    extrapolated to the window boundaries, but never back past the point where the counter would be
    zero. If a boundary is at least 1.1 average sample intervals away, extrapolation towards it is
    limited to half an interval. Windows with fewer than two samples produce no row.
    """
    keys = (*SERIES_KEY, *labels)
    step_us = grid.step * MICROS_PER_SECOND
    window_us = window * MICROS_PER_SECOND
    blocks = _sample_blocks(
        series.filter("sample_value IS NOT NULL"), grid, window, labels
    )
    # At each tick, the window contains the samples that have arrived but not yet expired.
    windows = (
        _with_counter_resets(blocks)
        .withColumns(
            {
                "arrived": _sample_age_index(0, step_us),
                "expired": _sample_age_index(window_us + 1, step_us),
            }
        )
        .selectExpr("*", "posexplode_outer(expired) AS (tick, first)")
        .selectExpr("*", f"{count_up_to('times', 'arrived', 'tick')} - 1 AS last")
        .filter("first < last")
    )
    reset_correction = " - ".join(
        f"lost[{count_up_to('drops', 'restarts', pos)}]" for pos in ("last", "first")
    )
    window_stats = windows.selectExpr(
        *keys,
        "origin",
        f"bigint(tick) * {step_us} AS at",
        "last - first AS gaps",
        "readings[first] AS base",
        f"readings[last] - base + ({reset_correction}) AS delta",
        "nullif(times[last] - times[first], 0) AS span",
        f"times[first] - (at - {window_us}) AS head",
        "at - times[last] AS tail",
    )
    duration_to_start, duration_to_end = (
        f"if(10 * {edge} * gaps >= 11 * span, span / gaps / 2, {edge})"
        for edge in ("head", "tail")
    )
    duration_to_zero = (
        "if(delta > 0 AND base >= 0, try_divide(span * base, delta), NULL)"
    )
    return window_stats.selectExpr(
        *keys,
        "timestamp_micros(origin + at) AS t",
        f"delta * (span + least({duration_to_start}, {duration_to_zero}) + {duration_to_end}) / span AS value",
    )


def counter_rate(
    series: DataFrame, grid: Grid, window: int, labels: Sequence[str] = ()
) -> DataFrame:
    """Return ``counter_increase`` as a per-second rate."""
    increase = counter_increase(series, grid, window, labels)
    return increase.withColumn("value", F.col("value") / window)


def sum_by(points: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Sum series values, grouped by ``labels`` and ``t``."""
    return points.groupBy(*labels, "t").agg(F.sum("value").alias("value"))


def latest_points(points: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the latest non-null ``value`` and its ``t`` for each combination of ``labels``."""
    grouped = points.filter("value IS NOT NULL").groupBy(*labels)
    return grouped.agg(F.max("t").alias("t"), F.max_by("value", "t").alias("value"))


def combine_series(
    left: DataFrame,
    right: DataFrame,
    labels: Sequence[str],
    binary_op: Callable[[Column, Column], Column],
) -> DataFrame:
    """Inner join two series on ``labels`` and ``t``, and apply ``binary_op`` to their values."""
    keys = [*labels, "t"]
    joined = left.select(*keys, "value").join(
        right.selectExpr(*keys, "value AS other"), keys
    )
    return joined.select(
        *keys, binary_op(F.col("value"), F.col("other")).alias("value")
    )


def histogram_quantiles(
    buckets: DataFrame, quantiles: Mapping[str, float], labels: Sequence[str] = ()
) -> DataFrame:
    """Compute one column per named quantile from cumulative ``le`` buckets, by ``labels`` and ``t``.

    Each quantile is linearly interpolated within its bucket; in the ``+Inf`` bucket it is the
    highest finite bound. It is null, never NaN, if ``+Inf`` is missing, empty or the only bucket.
    """
    infinity = "double('inf')"
    bound = F.expr(
        f"CASE WHEN le = '+Inf' THEN {infinity} WHEN le RLIKE r'{_DECIMAL_PATTERN}' THEN double(le) END"
    )
    histogram_window = Window.partitionBy(*labels, "t")
    bucket_window = histogram_window.orderBy("bound")
    monotonic_buckets = (
        sum_by(buckets, [*labels, "le"])
        .select(*labels, "t", "value", compute_once(bound.alias("bound")))
        .filter("bound IS NOT NULL")
        .repartition(*labels, "t")
        .transform(sum_by, [*labels, "bound"])
        .withColumn("count", F.max("value").over(bucket_window))
        .withColumns(
            {
                "lower": F.lag("bound").over(bucket_window),
                "below": F.lag("count", default=0.0).over(bucket_window),
                "total": F.expr(f"max(if(bound = {infinity}, count, NULL))").over(
                    histogram_window
                ),
            }
        )
    )

    def estimate_quantile(q: float) -> Column:
        rank = f"{q!r}D * total"
        reaches_rank = f"total > 0 AND count >= {rank} * {1 - QUANTILE_TOLERANCE!r}D"
        fraction = f"try_divide({rank} - below, count - below)"
        value = f"if(bound = {infinity}, lower, nvl(lower, 0) + (bound - nvl(lower, 0)) * {fraction})"
        return F.expr(f"min_by({value}, bound) FILTER (WHERE {reaches_rank})")

    return monotonic_buckets.groupBy(*labels, "t").agg(
        *(estimate_quantile(q).alias(n) for n, q in quantiles.items())
    )


def _sample_blocks(
    series: DataFrame, grid: Grid, lookback: int, labels: Sequence[str]
) -> DataFrame:
    """Collect distinct samples per series and grid block, including ``lookback`` seconds before it.

    A block starts at ``origin`` and covers ``ticks`` grid times. Samples are stored as parallel
    arrays: ``times`` (sorted microsecond offsets from ``origin``) and ``readings``.
    """
    num_ticks = -(-max(BLOCK_SECONDS, 2 * lookback) // grid.step)
    block_us = num_ticks * grid.step * MICROS_PER_SECOND
    start_us = grid.first * MICROS_PER_SECOND
    end_us = grid.last * MICROS_PER_SECOND
    in_range = f"ts BETWEEN timestamp_micros({start_us - lookback * MICROS_PER_SECOND}) AND timestamp_micros({end_us})"
    first_block = f"greatest(unix_micros(ts) - {start_us}, 0) div {block_us}"
    last_block = f"(least(unix_micros(ts) + {lookback * MICROS_PER_SECOND}, {end_us}) - {start_us}) div {block_us}"
    point_struct = "struct(unix_micros(ts) - origin AS at, sample_value AS value)"
    return (
        series.filter(in_range if grid.size else "false")
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
        .selectExpr("*", f"{start_us} + block * {block_us} AS origin")
        .groupBy(*SERIES_KEY, "origin")
        .agg(F.expr(f"sort_array(collect_set({point_struct})) AS points"))
        .select(
            *SERIES_KEY,
            "origin",
            compute_once(
                F.expr("points.at AS times"), F.expr("points.value AS readings")
            ),
            F.expr(
                f"least(({end_us} - origin) div {grid.step * MICROS_PER_SECOND} + 1, {num_ticks}) AS ticks"
            ),
            *(label(name).alias(name) for name in labels),
        )
    )


def _sample_age_index(age_us: int, step_us: int) -> Column:
    """Build a count index of samples by the first tick at which they are ``age_us`` old."""
    first_tick = (
        f"least(greatest({{}} + {age_us + step_us - 1}, 0) div {step_us}, ticks)"
    )
    return F.expr(build_count_index("times", first_tick))


def _with_counter_resets(blocks: DataFrame) -> DataFrame:
    """Add reset positions ``drops``, their index ``restarts`` and running corrections ``lost``."""
    resets = (
        "filter(sequence(1, size(readings) - 1), i -> readings[i] < readings[i - 1])"
    )
    return (
        blocks.selectExpr(
            "*", f"if(readings = sort_array(readings), array(), {resets}) AS drops"
        )
        .selectExpr("*", "array(0D) || transform(drops, i -> readings[i - 1]) AS peaks")
        .selectExpr(
            "*",
            f"{build_count_index('drops')} AS restarts",
            f"{running_sums('peaks')} AS lost",
        )
    )
