"""Incident impact: request and failure counts during alert episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import period_number
from watchtally.operators.grid import Grid
from watchtally.operators.panels import SERVICES
from watchtally.operators.series import select_series
from watchtally.operators.series_reports import counter_growth
from watchtally.schemas import REQUESTS_METRIC

# Grid steps per block in the episode-to-traffic range join. Spreads long episodes across tasks.
STEPS_PER_BLOCK = 120


def with_impact(
    episodes: DataFrame,
    samples: DataFrame,
    grid: Grid,
    default_jobs: Sequence[str] = SERVICES,
) -> DataFrame:
    """Add ``requests``, ``failed_requests`` and ``failed_share`` columns to each episode.

    Traffic is counted from ``active_since`` to ``resolved_at`` (exclusive) or, if unresolved,
    through the last step of the ``grid`` used to compute the episodes. It covers all instances of
    the episode's job, or of ``default_jobs`` if the alert has no job. Failures are 5xx responses.
    Overlapping episodes are each counted in full. ``failed_share`` is null if there is no traffic.
    """
    grid_end_exclusive = F.lit(grid.last // grid.step + 1)
    blocks_sql = (
        f"sequence(floor(first / {STEPS_PER_BLOCK}), floor(last / {STEPS_PER_BLOCK}))"
    )
    spans = episodes.withColumns(
        {
            "first": period_number("active_since", grid.step),
            "last": F.coalesce(
                period_number("resolved_at", grid.step), grid_end_exclusive
            )
            - 1,
        }
    ).withColumn("block", F.explode(F.expr(blocks_sql)))
    sum_exprs = (
        F.expr(
            f"nvl(sum({name}) FILTER (WHERE step BETWEEN first AND last), 0) AS {name}"
        )
        for name in ("requests", "failed_requests")
    )
    return (
        spans.join(
            _traffic_by_step(samples, grid, default_jobs), ["job", "block"], "left"
        )
        .groupBy(*episodes.columns)
        .agg(*sum_exprs)
        .withColumn("failed_share", F.try_divide("failed_requests", "requests"))
    )


def _traffic_by_step(
    samples: DataFrame, grid: Grid, default_jobs: Sequence[str]
) -> DataFrame:
    """Sum requests and failures by job and grid step. The empty job totals ``default_jobs``."""
    job = F.nullif("job", F.lit(""))
    rollup_job = F.when(F.col("job").isin(*default_jobs), "")
    return (
        counter_growth(select_series(samples, REQUESTS_METRIC), ["status"])
        .withColumn("job", F.explode(F.array(job, rollup_job)))
        .filter("job IS NOT NULL")
        .groupBy("job", period_number("ts", grid.step).alias("step"))
        .agg(
            F.expr("sum(growth) AS requests"),
            F.expr("sum(growth) FILTER (WHERE status LIKE '5__') AS failed_requests"),
        )
        .withColumn("block", F.floor(F.col("step") / STEPS_PER_BLOCK))
    )
