"""Compute the three daily aggregates and write them to the analytical and serving stores."""

import logging
import time
from collections.abc import Collection
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import add_days, timestamp_literal, is_in_days
from watchtally.operators import activity
from watchtally.operators.ranking import most_viewed, top_movies
from watchtally.operators.versions import current_events, with_event_date
from watchtally.schemas import (
    COHORTS,
    METRICS,
    SERVING_COLUMN_RENAMES,
    TOP_MOVIES,
    Section,
)
from watchtally.session import run_concurrently
from watchtally.sources.scratch import materialize
from watchtally.sources.serving import ServingStore
from watchtally.sources.tables import AggregateTables

log = logging.getLogger(__name__)


def compute_day_totals(
    raw: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Compute the daily totals needed to aggregate ``days`` (all days by default)."""
    return activity.day_totals(activity.user_days(_input_events_for_days(raw, days)))


def compute_aggregates(
    raw: DataFrame, computed_at: datetime, days: Collection[date] | None = None
) -> dict[Section, DataFrame]:
    """Compute daily metrics, top movies and cohort retention for ``days``, or all days with events.

    Each aggregate has its own query plan and reads only the data it needs. If you need all three,
    prefer ``compute_together``.
    """
    events = current_events(raw, "movie_id", "event_type").filter(
        is_in_days("event_date", days)
    )
    return build_timestamped_aggregates(
        compute_day_totals(raw, days), top_movies(events), computed_at, days
    )


def compute_together(
    raw: DataFrame, computed_at: datetime, days: Collection[date] | None = None
) -> dict[Section, DataFrame]:
    """Eagerly compute the same rows as ``compute_aggregates`` in a single pass over ``raw``."""
    return build_timestamped_aggregates(
        *_totals_and_top_movies(raw, days), computed_at, days
    )


def build_timestamped_aggregates(
    totals: DataFrame,
    rankings: DataFrame,
    computed_at: datetime,
    days: Collection[date] | None,
) -> dict[Section, DataFrame]:
    """Build the three aggregates from daily totals and movie rankings, adding ``computed_at``."""
    aggregates = {
        METRICS: activity.daily_metrics(totals, days),
        TOP_MOVIES: rankings,
        COHORTS: activity.retention_cohorts(totals, days),
    }
    timestamp = timestamp_literal(computed_at)
    return {
        section: df.withColumn("computed_at", timestamp)
        for section, df in aggregates.items()
    }


def _totals_and_top_movies(
    raw: DataFrame, days: Collection[date] | None, first_starts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialize daily totals and top movies together.

    ``days`` and the week after each are fully aggregated. Other days only supply each user's first
    view start, which determines their cohort.
    """
    raw = with_event_date(raw)
    input_days = None if days is None else activity.retention_days(days)
    events = current_events(
        raw.filter(is_in_days("event_date", input_days)), "progress_seconds"
    )
    user_days, views = activity.user_days_and_movie_views(events)
    if input_days:
        if first_starts is None:
            history = raw.filter(
                ~is_in_days("event_date", input_days)
                & (F.col("event_date") < max(days))
            )
            starts = current_events(history, "event_type").filter(
                "event_type = 'VIEW_STARTED'"
            )
            first_starts = starts.groupBy("user_id").agg(
                F.min("event_date").alias("cohort_date")
            )
        user_days = activity.user_days_with_first_starts(
            user_days, first_starts, input_days
        )
    totals = activity.day_totals(user_days)
    rankings = most_viewed(views.filter(is_in_days("metric_date", days)))
    combined = materialize(totals.unionByName(rankings, allowMissingColumns=True))
    return (
        combined.filter("rank IS NULL").select(*totals.columns),
        combined.filter("rank IS NOT NULL").select(*rankings.columns),
    )


def _input_events_for_days(raw: DataFrame, days: Collection[date] | None) -> DataFrame:
    """The current events that ``days`` depend on: all history before them and the week after."""
    if days is not None:
        retention_end = add_days(
            max(days, default=date.min), activity.RETENTION_HORIZON
        )
        raw = with_event_date(raw).filter(f"event_date <= DATE '{retention_end}'")
    return current_events(raw, "movie_id", "event_type", "progress_seconds")


def read_days(
    tables: AggregateTables, days: Collection[date] | None = None
) -> dict[Section, DataFrame]:
    """Read ``days`` (all by default) from the analytical tables, using the serving column names."""
    return {
        s: table.read(days).withColumnsRenamed(SERVING_COLUMN_RENAMES)
        for s, table in tables.items()
    }


def serve_days(
    tables: AggregateTables, serving: ServingStore, days: Collection[date]
) -> None:
    """Upsert ``days`` from the analytical tables into the serving store in a single commit.

    The same commit deletes rows for those days that no longer exist in the analytical tables, so
    the stores stay consistent when a ranking shrinks or a cohort is removed.
    """
    serving.publish(read_days(tables, days), replacing=days)


def recompute(
    raw: DataFrame,
    days: date | Collection[date],
    computed_at: datetime,
    tables: AggregateTables,
    serving: ServingStore,
    first_starts: DataFrame | None = None,
    replace_served: bool = False,
) -> DataFrame:
    """Recompute one or more days in both stores and return input and output row counts per day.

    The days are overwritten in the analytical tables and upserted into the serving tables, where
    stale rows remain unless ``replace_served`` is set. Passing precomputed ``first_starts`` avoids
    scanning raw partitions before ``days``. Other days are not modified. The job is idempotent, so
    rerun it to recover from a failure at any point.
    """
    start_time = time.monotonic()
    days = [days] if isinstance(days, date) else sorted(set(days))
    totals, rankings = _totals_and_top_movies(raw, days, first_starts)
    aggregates = build_timestamped_aggregates(totals, rankings, computed_at, days)
    run_concurrently(
        raw.sparkSession,
        [partial(tables[s].replace, aggregates[s], days) for s in aggregates],
    )
    serving.publish(read_days(tables, days), replacing=days if replace_served else ())
    if log.isEnabledFor(logging.INFO):
        log.info(
            "recomputed days=%s elapsed_ms=%d processed_rows=%d",
            ",".join(map(str, days)),
            round((time.monotonic() - start_time) * 1000),
            totals.filter(is_in_days("active_date", days))
            .agg(F.sum("events"))
            .first()[0]
            or 0,
        )

    aliases = {
        METRICS: "metrics_rows",
        TOP_MOVIES: "top_movies_rows",
        COHORTS: "cohort_rows",
    }
    row_counts = (
        stored_row_counts(tables, days)
        .groupBy("row_date")
        .agg(
            *(
                F.expr(f"sum(if(section = '{s.name}', rows, 0)) AS {name}")
                for s, name in aliases.items()
            )
        )
    )
    return (
        activity.daily_figures(totals, days)
        .selectExpr("metric_date AS row_date", "events AS processed_rows")
        .join(row_counts, "row_date", "left")
        .withColumnRenamed("row_date", "target_date")
    )


def stored_row_counts(
    tables: AggregateTables, days: Collection[date] | None = None
) -> DataFrame:
    """Count the stored ``rows`` per ``section`` and ``row_date``."""
    section_dfs = (
        table.read(days).selectExpr(
            f"'{section.name}' AS section", f"{section.day} AS row_date"
        )
        for section, table in tables.items()
    )
    combined = reduce(DataFrame.unionByName, section_dfs)
    return combined.groupBy("section", "row_date").agg(F.count("*").alias("rows"))
