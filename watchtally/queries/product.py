"""Daily product metrics: activity, conversion, retention and leaderboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import activity, audience, ranking, reports
from watchtally.plans.aggregation import compute_day_totals
from watchtally.queries.clock import TODAY
from watchtally.queries.loading import load_current_events
from watchtally.sources.inputs import VIEW_EVENTS


def _load_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_days(load_current_events(spark, data_dir, "progress_seconds"))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows per day: DAU, finish progress, conversion, and day-1 and day-7 retention."""
    return activity.daily_metrics(compute_day_totals(VIEW_EVENTS.read(spark, data_dir)))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with event and new viewer counts and the five metrics as columns."""
    return activity.daily_figures(compute_day_totals(VIEW_EVENTS.read(spark, data_dir)))


def dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day. This is much cheaper than computing all five metrics."""
    return audience.daily_active_users(VIEW_EVENTS.read(spark, data_dir))


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and active date, with the days since their first playback start."""
    return activity.with_cohort(_load_user_days(spark, data_dir)).drop("cohort_date")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewers counted in each cell of the retention matrix."""
    return activity.cohort_activity(_load_user_days(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Return viewers who were active exactly ``days`` days after their first playback start."""
    return activity.returning_users(_load_user_days(spark, data_dir), days)


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's first-view cohort with day-1 and day-7 retention flags."""
    return activity.user_cohorts(_load_user_days(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active users in each first-view cohort on each of days 0 to 7."""
    return activity.retention_cohorts(
        compute_day_totals(VIEW_EVENTS.read(spark, data_dir))
    )


def retention_heatmap(
    spark: SparkSession, data_dir: str, day: date = TODAY
) -> DataFrame:
    """Return day 0 to 7 retention percentages for cohorts from 30 days before ``day`` onward."""
    return reports.retention_heatmap(retention_cohorts(spark, data_dir), day)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per day by playback starts."""
    return ranking.top_movies(load_current_events(spark, data_dir))


def movie_view_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's daily view count and rank, along with its previous-day rank."""
    return ranking.movie_ranks(load_current_events(spark, data_dir))


def metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, conversion and finish progress by day and device, with all cube totals."""
    return audience.metrics_by_device(
        load_current_events(spark, data_dir, "device_type", "progress_seconds")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, 7-day WAU, 30-day MAU and stickiness (DAU/MAU) for each day."""
    return audience.rolling_active_users(VIEW_EVENTS.read(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsing users per week."""
    return audience.user_lifecycle(VIEW_EVENTS.read(spark, data_dir))
