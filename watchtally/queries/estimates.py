"""Low-cost, sketch-based approximations for metrics that do not need to be exact."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators import sketches
from watchtally.queries.loading import load_current_events
from watchtally.sources.inputs import REQUEST_LOG, VIEW_EVENTS
from watchtally.sources.scratch import new_run_folder
from watchtally.sources.tables import user_sketches_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and estimate 1-, 7- and 30-day active users from them."""
    table = user_sketches_table(spark, new_run_folder(spark, "user-sketches"))
    table.append(sketches.daily_user_sketches(VIEW_EVENTS.read(spark, data_dir)))
    return sketches.active_user_estimates(table.read())


def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct viewers, overall and per device."""
    return sketches.movie_reach(load_current_events(spark, data_dir, "device_type"))


def approx_day_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each day's users are active again one to seven days later."""
    return sketches.day_overlap(VIEW_EVENTS.read(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per endpoint at a finer resolution than histogram buckets."""
    return sketches.latency_estimates(REQUEST_LOG.read(spark, data_dir))


def approx_heavy_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter search phrases with their estimated counts."""
    return sketches.heavy_hitter_searches(
        load_current_events(spark, data_dir, "search_query")
    )
