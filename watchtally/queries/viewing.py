"""Viewing behavior queries: playbacks, searches, visits, related movies and linked accounts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchtally.operators import coviewing, flow, households, playbacks, searches
from watchtally.plans.viewing import store_watch_time
from watchtally.queries.loading import load_current_events
from watchtally.sources.inputs import VIEW_EVENTS
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.scratch import new_run_folder
from watchtally.sources.tables import watch_time_table
from watchtally.streaming import engagement


def playback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playback's time range, device, pause count, maximum progress and outcome."""
    events = load_current_events(spark, data_dir, "device_type", "progress_seconds")
    return playbacks.playback_summaries(events)


def playback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count playbacks per movie at each funnel stage: started, then finished, then liked."""
    return playbacks.playback_funnel(load_current_events(spark, data_dir))


def pause_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pause counts, resume counts and pause durations per movie and device."""
    return playbacks.pause_durations(
        load_current_events(spark, data_dir, "device_type")
    )


def watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily watch time per movie, excluding pauses."""
    table = watch_time_table(spark, new_run_folder(spark, "watch-time"))
    store_watch_time(VIEW_EVENTS.read(spark, data_dir), table)
    return table.read()


def peak_concurrent_playbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent playbacks per hour, for capacity planning."""
    return playbacks.peak_concurrency(load_current_events(spark, data_dir))


def top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search phrases per day."""
    return searches.top_searches(load_current_events(spark, data_dir, "search_query"))


def search_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts by phrase and movie, attributed to the latest search in the prior 30 minutes."""
    return searches.search_to_view(load_current_events(spark, data_dir, "search_query"))


def related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten related movies, ranked by shared signed-in viewers."""
    return coviewing.related_movies(
        coviewing.viewings(load_current_events(spark, data_dir))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared sessions, to count households rather than logins."""
    return households.linked_accounts(VIEW_EVENTS.read(spark, data_dir))


def compute_movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie PageRank over the transitions between viewers' consecutive playback starts."""
    return flow.flow_rank(load_current_events(spark, data_dir))


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, PartitionedTable, str], StreamingQuery],
    table_at: Callable[[SparkSession, str], PartitionedTable],
) -> DataFrame:
    run_dir = new_run_folder(spark, "stream-events")
    table = table_at(spark, f"{run_dir}/results")
    start(
        VIEW_EVENTS.stream(spark, data_dir), table, f"{run_dir}/progress"
    ).awaitTermination()
    return table.read().drop(table.partition)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and rank the top ten movies per one-hour window, sliding every 15 minutes."""
    return _run_stream_to_table(
        spark, data_dir, engagement.stream_trending, engagement.trending_table
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream into user visits with a 30-minute inactivity gap."""
    return _run_stream_to_table(
        spark, data_dir, engagement.stream_visits, engagement.visits_table
    )


def stream_start_finish_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and match starts to finishes to identify completed and abandoned views."""
    return _run_stream_to_table(
        spark, data_dir, engagement.stream_finish_matches, engagement.matches_table
    )
