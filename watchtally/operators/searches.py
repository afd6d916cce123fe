"""Search phrase rankings and search-to-view attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.text import normalize_search_query
from watchtally.functions.times import MINUTE
from watchtally.operators.ranking import LEADERBOARD_SIZE, top_per_group
from watchtally.operators.timeline import as_of

ATTRIBUTION_WINDOW = 30 * MINUTE


def normalize_searches(events: DataFrame) -> DataFrame:
    """Return search events with a normalized ``phrase``, dropping blank queries."""
    searches = events.filter("event_type = 'SEARCHED'")
    return searches.withColumn("phrase", normalize_search_query("search_query")).filter(
        "phrase != ''"
    )


def top_searches(events: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``top_n`` phrases per day, with search and distinct user counts."""
    counts = (
        normalize_searches(events)
        .groupBy(F.col("event_date").alias("search_date"), "phrase")
        .agg(F.count("*").alias("searches"), F.count_distinct("user_id").alias("users"))
    )
    top_phrases = top_per_group(counts, ["search_date"], "searches", "phrase", top_n)
    return top_phrases.select("search_date", "rank", "phrase", "searches", "users")


def search_to_view(events: DataFrame, window: int = ATTRIBUTION_WINDOW) -> DataFrame:
    """Count view starts by movie and the user's latest search phrase within ``window`` seconds."""
    search_struct = "struct(at, event_id, session_id, search_query)"
    funnel_events = events.filter(
        "event_type IN ('SEARCHED', 'VIEW_STARTED')"
    ).selectExpr(
        "user_id",
        "movie_id",
        "unix_millis(event_time) AS at",
        f"if(event_type = 'SEARCHED', {search_struct}, NULL) AS search",
    )
    return (
        as_of(funnel_events, ["user_id"], F.col("at"), F.col("search"))
        .filter(f"at - mark.at <= {window * 1000}")
        .groupBy(
            normalize_search_query("mark.search_query").alias("phrase"), "movie_id"
        )
        .agg(
            F.count("*").alias("starts"),
            F.expr("avg(at - mark.at) / 1000 AS mean_wait_seconds"),
        )
    )
