"""Movie rankings and leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.operators.ordering import with_prefix_sum

LEADERBOARD_SIZE = 10


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreak_col: str
) -> DataFrame:
    """Add a one-based ``rank`` per group, by descending ``score_col`` and then ``tiebreak_col``."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(score_col), tiebreak_col)
    return df.withColumn("rank", F.row_number().over(rank_window))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``n`` ranked rows per group. Each task shuffles only its local top ``n``."""
    return with_rank(df, keys, score_col, tiebreak_col).filter(F.col("rank") <= n)


def movie_views(events: DataFrame) -> DataFrame:
    """Count view starts per day and movie. A movie with only other events that day has 0 views."""
    return (
        events.filter("movie_id != ''")
        .groupBy(F.col("event_date").alias("metric_date"), "movie_id")
        .agg(F.expr("count_if(event_type = 'VIEW_STARTED') AS views"))
    )


def top_movies(events: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` movies per day by view starts."""
    return most_viewed(movie_views(events), n)


def most_viewed(views: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``n`` movies per day from the output of ``movie_views``."""
    top_ranked = top_per_group(views, ["metric_date"], "views", "movie_id", n)
    return top_ranked.select("metric_date", "rank", "movie_id", "views")


def movie_ranks(events: DataFrame) -> DataFrame:
    """Return each movie's daily views and rank, with its rank on the previous calendar day.

    Ranking is range-partitioned, so a day's catalogue does not have to fit in a single task.
    """
    views = movie_views(events).selectExpr("*", "-views AS fewer", "1 AS one")
    indexed = with_prefix_sum(
        views, "one", ["fewer", "movie_id"], within=["metric_date"]
    )
    ranks = indexed.selectExpr(
        "metric_date", "movie_id", "views", "int(before + 1) AS rank"
    )
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("metric_date"))
    return ranks.withColumn(
        "previous_rank", F.max("rank").over(movie_window.rangeBetween(-1, -1))
    )
