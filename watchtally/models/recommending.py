"""Recommend unseen movies using collaborative filtering."""

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators.coviewing import viewings
from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.operators.ordering import with_prefix_sum
from watchtally.operators.ranking import LEADERBOARD_SIZE, top_per_group
from watchtally.session import get_shuffle_partitions
from watchtally.sources.inputs import create_empty_df
from watchtally.sources.scratch import keeps_only_its_result, materialize

RECOMMENDATION_SCHEMA = "user_id STRING, rank INT, movie_id STRING, score DOUBLE"
VIEWINGS_PER_BLOCK = 5_000_000
# Weight of a movie's share of all viewings, added to its ALS score to break near-ties.
POPULARITY_WEIGHT = 0.1


@keeps_only_its_result
def recommend_movies(
    events: DataFrame,
    size: int = LEADERBOARD_SIZE,
    factors: int = 16,
    confidence: float = 10.0,
    regularization: float = 2.0,
) -> DataFrame:
    """Return the top ``size`` movies that each signed-in viewer has not yet started.

    Trains on all viewings using alternating least squares (ALS) for implicit feedback (Hu, Koren
    and Volinsky, 2008). Every known movie is a candidate for every viewer.
    """
    interactions = materialize(viewings(events))
    if not (num_viewings := interactions.count()):
        return create_empty_df(events.sparkSession, RECOMMENDATION_SCHEMA)
    users, movies = _index_keys(interactions, "user_id", "user"), _index_keys(
        interactions, "movie_id", "item"
    )
    popularity_boost = F.col("viewings") / num_viewings * POPULARITY_WEIGHT
    movies, can_broadcast = movies.select(
        "movie_id", "item", popularity_boost.alias("appeal")
    ), is_broadcastable(movies)
    ratings = look_up(interactions, movies, "movie_id", "user_id", can_broadcast).join(
        users, "user_id"
    )
    ratings = materialize(ratings.selectExpr("user", "item", "1F AS rating"))

    num_blocks = min(
        num_viewings // VIEWINGS_PER_BLOCK + 1,
        get_shuffle_partitions(events.sparkSession),
    )
    als = ALS(
        rank=factors, alpha=confidence, regParam=regularization, implicitPrefs=True
    )
    als.setParams(maxIter=6, checkpointInterval=-1, seed=0)
    model = als.setNumBlocks(num_blocks).fit(ratings)

    # A viewer may have already started all their top movies, so over-fetch by their history size.
    # Round that size up to a power of eight to keep the number of recommendation calls small.
    users = users.withColumn(
        "depth", F.expr("int(pow(8, floor(log(8, viewings)) + 1))")
    )
    depths = [row.depth for row in users.select("depth").distinct().collect()]
    recommendation_dfs = (
        model.recommendForUserSubset(users.filter(users.depth == d), d + size)
        for d in depths
    )
    candidates = reduce(DataFrame.union, recommendation_dfs).select(
        "user", F.inline("recommendations")
    )
    unseen = candidates.join(ratings, ["user", "item"], "left_anti")
    enriched = look_up(unseen, movies, "item", "user", can_broadcast)
    scored = enriched.withColumn("score", F.col("rating") + F.col("appeal"))
    top_movies = top_per_group(scored, ["user"], "score", "movie_id", size).join(
        users, "user"
    )
    return top_movies.select("user_id", "rank", "movie_id", "score")


def _index_keys(interactions: DataFrame, key: str, index_col: str) -> DataFrame:
    """Count ``viewings`` per ``key`` and assign each key an integer ``index_col`` for ALS."""
    counts = interactions.groupBy(key).agg(
        F.count("*").alias("viewings"), F.lit(1).alias("one")
    )
    indexed = with_prefix_sum(counts, "one", [key])
    return materialize(
        indexed.selectExpr(key, "viewings", f"int(before) AS {index_col}")
    )
