"""Where viewers go from one movie to the next, and where that leads in the long run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators.timeline import with_previous
from watchtally.operators.versions import filter_signed_in_events
from watchtally.session import cached, get_shuffle_partitions
from watchtally.sources.scratch import keeps_only_its_result, materialize

DAMPING_FACTOR = 0.85
# The scores' summed distance from their limit at which the walk stops.
TOLERANCE = 1e-9
ITERATIONS_PER_CHECK = 8


def count_movie_transitions(events: DataFrame) -> DataFrame:
    """How often a signed-in user's start of ``movie_id`` came right after a start of ``source``.

    A movie that only opens a history or follows itself is kept, as its own source with weight 0.
    """
    starts = filter_signed_in_events(events).filter("event_type = 'VIEW_STARTED'")
    ordered = with_previous(
        starts.select("user_id", "event_time", "event_id", "session_id", "movie_id"),
        ["user_id"],
        F.unix_millis("event_time"),
        ["movie_id"],
        ["event_id", "session_id"],
    )
    return ordered.groupBy(
        F.expr("nvl(previous.movie_id, movie_id) AS source"), "movie_id"
    ).agg(F.expr("count_if(previous.movie_id != movie_id) AS weight"))


@keeps_only_its_result
def flow_rank(
    events: DataFrame, follow: float = DAMPING_FACTOR, tolerance: float = TOLERANCE
) -> DataFrame:
    """Each started movie's PageRank ``score`` over ``next_watches``, with its edges' weights.

    The walk follows an edge, chosen by weight, with probability ``follow``. Otherwise, and always
    at a dead end, it jumps to any movie.
    """
    if not 0 <= follow < 1:
        raise ValueError(
            "the probability of following an edge must be at least 0 and below 1"
        )
    edges = materialize(count_movie_transitions(events))
    movies = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, movie_id, 0L, weight) AS (movie_id, leaving, entering)"
        )
        .groupBy("movie_id")
        .agg(F.sum("leaving").alias("out_weight"), F.sum("entering").alias("in_weight"))
    )
    # Every movie passes nothing to itself, which keeps those that no edge leads to in the walk.
    moves = (
        edges.filter("weight > 0")
        .join(movies.selectExpr("movie_id AS source", "out_weight"), "source")
        .selectExpr("source", "movie_id", f"{follow}D * weight / out_weight AS chance")
        .unionByName(
            movies.selectExpr("movie_id AS source", "movie_id", "0D AS chance")
        )
        .repartition(get_shuffle_partitions(events.sparkSession), "source")
    )
    with cached(moves):
        return movies.join(_run_pagerank(movies, moves, follow, tolerance), "movie_id")


def _run_pagerank(
    movies: DataFrame, moves: DataFrame, follow: float, tolerance: float
) -> DataFrame:
    """Walk until the scores settle. The moves stay in place; only scores are shuffled.

    The share that jumps is held fixed between checks, which spares a job per step. Any fixed
    share leads to the same scores up to a factor, which each check divides out.
    """
    count, following = movies.selectExpr("count(*)", "avg(int(out_weight > 0))").first()
    scores = movies.select(
        "movie_id", F.try_divide(F.lit(1.0), F.lit(count)).alias("score")
    )
    shrink = follow**ITERATIONS_PER_CHECK
    settled = count == 0
    while not settled:
        jump = (1 - follow * following) / count
        walked = scores
        for _ in range(ITERATIONS_PER_CHECK):
            walked = (
                moves.join(
                    walked.toDF("source", "score").hint("shuffle_hash"), "source"
                )
                .groupBy("movie_id")
                .agg(F.expr(f"sum(score * chance) + {jump!r}D AS score"))
            )
        walked = materialize(walked)
        total = walked.agg(F.sum("score")).first()[0]
        earlier = scores.toDF("movie_id", "earlier")
        scores = walked.withColumn("score", F.col("score") / total)
        change, following = (
            scores.join(earlier, "movie_id")
            .join(movies, "movie_id")
            .selectExpr(
                "sum(abs(score - earlier))", "sum(if(out_weight > 0, score, 0))"
            )
            .first()
        )
        settled = change * shrink / (1 - shrink) <= tolerance
    return scores
