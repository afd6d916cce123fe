"""Movie co-occurrence based on shared viewers.

The co-occurrence matrix is the product of the user-by-movie matrix's transpose with that matrix.
A self-join on user would produce a row per movie pair in every user's history. Instead, the
product is computed in tiles: each history is split into one short list per movie block, and a task
accumulates the lists of two blocks into a tile and returns each movie's top related movies.
This spreads long histories across tasks, and tiles of popular movies are also sharded by user.
The result is exact, and histories are never truncated.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions import tiles
from watchtally.functions.columns import with_shuffle_reuse
from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.operators.ranking import LEADERBOARD_SIZE, top_per_group
from watchtally.operators.versions import filter_signed_in_events
from watchtally.session import get_shuffle_partitions
from watchtally.sources.scratch import keeps_only_its_result, materialize

MOVIES_PER_BLOCK = 2000
BLOCKS_PER_STRIP = 32
# Approximate maximum number of users per tile shard (the `share` column).
USERS_PER_SHARE = 5_000_000

_TILE_PARTITION_KEYS = ("block", "other_block", "share")


def viewings(events: DataFrame) -> DataFrame:
    """Return distinct (user, movie) pairs for views started by signed-in users."""
    starts = filter_signed_in_events(events).filter("event_type = 'VIEW_STARTED'")
    return starts.select("user_id", "movie_id").distinct()


@keeps_only_its_result
def related_movies(seen: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """For each movie in the ``viewings`` output, rank the top ``size`` movies by shared viewers."""
    seen = materialize(seen)
    movie_slots = materialize(_assign_movie_slots(seen))
    use_broadcast = is_broadcastable(movie_slots)
    tile_size, is_sharded = movie_slots.selectExpr(
        "nvl(max(slot), 0) + 1", "max(shares) > 1"
    ).first()

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tiles.count_tile_cooccurrences(batches, tile_size, size)

    slot_lists = (
        look_up(seen, movie_slots, "movie_id", "user_id", use_broadcast)
        .groupBy("user_id", "block", "shares")
        .agg(F.collect_list("slot").alias("slots"))
    )
    candidates = (
        _block_pairs(slot_lists)
        .withColumn("shares", F.least("shares", "other_shares"))
        .withColumn("share", F.pmod(F.xxhash64("user_id"), "shares"))
        .drop("user_id", "strip", "other_shares")
        .repartition(get_shuffle_partitions(seen.sparkSession), *_TILE_PARTITION_KEYS)
        .groupBy(*_TILE_PARTITION_KEYS)
        .applyInArrow(count_cooccurrences, tiles.CELL_SCHEMA)
    )
    if is_sharded:
        cells = candidates.groupBy("place", "other_place")
        candidates = cells.agg(F.sum("together").alias("together"))

    movies = movie_slots.selectExpr(
        f"block * {tile_size} + slot AS place", "movie_id", "viewers"
    )
    related = movies.toDF("other_place", "related_id", "related_viewers")
    enriched = look_up(candidates, related, "other_place", "place", use_broadcast)
    top_related = top_per_group(enriched, ["place"], "together", "related_id", size)
    return look_up(top_related, movies, "place", "rank", use_broadcast).selectExpr(
        "movie_id",
        "rank",
        "related_id",
        "together AS shared_viewers",
        "together / (viewers + related_viewers - together) AS jaccard",
    )


def _block_pairs(slot_lists: DataFrame) -> DataFrame:
    """Self-join each user's slot lists, salting by strip to spread long histories across tasks."""
    num_strips = F.ceil(
        F.count("*").over(Window.partitionBy("user_id")) / BLOCKS_PER_STRIP
    )
    slot_lists = with_shuffle_reuse(slot_lists.withColumn("strips", num_strips))
    left = slot_lists.withColumn("strip", F.pmod(F.xxhash64("block"), "strips")).drop(
        "strips"
    )
    right = slot_lists.selectExpr(
        "user_id",
        "explode(sequence(0, strips - 1)) AS strip",
        *(f"{name} AS other_{name}" for name in ("block", "shares", "slots")),
    )
    keys = ["user_id", "strip"]
    partitions = get_shuffle_partitions(slot_lists.sparkSession)
    pairs = left.repartition(partitions, *keys).join(
        right.repartition(partitions, *keys), keys
    )
    return pairs.filter(
        "block < other_block OR block = other_block AND size(slots) > 1"
    )


def _assign_movie_slots(seen: DataFrame) -> DataFrame:
    """Count each movie's viewers and assign it a ``block`` and a ``slot`` ordered by movie id.

    Blocks group movies of similar popularity, so most of a user's history falls into a few blocks.
    """
    movies = (
        seen.groupBy("movie_id")
        .agg(F.count("*").alias("viewers"))
        .withColumn("tier", F.expr("floor(log(8, viewers))"))
    )
    # Safe to broadcast: a 64-bit count yields at most 22 tiers.
    tiers = movies.groupBy("tier").agg(
        F.ceil(F.count("*") / MOVIES_PER_BLOCK).alias("blocks")
    )
    block_window = Window.partitionBy("block")
    return (
        movies.join(F.broadcast(tiers), "tier")
        .withColumn("block", F.expr("pmod(xxhash64(movie_id), blocks) * 32 + tier"))
        .withColumn("slot", F.row_number().over(block_window.orderBy("movie_id")) - 1)
        .withColumn(
            "shares", F.ceil(F.sum("viewers").over(block_window) / USERS_PER_SHARE)
        )
        .select("movie_id", "viewers", "block", "slot", "shares")
    )
