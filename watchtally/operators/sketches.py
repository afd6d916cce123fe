"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.operators.activity import RETENTION_HORIZON
from watchtally.operators.audience import ACTIVE_WINDOWS
from watchtally.operators.panels import PERCENTILES
from watchtally.operators.requests import ENDPOINT_KEY, deduplicate_requests
from watchtally.operators.searches import normalize_searches
from watchtally.operators.versions import with_event_date
from watchtally.sources.scratch import materialize

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
DISTINCT_PRECISION = 14
# 2^15 theta sketch entries: a standard error of 0.6%. Theta sketches support set intersection.
OVERLAP_PRECISION = 15
# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.004
PHRASE_SHARDS = 64
# Phrases tracked per shard. The count error is at most 3.5 / 8192 of the shard's searches.
TRACKED_PHRASES = 6000


def _user_hash() -> Column:
    """Hash ``user_id``, because sketches ignore empty strings but an empty ID is a valid user."""
    return F.xxhash64("user_id")


def _user_hll_sketch() -> Column:
    return F.hll_sketch_agg(_user_hash(), DISTINCT_PRECISION).alias("users")


def daily_user_sketches(raw_events: DataFrame) -> DataFrame:
    """Build a daily HLL sketch of active ``users``, unaffected by duplicates or event versions."""
    return (
        with_event_date(raw_events)
        .groupBy(F.col("event_date").alias("metric_date"))
        .agg(_user_hll_sketch())
    )


def active_user_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users per day from ``daily_user_sketches``."""
    day_offsets = F.expr(
        f"explode(sequence(0, {max(ACTIVE_WINDOWS.values()) - 1})) AS age"
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {days}))"
        ).alias(f"{name}_estimate")
        for name, days in ACTIVE_WINDOWS.items()
    )
    return (
        sketches.select("*", day_offsets)
        .groupBy(F.date_add("metric_date", "age").alias("metric_date"))
        .agg(*estimates)
        .filter("dau_estimate > 0")
    )


def movie_reach(events: DataFrame) -> DataFrame:
    """Count views and estimate distinct viewers per movie, by device and for ``all`` devices."""
    return (
        events.filter("event_type = 'VIEW_STARTED'")
        .groupBy("movie_id", "device_type")
        .agg(F.count("*").alias("views"), _user_hll_sketch())
        .selectExpr("*", "explode(array(device_type, 'all')) AS device")
        .groupBy("movie_id", "device")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("viewers_estimate"),
        )
    )


def day_overlap(raw_events: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Estimate how many of each day's users are also active 1 to ``horizon`` days later."""
    daily_sketches = (
        with_event_date(raw_events)
        .groupBy("event_date")
        .agg(F.theta_sketch_agg(_user_hash(), OVERLAP_PRECISION).alias("users"))
        .selectExpr("*", f"explode(sequence(0, {horizon})) AS day_number")
        .withColumn("base_date", F.date_sub("event_date", "day_number"))
    )
    base_date_window = Window.partitionBy("base_date")
    base_users = F.expr("max(if(day_number = 0, users, NULL))").over(base_date_window)
    overlap = F.theta_sketch_estimate(F.theta_intersection("base_users", "users"))
    return (
        daily_sketches.withColumn("base_users", base_users)
        .filter("day_number > 0 AND base_users IS NOT NULL")
        .select("base_date", "day_number", overlap.alias("overlap_estimate"))
    )


def latency_estimates(log: DataFrame) -> DataFrame:
    """Return the exact request count and approximate latency percentiles per endpoint."""
    estimates = F.percentile_approx(
        "duration_seconds", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        deduplicate_requests(log, *ENDPOINT_KEY, "duration_seconds")
        .groupBy(*ENDPOINT_KEY)
        .agg(
            F.count("*").alias("requests"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def heavy_hitter_searches(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the phrases estimated to account for at least ``min_share`` of all searches.

    Only frequent-item sketches are shuffled, not the long tail of rare phrases. Phrases are
    sharded by hash so that the sketches are also merged in parallel.
    """
    if not 1 / TRACKED_PHRASES <= min_share <= 1:
        raise ValueError(f"the share must lie between 1/{TRACKED_PHRASES} and 1")
    shards = materialize(
        normalize_searches(events)
        .groupBy(F.pmod(F.xxhash64("phrase"), F.lit(PHRASE_SHARDS)))
        .agg(
            F.count("*").alias("searches"),
            F.expr(
                f"approx_top_k(phrase, {int(1 / min_share)}, {TRACKED_PHRASES}) AS frequent"
            ),
        )
    )
    total_searches = shards.agg(F.sum("searches")).first()[0] or 0
    candidates = shards.selectExpr("inline(frequent) AS (phrase, searches_estimate)")
    return candidates.filter(F.col("searches_estimate") >= total_searches * min_share)
