"""Cluster viewers by device usage and behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators.versions import filter_signed_in_events
from watchtally.schemas import DEVICE_TYPES
from watchtally.sources.scratch import keeps_only_its_result, materialize

SEGMENTS = 6
# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2)

# Each feature is the share of a user's events that meet a condition.
SHARE_FEATURES = {
    **{f"{name.lower()}_share": f"device_type = '{name}'" for name in DEVICE_TYPES},
    "finish_share": "event_type = 'VIEW_FINISHED'",
    "pause_share": "event_type = 'VIEW_PAUSED'",
    "like_share": "event_type = 'LIKED'",
    "search_share": "event_type = 'SEARCHED'",
}


@keeps_only_its_result
def viewer_segments(events: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Compute ``SHARE_FEATURES`` for each signed-in user and assign a k-means ``segment``."""
    profiles = materialize(
        filter_signed_in_events(events)
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) / count(*) AS {name}")
                for name, condition in SHARE_FEATURES.items()
            )
        )
    )
    features = array_to_vector(F.array(*SHARE_FEATURES)).alias("features")
    # Many users have identical features, so train on distinct vectors weighted by user count.
    training_data = materialize(profiles.groupBy(*SHARE_FEATURES).count()).select(
        features, "count"
    )
    if training_data.count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    kmeans = KMeans(k=segments, weightCol="count", predictionCol="segment", tol=1e-3)
    models = [kmeans.setSeed(seed).fit(training_data) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.select("*", features)).drop("features")
