"""Predict at the start of a playback whether it will be finished."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import timestamp_literal
from watchtally.models.logistic import fit_probability
from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.operators.playbacks import playback_events
from watchtally.schemas import DEVICE_TYPES, PLAYBACK_KEY
from watchtally.sources.scratch import keeps_only_its_result, materialize

# Smooth user and movie finish rates with this many pseudo-observations at the global rate.
PRIOR_PLAYBACKS = 10


@keeps_only_its_result
def predict_finishes(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and score every playback that started at or after it.

    The features are the starting device and the user's and movie's finish rates before the cutoff.
    ``finished`` is the actual outcome, for comparison with ``probability``.
    """
    is_start = F.col("event_type") == "VIEW_STARTED"
    is_finish = F.col("event_type") == "VIEW_FINISHED"
    is_before_cutoff = F.col("event_time") < timestamp_literal(cutoff)
    start_event = F.struct("event_time", "event_id", "device_type")
    playbacks = materialize(
        playback_events(events)
        .groupBy(*PLAYBACK_KEY)
        .agg(
            F.min(F.when(is_start, start_event)).alias("start"),
            F.bool_or(is_finish).alias("finished"),
            F.bool_or(is_start & is_before_cutoff).alias("is_example"),
            F.bool_or(is_finish & is_before_cutoff).alias("known_finished"),
        )
        .filter("start IS NOT NULL")
    )
    training_data = playbacks.filter("is_example")
    global_rate = training_data.selectExpr(
        "(count_if(known_finished) + 1) / (count(*) + 2)"
    ).first()[0]

    enriched = playbacks
    features = [f"start.device_type = '{name}'" for name in DEVICE_TYPES]
    for key in ("user_id", "movie_id"):
        finish_stats = materialize(
            training_data.groupBy(key).agg(
                F.count("*").alias(f"{key}_starts"),
                F.count_if("known_finished").alias(f"{key}_finishes"),
            )
        )
        enriched = look_up(
            enriched,
            finish_stats,
            key,
            F.struct(*PLAYBACK_KEY),
            is_broadcastable(finish_stats),
        )
        features.append(_finish_log_odds(key, global_rate))

    probability = fit_probability(
        enriched.filter("is_example"), features, "known_finished"
    )
    return enriched.filter("NOT is_example").select(
        *PLAYBACK_KEY,
        F.col("start.event_time").alias("started_at"),
        "finished",
        probability.alias("probability"),
    )


def _finish_log_odds(key: str, global_rate: float) -> str:
    """Build SQL for the smoothed log odds of finishing, per ``key``.

    Uses leave-one-out encoding, so a training row's own label is excluded.
    """
    starts = f"nvl({key}_starts, 0) - int(is_example) + {PRIOR_PLAYBACKS}"
    own_label = "int(is_example AND known_finished)"
    finishes = (
        f"(nvl({key}_finishes, 0) - {own_label} + {PRIOR_PLAYBACKS * global_rate!r}D)"
    )
    return f"ln({finishes} / ({starts} - {finishes}))"
