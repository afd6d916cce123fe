"""ML queries: recommendations, predictions, viewer segmentation and anomaly detection."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE, timestamp_literal
from watchtally.models import anomalies, finishing, recommending, returning, segments
from watchtally.operators.grid import Grid
from watchtally.queries.clock import TRAINING_CUTOFF
from watchtally.queries.loading import load_current_events
from watchtally.sources.inputs import METRIC_SAMPLES


def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen movies per viewer, training on events before ``cutoff``."""
    history_df = load_current_events(spark, data_dir).filter(
        F.col("event_time") < timestamp_literal(cutoff)
    )
    return recommending.recommend_movies(history_df)


def predict_playback_completion(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the completion probability and outcome of playbacks started at or after ``cutoff``."""
    return finishing.predict_finishes(
        load_current_events(spark, data_dir, "device_type"), cutoff
    )


def predict_viewer_retention(
    spark: SparkSession,
    data_dir: str,
    first_cohort: date = date(2025, 3, 25),
    last_cohort: date = date(2025, 4, 7),
) -> DataFrame:
    """Return the first-week retention probability and outcome per viewer in the cohort range."""
    events_df = load_current_events(spark, data_dir, "progress_seconds")
    return returning.predict_returns(events_df, first_cohort, last_cohort)


def segment_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each viewer to one of six segments, along with their device and event type shares."""
    return segments.viewer_segments(load_current_events(spark, data_dir, "device_type"))


def detect_telemetry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a service's traffic, errors or latency deviated from its baseline."""
    samples_df = METRIC_SAMPLES.read(spark, data_dir)
    return anomalies.detect_anomalous_periods(
        samples_df, Grid.covering(samples_df, step=MINUTE)
    )
