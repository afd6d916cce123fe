"""Input loaders shared by multiple queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchtally.operators.grid import Grid
from watchtally.operators.versions import current_events
from watchtally.sources.inputs import METRIC_SAMPLES, VIEW_EVENTS, WRITER_SCHEMAS
from watchtally.sources.registry import Registry, load_registry


def load_current_events(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """The current events, with their key, day, movie, type and any further ``columns``."""
    return current_events(
        VIEW_EVENTS.read(spark, data_dir), "movie_id", "event_type", *extra_columns
    )


def load_schema_registry(spark: SparkSession, data_dir: str) -> Registry:
    return load_registry(WRITER_SCHEMAS.read(spark, data_dir))


def load_samples_and_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> tuple[DataFrame, Grid]:
    """Load metric samples and a time grid from ``start`` to ``end`` (default: their full range)."""
    samples_df = METRIC_SAMPLES.read(spark, data_dir)
    return samples_df, Grid.covering(samples_df, start, end)
