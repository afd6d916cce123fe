"""Incremental refresh of daily aggregates and their exported documents from an event stream.

No watermark is used, because a single future-dated event caused by clock skew would mark all
correctly timestamped events as late.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.times import utc_now
from watchtally.operators.documents import daily_documents
from watchtally.plans.aggregation import read_days
from watchtally.plans.incremental import IncrementalAggregates
from watchtally.sources.exports import ExportFolder
from watchtally.streaming.runner import start_foreach_batch

REFRESH_INTERVAL = "2 minutes"
EXPORT_INTERVAL = "5 minutes"


def stream_refresh(
    events: DataFrame,
    aggregates: IncrementalAggregates,
    progress: str,
    interval: str | None = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Refresh the aggregates for every day affected by a batch's new, late or corrected events."""
    return start_foreach_batch(
        events, lambda df, _: aggregates.refresh(df, clock()), progress, interval
    )


def stream_export(
    events: DataFrame,
    aggregates: IncrementalAggregates,
    export_folder: ExportFolder,
    progress: str,
    interval: str | None = EXPORT_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Refresh the aggregates as in ``stream_refresh`` and re-export each refreshed day's document."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = aggregates.refresh(batch_df, clock())
        export_folder.write(
            daily_documents(read_days(aggregates.tables, days), days, clock())
        )

    return start_foreach_batch(events, process_batch, progress, interval)
