"""Build the table of daily watch time per movie."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from watchtally.operators.playbacks import watch_time
from watchtally.operators.versions import current_events
from watchtally.session import cached
from watchtally.sources.partitioned import PartitionedTable


def store_watch_time(
    raw: DataFrame, table: PartitionedTable, days: Collection[date] | None = None
) -> None:
    """Compute watch time from raw events and overwrite the ``days`` partitions (all by default).

    Rows invalidated by a correction or an erasure are removed. Playback intervals have no maximum
    length, so ``raw`` must also include the events before and after ``days``.
    """
    daily_watch_time = watch_time(current_events(raw, "movie_id", "event_type"))
    if days is not None:
        table.replace(daily_watch_time, days)
        return
    with cached(daily_watch_time):
        table.replace(
            daily_watch_time, table.partitions() | table.partitions_of(daily_watch_time)
        )
