"""Streaming updates of the monitoring dashboards over a sliding event-time window."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    add_days,
    period_number,
    utc_day,
)
from watchtally.operators import panels
from watchtally.operators.grid import DEFAULT_STEP, Grid, time_range
from watchtally.sources.files import Folder
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.tables import sample_table
from watchtally.streaming.runner import start_foreach_batch

DISPLAY_WINDOW_SECONDS = 15 * MINUTE
REFRESH_INTERVAL = "5 seconds"
# Granularity of sample expiry, in seconds.
PERIOD = 5 * MINUTE

_OLDEST_PERIOD = "_oldest_period"


def panel_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Dashboard data points, partitioned by the date of their timestamp."""
    schema = "dashboard STRING, panel STRING, legend STRING, t TIMESTAMP, value DOUBLE, day DATE"
    return PartitionedTable(
        spark, path, schema, "day", ["dashboard", "panel", "legend", "t"]
    )


class SampleRingBuffer:
    """A ring buffer of partitions that retains the last ``seconds`` of samples.

    New periods reuse expired slots, so row and directory counts stay bounded as the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int):
        self._table = sample_table(spark, path, "slot INT", ["metric", "ts"])
        self._notes = Folder(spark, path)
        self._slots = seconds // PERIOD + 2

    def advance(self, samples: DataFrame, cutoff: int) -> DataFrame:
        """Evict periods before ``cutoff`` (epoch seconds), add ``samples`` and read the buffer."""
        self._table.prepare()
        oldest = cutoff // PERIOD
        expired = range(int(self._notes.read_text(_OLDEST_PERIOD) or oldest), oldest)
        self._table.clear({period % self._slots for period in expired[: self._slots]})
        self._notes.write_text(_OLDEST_PERIOD, str(oldest))
        slot = F.pmod(period_number("ts", PERIOD), F.lit(self._slots))
        recent_df = samples.filter(f"ts >= timestamp_seconds({cutoff})")
        self._table.append(recent_df.withColumn("slot", slot))
        return self._table.read().drop("slot")


def stream_dashboards(
    samples: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None = REFRESH_INTERVAL,
    seconds: int = DISPLAY_WINDOW_SECONDS,
    step: int = DEFAULT_STEP,
    jobs: Sequence[str] = panels.SERVICES,
    group: str = panels.CONSUMER_GROUP,
    database: str = panels.DATABASE,
) -> StreamingQuery:
    """Maintain dashboard data points for a window of ``seconds`` ending at the latest sample.

    Points never depend on later samples, so each batch recomputes the charts only from its earliest
    sample or the end of the previous window, and retains earlier points still in the window.
    Single-value panels are always recomputed over the full window, because a late stale marker can
    restore an earlier value.

    The only state is the sample history the window needs, stored under ``progress``. Do not reuse
    the table or that directory with a different ``seconds`` or ``step``.
    """
    history = SampleRingBuffer(
        table.spark, f"{progress}/samples", seconds + panels.LONGEST_WINDOW + step
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        if not (time_bounds := time_range(batch)):
            return
        table.prepare()
        batch_grid = Grid.within(*time_bounds, step)
        prev_end = int(table.last_tag() or batch_grid.last)
        end = max(prev_end, batch_grid.last)
        grid = Grid.within(
            (end - seconds) * MICROS_PER_SECOND, end * MICROS_PER_SECOND, step
        )
        update_grid = replace(
            grid, first=max(grid.first, min(batch_grid.first, prev_end + step))
        )

        panel_samples = batch.filter(F.col("metric").isin(*panels.PANEL_METRICS))
        recent_df = history.advance(panel_samples, grid.first - panels.LONGEST_WINDOW)
        new_df = panels.dashboard_charts(
            recent_df, update_grid, jobs, group, database
        ).unionByName(panels.dashboard_numbers(recent_df, grid, jobs))
        days = _get_dates_in_range(prev_end - seconds, prev_end) | _get_dates_in_range(
            end - seconds, end
        )
        is_unchanged = F.unix_seconds("t").between(grid.first, update_grid.first - 1)
        retained_df = table.read(days).filter(
            is_unchanged & ~F.col("panel").isin(*panels.NUMBER_PANELS)
        )
        table.rewrite(
            retained_df.unionByName(new_df.withColumn("day", utc_day("t"))),
            days,
            tag=str(end),
        )

    return start_foreach_batch(samples, process_batch, progress, interval)


def _get_dates_in_range(start_seconds: int, end_seconds: int) -> set[date]:
    epoch_days = range(start_seconds // DAY, end_seconds // DAY + 1)
    return {add_days(date(1970, 1, 1), epoch_day) for epoch_day in epoch_days}
