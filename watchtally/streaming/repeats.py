"""Deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import utc_day
from watchtally.operators.hot_keys import prefilter_by_keys
from watchtally.operators.time_ranges import TimeRanges
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.scratch import materialized


@contextmanager
def unseen_rows(
    batch: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    time: str,
    progress: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield the distinct rows of ``batch`` whose ``keys`` did not appear in an earlier batch.

    ``keys`` must include the ``time`` column. Duplicates share a timestamp, so keys are stored
    under ``progress``, partitioned by day and sorted by time, and only those near the batch's
    timestamps are read. Replaying a batch yields the same rows.

    If ``summarize`` is given, apply it to the new rows' keys and yield the result instead. The keys
    are read once from the state table, and only the summary is materialized for reuse.
    """
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in batch.select(*keys).dtypes
    )
    schema = f"{key_schema}, batch_id INT, day DATE"
    state_table = PartitionedTable(
        batch.sparkSession, f"{progress}/seen", schema, "day", [time]
    )
    # Computing the batch's time ranges requires a scan, so skip it while the state table is empty.
    is_state_empty = not state_table.partitions()
    time_ranges = TimeRanges() if is_state_empty else TimeRanges.of(batch, time)
    seen_df = state_table.read(time_ranges.days()).filter(
        time_ranges.may_hold(time) & (F.col("batch_id") < batch_id)
    )
    new_df = batch.distinct().join(
        prefilter_by_keys(seen_df, batch, *keys), list(keys), "left_anti"
    )
    day_col = F.coalesce(utc_day(time), F.raise_error(f"a row has no {time}"))
    metadata_cols = {"batch_id": F.lit(batch_id), "day": day_col}
    if summarize:
        days = None if is_state_empty else time_ranges.days()
        appended_df = state_table.append_and_read(
            new_df.withColumns(metadata_cols), days
        )
        with materialized(summarize(appended_df.select(*keys))) as summary_df:
            yield summary_df
    else:
        with materialized(new_df) as new_df:
            state_table.append(new_df.withColumns(metadata_cols))
            yield new_df
