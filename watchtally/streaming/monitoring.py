"""Live telemetry: request health per minute, and alert rules over streamed samples."""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.times import MICROS_PER_SECOND, MINUTE, period_number
from watchtally.operators.alerts import (
    STANDARD_RULES,
    AlertRule,
    alert_episodes,
    state_changes,
    is_rule_input,
)
from watchtally.operators.grid import DEFAULT_STEP, Grid
from watchtally.operators.requests import minute_health
from watchtally.sources.files import Folder
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.tables import sample_table
from watchtally.streaming.repeats import unseen_rows
from watchtally.streaming.runner import start_foreach_batch

# These tables are partitioned into periods of this many seconds, numbered from the epoch.
PERIOD = 10 * MINUTE

_SEEN_RANGE_FILE = "seen_range.json"
_PERIOD_MICROS = PERIOD * MICROS_PER_SECOND


def health_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of request health metrics per instance and minute, partitioned by period."""
    schema = (
        "job STRING, instance_name STRING, minute_start TIMESTAMP, requests BIGINT, errors BIGINT, "
        "availability DOUBLE, slow_requests BIGINT, mean_seconds DOUBLE, period BIGINT"
    )
    return PartitionedTable(
        spark, path, schema, "period", ["job", "instance_name", "minute_start"]
    )


def alert_changes_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of alert state transitions, partitioned by period."""
    schema = (
        "alertname STRING, job STRING, instance_name STRING, t TIMESTAMP, state STRING, "
        "severity STRING, period BIGINT"
    )
    return PartitionedTable(spark, path, schema, "period", ["t"])


def stream_request_health(
    log: DataFrame, table: PartitionedTable, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate traffic, errors, availability and latency per instance and minute.

    Requests are deduplicated against the state under ``progress`` and added to the existing
    totals, so the table must always be used with the same checkpoint directory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.prepare()
        if table.last_tag() == (tag := f"batch {batch_id}"):
            return
        with unseen_rows(
            batch_df, batch_id, ["request_id", "ts"], "ts", progress
        ) as new_df:
            periods = table.partitions_of(
                new_df.withColumn("period", period_number("ts", PERIOD))
            )
            health_df = minute_health(new_df).withColumn(
                "period", period_number("minute_start", PERIOD)
            )
            by_minute = (
                table.read(periods)
                .unionByName(health_df)
                .groupBy(table.partition, *table.order)
            )
            merged_df = by_minute.agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("requests", "errors", "slow_requests")
                ),
                F.expr(
                    "sum(round(availability * requests)) / sum(requests) AS availability"
                ),
                F.expr("sum(mean_seconds * requests) / sum(requests) AS mean_seconds"),
            )
            table.rewrite(merged_df, periods, tag)

    return start_foreach_batch(log, process_batch, progress, interval)


def stream_alerts(
    samples: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None = None,
    rules: Sequence[AlertRule] = STANDARD_RULES,
    step: int = DEFAULT_STEP,
) -> StreamingQuery:
    """Record alert transitions to pending, firing and inactive, allowing out-of-order samples.

    A transition depends only on samples within the preceding lookback window plus hold duration.
    The rules' input metrics are stored as state under ``progress``, partitioned by period. Each
    batch re-evaluates only the periods it affects, so late samples correct earlier results.
    """
    checkpoint_dir = Folder(table.spark, progress)
    warmup_micros = (max(rule.hold for rule in rules) + 2 * step) * MICROS_PER_SECOND
    horizon_micros = (
        warmup_micros + max(rule.lookback for rule in rules) * MICROS_PER_SECOND
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # The batch uses the stream's own session, so tuning its scan size affects no other query.
        history_table = sample_table(
            batch_df.sparkSession, f"{progress}/samples", "period BIGINT", ["metric"]
        )
        samples_df = batch_df.withColumn("period", period_number("ts", PERIOD))
        bounds = F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
        period_stats = (
            samples_df.groupBy("period")
            .agg(*bounds, F.count_if(is_rule_input(rules)))
            .collect()
        )
        dirty_ranges = [(low, high) for _, low, high, _ in period_stats]
        if not dirty_ranges:
            return
        history_table.append(
            samples_df.filter(is_rule_input(rules)),
            sum(count for *_, count in period_stats),
        )

        seen_range = json.loads(checkpoint_dir.read_text(_SEEN_RANGE_FILE) or "[]")
        timestamps = [
            *seen_range,
            *(ts for time_range in dirty_ranges for ts in time_range),
        ]
        min_ts, max_ts = min(timestamps), max(timestamps)
        if seen_range and max_ts > seen_range[1]:
            # Event time advanced, so alerts active at the previous maximum may have changed state.
            dirty_ranges.append((seen_range[1], seen_range[1]))
        periods = {
            p
            for low, high in dirty_ranges
            for p in _get_periods_in_range(low, min(high + horizon_micros, max_ts))
        }
        for period_group in _group_consecutive_periods(periods):
            start = period_group[0] * _PERIOD_MICROS
            end = (period_group[-1] + 1) * _PERIOD_MICROS - 1
            grid = Grid.within(
                max(start - warmup_micros, min_ts), min(end, max_ts), step
            )
            # Keep tasks small: each rule sorts all of a task's samples to group them by series.
            with history_table.read_in_small_tasks(
                _get_periods_in_range(start - horizon_micros, end)
            ) as history_df:
                changes_df = state_changes(alert_episodes(history_df, grid, rules))
                table.replace(
                    changes_df.withColumn("period", period_number("t", PERIOD)),
                    period_group,
                )
        checkpoint_dir.write_text(_SEEN_RANGE_FILE, json.dumps([min_ts, max_ts]))

    return start_foreach_batch(samples, process_batch, progress, interval)


def _get_periods_in_range(start_micros: int, end_micros: int) -> range:
    return range(start_micros // _PERIOD_MICROS, end_micros // _PERIOD_MICROS + 1)


def _group_consecutive_periods(periods: Iterable[int]) -> Iterator[list[int]]:
    """Yield lists of consecutive periods in ascending order."""
    for _, group in groupby(
        enumerate(sorted(periods)), key=lambda pair: pair[1] - pair[0]
    ):
        yield [period for _, period in group]
