"""Streaming engagement jobs: trending movies, visit sessionization and start/finish matching."""

import json
from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.times import HOUR, MINUTE, period_start, utc_day
from watchtally.operators.hot_keys import prefilter_by_keys
from watchtally.operators.playbacks import FINISH_WINDOW, match_finishes
from watchtally.operators.ranking import top_per_group
from watchtally.operators.time_ranges import TimeRanges
from watchtally.operators.versions import with_event_date
from watchtally.operators.visits import INACTIVITY_TIMEOUT, merge_visits, visit_pieces
from watchtally.schemas import EVENT_KEY, PLAYBACK_KEY
from watchtally.session import cached
from watchtally.sources.files import Folder
from watchtally.sources.partitioned import MergeOnReadTable, PartitionedTable
from watchtally.streaming.repeats import unseen_rows
from watchtally.streaming.runner import start_foreach_batch

TREND_WINDOW = HOUR
TREND_SLIDE = 15 * MINUTE

# Maps each end_date partition of the visits table to the earliest start date of its visits.
_EARLIEST_STARTS_FILE = "_earliest_starts.json"
_PLAYBACK_KEY_SCHEMA = "user_id STRING, session_id STRING, movie_id STRING"


def trending_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Top movies per window, partitioned by window start date."""
    schema = "window_start TIMESTAMP, rank INT, movie_id STRING, views BIGINT, window_date DATE"
    return PartitionedTable(
        spark, path, schema, "window_date", ["window_start", "rank"]
    )


def visits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Visits partitioned by end date, so open visits are in the most recent partitions."""
    schema = "user_id STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, events BIGINT"
    return PartitionedTable(
        spark, path, f"{schema}, end_date DATE", "end_date", ["user_id"]
    )


def matches_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Playback starts with their matching finish, if any, partitioned by start date.

    Updates can only move a finish earlier, so row versions are merged by taking the minimum.
    """

    def keep_earliest(matches: DataFrame) -> DataFrame:
        by_start = matches.groupBy(*PLAYBACK_KEY, "started_at", "start_date")
        return by_start.agg(
            *(F.min(name).alias(name) for name in ("finished_at", "elapsed_ms"))
        )

    time_fields = "started_at TIMESTAMP, finished_at TIMESTAMP, elapsed_ms BIGINT, start_date DATE"
    schema = f"{_PLAYBACK_KEY_SCHEMA}, {time_fields}"
    return MergeOnReadTable(
        spark, path, schema, "start_date", PLAYBACK_KEY, combine=keep_earliest
    )


def stream_trending(
    events: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ten movies by playback starts for each one-hour sliding window.

    Each batch logs 15-minute counts of deduplicated starts under ``progress`` and re-ranks only the
    affected windows. Counts never decrease, so the maximum is always the latest value.
    """
    dedup_key = [*EVENT_KEY, "movie_id"]
    schema = "quarter TIMESTAMP, movie_id STRING, views BIGINT, batch_id INT, day DATE"
    count_log = PartitionedTable(
        table.spark, f"{progress}/quarters", schema, "day", ["quarter"]
    )
    window = F.window("quarter", f"{TREND_WINDOW} seconds", f"{TREND_SLIDE} seconds")

    def rank_top_movies(df: DataFrame) -> DataFrame:
        by_movie = df.groupBy("window_date", "window_start", "movie_id")
        latest_counts = by_movie.agg(F.max("views").alias("views"))
        return top_per_group(latest_counts, ["window_start"], "views", "movie_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with unseen_rows(batch, batch_id, dedup_key, "event_time", progress) as starts:
            bucket = period_start("event_time", TREND_SLIDE).alias("quarter")
            counts = starts.groupBy(bucket, "movie_id").agg(F.count("*").alias("views"))
            count_log.append(
                counts.withColumns(
                    {"batch_id": F.lit(batch_id), "day": utc_day("quarter")}
                )
            )
            ranges = TimeRanges.of(starts, "event_time").widened(
                TREND_WINDOW, TREND_WINDOW
            )
        # Deduplicate, since a retried batch appends the same counts again.
        history = (
            count_log.read(ranges.days()).filter(ranges.may_hold("quarter")).distinct()
        )
        views = history.groupBy(window, "movie_id").agg(F.sum("views").alias("views"))
        views = views.selectExpr("window.start AS window_start", "movie_id", "views")
        table.merge(
            views.withColumn("window_date", utc_day("window_start")), rank_top_movies
        )

    starts = events.filter("event_type = 'VIEW_STARTED'").select(*dedup_key)
    return start_foreach_batch(starts, process_batch, progress, interval)


def stream_visits(
    events: DataFrame,
    table: PartitionedTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's events into visits. A late event may extend a visit or merge two.

    Deduplicated events are pre-aggregated into 30-minute segments and merged with existing visits.
    ``session_window`` would require a watermark and send all of a shared account's events to one
    task. Counts accumulate in the table, so always use it with the same ``progress`` directory.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.prepare()
        if table.last_tag() != (tag := f"batch {batch_id}"):
            with unseen_rows(
                batch,
                batch_id,
                EVENT_KEY,
                "event_time",
                progress,
                summarize=visit_pieces,
            ) as segments:
                _merge_into_visits(segments, table, tag)

    return start_foreach_batch(
        events.select(*EVENT_KEY), process_batch, progress, interval
    )


def _merge_into_visits(segments: DataFrame, table: PartitionedTable, tag: str) -> None:
    """Merge ``segments`` into the visits table, rewriting only the partitions that change.

    Reads only partitions that may contain a visit within the inactivity timeout of a segment.
    """
    folder = Folder(table.spark, table.path)
    start_index = json.loads(folder.read_text(_EARLIEST_STARTS_FILE) or "{}")
    # Segments are shorter than the timeout, so padding their endpoints covers all their events.
    endpoints = segments.selectExpr("stack(2, visit_start, visit_end) AS event_time")
    ranges = TimeRanges.of(endpoints, "event_time") if start_index else TimeRanges()
    padded_ranges = ranges.widened(INACTIVITY_TIMEOUT, INACTIVITY_TIMEOUT)
    search_days = sorted(map(str, padded_ranges.days()))
    existing = table.read(
        date.fromisoformat(end)
        for end, start in start_index.items()
        if end in search_days
        or bisect_left(search_days, start) < bisect_left(search_days, end)
    )

    segments = segments.withColumn("end_date", utc_day("visit_end"))
    users = segments.select("user_id").distinct()
    user_visits = prefilter_by_keys(existing, users, "user_id").join(
        users, "user_id", "left_semi"
    )
    union_df = user_visits.unionByName(
        segments.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    change_aggs = F.bool_or("is_new").alias("changed"), F.collect_set("end_date").alias(
        "from_days"
    )
    merged = merge_visits(union_df, INACTIVITY_TIMEOUT, *change_aggs).withColumn(
        "end_date", utc_day("visit_end")
    )
    with cached(merged):
        changed = merged.filter("changed").withColumn(
            "end_date", F.explode("from_days")
        )
        start_by_partition = dict(
            changed.groupBy("end_date").agg(F.min(utc_day("visit_start"))).collect()
        )
        for end, start in start_by_partition.items():
            start_index[str(end)] = min(
                str(start), start_index.get(str(end), str(start))
            )
        folder.write_text(_EARLIEST_STARTS_FILE, json.dumps(start_index))
        visits = existing.join(users, "user_id", "left_anti").unionByName(
            merged.select(*table.columns)
        )
        table.rewrite(
            visits.filter(table.within(start_by_partition)), start_by_partition, tag
        )


def stream_finish_matches(
    events: DataFrame,
    table: MergeOnReadTable,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each playback start to its first finish within six hours, regardless of arrival order.

    A stream-stream outer join would need a watermark. Instead, starts and finishes are logged under
    ``progress``, and each batch recomputes its playbacks' matches over the surrounding time range.
    """
    schema = f"{_PLAYBACK_KEY_SCHEMA}, event_type STRING, event_time TIMESTAMP, event_date DATE"
    path = f"{progress}/starts_and_finishes"
    event_log = PartitionedTable(
        table.spark, path, schema, "event_date", ["event_time"]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        event_log.append(with_event_date(batch))
        ranges = TimeRanges.of(batch, "event_time").widened(
            FINISH_WINDOW, FINISH_WINDOW
        )
        history = event_log.read(ranges.days()).filter(ranges.may_hold("event_time"))
        matches = match_finishes(prefilter_by_keys(history, batch, *PLAYBACK_KEY))
        table.append(matches.withColumn("start_date", utc_day("started_at")))
        table.fold(ranges.days())

    playback_events = events.filter("event_type IN ('VIEW_STARTED', 'VIEW_FINISHED')")
    return start_foreach_batch(playback_events, process_batch, progress, interval)
