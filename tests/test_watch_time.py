"""Tests for watch time aggregation and the daily watch time table."""

from tests.helpers import (
    assert_rows_equal,
    at,
    list_parquet_files,
    day,
    make_event,
    make_df,
    query_duckdb,
    collect_tuples,
)
from watchtally.operators.playbacks import watch_time
from watchtally.plans.viewing import store_watch_time
from watchtally.queries import viewing
from watchtally.queries.loading import load_current_events
from watchtally.queries.viewing_sql import WATCH_TIME
from watchtally.sources.tables import watch_time_table

FIRST = day("2024-01-01")
SECOND = day("2024-01-02")
MINUTE_MS = 60_000
EVENING_EVENTS = [
    make_event("2024-01-01T23:00", "a"),
    make_event("2024-01-01T23:05", "a", "LIKED"),
    make_event("2024-01-01T23:10", "a", "VIEW_PAUSED"),
    make_event("2024-01-01T23:40", "a", "VIEW_RESUMED"),
    make_event("2024-01-02T00:15", "a", "VIEW_FINISHED"),
    make_event("2024-01-01T23:59", "ends-at-midnight"),
    make_event("2024-01-02T00:00", "ends-at-midnight", "VIEW_FINISHED"),
    make_event("2024-01-01T12:00", "abandons"),
]


def test_watch_time_table_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        viewing.watch_time(spark, data_dir), query_duckdb(data_dir, WATCH_TIME)
    )


def test_timestamp_ties_and_multi_decade_intervals_match_reference_sql(
    spark, awkward_dir
):
    assert_rows_equal(
        watch_time(load_current_events(spark, awkward_dir)),
        query_duckdb(awkward_dir, WATCH_TIME),
    )


def test_excludes_pauses_and_rerun_removes_stale_rows_after_correction(spark, tmp_path):
    table = watch_time_table(spark, f"{tmp_path}/table")
    store_watch_time(make_df(spark, EVENING_EVENTS * 2), table)
    assert collect_tuples(table.read()) == [
        (FIRST, "movie-1", 31 * MINUTE_MS, 2, 2),
        (SECOND, "movie-1", 15 * MINUTE_MS, 1, 1),
    ]
    finish_retraction = EVENING_EVENTS[4] | {
        "event_type": "LIKED",
        "ingested_at": at("2024-02-01"),
    }
    store_watch_time(make_df(spark, [*EVENING_EVENTS, finish_retraction]), table)
    assert collect_tuples(table.read()) == [(FIRST, "movie-1", 11 * MINUTE_MS, 2, 2)]


def test_single_day_run_preserves_other_partitions(spark, tmp_path):
    table = watch_time_table(spark, f"{tmp_path}/table")
    store_watch_time(make_df(spark, EVENING_EVENTS), table, [SECOND])
    original_files = list_parquet_files(table.path)
    store_watch_time(make_df(spark, []), table, [FIRST])
    assert list_parquet_files(table.path) == original_files
    assert collect_tuples(table.read()) == [(SECOND, "movie-1", 15 * MINUTE_MS, 1, 1)]
