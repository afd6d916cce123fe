"""Tests for the batch jobs that write to stored tables."""

import json
from datetime import timedelta

import pytest

from tests import brute_force
from tests.awkward import make_body
from tests.helpers import (
    assert_rows_equal,
    at,
    day,
    make_event,
    make_df,
    read_rows,
    collect_dicts,
    count_records_read,
    query_duckdb,
    collect_tuples,
    make_uuid,
    write_rows,
)
from tests.test_activity import HISTORY
from watchtally.operators.reports import union_sections
from watchtally.operators.versions import with_event_date
from watchtally.plans import incremental
from watchtally.plans.aggregation import read_days, recompute
from watchtally.plans.end_to_end import run_pipeline
from watchtally.plans.incremental import IncrementalAggregates
from watchtally.queries import publishing, publishing_sql
from watchtally.schemas import POST, TOP_MOVIES
from watchtally.sources.partitioned import PartitionedTable
from watchtally.sources.tables import aggregate_tables, raw_table

NOW = at("2024-02-01")
FIRST = day("2024-01-01")
SECOND = day("2024-01-02")


@pytest.fixture
def raw(spark, tmp_path):
    table = raw_table(spark, f"{tmp_path}/raw")
    table.append(with_event_date(make_df(spark, HISTORY)))
    return table


def test_refresh_records_read_do_not_scale_with_history_size(spark, tmp_path):
    def count_refresh_reads(history_days):
        history = [
            make_event(
                f"{FIRST - timedelta(days_ago)}T12:00",
                f"user-{user}",
                movie=f"movie-{user % 7}",
            )
            for days_ago in range(history_days)
            for user in range(100)
        ]
        aggregates = IncrementalAggregates(spark, f"{tmp_path}/{history_days}")
        aggregates.refresh(make_df(spark, history), NOW)
        corrected_event = history[100] | {"event_type": "LIKED", "ingested_at": NOW}
        batch = [
            make_event("2024-01-02", "user-5"),
            make_event("2023-12-31", "late"),
            corrected_event,
        ]
        return count_records_read(
            spark, lambda: aggregates.refresh(make_df(spark, batch), NOW)
        )

    assert 0 < count_refresh_reads(40) < 1.5 * count_refresh_reads(4)


@pytest.mark.parametrize("table", ["totals", "raw"])
def test_refresh_retry_after_partial_failure_does_not_double_count(
    spark, tmp_path, monkeypatch, table
):
    def append_then_fail(target, rows):
        original_append(target, rows)
        if target.path.endswith(table):
            raise RuntimeError("stopped")

    aggregates = IncrementalAggregates(spark, f"{tmp_path}/live")
    original_append = PartitionedTable.append
    monkeypatch.setattr(incremental, "BATCHES_PER_FOLD", 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(PartitionedTable, "append", append_then_fail)
        aggregates.refresh(make_df(spark, HISTORY), NOW)
    aggregates.refresh(make_df(spark, HISTORY), NOW)

    write_rows(f"{tmp_path}/view_events.parquet", HISTORY)
    expected = query_duckdb(tmp_path, publishing_sql.AGGREGATE_ROWS)
    assert_rows_equal(
        union_sections(read_days(aggregates.tables)).drop("computed_at"), expected
    )


def test_pipeline_exports_start_and_finish_events_idempotently(
    spark, registry, tmp_path
):
    timestamp = '"2040-01-01T12:00:00Z"'
    finish_body = make_body(
        timestamp=timestamp, event_type='"VIEW_FINISHED"', progress_seconds="1200"
    )
    bodies = [make_body(timestamp=timestamp), finish_body, ""]
    posts_df = make_df(
        spark, [(post_id, NOW, body) for post_id, body in enumerate(bodies)], POST
    )
    object_key = "daily/2040-01-01/aggregates.json"
    for _ in range(2):
        assert collect_tuples(run_pipeline(posts_df, registry, str(tmp_path), NOW)) == [
            (
                day("2040-01-01"),
                2,
                object_key,
                1.0,
                1200.0,
                1.0,
                0.0,
                0.0,
                ["mv-1"],
                [1],
            )
        ]


def test_posts_to_export_pipeline_matches_reference_sql(spark, any_dir, tmp_path):
    events = [
        event
        | {"event_id": event["event_id"] or make_uuid(post["post_id"])}
        | {"ingested_at": post["received_at"]}
        for post in read_rows(any_dir, "event_posts")
        if (event := brute_force.validate_post(post)[-1])
    ]
    write_rows(f"{tmp_path}/view_events.parquet", events)
    result_df = publishing.run_posts_to_export_pipeline(spark, any_dir)
    assert_rows_equal(
        result_df.drop("processed_rows").withColumnRenamed("event_date", "export_date"),
        query_duckdb(tmp_path, publishing_sql.DOCUMENT_HEADLINES),
    )
    distinct_keys = {
        (e["user_id"], e["session_id"], e["event_time"], e["event_id"]) for e in events
    }
    assert sum(row["processed_rows"] for row in collect_dicts(result_df)) == len(
        distinct_keys
    )


def test_every_requested_day_is_exported(spark, any_dir):
    requests = read_rows(any_dir, "day_requests")
    requested_dates = {
        request["target_date"]
        for request in requests
        if request["request_kind"] == "export"
    }
    expected = query_duckdb(
        any_dir, f"{publishing_sql.EXPORTED_ROWS} ORDER BY position"
    )
    exports = collect_dicts(publishing.export_requested_days(spark, any_dir))
    assert sorted(export["target_date"] for export in exports) == sorted(
        requested_dates
    )
    array_column_sources = {
        "metric_values": ("metrics", "value_numeric"),
        "movie_ids": ("top_movies", "movie_id"),
        "users_returned": ("retention_cohort", "users_returned"),
    }
    for export in exports:
        assert export["object_key"] == f"daily/{export['target_date']}/aggregates.json"
        assert export["size_bytes"] == len(export["document"].encode())
        rows = [row for row in expected if row["export_date"] == export["target_date"]]
        for column, (section, field) in array_column_sources.items():
            assert export[column] == [
                item[field] for item in json.loads(export["document"])[section]
            ]
            expected_values = [row[field] for row in rows if row["section"] == section]
            assert export[column] == pytest.approx(expected_values)
