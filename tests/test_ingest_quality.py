"""Tests for the ingest quality report: edge cases and shuffle cost on duplicate-free input."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    count_bytes_written,
    day,
    make_event,
    make_df,
    query_duckdb,
    collect_tuples,
)
from watchtally.operators import hot_keys
from watchtally.operators.audits import ingest_quality
from watchtally.queries.raw_events_sql import INGEST_QUALITY
from watchtally.sources.inputs import VIEW_EVENTS

NOON = "2024-01-01T12:00"


def test_shuffle_is_smaller_than_input_for_unique_events(spark, tmp_path):
    template_df = make_df(spark, [make_event(NOON, "a")]).drop("event_id")
    ids_df = spark.range(50_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS event_id"
    )
    ids_df.crossJoin(template_df).write.parquet(
        f"{tmp_path}/{VIEW_EVENTS.name}.parquet"
    )
    input_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*.parquet"))
    raw_df = VIEW_EVENTS.read(spark, str(tmp_path))
    assert (
        count_bytes_written(spark, lambda: ingest_quality(raw_df).collect())
        < input_bytes
    )


def test_duplicates_affect_only_row_and_duplicate_counts(spark):
    def make_event_ingested_at(time):
        return make_event(NOON, "a", ingested_at=at(f"2024-01-01T{time}"))

    late_event = make_event("2023-12-31T12:00", "a", ingested_at=at(NOON))
    rows = (
        [make_event_ingested_at("11:59:59")] * 9
        + [make_event_ingested_at(f"12:00:0{n}") for n in (1, 2, 3)]
        + [late_event] * 2
    )
    assert collect_tuples(ingest_quality(make_df(spark, rows))) == [
        (day("2024-01-01"), "DESKTOP", 14, 9, 0, 1, 1, 2000, 86_400_000)
    ]


def test_versions_match_across_days_and_devices_with_null_safe_keys(spark):
    original = make_event(NOON, None, session_id=None, event_id=None)
    tied_version = original | {"progress_seconds": None}
    later_version = original | {
        "device_type": "TV",
        "ingested_at": at("2024-01-02T12:00"),
    }
    # Two distinct events whose keys differ only in which column is null.
    other_events = [original | {"user_id": "a"}, later_version | {"session_id": "a"}]
    assert collect_tuples(
        ingest_quality(
            make_df(
                spark,
                [
                    original,
                    original,
                    tied_version,
                    later_version,
                    later_version,
                    *other_events,
                ],
            )
        )
    ) == [
        (day("2024-01-01"), "DESKTOP", 4, 1, 0, 0, 0, 0, 0),
        (day("2024-01-02"), "TV", 3, 1, 1, 2, 0, 86_400_000, 86_400_000),
    ]


def test_report_handles_null_device_and_timestamps(spark):
    columns = ("device_type", "ingested_at", "event_time")
    rows_with_nulls = [make_event(NOON, "a") | {name: None} for name in columns]
    assert collect_tuples(ingest_quality(make_df(spark, rows_with_nulls))) == []
    assert collect_tuples(
        ingest_quality(
            make_df(spark, [*rows_with_nulls, *rows_with_nulls, make_event(NOON, "a")])
        )
    ) == [(day("2024-01-01"), "DESKTOP", 3, 1, 0, 0, 0, 0, 0)]
    assert collect_tuples(ingest_quality(make_df(spark, []))) == []


@pytest.mark.parametrize("words", [1, hot_keys.BITMAP_WORDS])
def test_report_is_exact_regardless_of_bitmap_saturation(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(hot_keys, "BITMAP_WORDS", words)
    report = ingest_quality(VIEW_EVENTS.read(spark, awkward_dir))
    assert_rows_equal(report, query_duckdb(awkward_dir, INGEST_QUALITY))
