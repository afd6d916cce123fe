"""Tests for validating, normalizing and publishing posted events."""

import uuid
from collections import defaultdict

import pytest

from tests import brute_force
from tests.awkward import make_body
from tests.helpers import (
    assert_rows_equal,
    at,
    day,
    make_df,
    read_rows,
    collect_dicts,
    collect_tuples,
)
from watchtally.operators.intake import filter_accepted, validate_posts
from watchtally.operators.versions import current_events
from watchtally.queries import ingestion
from watchtally.schemas import POST
from watchtally.sources import tables

RECEIVED_AT = at("2025-03-01T12:00:00.123")


def make_posts_df(spark, *bodies):
    return make_df(
        spark, [(n, RECEIVED_AT, body) for n, body in enumerate(bodies)], POST
    )


def reference_validation_results(data_dir):
    return [
        (post, *brute_force.validate_post(post))
        for post in read_rows(data_dir, "event_posts")
    ]


def test_verdicts_and_bad_fields_match_reference(spark, any_dir):
    expected = [
        {"post_id": post["post_id"], "verdict": verdict, "bad_fields": bad_fields}
        for post, verdict, bad_fields, _, _ in reference_validation_results(any_dir)
    ]
    assert_rows_equal(ingestion.check_post_schema(spark, any_dir), expected)


def test_rejected_posts_include_body_and_reason(spark, any_dir):
    expected = [
        post | {"reason": reason}
        for post, _, _, reason, _ in reference_validation_results(any_dir)
        if reason
    ]
    assert_rows_equal(
        ingestion.get_rejected_posts(spark, any_dir).select(*expected[0]), expected
    )


def test_accepted_posts_are_normalized(spark, any_dir):
    rows = {
        row["post_id"]: row
        for row in collect_dicts(ingestion.normalize_posts(spark, any_dir))
    }
    expected = [
        {"post_id": post["post_id"], "given_id": event["event_id"]}
        | event
        | {"event_id": event["event_id"] or rows[post["post_id"]]["event_id"]}
        | {"event_date": event["event_time"].date(), "ingested_at": post["received_at"]}
        for post, *_, event in reference_validation_results(any_dir)
        if event
    ]
    assert_rows_equal(rows.values(), expected)
    generated_ids = [
        row["event_id"] for row in rows.values() if row["given_id"] is None
    ]
    assert generated_ids and sorted(generated_ids) == sorted(
        {str(uuid.UUID(event_id)) for event_id in generated_ids}
    )


def test_published_messages_encode_events_and_partition_by_user(spark, any_dir):
    schemas = dict(
        collect_tuples(
            read_rows(any_dir, "writer_schemas"), "schema_ref", "schema_json"
        )
    )
    events = {
        row["post_id"]: row
        for row in collect_dicts(ingestion.normalize_posts(spark, any_dir))
    }
    messages = collect_dicts(ingestion.ingest_and_publish_posts(spark, any_dir))
    assert sorted(message["post_id"] for message in messages) == sorted(events)
    partitions_by_key = defaultdict(set)
    for message in messages:
        event = events[message["post_id"]]
        expected_value = brute_force.encode_message(event, 1, schemas["1"])
        assert (message["value_hex"], message["tail_hex"]) == (
            expected_value.hex(),
            expected_value[42:].hex(),
        )
        assert message["key_hex"] == event["user_id"].encode().hex()
        assert message["given_id"] == event["given_id"]
        partitions_by_key[message["key_hex"]].add(message["partition_no"])
    assert all(
        len(partitions) == 1 and partitions <= {0, 1, 2}
        for partitions in partitions_by_key.values()
    )


def test_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        make_body(event_type='"LIKED"', movie_id=None): None,
        make_body(user_id='""', event_type='"SEARCHED"', search_query='" "'): None,
        make_body(
            event_type='"SEARCHED"', progress_seconds="-1"
        ): "search_query_required",
        make_body(movie_id=None, progress_seconds="-1"): "movie_id_required",
        make_body(progress_seconds="-1"): "negative_progress",
        make_body(progress_seconds="2147483648"): "invalid_schema",
        make_body(movie_id="null", progress_seconds="-1"): "invalid_schema",
        make_body() + " and more": "malformed_json",
    }
    validated_df = validate_posts(make_posts_df(spark, *expected_reasons))
    assert dict(collect_tuples(validated_df, "body", "reason")) == expected_reasons


def test_oversized_or_deeply_nested_valid_json_is_not_malformed(spark):
    nested_json = '[{"a":' * 6000 + "1" + "}]" * 6000
    long_number = "7" * 6000
    expected_verdicts = {
        make_body(extra=long_number): "ok",
        make_body(extra=nested_json): "ok",
        make_body(**{"n" * 60_000: '"]\\""'}): "ok",
        make_body(extra=long_number, progress_seconds=f"5.{'0' * 1200}"): "ok",
        make_body(progress_seconds="0e-400"): "ok",
        make_body(progress_seconds="1e-400"): "invalid_schema",
        make_body(progress_seconds=f"1e{long_number}"): "invalid_schema",
        make_body(timestamp=long_number): "invalid_schema",
        make_body(user_id=nested_json): "invalid_schema",
        nested_json: "invalid_schema",
        make_body(extra=nested_json.replace("1", "01")): "malformed_json",
        make_body(extra=nested_json[:-1] + "}"): "malformed_json",
        make_body(extra=f"[{long_number}, NaN]"): "malformed_json",
        make_body(extra="[" * 100_000): "malformed_json",
    }
    validated_df = validate_posts(make_posts_df(spark, *expected_verdicts))
    assert collect_tuples(validated_df, "post_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_timestamps_are_normalized_to_utc_milliseconds(spark):
    timestamps = [
        '"2024-01-02T01:00:00+03:00"',
        '"2024-01-01 12:00:00.9999"',
        "1704110400",
        None,
    ]
    events = filter_accepted(
        validate_posts(
            make_posts_df(spark, *(make_body(timestamp=t) for t in timestamps))
        )
    )
    assert collect_tuples(events, "post_id", "event_time", "event_date") == [
        (0, at("2024-01-01T22:00"), day("2024-01-01")),
        (1, at("2024-01-01T12:00:00.999"), day("2024-01-01")),
        (2, at("2024-01-01T12:00"), day("2024-01-01")),
        (3, RECEIVED_AT, day("2025-03-01")),
    ]
