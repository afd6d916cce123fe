"""Tests that streaming matches batch output regardless of arrival order, batching and failures."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.helpers import (
    assert_rows_equal,
    at,
    list_parquet_files,
    day,
    make_event,
    read_rows,
    count_records_read,
    from_epoch_seconds,
    corrupt_parquet_files,
    query_duckdb,
    collect_tuples,
    write_rows,
)
from tests.test_activity import HISTORY
from watchtally.operators.alerts import SERVICE_DOWN
from watchtally.operators.reports import union_sections
from watchtally.operators.wire import decode_messages
from watchtally.queries import (
    alerting_sql,
    raw_events_sql,
    requests_sql,
    telemetry_sql,
    viewing_sql,
)
from watchtally.queries import ingestion as in_one_go
from watchtally.session import overriding
from watchtally.sources import tables
from watchtally.sources.inputs import (
    EVENT_POSTS,
    METRIC_SAMPLES,
    REQUEST_LOG,
    TOPIC_MESSAGES,
    VIEW_EVENTS,
    stream_parquet,
)
from watchtally.sources.topics import FolderTopic
from watchtally.streaming import dashboards, engagement, ingestion, monitoring, refresh


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that writes input batches one at a time, restarting the query for each.

    The second micro-batch fails once after processing but before its commit, so it is replayed.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batch_ids = []

    def register_flaky_handler(writer, process_batch):
        def process_then_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail_once)

    def feed_batches(source, batches, start_query):
        def run_stream():
            stream_df = stream_parquet(spark, f"{tmp_path}/inbox", source.schema)
            start_query(stream_df, f"{tmp_path}/progress").awaitTermination()

        for batch_index, rows in enumerate(batches):
            write_rows(f"{tmp_path}/inbox/{batch_index}.parquet", rows, source.schema)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    run_stream()
            run_stream()

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", register_flaky_handler)
    return feed_batches


def bind_stream_sink(table, start_query):
    return lambda stream_df, checkpoint_dir: start_query(
        stream_df, table, checkpoint_dir
    )


def split_into_batches(data_dir, source):
    """Shuffle the source rows and split them into two large batches and a small one."""
    rows = read_rows(data_dir, source.name)
    random.Random(5).shuffle(rows)
    return [rows[: len(rows) // 2], rows[len(rows) // 2 : -4], rows[-4:]]


@pytest.mark.parametrize(
    ("source", "start", "table_at", "sql"),
    [
        (
            VIEW_EVENTS,
            ingestion.stream_current_events,
            tables.raw_table,
            raw_events_sql.CURRENT_EVENTS,
        ),
        (
            VIEW_EVENTS,
            engagement.stream_trending,
            engagement.trending_table,
            viewing_sql.TRENDING_MOVIES,
        ),
        (
            VIEW_EVENTS,
            engagement.stream_visits,
            engagement.visits_table,
            viewing_sql.USER_VISITS,
        ),
        (
            VIEW_EVENTS,
            engagement.stream_finish_matches,
            engagement.matches_table,
            viewing_sql.FINISH_MATCHES,
        ),
        (
            REQUEST_LOG,
            monitoring.stream_request_health,
            monitoring.health_table,
            requests_sql.MINUTE_HEALTH,
        ),
        (
            METRIC_SAMPLES,
            monitoring.stream_alerts,
            monitoring.alert_changes_table,
            alerting_sql.ALERT_CHANGES,
        ),
    ],
    ids=["current events", "trending", "visits", "matches", "request health", "alerts"],
)
def test_streaming_output_matches_batch_query(
    spark, awkward_dir, tmp_path, feed, source, start, table_at, sql
):
    table = table_at(spark, f"{tmp_path}/table")
    feed(
        source, split_into_batches(awkward_dir, source), bind_stream_sink(table, start)
    )
    expected = query_duckdb(awkward_dir, sql)
    assert_rows_equal(table.read().select(*expected[0]), expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_alert_state_persists_across_micro_batches(
    spark, awkward_dir, tmp_path, feed, order
):
    boundaries = at("2025-04-14T17:59:50"), at("2025-04-14T18:59:41")
    rows = read_rows(awkward_dir, METRIC_SAMPLES.name)
    batches = [
        [r for r in rows if sum(r["ts"] >= boundary for boundary in boundaries) == n]
        for n in order
    ]
    table = monitoring.alert_changes_table(spark, f"{tmp_path}/table")
    feed(METRIC_SAMPLES, batches, bind_stream_sink(table, monitoring.stream_alerts))
    assert_rows_equal(
        table.read().drop("period"),
        query_duckdb(awkward_dir, alerting_sql.ALERT_CHANGES),
    )


def test_alert_resolves_during_data_gap_between_batches(spark, tmp_path, feed):
    def make_scrape(time, value):
        timestamp = at(f"2025-01-01T{time}")
        return [
            (metric, "producer", "a", "{}", timestamp, value)
            for metric in ("up", "unwatched")
        ]

    table = monitoring.alert_changes_table(spark, f"{tmp_path}/table")
    batches = [make_scrape("00:59:50", 0.0), make_scrape("07:00:00", 1.0)]
    feed(METRIC_SAMPLES, batches, bind_stream_sink(table, monitoring.stream_alerts))
    assert collect_tuples(table.read(), "t", "state") == [
        (at("2025-01-01T00:59:50"), "pending"),
        (at("2025-01-01T01:00:20"), "firing"),
        (at("2025-01-01T01:04:55"), "inactive"),
    ]
    assert set(
        collect_tuples(spark.read.parquet(f"{tmp_path}/progress/samples"), "metric")
    ) == {("up",)}


def test_highly_compressible_backlog_is_sorted_by_multiple_tasks(spark, tmp_path):
    backlog_df = spark.range(900_000, numPartitions=1).selectExpr(
        "'up' AS metric",
        "'exporter' AS job",
        "string(id div 120) AS instance_name",
        "'{}' AS labels",
        "timestamp_seconds(1800000000 + id % 120 * 5) AS ts",
        "1D AS sample_value",
    )
    backlog_df.write.parquet(f"{tmp_path}/{METRIC_SAMPLES.name}.parquet")
    table = monitoring.alert_changes_table(spark, f"{tmp_path}/table")
    samples_df = METRIC_SAMPLES.stream(spark, str(tmp_path))
    monitoring.stream_alerts(
        samples_df, table, f"{tmp_path}/progress"
    ).awaitTermination()

    grouped_by_file = spark.read.parquet(f"{tmp_path}/progress/samples").groupBy(
        "_metadata.file_name"
    )
    row_counts = [count for _, count in grouped_by_file.count().collect()]
    assert sum(row_counts) == 900_000 and max(row_counts) < 450_000


def test_alert_rules_read_stored_backlog_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    min_partitions_key = "spark.sql.files.minPartitionNum"
    row_counts = []

    def record_partition_sizes(df, grid):
        assert spark.conf.get(min_partitions_key) == "1"
        row_counts.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return SERVICE_DOWN.condition(df, grid)

    monkeypatch.setattr(tables, "SAMPLES_PER_TASK", 1000)
    backlog = [
        ("up", "producer", str(n // 300), "{}", from_epoch_seconds(n % 300 * 5), 1.0)
        for n in range(9000)
    ]
    write_rows(
        f"{tmp_path}/{METRIC_SAMPLES.name}.parquet", backlog, METRIC_SAMPLES.schema
    )
    table = monitoring.alert_changes_table(spark, f"{tmp_path}/table")
    samples_df = METRIC_SAMPLES.stream(spark, str(tmp_path))
    start_query = partial(
        monitoring.stream_alerts,
        rules=[replace(SERVICE_DOWN, condition=record_partition_sizes)],
    )
    # Simulate a cluster with far fewer cores than backlog files.
    with overriding(spark, {min_partitions_key: "1"}):
        start_query(samples_df, table, f"{tmp_path}/progress").awaitTermination()
    assert sum(row_counts) == 9000 and max(row_counts) < 1500


def test_alerts_ignore_unmonitored_duplicate_and_null_key_samples(
    spark, tmp_path, feed
):
    def make_sample(time, value, metric="up", job="producer"):
        return metric, job, "a", "{}", from_epoch_seconds(time), value

    batches = [
        [make_sample(0, 1.0, "unwatched"), make_sample(0, 0.0, None)],
        [make_sample(10, 0.0), make_sample(10, 0.0), make_sample(5, 0.0, job=None)],
        [],
        [make_sample(60, None), make_sample(10, 0.0)],
    ]
    table = monitoring.alert_changes_table(spark, f"{tmp_path}/table")
    feed(METRIC_SAMPLES, batches, bind_stream_sink(table, monitoring.stream_alerts))
    assert collect_tuples(table.read(), "t", "state") == [
        (from_epoch_seconds(10), "pending"),
        (from_epoch_seconds(40), "firing"),
        (from_epoch_seconds(60), "inactive"),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_dashboards_advance_window_and_include_late_samples(
    spark, awkward_dir, tmp_path, feed, order
):
    boundaries = at("2025-04-14T18:44:02"), at("2025-04-14T18:55:41")
    rows = read_rows(awkward_dir, METRIC_SAMPLES.name)
    batches = [
        [r for r in rows if sum(r["ts"] >= boundary for boundary in boundaries) == n]
        for n in order
    ]
    table = dashboards.panel_table(spark, f"{tmp_path}/table")
    feed(
        METRIC_SAMPLES,
        batches,
        bind_stream_sink(table, partial(dashboards.stream_dashboards, interval=None)),
    )
    assert_rows_equal(
        table.read().drop("day"),
        query_duckdb(awkward_dir, telemetry_sql.LIVE_DASHBOARDS),
    )


def test_dashboards_evict_data_outside_window(spark, tmp_path, feed):
    def make_broker_samples(instance, time, value):
        return [("kafka_brokers", "kafka", instance, "{}", at(time), value)]

    batches = [
        make_broker_samples("silent", "2025-01-01T23:59:00", 3.0),
        make_broker_samples("live", "2025-01-02T07:00:00", 2.0)
        + make_broker_samples("live", "2025-01-02T07:01:00", None),
        make_broker_samples("live", "2025-01-02T07:00:31", None)
        + make_broker_samples("old", "2025-01-02T01:00:00", 1.0),
    ]
    table = dashboards.panel_table(spark, f"{tmp_path}/table")
    start_query = partial(dashboards.stream_dashboards, interval=None, seconds=120)
    feed(METRIC_SAMPLES, batches, bind_stream_sink(table, start_query))
    assert collect_tuples(table.read().drop("day")) == [
        ("infrastructure", "brokers", "kafka live {}", at("2025-01-02T07:00:30"), 2.0)
    ]
    state_df = spark.read.parquet(f"{tmp_path}/progress/samples")
    assert set(collect_tuples(state_df, "instance_name")) == {("live",)}


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path, feed):
    table = engagement.visits_table(spark, f"{tmp_path}/table")
    times = ["2024-01-01T23:30", "2024-01-02T00:30", "2024-01-02T00:00"]
    batches = [[make_event(time, "a")] for time in times]
    feed(VIEW_EVENTS, batches, bind_stream_sink(table, engagement.stream_visits))
    assert collect_tuples(table.read().drop("end_date")) == [
        ("a", at(times[0]), at(times[1]), 3)
    ]


def test_late_event_merges_into_multi_day_visit(spark, tmp_path, feed):
    table = engagement.visits_table(spark, f"{tmp_path}/table")
    times = [at("2024-01-01") + timedelta(minutes=30 * n) for n in range(200)]
    batches = [
        [make_event(str(time), "guest") for time in times],
        [make_event("2024-01-02T12:10", "guest")],
    ]
    feed(VIEW_EVENTS, batches, bind_stream_sink(table, engagement.stream_visits))
    assert collect_tuples(table.read().drop("end_date")) == [
        ("guest", times[0], times[-1], 201)
    ]


def test_visits_reread_new_events_only_once(spark, tmp_path):
    def ingest_batch(hour):
        rows = [
            make_event(f"2024-01-01T{hour}:{n % 60:02}", f"user-{n % 3}")
            for n in range(1000)
        ]
        write_rows(f"{tmp_path}/inbox/{hour}.parquet", rows)
        events_df = stream_parquet(spark, f"{tmp_path}/inbox", VIEW_EVENTS.schema)
        engagement.stream_visits(
            events_df, table, f"{tmp_path}/progress"
        ).awaitTermination()

    table = engagement.visits_table(spark, f"{tmp_path}/table")
    assert count_records_read(spark, partial(ingest_batch, 10)) < 2100
    # Subsequent batches need extra scans to find the timestamps and keys to look up.
    assert count_records_read(spark, partial(ingest_batch, 11)) < 4100
    assert collect_tuples(table.read(), "events") == [(666,), (666,), (668,)]


def test_visits_handle_null_ids_and_empty_or_duplicate_batches(spark, tmp_path, feed):
    start = "2024-01-01T10:00"
    end = "2024-01-01T10:30"
    user_event = make_event(start, "a")
    null_user_event = make_event(start, None)
    edge_cases = [
        user_event,
        user_event,
        make_event(end, "a", session_id=None),
        null_user_event,
        null_user_event,
        make_event(end, None),
    ]
    table = engagement.visits_table(spark, f"{tmp_path}/table")
    feed(
        VIEW_EVENTS,
        [[], edge_cases, [user_event]],
        bind_stream_sink(table, engagement.stream_visits),
    )
    assert collect_tuples(table.read().drop("end_date")) == [
        (user, at(start), at(end), 2) for user in (None, "a")
    ]


def test_null_event_time_fails_visits_stream_without_writing_data(
    spark, tmp_path, feed
):
    rows = [
        make_event("2024-01-01", "a"),
        make_event("2024-01-01", "a", event_time=None),
    ]
    table = engagement.visits_table(spark, f"{tmp_path}/table")
    with pytest.raises(StreamingQueryException):
        feed(VIEW_EVENTS, [rows], bind_stream_sink(table, engagement.stream_visits))
    assert not list_parquet_files(table.path) and not list_parquet_files(
        f"{tmp_path}/progress"
    )


def test_visits_count_events_once_after_failure_between_state_and_sink_writes(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        events_df = stream_parquet(spark, f"{tmp_path}/inbox", VIEW_EVENTS.schema)
        engagement.stream_visits(
            events_df, table, f"{tmp_path}/progress"
        ).awaitTermination()

    write_rows(f"{tmp_path}/inbox/0.parquet", [make_event("2024-01-01T10:00", "a")])
    table = engagement.visits_table(spark, f"{tmp_path}/table")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(table, "rewrite", lambda *_: 1 / 0)
        run_stream()
    run_stream()
    assert collect_tuples(table.read(), "user_id", "events") == [("a", 1)]


@pytest.mark.parametrize(
    ("start", "table_at"),
    [
        (ingestion.stream_current_events, tables.raw_table),
        (engagement.stream_trending, engagement.trending_table),
        (engagement.stream_visits, engagement.visits_table),
        (engagement.stream_finish_matches, engagement.matches_table),
    ],
    ids=["current events", "trending", "visits", "matches"],
)
def test_very_late_event_does_not_scan_unaffected_partitions(
    spark, tmp_path, start, table_at
):
    def ingest_batch(*times):
        write_rows(
            f"{tmp_path}/inbox/{len(times)}.parquet",
            [make_event(time, "a") for time in times],
        )
        events_df = stream_parquet(spark, f"{tmp_path}/inbox", VIEW_EVENTS.schema)
        start(events_df, table, f"{tmp_path}/progress").awaitTermination()

    table = table_at(spark, f"{tmp_path}/table")
    ingest_batch("2024-01-05T12:00")
    for partition_dir in tmp_path.rglob("*=2024-01-05"):
        corrupt_parquet_files(partition_dir)
    ingest_batch("2001-01-01T12:00", "2024-01-06T12:00")
    assert not table.read([day("2001-01-01")]).isEmpty()


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    for batch_index, rows in enumerate(split_into_batches(awkward_dir, VIEW_EVENTS)):
        write_rows(f"{tmp_path}/inbox/{batch_index}.parquet", rows)
    events_df = stream_parquet(
        spark, f"{tmp_path}/inbox", VIEW_EVENTS.schema, batch_bytes=1
    )
    table = engagement.trending_table(spark, f"{tmp_path}/table")
    query = engagement.stream_trending(events_df, table, f"{tmp_path}/progress")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    expected = query_duckdb(awkward_dir, viewing_sql.TRENDING_MOVIES)
    assert_rows_equal(table.read().drop("window_date"), expected)


def make_late_batches():
    """Return three batches: history, late first-start and return events, and a first-start retraction."""
    retraction = HISTORY[1] | {"event_type": "LIKED", "ingested_at": at("2024-03-01")}
    return [
        HISTORY,
        [make_event("2023-12-20", "d"), make_event("2024-01-05", "b", "LIKED")],
        [retraction],
    ]


def test_posts_are_acknowledged_and_published_exactly_once(
    spark, awkward_dir, registry, tmp_path, feed
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    rejects_table = tables.rejects_table(spark, f"{tmp_path}/rejects")
    acks_table = ingestion.acknowledgements_table(spark, f"{tmp_path}/answers")

    def start_query(posts_df, checkpoint_dir):
        return ingestion.stream_intake(
            posts_df, registry, topic, rejects_table, acks_table, checkpoint_dir
        )

    feed(EVENT_POSTS, split_into_batches(awkward_dir, EVENT_POSTS), start_query)
    rejected_df = in_one_go.get_rejected_posts(spark, awkward_dir)
    assert_rows_equal(rejects_table.read().select(*rejected_df.columns), rejected_df)
    ack_columns = ("post_id", "given_id", "event_id", "user_id", "event_time")
    published_df = in_one_go.normalize_posts(spark, awkward_dir).select(*ack_columns)
    expected_df = rejected_df.selectExpr(
        "post_id", "'refused' AS status", "reason"
    ).unionByName(
        published_df.selectExpr("*", "'published' AS status"), allowMissingColumns=True
    )
    assert_rows_equal(acks_table.read().drop("received_date"), expected_df)
    assert_rows_equal(in_one_go.stream_intake(spark, awkward_dir), expected_df)
    decoded_df = decode_messages(topic.read(), registry)
    assert collect_tuples(decoded_df, "msg_offset", "event_id") == collect_tuples(
        published_df, "post_id", "event_id"
    )


def test_messages_are_ingested_or_dead_lettered_exactly_once(
    spark, awkward_dir, registry, tmp_path, feed
):
    raw_table = tables.landed_table(spark, f"{tmp_path}/raw")
    dead_letters_table = tables.dead_letters_table(spark, f"{tmp_path}/dead")

    def start_query(messages_df, checkpoint_dir):
        return ingestion.stream_ingest(
            messages_df, registry, raw_table, dead_letters_table, checkpoint_dir
        )

    feed(TOPIC_MESSAGES, split_into_batches(awkward_dir, TOPIC_MESSAGES), start_query)
    decoded_df = decode_messages(
        TOPIC_MESSAGES.read(spark, awkward_dir).distinct(), registry
    )
    columns = [name for name in raw_table.columns if name != "event_date"]
    events_df = decoded_df.filter("error IS NULL").withColumnRenamed(
        "appended_at", "ingested_at"
    )
    assert_rows_equal(raw_table.read().select(*columns), events_df.select(*columns))
    assert_rows_equal(in_one_go.stream_ingest(spark, awkward_dir), raw_table.read())

    metadata_columns = ("partition_no", "msg_offset", "appended_at")
    dead_letters = collect_tuples(
        decoded_df.filter("error IS NOT NULL"),
        *metadata_columns,
        "error",
        "msg_key",
        "msg_value",
    )
    assert (
        collect_tuples(
            dead_letters_table.read(),
            *metadata_columns,
            "reason",
            "msg_key",
            "msg_value",
        )
        == dead_letters
    )
    hex_dead_letters = [
        (*row[:4], *(b if b is None else b.hex() for b in row[4:]))
        for row in dead_letters
    ]
    assert (
        collect_tuples(in_one_go.stream_dead_letters(spark, awkward_dir))
        == hex_dead_letters
    )
