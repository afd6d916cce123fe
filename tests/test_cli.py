"""End-to-end tests for CLI commands, chained into typical workflows."""

import json

import pytest

from tests.awkward import WRITER_SCHEMAS, make_body
from tests.brute_force import encode_message
from tests.helpers import (
    at,
    day,
    make_event,
    make_df,
    from_epoch_seconds,
    collect_tuples,
    write_rows,
)
from watchtally import commands
from watchtally.cli import build_parser, main
from watchtally.plans.monitoring import GATE_REPORT
from watchtally.schemas import (
    ERASURE_REQUEST,
    MESSAGE,
    POST,
    REQUESTS_METRIC,
    SAMPLE,
    TOP_MOVIES,
    WRITER_SCHEMA,
)
from watchtally.session import overriding
from watchtally.sources.jdbc import JdbcServingStore
from watchtally.sources.topics import PRODUCER_DEFAULTS, KafkaTopic


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``@`` to the temp dir and ``%`` to the test data dir."""

    def run_command(line):
        main(
            line.replace("@", f"{tmp_path}/").replace("%", f"{awkward_dir}/").split(),
            spark,
        )

    return run_command


def test_ingest_export_erase_and_purge_workflow(spark, run, tmp_path):
    received_at = at("2024-01-01T12:00")
    posts = [
        (n, received_at, make_body(user_id=f'"{user}"')) for n, user in enumerate("ab")
    ]
    write_rows(f"{tmp_path}/posts", posts, POST)
    write_rows(
        f"{tmp_path}/erasures",
        [(1, "a", day("2024-01-01"), received_at)],
        ERASURE_REQUEST,
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "events.jsonl").write_text(make_body(user_id='"c"'))
    store_args = "--raw @raw --aggregates @aggregates --serving @serving"
    topic_args = "--schemas %writer_schemas.parquet --topic @topic"

    def export_and_read_views():
        run("export --serving @serving --exports @out --prefix days --days 2024-01-01")
        document = json.loads(
            (tmp_path / "out/days/2024-01-01/aggregates.json").read_text()
        )
        return document["top_movies"][0]["views"]

    run(f"publish --posts @posts {topic_args} --rejects @rejects")
    run(
        f"stream-ingest {topic_args} --raw @raw --dead-letters @dead --progress @p --interval once"
    )
    run("load-files --files @files --raw @raw --rejects @lines --now 2024-01-01T13:00")
    run(f"restate {store_args} --since 2024-01-01")
    assert export_and_read_views() == 3

    run("erase --raw @raw --erasures @erasures")
    run("compact --raw @raw --days 2024-01-01")
    run(
        f"stream-ingest {topic_args} --raw @raw --dead-letters @dead --progress @anew --interval once"
    )
    run(f"recompute {store_args} --days 2024-01-01")
    assert export_and_read_views() == 2
    remaining_df = spark.read.parquet(f"{tmp_path}/raw").selectExpr(
        "user_id", "partition_no IS NOT NULL"
    )
    assert collect_tuples(remaining_df) == [("b", True), ("c", False)]

    run("purge --aggregates @aggregates --serving @serving --days 2024-01-01")
    assert (
        commands.open_serving(spark, f"{tmp_path}/serving").read()[TOP_MOVIES].isEmpty()
    )
    assert spark.read.parquet(f"{tmp_path}/aggregates/metrics").isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "query --name requests.request_counts --data %",
        "scrape --requests %request_log.parquet --step 600",
        "downsample --samples %metric_samples.parquet",
        "service-dashboard --samples %metric_samples.parquet --jobs producer --step 60",
        "infra-dashboard --samples %metric_samples.parquet --group other --end 2025-04-14T18:00",
        "alerts --samples %metric_samples.parquet --start 2025-04-14T18:30",
        "incidents --samples %metric_samples.parquet --step 30",
        "digests --samples %metric_samples.parquet --wait 0 --check-every 60",
        "stream-dedup --events @events --progress @p --interval once",
        "stream-trending --events @events --progress @p --interval once",
        "stream-visits --events @events --progress @p --interval once",
        "stream-matches --events @events --progress @p --interval once",
        "stream-health --requests %request_log.parquet --progress @p --interval once",
        "stream-alerts --samples %metric_samples.parquet --progress @p --interval once",
        "stream-dashboards --samples %metric_samples.parquet --progress @p --interval once",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(spark, run, tmp_path, line):
    write_rows(f"{tmp_path}/events/first.parquet", [make_event("2024-01-01", "a")])
    run(f"{line} --output @result")
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()


def test_erasure_propagates_to_export_and_subsequent_watch_time(spark, run, tmp_path):
    noon = at("2024-01-01T12:00")
    bodies = [
        make_body(
            user_id=f'"{user}"',
            event_type=f'"{event_type}"',
            timestamp=f'"2024-01-01T{time}"',
        )
        for user in "ab"
        for event_type, time in (
            ("VIEW_STARTED", "10:00:00"),
            ("VIEW_PAUSED", "10:00:01"),
        )
    ]
    write_rows(
        f"{tmp_path}/posts", [(n, noon, body) for n, body in enumerate(bodies)], POST
    )
    write_rows(f"{tmp_path}/erasures", [(1, "a", noon.date(), noon)], ERASURE_REQUEST)
    run("end-to-end --posts @posts --schemas %writer_schemas.parquet --root @")
    store_args = (
        "--raw @raw --aggregates @aggregates --serving @serving --exports @exports"
    )
    run(f"erase-everywhere --erasures @erasures {store_args}")
    run("watch-time --raw @raw --output @watched")

    document = json.loads(
        (tmp_path / "exports/daily/2024-01-01/aggregates.json").read_text()
    )
    assert document["top_movies"][0]["views"] == 1
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/watched"), "watch_ms", "viewers"
    ) == [(1000, 1)]


def test_files_are_loaded_incrementally(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    for user in "ab":
        (tmp_path / "files" / user).write_text(make_body(user_id=f'"{user}"'))
        run(
            "stream-files --files @files --raw @raw --rejects @lines --progress @p --interval once"
        )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/raw"), "user_id") == [
        ("a",),
        ("b",),
    ]

    def sum_served_views():
        serving_tables = commands.open_serving(spark, f"{tmp_path}/served").read()
        return sum(
            views for (views,) in collect_tuples(serving_tables[TOP_MOVIES], "views")
        )

    run(
        "stream-refresh --events @raw --root @live --serving @served --progress @q --interval once"
    )
    assert sum_served_views() == 2

    user, event_date = collect_tuples(
        spark.read.parquet(f"{tmp_path}/raw"), "user_id", "event_date"
    )[0]
    write_rows(
        f"{tmp_path}/erasures",
        [(1, user, event_date, from_epoch_seconds(0))],
        ERASURE_REQUEST,
    )
    run("erase --raw @live/raw --erasures @erasures")
    run(f"rederive --root @live --serving @served --days {event_date}")
    assert sum_served_views() == 1


def test_streamed_posts_appear_in_export(run, tmp_path):
    write_rows(
        f"{tmp_path}/posts/first.parquet", [(1, at("2024-01-01"), make_body())], POST
    )
    topic_args = "--schemas %writer_schemas.parquet --topic @topic --interval once"
    run(
        f"stream-intake --posts @posts {topic_args} --rejects @r --acknowledgements @a --progress @p1"
    )
    run(f"stream-ingest {topic_args} --raw @raw --dead-letters @dead --progress @p2")
    run(
        "stream-export --events @raw --root @live --exports @out --progress @p3 --interval once"
    )
    assert "mv-1" in (tmp_path / "out/daily/2024-01-01/aggregates.json").read_text()


def test_running_stream_uses_new_schema_and_dead_letter_replay_is_idempotent(
    spark, run, tmp_path
):
    def register_schema(schema_id):
        row = (str(schema_id), "events", WRITER_SCHEMAS[1])
        write_rows(f"{tmp_path}/schemas/{schema_id}.parquet", [row], WRITER_SCHEMA)

    def publish_message(offset):
        value = encode_message(make_event("2024-01-01", "a"), 2, WRITER_SCHEMAS[1])
        row = (offset, 0, at("2024-01-01"), b"a", value)
        commands.open_topic(spark, paths[0]).publish(make_df(spark, [row], MESSAGE))

    paths = [
        f"{tmp_path}/{name}" for name in ("topic", "schemas", "raw", "dead", "progress")
    ]
    register_schema(1)
    publish_message(1)
    stream = commands.stream_ingest(spark, *paths, interval="1 second")
    try:
        stream.processAllAvailable()
        register_schema(2)
        publish_message(2)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_tuples(spark.read.parquet(paths[2]), "msg_offset") == [(2,)]
    for _ in range(2):
        run("replay --dead-letters @dead --schemas @schemas --raw @raw")
    assert collect_tuples(spark.read.parquet(paths[2]), "msg_offset") == [(1,), (2,)]
    assert spark.read.parquet(paths[3]).isEmpty()


def test_query_accepts_day_option_only_when_supported(spark, run, tmp_path):
    write_rows(f"{tmp_path}/view_events.parquet", [make_event("2024-01-01", "a")])
    run(
        "query --name product.retention_heatmap --data @ --day 2024-01-05 --output @result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
    with pytest.raises(SystemExit, match="takes no --day"):
        run("query --name product.dau --data @ --day 2024-01-05")


def test_sli_gate_exits_with_failed_indicator_names(run, tmp_path):
    for status in ("200", "500"):
        labels = json.dumps({"status": status})
        rows = [
            (REQUESTS_METRIC, "producer", "a", labels, from_epoch_seconds(t), float(t))
            for t in (5, 10)
        ]
        write_rows(f"{tmp_path}/{status}", rows, SAMPLE)
    run("sli-gate --samples @200 --output @good")
    with pytest.raises(SystemExit, match="failed on api_availability$"):
        run("sli-gate --samples @500 --output @bad")
    assert (tmp_path / "bad" / GATE_REPORT).exists()


def test_load_gate_fails_when_thresholds_are_breached(run):
    with pytest.raises(SystemExit, match="load gate failed"):
        run("load-gate --requests %request_log.parquet --output @result")


def test_missing_raw_table_raises_instead_of_zeroing_aggregates(run):
    with pytest.raises(FileNotFoundError):
        run("recompute --raw @typo --aggregates @a --serving @s --days 2024-01-01")


def test_missing_serving_store_raises_instead_of_writing_empty_exports(run):
    with pytest.raises(FileNotFoundError):
        run("export --serving @typo --exports @out --days 2024-01-01")


def test_input_table_with_missing_columns_is_rejected(run):
    with pytest.raises(
        ValueError, match="lacks the columns labels, metric, sample_value"
    ):
        run("alerts --samples %request_log.parquet --output @result")


def test_url_scheme_selects_connector(spark):
    topic = commands.open_topic(spark, "kafka://a:1,b:2/views")
    assert topic == KafkaTopic(spark, "a:1,b:2", "views")
    assert isinstance(
        commands.open_serving(spark, "jdbc:postgresql:views"), JdbcServingStore
    )


def test_connector_options_are_read_from_session_config(spark):
    settings = {
        "spark.watchtally.kafka.retries": "3",
        "spark.watchtally.jdbc.user": "reader",
    }
    with overriding(spark, settings):
        options = commands.open_topic(spark, "kafka://a:1/views")._client_options(
            PRODUCER_DEFAULTS
        )
        store = commands.open_serving(spark, "jdbc:postgresql:views")
    assert store.properties == {"user": "reader"}
    assert (options["kafka.retries"], options["kafka.acks"]) == ("3", "all")


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(
        command.__name__.replace("_", "-") in help_text for command in commands.COMMANDS
    )
