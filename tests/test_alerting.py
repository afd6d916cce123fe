"""Tests for alert states, notification digests and the SLI gate."""

import json
import random

import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_df,
    collect_dicts,
    from_epoch_seconds,
    query_duckdb,
    collect_tuples,
)
from watchtally.operators.alerts import AlertRule, alert_episodes, alert_states
from watchtally.operators.digests import DigestPolicy, alert_digests
from watchtally.operators.grid import Grid
from watchtally.operators.objectives import Indicator, indicator_results
from watchtally.plans.monitoring import GATE_REPORT, run_gate
from watchtally.queries import alerting, alerting_sql
from watchtally.queries.loading import load_samples_and_grid
from watchtally.schemas import DURATION_BUCKET_METRIC, SAMPLE

POINT_SCHEMA = "t TIMESTAMP, value DOUBLE"
EPISODE_SCHEMA = (
    "alertname STRING, job STRING, instance_name STRING, firing_since TIMESTAMP, "
    "resolved_at TIMESTAMP"
)


def as_given(points, _):
    return points


def test_alert_fires_after_hold_duration_and_resets_on_gap(spark):
    times = [*range(3580, 3620, 5), 3625]
    points = make_df(
        spark,
        [("j", from_epoch_seconds(t), 1.0) for t in times],
        f"job STRING, {POINT_SCHEMA}",
    )
    rules = [AlertRule("Own", as_given, 28, "info", "{job} is odd")]
    grid = Grid(3500, 3625)

    states = [
        state
        for _, state in collect_tuples(alert_states(points, grid, rules), "t", "state")
    ]
    assert states == ["pending"] * 6 + ["firing"] * 2 + ["pending"]
    assert collect_tuples(alert_episodes(points, grid, rules)) == [
        (
            "Own",
            "j",
            "",
            from_epoch_seconds(3580),
            from_epoch_seconds(3610),
            from_epoch_seconds(3620),
            "info",
            "j is odd",
        ),
        ("Own", "j", "", from_epoch_seconds(3625), None, None, "info", "j is odd"),
    ]


def test_digests_match_reference_for_standard_rules(spark, any_dir):
    _, grid = load_samples_and_grid(spark, any_dir)
    episodes = query_duckdb(any_dir, alerting_sql.ALERT_EPISODES)
    expected = list(brute_force.simulate_notifications(episodes, grid, DigestPolicy()))
    assert expected
    assert_rows_equal(alerting.digest_alerts(spark, any_dir), expected)


@pytest.mark.parametrize(
    "policy",
    [DigestPolicy(5, 30, 100), DigestPolicy(0, 5, 20), DigestPolicy(60, 15, 0)],
)
def test_digests_match_reference_for_flapping_alerts(spark, policy):
    rng = random.Random(11)
    grid = Grid(2000, 5000)
    rows = []
    for job in "abcdef":
        for instance in ["", "x", "\U0001f600"][: rng.randint(1, 3)]:
            start = grid.first + rng.randrange(0, 60, 5)
            while start <= grid.last:
                end = start + rng.choice([5, 5, 10, 35, 400])
                resolved_at = from_epoch_seconds(end) if end <= grid.last else None
                rows.append(
                    ("A", job, instance, from_epoch_seconds(start), resolved_at)
                )
                start = end + rng.choice([5, 10, 25, 30, 35, 300])
    episodes = make_df(spark, rows, EPISODE_SCHEMA)
    expected = list(
        brute_force.simulate_notifications(collect_dicts(episodes), grid, policy)
    )
    assert {digest["reason"] for digest in expected} == {
        "first",
        "changed",
        "repeat",
        "resolved",
    }
    assert_rows_equal(alert_digests(episodes, grid, policy), expected)


def test_digest_interval_must_be_multiple_of_grid_step(spark):
    with pytest.raises(ValueError, match="whole steps"):
        alert_digests(
            make_df(spark, [], EPISODE_SCHEMA), Grid(0, 60), DigestPolicy(interval=7)
        )


def test_indicator_can_miss_slo_and_still_pass_gate(spark):
    points = make_df(
        spark,
        [(from_epoch_seconds(0), 0.97), (from_epoch_seconds(5), 0.9499999999)],
        POINT_SCHEMA,
    )
    indicator = Indicator("own", as_given, 0.99, 0.95, ">=")
    results = indicator_results(points, Grid(0, 10), [indicator])
    assert [row[1:] for row in collect_tuples(results, "t", "passed", "met_slo")] == [
        (True, False),
        (True, False),
        (False, False),
    ]


def test_indicator_rejects_unsupported_comparison():
    with pytest.raises(ValueError, match=">= or <="):
        Indicator("own", as_given, 1, 2, "<")


def test_gate_treats_missing_series_as_zero_and_fails_without_traffic(spark, tmp_path):
    idle_samples = [
        (
            DURATION_BUCKET_METRIC,
            "producer",
            "a",
            json.dumps({"le": le}),
            from_epoch_seconds(time),
            4.0,
        )
        for le in ("1.0", "+Inf")
        for time in (0, 5, 12)
    ]
    gate_df = run_gate(make_df(spark, idle_samples, SAMPLE), str(tmp_path))
    assert collect_tuples(gate_df, "name", "value", "passed", "gate_passed") == [
        ("api_availability", 0.0, False, False),
        ("api_error_rate", 0.0, True, False),
        ("producer_p95_latency_seconds", None, False, False),
    ]
    assert [path.name for path in tmp_path.iterdir()] == [GATE_REPORT]
    report = json.loads((tmp_path / GATE_REPORT).read_text())
    assert (
        not report["gate_passed"] and report["indicators"]["api_error_rate"]["passed"]
    )
