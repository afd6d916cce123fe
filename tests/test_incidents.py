"""Tests for incident impact: total and failed requests while alerts were active."""

import json

from tests.helpers import make_df, from_epoch_seconds, collect_tuples
from watchtally.operators.alerts import AlertRule
from watchtally.operators.grid import Grid
from watchtally.operators.incidents import with_impact
from watchtally.operators.panels import throughput
from watchtally.plans.monitoring import review_incidents
from watchtally.schemas import REQUESTS_METRIC, SAMPLE

EPISODE_SCHEMA = (
    "alertname STRING, job STRING, active_since TIMESTAMP, resolved_at TIMESTAMP"
)


def make_counter_samples(job, status, values_by_time):
    labels = json.dumps({"status": status})
    return [
        (REQUESTS_METRIC, job, "a", labels, from_epoch_seconds(ts), value)
        for ts, value in values_by_time.items()
    ]


def test_counter_increase_includes_episode_start_and_excludes_end(spark):
    samples = [
        *make_counter_samples(
            "producer",
            "200",
            {0: 100.0, 1000: 106.0, 1005: None, 1010: 2.0, 1020: 52.0},
        ),
        *make_counter_samples("producer", "503", {1000: 7.0, 1019.999: 9.0}),
        *make_counter_samples("export-service", "5000", {0: 0.0, 2004: 40.0}),
        *make_counter_samples("other", "500", {1000: 0.0, 1005: 1000.0}),
    ]
    episodes = [
        ("own", "producer", from_epoch_seconds(1000), from_epoch_seconds(1020)),
        ("pooled", "", from_epoch_seconds(1000), None),
        ("quiet", "producer", from_epoch_seconds(5), from_epoch_seconds(1000)),
    ]
    samples_df = make_df(spark, samples * 2, SAMPLE)
    impact_df = with_impact(
        make_df(spark, episodes, EPISODE_SCHEMA), samples_df, Grid.covering(samples_df)
    )
    assert collect_tuples(
        impact_df, "alertname", "requests", "failed_requests", "failed_share"
    ) == [
        ("own", 10.0, 2.0, 0.2),
        ("pooled", 100.0, 2.0, 0.02),
        ("quiet", 0.0, 0.0, None),
    ]


def test_review_lists_only_fired_alerts_with_rule_description(spark, tmp_path):
    samples_df = make_df(
        spark,
        make_counter_samples("shop", "200", {ts: float(ts) for ts in range(0, 31, 5)}),
        SAMPLE,
    )
    rules = [
        AlertRule(
            name,
            throughput,
            hold_seconds,
            "info",
            "busy",
            description="{job} has traffic.",
        )
        for name, hold_seconds in (("Soon", 10), ("Never", 600))
    ]
    review_df = review_incidents(
        samples_df, Grid.covering(samples_df), f"{tmp_path}/review", rules
    )
    assert collect_tuples(review_df, "alertname", "description", "requests") == [
        ("Soon", "shop has traffic.", 30.0)
    ]
