"""Tests for rates, instant values and histogram quantiles on small, hand-checkable time series."""

import json

import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    make_df,
    from_epoch_seconds,
    collect_tuples,
    write_rows,
)
from watchtally.operators import panels, series
from watchtally.operators.grid import Grid
from watchtally.operators.requests import simulate_scrapes
from watchtally.operators.series import Matcher
from watchtally.queries.telemetry import current_status
from watchtally.schemas import REQUEST, REQUESTS_METRIC, SAMPLE
from watchtally.sources.inputs import METRIC_SAMPLES


def make_samples_df(spark, **points_by_instance):
    rows = [
        ("m", "job", instance, "{}", from_epoch_seconds(time), value)
        for instance, points in points_by_instance.items()
        for time, value in points.items()
    ]
    return make_df(spark, rows + rows, SAMPLE)


def test_counter_increase_over_one_minute_window(spark):
    counters_df = make_samples_df(
        spark,
        restarted={0: 100, 15: 110, 30: 120, 45: 5, 60: 15},
        stretched={5: 10, 20: 20, 35: 30, 50: 40},
        young={40: 1, 50: 11, 60: 21},
        just_too_far={11: 100, 21: 110},
        alone={30: 7, 45: None, 61: 9},
    )
    increases_df = series.counter_increase(counters_df, Grid(60, 60), 60)
    assert dict(
        collect_tuples(increases_df, "instance_name", "value")
    ) == pytest.approx(
        {"restarted": 35, "stretched": 40, "young": 21, "just_too_far": 20}
    )


def test_instant_values_look_back_five_minutes_unless_marked_stale(spark):
    gauges_df = make_samples_df(spark, quiet={0: 1}, ended={0: 1, 7: None})
    values_df = series.instant_values(gauges_df, Grid(-10, 400))
    assert collect_tuples(values_df, "instance_name", "t") == [
        *(("ended", from_epoch_seconds(time)) for time in (0, 5)),
        *(("quiet", from_epoch_seconds(time)) for time in range(0, 301, 5)),
    ]


@pytest.mark.parametrize("step", [5, 35, 900])
def test_counter_rate_is_independent_of_grid_range_and_step(spark, awkward_dir, step):
    samples_df = METRIC_SAMPLES.read(spark, awkward_dir)
    counters_df = series.select_series(samples_df, REQUESTS_METRIC)
    grid = Grid.covering(
        samples_df, at("2025-04-14T18:03:01"), at("2025-04-14T18:50"), step
    )
    all_rates_df = series.counter_rate(counters_df, Grid.covering(samples_df), 120)
    expected_df = all_rates_df.join(grid.times(spark), "t").select(
        *all_rates_df.columns
    )
    assert_rows_equal(series.counter_rate(counters_df, grid, 120), expected_df)


def test_histogram_quantiles(spark):
    histograms = {
        "usual": {"0.1": 50, "0.25": 80, "0.5": 90, "1": 98, "+Inf": 100, "NaN": 500},
        "dipping": {"1": 100, "2": 40, "+Inf": 100},
        "idle": {"1": 0, "+Inf": 0},
        "open only": {"+Inf": 5},
        "no top": {"1": 5, "2": 9},
        "no bounds": {"": 5},
    }
    rows = [
        (job, from_epoch_seconds(0), *bucket)
        for job, counts in histograms.items()
        for bucket in counts.items()
    ]
    buckets_df = make_df(
        spark, rows, "job STRING, t TIMESTAMP, le STRING, value DOUBLE"
    )
    quantiles_df = series.histogram_quantiles(buckets_df, panels.PERCENTILES, ["job"])
    assert {job: values for job, _, *values in collect_tuples(quantiles_df)} == {
        "usual": pytest.approx([0.1, 0.8125, 1.0]),
        "dipping": pytest.approx([0.5, 0.95, 0.99]),
        "idle": [None] * 3,
        "open only": [None] * 3,
        "no top": [None] * 3,
    }


@pytest.mark.parametrize(
    ("matcher", "passing"),
    [
        (Matcher("status", "=~", "5..|2"), ["500"]),
        (Matcher("status", "!~", "5.."), ["", "200", "500\n", "5000"]),
        (Matcher("status", "=", ""), [""]),
        (Matcher("instance", "!=", "a"), []),
    ],
)
def test_matchers_match_full_label_values(spark, matcher, passing):
    label_sets = [
        {},
        *({"status": status} for status in ("200", "500", "500\n", "5000")),
    ]
    samples_df = make_df(
        spark,
        [
            ("m", "j", "a", json.dumps(labels), from_epoch_seconds(0), 1.0)
            for labels in label_sets
        ],
        SAMPLE,
    )
    selected_df = series.select_series(samples_df, "m", matcher).select(
        series.label("status")
    )
    assert [status for (status,) in collect_tuples(selected_df)] == passing


def test_matcher_rejects_unknown_operator():
    with pytest.raises(ValueError, match="operator"):
        Matcher("status", "~", "5..")


def test_service_dashboard_from_simulated_scrapes(spark):
    outcomes = [(200, None), (422, None), (None, "RuntimeError")]
    request_log = [
        (
            time * 3 + n,
            from_epoch_seconds(time),
            "producer",
            "a",
            "POST",
            "/events",
            None,
            *outcome,
            0.2,
        )
        for time in range(0, 121, 5)
        for n, outcome in enumerate(outcomes)
    ]
    samples_df = simulate_scrapes(make_df(spark, request_log, REQUEST))
    grid = Grid(120, 120)
    (row,) = collect_tuples(
        panels.service_dashboard(samples_df, grid, ["producer"]).drop("job", "t")
    )
    assert row == pytest.approx((0.6, 1.0, 2 / 3, 0.2425, None))


def test_current_status_excludes_exporters_without_recent_samples(spark, tmp_path):
    scrape_times = {"gone": 0, "recent": 14_000, "live": 14_400}
    rows = [
        ("kafka_brokers", "kafka", instance, "{}", from_epoch_seconds(t), 2.0)
        for instance, t in scrape_times.items()
    ]
    write_rows(f"{tmp_path}/metric_samples.parquet", rows, SAMPLE)
    assert collect_tuples(current_status(spark, str(tmp_path))) == [
        ("brokers", "kafka live {}", from_epoch_seconds(14_400), 2.0),
        ("brokers", "kafka recent {}", from_epoch_seconds(14_300), 2.0),
    ]
