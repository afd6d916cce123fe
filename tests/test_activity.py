"""Test daily metrics, cohorts and leaderboards on a dataset small enough to verify by hand."""

import pytest

from tests.helpers import at, day, make_event, make_df, collect_tuples
from watchtally.operators import activity, ranking, reports
from watchtally.operators.audits import days_to_restate
from watchtally.operators.versions import current_events
from watchtally.plans.aggregation import compute_day_totals
from watchtally.schemas import TOP_MOVIES

HISTORY = [
    make_event("2023-12-31", "d", "SEARCHED", ""),
    make_event("2024-01-01", "a", "VIEW_STARTED", "movie-2"),
    make_event("2024-01-01", "a", "VIEW_FINISHED", "movie-2", progress_seconds=1200),
    make_event("2024-01-01", "b", "VIEW_STARTED", "movie-10"),
    make_event("2024-01-01T23:59:59.999", "c", "LIKED", "movie-3"),
    make_event("2024-01-02", "b", "VIEW_FINISHED", "movie-10", progress_seconds=600),
    make_event("2024-01-02", "d", "VIEW_STARTED", "movie-2"),
    make_event("2024-01-02", "d", "VIEW_FINISHED", "movie-2", progress_seconds=900),
    make_event("2024-01-08", "a", "SEARCHED", ""),
    make_event("2024-01-09", "a", "VIEW_STARTED", "movie-2"),
]


def test_daily_figures(spark):
    assert collect_tuples(
        activity.daily_figures(compute_day_totals(make_df(spark, HISTORY + HISTORY)))
    ) == [
        (day("2023-12-31"), 1, 0, 1, 0.0, 0.0, 0.0, 0.0),
        (day("2024-01-01"), 4, 2, 3, 1200.0, 0.5, 0.5, 0.5),
        (day("2024-01-02"), 3, 1, 2, 750.0, 2.0, 0.0, 0.0),
        (day("2024-01-08"), 1, 0, 1, 0.0, 0.0, 0.0, 0.0),
        (day("2024-01-09"), 1, 0, 1, 0.0, 0.0, 0.0, 0.0),
    ]


def test_metrics_are_zero_filled_for_requested_day_without_events(spark):
    days = [day("2024-01-03")]
    metrics = activity.daily_metrics(
        compute_day_totals(make_df(spark, HISTORY), days), days
    )
    assert collect_tuples(metrics) == [
        (days[0], name, "scope", "all", 0.0) for name in sorted(activity.METRIC_COLUMNS)
    ]


def test_retention_matrix_is_sparse(spark):
    assert collect_tuples(
        activity.retention_cohorts(compute_day_totals(make_df(spark, HISTORY)))
    ) == [
        (day("2024-01-01"), 0, 2, 2, 1.0),
        (day("2024-01-01"), 1, 1, 2, 0.5),
        (day("2024-01-01"), 7, 1, 2, 0.5),
        (day("2024-01-02"), 0, 1, 1, 1.0),
    ]


def test_cohort_assignment_uses_history_before_requested_day(spark):
    days = [day("2024-01-09")]
    assert activity.retention_cohorts(
        compute_day_totals(make_df(spark, HISTORY), days), days
    ).isEmpty()


def test_ranking_breaks_ties_lexicographically_and_keeps_zero_view_movies(spark):
    top_movies = ranking.top_movies(current_events(make_df(spark, HISTORY)))
    assert collect_tuples(
        top_movies.filter("metric_date = '2024-01-01'"), "rank", "movie_id", "views"
    ) == [
        (1, "movie-10", 1),
        (2, "movie-2", 1),
        (3, "movie-3", 0),
    ]


def test_deduplication_keeps_latest_version_per_event_time(spark):
    original = make_event("2024-01-01", "a")
    corrected = original | {"event_type": "LIKED", "ingested_at": at("2024-02-01")}
    later_event = original | {"event_time": at("2024-01-01T00:00:01")}
    events = current_events(make_df(spark, [corrected, original, later_event]))
    assert collect_tuples(events, "event_time", "event_type") == [
        (original["event_time"], "LIKED"),
        (later_event["event_time"], "VIEW_STARTED"),
    ]


@pytest.mark.parametrize(
    ("returned", "size", "percent"), [(1, 16, 6.2), (3, 16, 18.8), (7, 2000, 0.4)]
)
def test_heatmap_rounds_half_to_even(spark, returned, size, percent):
    schema = (
        "cohort_date DATE, day_number INT, users_returned BIGINT, cohort_size BIGINT"
    )
    today = day("2024-01-01")
    cohorts = make_df(
        spark, [(today, 0, size, size), (today, 1, returned, size)], schema
    )
    assert collect_tuples(reports.retention_heatmap(cohorts, today)) == [
        (today, 100.0, percent, *[0.0] * 6)
    ]


def test_leaderboard_uses_latest_run(spark):
    today = day("2024-01-01")
    runs = [
        (today, 1, "old", 9, at("2024-01-01")),
        (today, 1, "new", 7, at("2024-01-02")),
    ]
    result = reports.leaderboard(make_df(spark, runs, TOP_MOVIES.schema), today)
    assert collect_tuples(result) == [(1, "new", 7)]


def test_late_arriving_first_view_restates_old_and_new_cohorts(spark):
    late_event = make_event("2023-12-20", "d", ingested_at=at("2024-02-01"))
    assert collect_tuples(
        days_to_restate(make_df(spark, [*HISTORY, late_event]), at("2024-02-01"))
    ) == [
        (day("2023-12-20"), True, True, True),
        (day("2024-01-02"), False, False, True),
    ]
