"""Check that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import read_rows, collect_dicts, query_duckdb, collect_tuples
from watchtally.operators import sketches
from watchtally.operators.audience import rolling_active_users
from watchtally.operators.panels import PERCENTILES
from watchtally.queries import estimates, product_sql
from watchtally.queries.requests_sql import DISTINCT_REQUESTS
from watchtally.queries.viewing_sql import NORMALIZED_SEARCH_QUERY


def assert_counts_close(estimated, exact):
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def by_day_and_window(rows):
    return {
        (row[0], window): row[window]
        for row in collect_tuples(rows)
        for window in (1, 2, 3)
    }


def test_approx_active_users_within_tolerance(spark, any_dir):
    assert_counts_close(
        by_day_and_window(estimates.approx_active_users(spark, any_dir)),
        by_day_and_window(query_duckdb(any_dir, product_sql.ROLLING_ACTIVE_USERS)),
    )


def test_approx_movie_reach_within_tolerance(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        f"""SELECT movie_id, coalesce(device_type, 'all'), count(*), count(DISTINCT user_id)
            FROM {product_sql.current_events_sql()} WHERE event_type = 'VIEW_STARTED'
            GROUP BY movie_id, ROLLUP (device_type)""",
    )
    assert_counts_close(
        {
            row[:3]: row[3]
            for row in collect_tuples(estimates.approx_movie_reach(spark, any_dir))
        },
        {row[:3]: row[3] for row in collect_tuples(exact)},
    )


def test_approx_day_overlap_within_tolerance(spark, any_dir):
    users_by_day = defaultdict(set)
    for row in read_rows(any_dir, "view_events"):
        users_by_day[row["event_time"].date()].add(row["user_id"])
    expected_pairs = {
        (d, n)
        for d in users_by_day
        for n in range(1, 8)
        if d + timedelta(n) in users_by_day
    }
    estimated = collect_tuples(estimates.approx_day_overlap(spark, any_dir))
    assert [row[:2] for row in estimated] == sorted(expected_pairs)
    for base_date, day_offset, estimate in estimated:
        base_users = users_by_day[base_date]
        later_users = users_by_day[base_date + timedelta(day_offset)]
        assert abs(estimate - len(base_users & later_users)) <= max(
            0.03 * len(base_users | later_users), 2
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    activity_df = spark.range(900_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id div 300000)) AS event_date",
        "string(id - id div 300000 * 200000) AS user_id",
    )
    assert_counts_close(
        by_day_and_window(
            sketches.active_user_estimates(sketches.daily_user_sketches(activity_df))
        ),
        by_day_and_window(rolling_active_users(activity_df)),
    )
    overlaps = [row[2] for row in collect_tuples(sketches.day_overlap(activity_df))]
    assert overlaps == pytest.approx([200_000, 100_000, 200_000], abs=0.03 * 400_000)


def test_approx_latency_percentiles_within_rank_error(spark, any_dir):
    durations_sql = f"SELECT job, http_method, endpoint, list(duration_seconds) FROM {DISTINCT_REQUESTS}"
    durations = {
        row[:3]: row[3]
        for row in collect_tuples(
            query_duckdb(any_dir, f"{durations_sql} GROUP BY ALL")
        )
    }
    for row in collect_dicts(estimates.approx_latency_percentiles(spark, any_dir)):
        values = durations.pop((row["job"], row["http_method"], row["endpoint"]))
        assert row["requests"] == len(values)
        assert min(values) <= row["p50"] <= row["p95"] <= row["p99"] <= max(values)
        for name, probability in PERCENTILES.items():
            assert (
                sum(v <= row[name] for v in values)
                >= (probability - 0.002) * len(values) - 1
            )
            assert (
                sum(v < row[name] for v in values)
                <= (probability + 0.002) * len(values) + 1
            )
    assert not durations


def test_approx_heavy_searches_within_tolerance(spark, any_dir):
    searches_sql = f"SELECT {NORMALIZED_SEARCH_QUERY} FROM {product_sql.current_events_sql()} WHERE event_type = 'SEARCHED'"
    exact = Counter(
        phrase
        for (phrase,) in collect_tuples(query_duckdb(any_dir, searches_sql))
        if phrase
    )
    estimated = dict(collect_tuples(estimates.approx_heavy_searches(spark, any_dir)))
    assert {p for p, n in exact.items() if n >= 0.005 * exact.total()} <= set(estimated)
    for phrase, estimate in estimated.items():
        assert exact[phrase] >= 0.003 * exact.total()
        assert abs(estimate - exact[phrase]) <= 0.001 * exact.total()


def test_heavy_hitters_are_detected_in_long_tailed_searches(spark):
    searches_df = spark.range(1_000_000).selectExpr(
        "'SEARCHED' AS event_type",
        """CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 338 THEN 'notable'
                WHEN id % 1000 < 340 THEN 'minor' ELSE string(id) END AS search_query""",
    )
    estimated = dict(collect_tuples(sketches.heavy_hitter_searches(searches_df)))
    assert estimated == pytest.approx({"hot": 333_000, "notable": 5_000}, abs=1000)
