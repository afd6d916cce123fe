"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_rows_equal,
    at,
    day,
    make_event,
    make_df,
    collect_dicts,
    from_epoch_seconds,
    query_duckdb,
    collect_tuples,
    write_rows,
)
from watchtally.models import anomalies, finishing, recommending, returning, segments
from watchtally.operators.grid import Grid
from watchtally.operators.versions import current_events
from watchtally.queries import learning, product_sql, viewing_sql
from watchtally.queries.clock import TRAINING_CUTOFF
from watchtally.schemas import (
    PLAYBACK_KEY,
    REQUEST_ERRORS_METRIC,
    REQUESTS_METRIC,
    SAMPLE,
)
from watchtally.sources.inputs import VIEW_EVENTS

ACCOUNT_EVENTS = (
    f"(FROM {product_sql.current_events_sql()} WHERE user_id NOT IN ('guest', ''))"
)


def assert_prediction_quality(predictions, label_col, min_auc):
    """Assert that ROC AUC is at least `min_auc` and the mean probability is near the positive rate."""
    pdf = pd.DataFrame(predictions)
    positives = pdf[label_col].sum()
    negatives = (~pdf[label_col]).sum()
    positive_rank_sum = pdf.probability.rank()[pdf[label_col]].sum()
    assert len(pdf) >= 1000 and pdf.probability.between(0, 1).all()
    assert (positive_rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= min_auc
    assert pdf.probability.mean() == pytest.approx(pdf[label_col].mean(), abs=0.1)


def test_recommendations_outperform_popularity_baseline(spark, large_data_dir):
    train_movies = defaultdict(set)
    holdout_movies = defaultdict(set)
    starts_sql = f"FROM {ACCOUNT_EVENTS} WHERE event_type = 'VIEW_STARTED'"
    for row in query_duckdb(large_data_dir, starts_sql):
        split = train_movies if row["event_time"] < TRAINING_CUTOFF else holdout_movies
        split[row["user_id"]].add(row["movie_id"])
    viewer_counts = Counter(
        movie for movies in train_movies.values() for movie in movies
    )
    popular_movies = sorted(
        viewer_counts, key=lambda movie: (-viewer_counts[movie], movie)
    )
    recs_by_user = defaultdict(list)
    for user, *rec in collect_tuples(learning.recommend_movies(spark, large_data_dir)):
        recs_by_user[user].append(rec)

    assert recs_by_user.keys() == train_movies.keys()
    hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        ranks, movies, scores = map(list, zip(*recs))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(movies) & viewer_counts.keys() - train_movies[user]) == 10
        assert all(map(math.isfinite, scores))
        hits += bool(holdout_movies[user] & set(movies))
        baseline_hits += bool(
            holdout_movies[user]
            & set([m for m in popular_movies if m not in train_movies[user]][:10])
        )
    assert hits > 1.2 * baseline_hits


def test_recommends_all_unwatched_movies_for_small_catalog(spark):
    views = [("a", "x"), ("a", "y"), ("b", "x"), ("c", "z"), ("guest", "w")]
    events_df = make_df(
        spark, [make_event("2024-01-01", user, movie=movie) for user, movie in views]
    )
    assert collect_tuples(
        recommending.recommend_movies(events_df), "user_id", "rank", "movie_id"
    ) == [
        ("a", 1, "z"),
        ("b", 1, "y"),
        ("b", 2, "z"),
        ("c", 1, "x"),
        ("c", 2, "y"),
    ]


def test_predicts_playback_completion(spark, large_data_dir):
    predictions = collect_dicts(
        learning.predict_playback_completion(spark, large_data_dir)
    )
    assert_prediction_quality(predictions, "finished", 0.65)
    expected = query_duckdb(
        large_data_dir,
        f"""SELECT user_id, session_id, movie_id, min(event_time) AS started_at, finished
            FROM ({viewing_sql.PLAYBACK_SUMMARIES})
            JOIN {product_sql.current_events_sql()} USING (user_id, session_id, movie_id)
            WHERE event_type = 'VIEW_STARTED' GROUP BY ALL
            HAVING min(event_time) >= '{TRAINING_CUTOFF}'""",
    )
    assert collect_tuples(predictions, *expected[0]) == collect_tuples(expected)


def test_completion_predictions_have_no_label_leakage(spark, data_dir):
    events_df = current_events(VIEW_EVENTS.read(spark, data_dir))
    is_start = events_df.event_type == "VIEW_STARTED"
    censored_df = events_df.where(is_start | (events_df.event_time < TRAINING_CUTOFF))
    full_predictions, censored_predictions = (
        finishing.predict_finishes(df, TRAINING_CUTOFF).select(
            *PLAYBACK_KEY, "probability"
        )
        for df in (events_df, censored_df)
    )
    assert_rows_equal(full_predictions, censored_predictions)


def test_predicts_viewer_retention(spark, large_data_dir):
    predictions = collect_dicts(
        learning.predict_viewer_retention(spark, large_data_dir)
    )
    assert_prediction_quality(predictions, "returned", 0.6)
    expected = query_duckdb(
        large_data_dir,
        f"""{product_sql.cohort_ctes()}
            SELECT user_id, cohort_date,
                bool_or(event_date - cohort_date BETWEEN 1 AND 7) AS returned
            FROM cohorts JOIN active USING (user_id)
            WHERE user_id NOT IN ('guest', '') AND cohort_date BETWEEN '2025-03-25' AND '2025-04-07'
            GROUP BY ALL""",
    )
    assert collect_tuples(predictions, *expected[0]) == collect_tuples(expected)


def test_retention_predictions_ignore_events_after_cohort_date(spark, data_dir):
    events_df = current_events(VIEW_EVENTS.read(spark, data_dir))
    cohort_date = day("2025-03-25")
    full_predictions, censored_predictions = (
        collect_dicts(
            returning.predict_returns(df, cohort_date, cohort_date).drop("returned")
        )
        for df in (events_df, events_df.where(events_df.event_date <= cohort_date))
    )
    assert full_predictions
    assert_rows_equal(full_predictions, censored_predictions)


def test_probability_defaults_to_half_without_training_data(spark):
    events_df = make_df(spark, [make_event("2024-01-02", "a")])
    assert collect_tuples(
        finishing.predict_finishes(events_df, at("2024-01-01")), "probability"
    ) == [(0.5,)]


def test_segments_explain_most_feature_variance(spark, data_dir):
    profiles = collect_dicts(learning.segment_viewers(spark, data_dir))
    shares_sql = ", ".join(
        f"avg(({predicate})::INT) AS {name}"
        for name, predicate in segments.SHARE_FEATURES.items()
    )
    expected = query_duckdb(
        data_dir, f"SELECT user_id, {shares_sql} FROM {ACCOUNT_EVENTS} GROUP BY ALL"
    )
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in profiles], expected
    )

    pdf = pd.DataFrame(profiles)
    features = pdf[list(segments.SHARE_FEATURES)]
    within_cluster_sse = (
        np.square(features - features.groupby(pdf.segment).transform("mean"))
        .sum()
        .sum()
    )
    assert set(pdf.segment) == set(range(6))
    assert within_cluster_sse <= 0.4 * np.square(features - features.mean()).sum().sum()
    assert pdf.groupby(list(segments.SHARE_FEATURES)).segment.nunique().max() == 1


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    events_df = make_df(spark, [make_event("2024-01-01", user) for user in "abc"])
    assert collect_tuples(segments.viewer_segments(events_df), "segment") == [(0,)] * 3


def test_detects_anomalies_and_flags_alerted_periods(spark):
    """Inject a traffic spike, then 4% and 50% error rates, into steady traffic with 0.5% errors."""
    rows, total_requests, total_errors = [], 1000.0, 1000.0
    for time in range(0, 7200, 5):
        minute = time // 60
        new_requests = (300 if 20 <= minute < 25 else 100) + time % 7
        total_requests += new_requests
        total_errors += new_requests * (
            0.04 if 50 <= minute < 55 else 0.5 if 90 <= minute < 95 else 0.005
        )
        rows += [
            (metric, "producer", "a", "{}", from_epoch_seconds(time), total)
            for metric, total in (
                (REQUESTS_METRIC, total_requests),
                (REQUEST_ERRORS_METRIC, total_errors),
            )
        ]
    periods_df = anomalies.detect_anomalous_periods(
        make_df(spark, rows, SAMPLE), Grid(60, 7140, 60)
    )
    assert collect_tuples(
        periods_df, "period_start", "period_end", "signal", "alerted"
    ) == [
        (from_epoch_seconds(21 * 60), from_epoch_seconds(25 * 60), "throughput", False),
        (from_epoch_seconds(51 * 60), from_epoch_seconds(55 * 60), "error_rate", False),
        (from_epoch_seconds(90 * 60), from_epoch_seconds(95 * 60), "error_rate", True),
    ]


def test_partial_first_minute_reports_error_spike_but_no_throughput_drop(
    spark, tmp_path
):
    rows = [
        (metric, job, "a", "{}", from_epoch_seconds(start_time + elapsed), total)
        for job, start_time in (("producer", 30), ("export-service", 630))
        for elapsed in range(0, 1800 - start_time + 1, 5)
        for metric, total in (
            (REQUESTS_METRIC, 20.0 * elapsed),
            (REQUEST_ERRORS_METRIC, 8.0 * min(elapsed, 25)),
        )
    ]
    write_rows(f"{tmp_path}/metric_samples.parquet", rows, SAMPLE)
    periods_df = learning.detect_telemetry_anomalies(spark, str(tmp_path))
    assert collect_tuples(periods_df, "period_start", "job", "signal") == [
        (from_epoch_seconds(60), "producer", "error_rate"),
        (from_epoch_seconds(660), "export-service", "error_rate"),
    ]


def test_detects_anomalies_in_sample_telemetry(spark, data_dir):
    periods = collect_dicts(learning.detect_telemetry_anomalies(spark, data_dir))
    assert periods and all(
        abs(row["peak_score"]) > anomalies.MAX_SCORE for row in periods
    )
