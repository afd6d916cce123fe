"""Check that every query expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.helpers import assert_rows_equal, query_duckdb
from watchtally.queries import (
    alerting,
    alerting_sql,
    product,
    product_sql,
    publishing,
    publishing_sql,
    raw_events,
    raw_events_sql,
    requests,
    requests_sql,
    telemetry,
    telemetry_sql,
    viewing,
    viewing_sql,
)

EXPECTED_SQL = {
    raw_events.dedup_events: raw_events_sql.COMPACTED_EVENTS,
    raw_events.stream_dedup: raw_events_sql.CURRENT_EVENTS,
    raw_events.scan_events: raw_events_sql.SCANNED_EVENTS,
    raw_events.erase_user_days: raw_events_sql.ERASURE_REPORT,
    raw_events.lookup_events: raw_events_sql.TRACED_RECEIPTS,
    raw_events.late_data_dates: raw_events_sql.DAYS_TO_RESTATE,
    raw_events.ingest_quality_report: raw_events_sql.INGEST_QUALITY,
    raw_events.stale_metrics_audit: raw_events_sql.DAY_END_VS_FINAL_METRICS,
    raw_events.time_to_queryable: raw_events_sql.TIME_TO_QUERYABLE,
    product.daily_metrics: product_sql.DAILY_METRICS,
    product.daily_overview: product_sql.DAILY_OVERVIEW,
    product.active_user_days: product_sql.ACTIVE_USER_DAYS,
    product.user_cohorts: product_sql.USER_COHORTS,
    product.retention_cohorts: product_sql.RETENTION_COHORTS,
    product.retention_heatmap: product_sql.RETENTION_HEATMAP,
    product.top_movies: product_sql.TOP_MOVIES,
    product.movie_view_ranks: product_sql.MOVIE_VIEW_RANKS,
    product.metrics_by_device: product_sql.METRICS_BY_DEVICE,
    product.rolling_active_users: product_sql.ROLLING_ACTIVE_USERS,
    product.user_lifecycle: product_sql.USER_LIFECYCLE,
    product.dau: product_sql.DAU,
    product.cohort_activity: product_sql.COHORT_ACTIVITY,
    product.returning_users: product_sql.RETURNING_USERS,
    publishing.recompute_days: publishing_sql.RECOMPUTE_SUMMARY,
    publishing.publish_serving: publishing_sql.SERVED_ROWS,
    publishing.upsert_metrics: publishing_sql.UPSERTED_METRICS,
    publishing.upsert_top_movies: publishing_sql.UPSERTED_TOP_MOVIES,
    publishing.upsert_cohorts: publishing_sql.UPSERTED_COHORTS,
    publishing.replace_cohort_days: publishing_sql.REPLACED_COHORTS,
    publishing.dau_conversion_series: publishing_sql.DAU_CONVERSION_SERIES,
    publishing.top_movies_panel: publishing_sql.LEADERBOARD,
    publishing.purge_aggregate_days: publishing_sql.PURGE_REPORT,
    publishing.read_exports: publishing_sql.EXPORTED_ROWS,
    publishing.stream_refresh: publishing_sql.AGGREGATE_ROWS,
    publishing.stream_export: publishing_sql.DOCUMENT_HEADLINES,
    publishing.lookup_metric: publishing_sql.TODAYS_CONVERSION,
    publishing.serving_drift_audit: publishing_sql.SERVING_DRIFT,
    viewing.playback_sessions: viewing_sql.PLAYBACK_SUMMARIES,
    viewing.playback_funnel: viewing_sql.PLAYBACK_FUNNEL,
    viewing.pause_durations: viewing_sql.PAUSE_DURATIONS,
    viewing.peak_concurrent_playbacks: viewing_sql.PEAK_CONCURRENCY,
    viewing.top_searches: viewing_sql.TOP_SEARCHES,
    viewing.search_to_view: viewing_sql.SEARCH_TO_VIEW,
    viewing.related_movies: viewing_sql.RELATED_MOVIES,
    viewing.linked_accounts: viewing_sql.LINKED_ACCOUNTS,
    viewing.stream_trending_movies: viewing_sql.TRENDING_MOVIES,
    viewing.stream_user_visits: viewing_sql.USER_VISITS,
    viewing.stream_start_finish_match: viewing_sql.FINISH_MATCHES,
    requests.request_counts: requests_sql.REQUEST_COUNTS,
    requests.error_counts: requests_sql.ERROR_COUNTS,
    requests.latency_histogram: requests_sql.LATENCY_HISTOGRAM,
    requests.error_budget_burn: requests_sql.ERROR_BUDGET_BURN,
    requests.load_gate: requests_sql.LOAD_TEST_CHECK,
    requests.scrape_requests: requests_sql.SCRAPED_SAMPLES,
    requests.stream_request_health: requests_sql.MINUTE_HEALTH,
    telemetry.select_series: telemetry_sql.SELECTED_SERIES,
    telemetry.counter_increase: telemetry_sql.COUNTER_INCREASE,
    telemetry.series_last_values: telemetry_sql.LAST_VALUES,
    telemetry.target_up: telemetry_sql.TARGET_UP,
    telemetry.latency_percentiles: telemetry_sql.LATENCY_PERCENTILES,
    telemetry.requests_by_endpoint_status: telemetry_sql.REQUESTS_BY_ENDPOINT_STATUS,
    telemetry.service_dashboard: telemetry_sql.SERVICE_DASHBOARD,
    telemetry.infra_dashboard: telemetry_sql.INFRA_DASHBOARD,
    telemetry.live_dashboards: telemetry_sql.LIVE_DASHBOARDS,
    telemetry.instance_health_report: telemetry_sql.INSTANCE_HEALTH,
    telemetry.downsample_series: telemetry_sql.DOWNSAMPLED_SERIES,
    telemetry.label_cardinality: telemetry_sql.LABEL_CARDINALITY,
    telemetry.throughput: telemetry_sql.THROUGHPUT,
    telemetry.error_rate: telemetry_sql.ERROR_RATE,
    telemetry.availability: telemetry_sql.AVAILABILITY,
    telemetry.brokers_online: telemetry_sql.BROKERS_ONLINE,
    telemetry.consumer_lag: telemetry_sql.CONSUMER_LAG,
    telemetry.connections_by_state: telemetry_sql.CONNECTIONS_BY_STATE,
    telemetry.transaction_rate: telemetry_sql.TRANSACTION_RATE,
    telemetry.cache_hit_ratio: telemetry_sql.CACHE_HIT_RATIO,
    telemetry.current_status: telemetry_sql.CURRENT_STATUS,
    alerting.alert_service_down: alerting_sql.SERVICE_DOWN_STATES,
    alerting.alert_high_error_rate: alerting_sql.HIGH_ERROR_RATE_STATES,
    alerting.alert_high_latency: alerting_sql.HIGH_LATENCY_STATES,
    alerting.alert_consumer_lag: alerting_sql.CONSUMER_LAG_STATES,
    alerting.evaluate_alerts: alerting_sql.ALERT_EPISODES,
    alerting.alert_impact: alerting_sql.ALERT_IMPACT,
    alerting.stream_alerts: alerting_sql.ALERT_CHANGES,
    alerting.sli_gate: alerting_sql.GATE_REPORT,
    alerting.sli_history: alerting_sql.INDICATOR_HISTORY,
}


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"sample": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(spark, folders, run_ahead):
    return run_ahead(lambda query, tables: query(spark, folders[tables]).toArrow())


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(request, folders, results, query, tables):
    expected = query_duckdb(folders[tables], EXPECTED_SQL[query])
    assert expected
    assert_rows_equal(results[request.node.name].result().to_pylist(), expected)
