"""DuckDB reference SQL for the ``publishing`` queries, derived directly from their definitions."""

from watchtally.queries import product_sql as product


def _requested_days_sql(request_kind: str) -> str:
    return f"SELECT DISTINCT target_date FROM day_requests WHERE request_kind = '{request_kind}'"


_INITIAL_RUN_TIME = "TIMESTAMPTZ '2025-04-07 12:00:00+00'"
_NOW = "TIMESTAMPTZ '2025-04-15 00:00:00+00'"
_INITIAL_RUN_EVENTS = f"(FROM view_events WHERE ingested_at < {_INITIAL_RUN_TIME})"
_RECOMPUTE_DAYS = _requested_days_sql("recompute")


def _union_runs_sql(initial_sql: str, recompute_sql: str, date_col: str) -> str:
    return f"""(
        SELECT *, {_INITIAL_RUN_TIME} AS computed_at FROM ({initial_sql})
        UNION ALL SELECT *, {_NOW} FROM ({recompute_sql}) WHERE {date_col} IN ({_RECOMPUTE_DAYS}))"""


def _upsert_result_sql(runs_sql: str, key_cols: str) -> str:
    return f"""
        SELECT *, CASE WHEN count(*) OVER (PARTITION BY {key_cols}) = 2 THEN 'updated'
            WHEN computed_at = {_NOW} THEN 'inserted' ELSE 'kept' END AS change
        FROM {runs_sql} QUALIFY computed_at = max(computed_at) OVER (PARTITION BY {key_cols})"""


def _union_sections_sql(
    metrics_sql: str, top_movies_sql: str, cohorts_sql: str, extra_cols: str = ""
) -> str:
    return f"""
        SELECT 'metrics' AS section, metric_date AS row_date, metric_name AS item,
            NULL::TEXT AS movie_id, value_numeric AS amount {extra_cols} FROM ({metrics_sql})
        UNION ALL SELECT 'top_movies', metric_date, rank::TEXT, movie_id, views {extra_cols}
            FROM ({top_movies_sql})
        UNION ALL SELECT 'retention_cohort', cohort_date, day_number::TEXT, NULL,
            retention_rate {extra_cols} FROM ({cohorts_sql})"""


def _serving_metrics_sql(metrics_sql: str) -> str:
    return f"SELECT * RENAME (value AS value_numeric) FROM ({metrics_sql})"


_METRIC_RUNS = _union_runs_sql(
    _serving_metrics_sql(product.daily_metrics_sql(_INITIAL_RUN_EVENTS)),
    _serving_metrics_sql(product.daily_metrics_sql(days=_RECOMPUTE_DAYS)),
    "metric_date",
)
_MOVIE_RUNS = _union_runs_sql(
    product.top_movies(_INITIAL_RUN_EVENTS), product.TOP_MOVIES, "metric_date"
)
_COHORT_RUNS = _union_runs_sql(
    product.retention_cohorts_sql(_INITIAL_RUN_EVENTS),
    product.RETENTION_COHORTS,
    "cohort_date",
)

UPSERTED_METRICS = _upsert_result_sql(_METRIC_RUNS, "metric_date, metric_name")
UPSERTED_TOP_MOVIES = _upsert_result_sql(_MOVIE_RUNS, "metric_date, rank")
UPSERTED_COHORTS = _upsert_result_sql(_COHORT_RUNS, "cohort_date, day_number")
SERVED_ROWS = _union_sections_sql(
    UPSERTED_METRICS, UPSERTED_TOP_MOVIES, UPSERTED_COHORTS, ", computed_at"
)

_EXPECTED_METRICS = _serving_metrics_sql(product.DAILY_METRICS)
_EXPECTED_COHORTS = product.RETENTION_COHORTS
AGGREGATE_ROWS = _union_sections_sql(
    _EXPECTED_METRICS, product.TOP_MOVIES, _EXPECTED_COHORTS
)

TODAYS_CONVERSION = f"""
    SELECT *, {_NOW} AS computed_at FROM ({_EXPECTED_METRICS})
    WHERE metric_date = '2025-04-14' AND metric_name = 'VIEW_CONVERSION'"""


def _drift_sql(
    section: str, date_col: str, key_col: str, served_sql: str, expected_sql: str
) -> str:
    return f"""(
        WITH served AS (SELECT * EXCLUDE (computed_at, change) FROM ({served_sql})), due AS ({expected_sql})
        SELECT '{section}' AS section, {date_col} AS row_date,
            count(*) FILTER (s.{key_col} IS NULL) AS missing,
            count(*) FILTER (s.{key_col} = d.{key_col}) AS outdated,
            count(*) FILTER (d.{key_col} IS NULL) AS orphaned
        FROM (FROM served EXCEPT FROM due) s FULL JOIN (FROM due EXCEPT FROM served) d
            USING ({date_col}, {key_col})
        GROUP BY row_date)"""


SERVING_DRIFT = f"""
    {_drift_sql("metrics", "metric_date", "metric_name", UPSERTED_METRICS, _EXPECTED_METRICS)}
    UNION ALL {_drift_sql("top_movies", "metric_date", "rank", UPSERTED_TOP_MOVIES, product.TOP_MOVIES)}
    UNION ALL
    {_drift_sql("retention_cohort", "cohort_date", "day_number", UPSERTED_COHORTS, _EXPECTED_COHORTS)}"""

REPLACED_COHORTS = f"""
    SELECT * FROM {_COHORT_RUNS} WHERE computed_at = {_NOW} OR cohort_date NOT IN ({_RECOMPUTE_DAYS})"""

DAU_CONVERSION_SERIES = f"""
    SELECT metric_date, max(value_numeric) FILTER (metric_name = 'DAU') AS dau,
        max(value_numeric) FILTER (metric_name = 'VIEW_CONVERSION') * 100 AS conversion_percent,
        computed_at
    FROM ({UPSERTED_METRICS}) GROUP BY metric_date, computed_at"""

LEADERBOARD = f"""
    SELECT rank, movie_id, views FROM ({product.TOP_MOVIES}) WHERE metric_date = '2025-04-14'"""

RECOMPUTE_SUMMARY = f"""
    WITH stored AS ({AGGREGATE_ROWS})
    SELECT metric_date AS target_date, events AS processed_rows, 5::BIGINT AS metrics_rows,
        count(*) FILTER (section = 'top_movies') AS top_movies_rows,
        count(*) FILTER (section = 'retention_cohort') AS cohort_rows
    FROM ({product.daily_overview_sql(days=_RECOMPUTE_DAYS)}) LEFT JOIN stored ON row_date = metric_date
    GROUP BY metric_date, events"""

PURGE_REPORT = f"""
    SELECT section, row_date, count(*) AS rows_before,
        count(*) FILTER (row_date NOT IN ({_requested_days_sql("purge")})) AS rows_after
    FROM ({AGGREGATE_ROWS}) GROUP BY section, row_date"""

EXPORTED_ROWS = f"""
    SELECT export_date, section,
        row_number() OVER (
            PARTITION BY export_date, section ORDER BY metric_name, rank, day_number)::INT
            AS position,
        metric_name, dimension_key, dimension_value, value AS value_numeric, rank, movie_id, views,
        day_number, users_returned, cohort_size, retention_rate, {_NOW} AS computed_at
    FROM (
        SELECT 'metrics' AS section, metric_date AS export_date, * FROM ({product.DAILY_METRICS})
        UNION ALL BY NAME
        SELECT 'top_movies' AS section, metric_date AS export_date, * FROM ({product.TOP_MOVIES})
        UNION ALL BY NAME
        SELECT 'retention_cohort' AS section, cohort_date AS export_date, *
        FROM ({product.RETENTION_COHORTS}))
    WHERE export_date IN ({_requested_days_sql("export")})"""

DOCUMENT_HEADLINES = f"""
    WITH movies AS (
        SELECT metric_date, list(movie_id ORDER BY rank) AS movie_ids
        FROM ({product.TOP_MOVIES}) GROUP BY metric_date),
    returns AS (
        SELECT cohort_date AS metric_date, list(users_returned ORDER BY day_number) AS counts
        FROM ({product.RETENTION_COHORTS}) GROUP BY cohort_date)
    SELECT metric_date AS export_date, 'daily/' || metric_date || '/aggregates.json' AS object_key,
        dau::DOUBLE AS dau, avg_finish_progress, view_conversion, retention_d1, retention_d7,
        coalesce(movie_ids, []) AS movie_ids, coalesce(counts, []) AS users_returned
    FROM ({product.DAILY_OVERVIEW})
    LEFT JOIN movies USING (metric_date) LEFT JOIN returns USING (metric_date)"""
