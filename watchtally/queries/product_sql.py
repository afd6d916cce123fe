"""DuckDB reference SQL for the ``product`` queries, derived directly from their definitions."""


def utc_day(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def current_events_sql(source: str = "view_events") -> str:
    """Build a subquery that deduplicates ``source`` to the latest version of each event."""
    return f"""(
        SELECT *, {utc_day("event_time")} AS event_date FROM {source}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, session_id, event_time, event_id
            ORDER BY ingested_at DESC, movie_id DESC, event_type DESC, device_type DESC,
                progress_seconds DESC, search_query DESC NULLS LAST) = 1)"""


def cohort_ctes(source: str = "view_events") -> str:
    """Build the CTEs ``ev`` (latest events), ``cohorts`` (per viewer) and ``active`` (user-days)."""
    return f"""
        WITH ev AS {current_events_sql(source)},
        cohorts AS (
            SELECT user_id, min(event_date) AS cohort_date FROM ev
            WHERE event_type = 'VIEW_STARTED' GROUP BY user_id),
        active AS (SELECT DISTINCT user_id, event_date FROM ev)"""


START_COUNT = "count(*) FILTER (event_type = 'VIEW_STARTED')"
FINISH_COUNT = "count(*) FILTER (event_type = 'VIEW_FINISHED')"
CONVERSION_RATE = f"coalesce({FINISH_COUNT} / nullif({START_COUNT}, 0), 0)"
AVG_FINISH_PROGRESS = (
    "coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0)"
)


def returned_on_day_sql(days: int) -> str:
    return f"""EXISTS (
        SELECT 1 FROM active a
        WHERE a.user_id = cohorts.user_id AND a.event_date = cohort_date + {days})"""


def daily_overview_sql(
    source: str = "view_events", days: str = "SELECT event_date FROM ev"
) -> str:
    """Build the daily overview query over ``source`` for the dates the ``days`` query returns."""
    return f"""{cohort_ctes(source)},
        days(metric_date) AS (SELECT DISTINCT * FROM ({days})),
        usage AS (
            SELECT event_date AS metric_date, count(*) AS events, count(DISTINCT user_id) AS dau,
                {AVG_FINISH_PROGRESS} AS progress, {CONVERSION_RATE} AS conversion
            FROM ev GROUP BY event_date),
        retention AS (
            SELECT cohort_date AS metric_date, count(*) AS cohort_size,
                avg({returned_on_day_sql(1)}::INT) AS d1, avg({returned_on_day_sql(7)}::INT) AS d7
            FROM cohorts GROUP BY cohort_date)
        SELECT metric_date, coalesce(events, 0) AS events, coalesce(cohort_size, 0) AS cohort_size,
            coalesce(dau, 0) AS dau, coalesce(progress, 0) AS avg_finish_progress,
            coalesce(conversion, 0) AS view_conversion,
            coalesce(d1, 0) AS retention_d1, coalesce(d7, 0) AS retention_d7
        FROM days LEFT JOIN usage USING (metric_date) LEFT JOIN retention USING (metric_date)"""


def daily_metrics_sql(
    source: str = "view_events", days: str = "SELECT event_date FROM ev"
) -> str:
    return f"""
        SELECT metric_date,
            unnest(['DAU', 'AVG_FINISH_PROGRESS', 'VIEW_CONVERSION', 'RETENTION_D1',
                'RETENTION_D7']) AS metric_name,
            'scope' AS dimension_key, 'all' AS dimension_value,
            unnest([dau, avg_finish_progress, view_conversion, retention_d1, retention_d7]) AS value
        FROM ({daily_overview_sql(source, days)})"""


def retention_cohorts_sql(source: str = "view_events") -> str:
    return f"""{cohort_ctes(source)},
        sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
        SELECT cohort_date, (event_date - cohort_date)::INT AS day_number,
            count(*) AS users_returned, cohort_size, count(*) / cohort_size AS retention_rate
        FROM cohorts JOIN active USING (user_id) JOIN sizes USING (cohort_date)
        WHERE event_date - cohort_date BETWEEN 0 AND 7
        GROUP BY cohort_date, day_number, cohort_size"""


def movie_ranks_sql(source: str = "view_events") -> str:
    return f"""
        SELECT metric_date,
            row_number() OVER (PARTITION BY metric_date ORDER BY views DESC, movie_id)::INT AS rank,
            movie_id, views
        FROM (
            SELECT event_date AS metric_date, movie_id, {START_COUNT} AS views
            FROM {current_events_sql(source)} WHERE movie_id <> '' GROUP BY ALL)"""


def top_movies(source: str = "view_events") -> str:
    return f"SELECT * FROM ({movie_ranks_sql(source)}) WHERE rank <= 10"


DAILY_OVERVIEW = daily_overview_sql()
DAILY_METRICS = daily_metrics_sql()
RETENTION_COHORTS = retention_cohorts_sql()
TOP_MOVIES = top_movies()

ACTIVE_USER_DAYS = f"""{cohort_ctes()}
    SELECT user_id, event_date AS active_date, count(*) AS events, {START_COUNT} AS starts,
        {FINISH_COUNT} AS finishes,
        coalesce(sum(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0)::BIGINT
            AS finish_progress,
        (event_date - cohort_date)::INT AS day_number
    FROM ev LEFT JOIN cohorts USING (user_id) GROUP BY user_id, event_date, cohort_date"""

DAU = f"SELECT metric_date, dau FROM ({DAILY_OVERVIEW})"

COHORT_ACTIVITY = f"""
    SELECT user_id, active_date - day_number AS cohort_date, day_number
    FROM ({ACTIVE_USER_DAYS}) WHERE day_number BETWEEN 0 AND 7"""

RETURNING_USERS = f"{cohort_ctes()} SELECT user_id, cohort_date FROM cohorts WHERE {returned_on_day_sql(1)}"

USER_COHORTS = f"""{cohort_ctes()}
    SELECT user_id, cohort_date, {returned_on_day_sql(1)} AS returned_d1, {returned_on_day_sql(7)} AS returned_d7,
        count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM cohorts"""

_HEATMAP_CELLS = ", ".join(
    f"coalesce(max(percent) FILTER (day_number = {day_number}), 0) AS day_{day_number}"
    for day_number in range(8)
)
RETENTION_HEATMAP = f"""
    SELECT cohort_date, {_HEATMAP_CELLS}
    FROM (
        SELECT *, round_even(users_returned * 1000 / cohort_size, 0) / 10 AS percent
        FROM ({RETENTION_COHORTS}))
    WHERE cohort_date >= DATE '2025-04-14' - 30 GROUP BY cohort_date"""

MOVIE_VIEW_RANKS = f"""
    WITH ranks AS ({movie_ranks_sql()})
    SELECT r.metric_date, r.movie_id, r.views, r.rank, p.rank AS previous_rank
    FROM ranks r
    LEFT JOIN ranks p ON p.movie_id = r.movie_id AND p.metric_date = r.metric_date - 1"""

METRICS_BY_DEVICE = f"""
    SELECT coalesce(event_date::TEXT, 'all') AS period, coalesce(device_type, 'all') AS device,
        count(*) AS events, count(DISTINCT user_id) AS users, {CONVERSION_RATE} AS view_conversion,
        {AVG_FINISH_PROGRESS} AS avg_finish_progress
    FROM {current_events_sql()} GROUP BY CUBE (event_date, device_type)"""

ROLLING_ACTIVE_USERS = f"""{cohort_ctes()},
    days AS (SELECT DISTINCT event_date AS metric_date FROM active)
    SELECT metric_date, count(DISTINCT user_id) FILTER (event_date = metric_date) AS dau,
        count(DISTINCT user_id) FILTER (event_date > metric_date - 7) AS wau,
        count(DISTINCT user_id) AS mau, dau / mau AS stickiness
    FROM days JOIN active ON event_date BETWEEN metric_date - 29 AND metric_date
    GROUP BY metric_date"""

USER_LIFECYCLE = f"""{cohort_ctes()},
    weekly AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM active),
    histories AS (SELECT user_id, list(week) AS history FROM weekly GROUP BY user_id)
    SELECT week AS week_start, count(*) AS active_users,
        count(*) FILTER (week = list_min(history)) AS new_users,
        count(*) FILTER (list_contains(history, week - 7)) AS retained_users,
        active_users - new_users - retained_users AS returning_users,
        count(*) FILTER (NOT list_contains(history, week + 7)) AS lapsing_users
    FROM weekly JOIN histories USING (user_id) GROUP BY week"""
