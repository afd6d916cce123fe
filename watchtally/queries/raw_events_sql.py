"""DuckDB reference SQL for the ``raw_events`` queries, derived directly from their definitions."""

from watchtally.queries.product_sql import (
    CONVERSION_RATE,
    FINISH_COUNT,
    START_COUNT,
    current_events_sql,
    utc_day,
)

_RAW_COLUMNS = """event_id, user_id, movie_id, event_type, event_time, device_type, session_id,
    progress_seconds, search_query, event_date, ingested_at"""
_EVENT_KEY = "user_id, session_id, event_time, event_id"
_EVENTS_WITH_DATE = (
    f"(SELECT *, {utc_day('event_time')} AS event_date FROM view_events)"
)

CURRENT_EVENTS = f"SELECT {_RAW_COLUMNS} FROM {current_events_sql()}"

COMPACTED_EVENTS = f"""
    SELECT {_RAW_COLUMNS}, versions FROM {current_events_sql()}
    JOIN (SELECT {_EVENT_KEY}, count(*) AS versions FROM view_events GROUP BY ALL)
        USING ({_EVENT_KEY})"""

SCANNED_EVENTS = f"""{CURRENT_EVENTS}
    WHERE event_date BETWEEN '2025-04-01' AND '2025-04-07'
        AND event_type IN ('VIEW_STARTED', 'VIEW_FINISHED')"""

ERASURE_REPORT = f"""
    SELECT event_date, count(*) AS rows_before, count(*) FILTER (erased) AS rows_deleted,
        count(*) FILTER (NOT erased) AS rows_after,
        count(DISTINCT user_id) FILTER (NOT erased) AS users_after
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM erasure_requests r
            WHERE r.user_id = e.user_id AND r.event_date = e.event_date) AS erased
        FROM {_EVENTS_WITH_DATE} e)
    GROUP BY event_date"""

TRACED_RECEIPTS = f"""
    SELECT receipt_id, event_id, count(user_id) OVER (PARTITION BY receipt_id) AS matches,
        user_id, movie_id, event_type, progress_seconds
    FROM event_receipts LEFT JOIN {current_events_sql()} USING (event_id)
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY event_time, user_id, session_id) = 1"""

TIME_TO_QUERYABLE = f"""
    SELECT {utc_day("acked_at")} AS ack_date, count(*) AS receipts,
        count(*) FILTER (wait <= 60000) AS on_time, count(*) - count(wait) AS lost,
        list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_ms,
        list(wait ORDER BY wait NULLS LAST)[(count(wait) * 95 + 99) // 100] AS p95_wait_ms
    FROM (
        SELECT acked_at, epoch_ms(min(ingested_at)) - epoch_ms(acked_at) AS elapsed,
            if(elapsed < 0, 0, elapsed) AS wait
        FROM event_receipts LEFT JOIN view_events USING (event_id) GROUP BY receipt_id, acked_at)
    GROUP BY ack_date"""

_IN_BATCH = "ingested_at >= TIMESTAMPTZ '2025-04-14 00:00:00+00'"
DAYS_TO_RESTATE = f"""
    WITH batch AS (SELECT * FROM {_EVENTS_WITH_DATE} WHERE {_IN_BATCH}),
    earlier AS (
        SELECT user_id, min(event_date) AS old_day
        FROM {current_events_sql(f"(FROM view_events WHERE NOT {_IN_BATCH})")}
        WHERE event_type = 'VIEW_STARTED' GROUP BY user_id),
    later AS (
        SELECT user_id, min(event_date) AS new_day FROM {current_events_sql()}
        WHERE event_type = 'VIEW_STARTED' GROUP BY user_id),
    causes(restate_date, cause) AS (
        SELECT event_date, 'event' FROM batch
        UNION SELECT new_day, 'return' FROM batch JOIN later USING (user_id)
            WHERE event_date - new_day BETWEEN 0 AND 7
        UNION SELECT unnest([old_day, new_day]), 'move' FROM earlier FULL JOIN later USING (user_id)
            WHERE old_day IS DISTINCT FROM new_day)
    SELECT restate_date, bool_or(cause = 'event') AS has_events,
        bool_or(cause = 'return') AS has_returns, bool_or(cause = 'move') AS cohort_moved
    FROM causes WHERE restate_date IS NOT NULL GROUP BY restate_date"""

INGEST_QUALITY = f"""
    WITH once AS (SELECT *, count(*) AS copies FROM view_events GROUP BY ALL),
    described AS (
        SELECT *, {utc_day("ingested_at")} AS ingest_date,
            epoch_ms(ingested_at) - epoch_ms(event_time) AS delay,
            ingested_at > min(ingested_at) OVER (PARTITION BY {_EVENT_KEY}) AS is_later
        FROM once)
    SELECT ingest_date, device_type, sum(copies)::BIGINT AS stored_rows,
        sum(copies - 1)::BIGINT AS exact_repeats, count(*) FILTER (is_later) AS later_versions,
        count(*) FILTER ({utc_day("event_time")} < ingest_date) AS late_rows,
        count(*) FILTER (event_time > ingested_at) AS future_rows,
        list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
        list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_ms
    FROM described GROUP BY ingest_date, device_type"""


def _daily_stats_sql(source: str) -> str:
    return f"""(
        SELECT event_date AS metric_date, count(*) AS events, count(DISTINCT user_id) AS dau,
            {START_COUNT} AS starts, {FINISH_COUNT} AS finishes, {CONVERSION_RATE} AS conversion
        FROM {current_events_sql(source)} GROUP BY event_date)"""


_INGESTED_BY_DAY_END = (
    f"(FROM view_events WHERE {utc_day('ingested_at')} <= {utc_day('event_time')})"
)
DAY_END_VS_FINAL_METRICS = f"""
    SELECT metric_date, coalesce(c.events, 0) AS closing_events, s.events AS settled_events,
        coalesce(c.dau, 0) AS closing_dau, s.dau AS settled_dau,
        coalesce(c.conversion, 0) AS closing_conversion, s.conversion AS settled_conversion,
        [c.events, c.dau, c.starts, c.finishes]
            IS DISTINCT FROM [s.events, s.dau, s.starts, s.finishes] AS stale
    FROM {_daily_stats_sql("view_events")} s
    LEFT JOIN {_daily_stats_sql(_INGESTED_BY_DAY_END)} c USING (metric_date)"""
