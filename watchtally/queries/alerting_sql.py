"""DuckDB reference SQL for the ``alerting`` queries, derived directly from their definitions."""

from watchtally.queries.telemetry_sql import (
    GRID,
    LAGS,
    LAST_MS,
    SAMPLE_INCREASES,
    SERVICE_FILTER,
    T,
    instant_values_sql,
    label_sql,
    latency_percentiles_sql,
    request_ratios_sql,
)


def _states_sql(
    name: str, points_sql: str, pending_seconds: int, severity: str, summary_expr: str
) -> str:
    """Build the subquery for an alert's pending and firing states.

    ``points_sql`` must select the job, instance name, time and value wherever the alert is active.
    """
    return f"""(
        WITH points(job, instance_name, t_ms, value) AS ({points_sql}),
        numbered AS (
            SELECT *, t_ms - 5000 * row_number()
                OVER (PARTITION BY job, instance_name ORDER BY t_ms) AS run
            FROM points)
        SELECT '{name}' AS alertname, job, instance_name, t_ms, {T} AS t, value,
            min(t_ms) OVER (PARTITION BY job, instance_name, run) AS since_ms,
            to_timestamp(since_ms // 1000) AS active_since,
            if(t_ms - since_ms >= {pending_seconds * 1000}, 'firing', 'pending') AS state,
            '{severity}' AS severity, {summary_expr} AS summary
        FROM numbered)"""


_SERVICE_DOWN_SQL = _states_sql(
    "ServiceDown",
    f"SELECT DISTINCT job, instance_name, t_ms, 0 FROM {instant_values_sql('up', SERVICE_FILTER)} WHERE value = 0",
    30,
    "critical",
    "job || ' is unavailable'",
)
_HIGH_ERROR_RATE_SQL = _states_sql(
    "HighErrorRate",
    f"""SELECT '', '', t_ms, error_rate FROM {request_ratios_sql(300, "t_ms")}
        WHERE round(error_rate, 9) > 0.05""",
    60,
    "warning",
    "'High API error rate'",
)
_HIGH_LATENCY_SQL = _states_sql(
    "HighLatency",
    f"SELECT job, '', t_ms, p95 FROM {latency_percentiles_sql(300, SERVICE_FILTER)} WHERE round(p95, 9) > 1",
    60,
    "warning",
    "job || ' p95 latency is high'",
)
_CONSUMER_LAG_SQL = _states_sql(
    "KafkaConsumerLag",
    f"SELECT '', '', t_ms, sum(value) FROM {LAGS} GROUP BY t_ms HAVING sum(value) > 100",
    60,
    "warning",
    "'ClickHouse Kafka consumer is lagging'",
)

_STATE_COLUMNS = "active_since, state, severity"
SERVICE_DOWN_STATES = (
    f"SELECT job, instance_name, t, {_STATE_COLUMNS}, summary FROM {_SERVICE_DOWN_SQL}"
)
HIGH_ERROR_RATE_STATES = (
    f"SELECT t, value, {_STATE_COLUMNS} FROM {_HIGH_ERROR_RATE_SQL}"
)
HIGH_LATENCY_STATES = (
    f"SELECT job, t, value, {_STATE_COLUMNS}, summary FROM {_HIGH_LATENCY_SQL}"
)
CONSUMER_LAG_STATES = f"SELECT t, value, {_STATE_COLUMNS} FROM {_CONSUMER_LAG_SQL}"

ALERT_EPISODES = f"""
    SELECT alertname, job, instance_name, active_since,
        min(t) FILTER (state = 'firing') AS firing_since,
        if(max(t_ms) < {LAST_MS}, to_timestamp(max(t_ms) // 1000 + 5), NULL) AS resolved_at,
        severity, summary
    FROM ({_SERVICE_DOWN_SQL} UNION ALL {_HIGH_ERROR_RATE_SQL} UNION ALL {_HIGH_LATENCY_SQL} UNION ALL {_CONSUMER_LAG_SQL})
    GROUP BY alertname, job, instance_name, active_since, severity, summary"""

ALERT_IMPACT = f"""
    WITH traffic AS (
        SELECT job AS handler, {SERVICE_FILTER} AS pooled, ts, added,
            {label_sql("status")} LIKE '5__' AS failed
        FROM {SAMPLE_INCREASES} WHERE metric = 'http_requests_total')
    SELECT alertname, job, instance_name, active_since, firing_since, resolved_at,
        CASE alertname
            WHEN 'ServiceDown' THEN 'Prometheus cannot scrape ' || job || ' for 30 seconds.'
            WHEN 'HighErrorRate'
                THEN 'More than 5% of API requests have failed during the last 5 minutes.'
            WHEN 'HighLatency' THEN 'p95 latency is above 1 second for ' || job || '.'
            ELSE 'movie-events consumer lag is above 100 messages.' END AS description,
        coalesce(sum(added), 0) AS requests,
        coalesce(sum(added) FILTER (failed), 0) AS failed_requests,
        failed_requests / nullif(requests, 0) AS failed_share
    FROM (FROM ({ALERT_EPISODES}) WHERE firing_since IS NOT NULL)
    LEFT JOIN traffic ON if(job = '', pooled, job = handler)
        AND ts >= active_since AND coalesce(ts < resolved_at, true)
    GROUP BY alertname, job, instance_name, active_since, firing_since, resolved_at"""

ALERT_CHANGES = f"""
    SELECT * FROM (
        SELECT alertname, job, instance_name,
            unnest([active_since, firing_since, resolved_at]) AS t,
            unnest(['pending', 'firing', 'inactive']) AS state, severity
        FROM ({ALERT_EPISODES}))
    WHERE t IS NOT NULL"""

_INDICATOR_RESULTS = f"""(
    WITH measured AS (
        SELECT t_ms, coalesce(availability, 0) AS availability, coalesce(error_rate, 0) AS errors,
            if(job IS NULL, 0, p95) AS latency
        FROM {GRID}
        LEFT JOIN {request_ratios_sql(120, "t_ms")} USING (t_ms)
        LEFT JOIN {latency_percentiles_sql(120, "job = 'producer'")} USING (t_ms)),
    listed(name, t_ms, value, slo, failure_threshold, comparison) AS (
        SELECT 'api_availability', t_ms, availability, 0.99::DOUBLE, 0.95::DOUBLE, '>='
            FROM measured
        UNION ALL SELECT 'api_error_rate', t_ms, errors, 0.01, 0.05, '<=' FROM measured
        UNION ALL SELECT 'producer_p95_latency_seconds', t_ms, latency, 2, 3, '<=' FROM measured)
    SELECT *, if(comparison = '>=', 1, -1) AS direction,
        coalesce(direction * (round(value, 9) - failure_threshold) >= 0, false) AS passed,
        coalesce(direction * (round(value, 9) - slo) >= 0, false) AS met_slo
    FROM listed)"""

INDICATOR_HISTORY = (
    f"SELECT name, {T} AS t, value, passed, met_slo FROM {_INDICATOR_RESULTS}"
)

GATE_REPORT = f"""
    SELECT name, value, slo, failure_threshold, comparison, passed,
        bool_and(passed) OVER () AS gate_passed
    FROM {_INDICATOR_RESULTS} WHERE t_ms = {LAST_MS}"""
