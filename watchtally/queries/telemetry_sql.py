"""DuckDB reference SQL for the ``telemetry`` queries, derived directly from their definitions.

Each sample is expanded to every evaluation time whose lookback window contains it. In the
subqueries, ``ms`` is the sample time and ``t_ms`` the evaluation time, both in epoch milliseconds.
"""

SERVICE_FILTER = "job IN ('producer', 'aggregation-service', 'export-service')"
LAST_MS = "(SELECT max(epoch_ms(ts)) // 5000 * 5000 FROM metric_samples)"
GRID = f"""(
    SELECT unnest(generate_series((min(epoch_ms(ts)) + 4999) // 5000 * 5000, {LAST_MS}, 5000))
        AS t_ms
    FROM metric_samples)"""
T = "to_timestamp(t_ms // 1000)"

_TARGET_KEY = "job, instance_name, labels"
_SERIES_KEY = f"metric, {_TARGET_KEY}"
_SAMPLES = "(SELECT DISTINCT *, epoch_ms(ts) AS ms FROM metric_samples)"


def label_sql(name: str) -> str:
    return f"coalesce(json_extract_string(labels, '$.{name}'), '')"


def _lookback_samples_sql(predicate: str, seconds: int) -> str:
    return f"""(
        SELECT *, unnest(generate_series(
            (ms + 4999) // 5000 * 5000, least(ms + {seconds * 1000}, {LAST_MS}), 5000)) AS t_ms
        FROM (
            SELECT *, lag(sample_value) OVER w AS earlier, lag(ms) OVER w AS earlier_ms
            FROM {_SAMPLES} WHERE {predicate} WINDOW w AS (PARTITION BY {_SERIES_KEY} ORDER BY ms)))"""


def instant_values_sql(metric: str, predicate: str = "true") -> str:
    """Build a subquery for each series' latest value per evaluation time."""
    return f"""(
        SELECT * FROM (
            SELECT {_TARGET_KEY}, t_ms, sample_value AS value, ts AS sample_ts
            FROM {_lookback_samples_sql(f"metric = '{metric}' AND {predicate}", 300)}
            QUALIFY ms = max(ms) OVER (PARTITION BY {_TARGET_KEY}, t_ms))
        WHERE value IS NOT NULL)"""


def counter_rates_sql(metric: str, seconds: int, predicate: str = "true") -> str:
    """Build a subquery for counter increases and rates over ``seconds`` per evaluation time."""
    sample_filter = f"metric = '{metric}' AND sample_value IS NOT NULL AND {predicate}"
    return f"""(
        SELECT {_TARGET_KEY}, t_ms, delta * (span + capped + tail) / span AS increase,
            increase / {seconds} AS rate
        FROM (
            SELECT {_TARGET_KEY}, t_ms, arg_min(sample_value, ms) AS base,
                arg_max(sample_value, ms) - base + coalesce(sum(earlier) FILTER (
                    sample_value < earlier AND earlier_ms >= t_ms - {seconds * 1000}), 0) AS delta,
                max(ms) - min(ms) AS span, count(*) - 1 AS gaps,
                min(ms) - (t_ms - {seconds * 1000}) AS lead_in, t_ms - max(ms) AS lead_out,
                if(lead_in * gaps >= 1.1 * span, span / gaps / 2, lead_in) AS head,
                if(lead_out * gaps >= 1.1 * span, span / gaps / 2, lead_out) AS tail,
                if(delta > 0 AND base >= 0, least(head, span * base / delta), head) AS capped
            FROM {_lookback_samples_sql(sample_filter, seconds)} GROUP BY {_TARGET_KEY}, t_ms HAVING count(*) > 1))"""


def _quantile_sql(quantile: float) -> str:
    bucket_filter = f"total > 0 AND reached >= {quantile} * total * (1 - 1e-9)"
    interpolated = f"coalesce(lo, 0) + (le - coalesce(lo, 0)) * ({quantile} * total - below) / step"
    return (
        f"first(if(isinf(le), lo, {interpolated}) ORDER BY le) FILTER ({bucket_filter})"
    )


def latency_percentiles_sql(seconds: int, predicate: str = "true") -> str:
    """Build a subquery for each job's latency percentiles over ``seconds`` per evaluation time."""
    return f"""(
        WITH summed AS (
            SELECT job, t_ms, TRY_CAST({label_sql("le")} AS DOUBLE) AS le, sum(rate) AS rate
            FROM {counter_rates_sql("http_request_duration_seconds_bucket", seconds, predicate)}
            WHERE le IS NOT NULL GROUP BY ALL),
        raised AS (
            SELECT *, max(rate) OVER (PARTITION BY job, t_ms ORDER BY le) AS reached FROM summed),
        ladder AS (
            SELECT *, lag(le) OVER w AS lo, lag(reached, 1, 0) OVER w AS below,
                nullif(reached - below, 0) AS step,
                max(reached) FILTER (isinf(le)) OVER (PARTITION BY job, t_ms) AS total
            FROM raised WINDOW w AS (PARTITION BY job, t_ms ORDER BY le))
        SELECT job, t_ms, {_quantile_sql(0.5)} AS p50, {_quantile_sql(0.95)} AS p95,
            {_quantile_sql(0.99)} AS p99
        FROM ladder GROUP BY job, t_ms)"""


def request_ratios_sql(seconds: int, group_keys: str) -> str:
    """Build a subquery for service throughput, availability and error rate by ``group_keys``."""
    return f"""(
        SELECT {group_keys}, throughput, available / greatest(throughput, 0.001) AS availability,
            errors / greatest(throughput, 0.001) AS error_rate
        FROM (
            SELECT {group_keys}, sum(rate) AS throughput,
                sum(rate) FILTER ({label_sql("status")} NOT LIKE '5__') AS available
            FROM {counter_rates_sql("http_requests_total", seconds, SERVICE_FILTER)} GROUP BY ALL)
        LEFT JOIN (
            SELECT {group_keys}, sum(rate) AS errors
            FROM {counter_rates_sql("http_request_errors_total", seconds, SERVICE_FILTER)} GROUP BY ALL)
            USING ({group_keys}))"""


LAGS = instant_values_sql(
    "kafka_consumergroup_lag",
    f"{label_sql('consumergroup')} = 'clickhouse-movie-events'",
)

SELECTED_SERIES = f"""
    SELECT {_TARGET_KEY}, {label_sql("endpoint")} AS endpoint, {label_sql("status")} AS status,
        count(sample_value) AS samples, min(ts) FILTER (sample_value IS NOT NULL) AS first_ts,
        max(ts) FILTER (sample_value IS NOT NULL) AS last_ts
    FROM {_SAMPLES}
    WHERE metric = 'http_requests_total' AND {SERVICE_FILTER} AND {label_sql("method")} = 'POST'
        AND NOT regexp_full_match({label_sql("status")}, '5..') AND {label_sql("error_type")} = ''
    GROUP BY ALL"""

COUNTER_INCREASE = f"""
    SELECT {_TARGET_KEY}, {T} AS t, increase, rate FROM {counter_rates_sql("http_requests_total", 60)}"""

LAST_VALUES = f"""
    SELECT {_SERIES_KEY}, max(ts) FILTER (sample_value IS NOT NULL) AS last_ts,
        arg_max(sample_value, ts) FILTER (sample_value IS NOT NULL) AS last_value,
        coalesce(max(ts) FILTER (sample_value IS NULL) > last_ts, false) AS ended
    FROM {_SAMPLES} WHERE ms >= (SELECT max(epoch_ms(ts)) - 900000 FROM metric_samples)
    GROUP BY {_SERIES_KEY} HAVING count(sample_value) > 0"""

TARGET_UP = (
    f"SELECT {_TARGET_KEY}, {T} AS t, value, sample_ts FROM {instant_values_sql('up')}"
)

LATENCY_PERCENTILES = (
    f"SELECT job, {T} AS t, p50, p95, p99 FROM {latency_percentiles_sql(60)}"
)

REQUESTS_BY_ENDPOINT_STATUS = f"""
    SELECT job, {label_sql("endpoint")} AS endpoint, {label_sql("status")} AS status, {T} AS t,
        sum(increase) AS requests
    FROM {counter_rates_sql("http_requests_total", 600)} GROUP BY ALL"""

SERVICE_DASHBOARD = f"""
    SELECT job, {T} AS t, short.throughput, short.error_rate, long.availability,
        p95 AS p95_seconds, targets_up
    FROM (SELECT unnest(['producer', 'aggregation-service', 'export-service']) AS job, t_ms
        FROM {GRID})
    LEFT JOIN {request_ratios_sql(60, "job, t_ms")} short USING (job, t_ms)
    LEFT JOIN {request_ratios_sql(300, "job, t_ms")} long USING (job, t_ms)
    LEFT JOIN {latency_percentiles_sql(60)} USING (job, t_ms)
    LEFT JOIN (SELECT job, t_ms, sum(value) AS targets_up FROM {instant_values_sql("up")} GROUP BY ALL)
        USING (job, t_ms)"""

THROUGHPUT, ERROR_RATE, AVAILABILITY = (
    f"""SELECT job, {T} AS t, {column} AS value FROM {request_ratios_sql(seconds, "job, t_ms")}
        WHERE value IS NOT NULL"""
    for column, seconds in (
        ("throughput", 60),
        ("error_rate", 60),
        ("availability", 300),
    )
)

BROKERS_ONLINE = (
    f"SELECT {_TARGET_KEY}, {T} AS t, value FROM {instant_values_sql('kafka_brokers')}"
)

CONSUMER_LAG = f"""
    SELECT {label_sql("topic")} AS topic, {T} AS t, sum(value) AS value FROM {LAGS} GROUP BY ALL"""

_DATABASE_FILTER = f"{label_sql('datname')} = 'postgres'"

CONNECTIONS_BY_STATE = f"""
    SELECT {label_sql("state")} AS state, {T} AS t, sum(value) AS value
    FROM {instant_values_sql("pg_stat_activity_count", _DATABASE_FILTER)} GROUP BY ALL"""

TRANSACTION_RATE = f"""
    SELECT {_TARGET_KEY}, {T} AS t, a.rate + b.rate AS value
    FROM {counter_rates_sql("pg_stat_database_xact_commit", 60, _DATABASE_FILTER)} a
    JOIN {counter_rates_sql("pg_stat_database_xact_rollback", 60, _DATABASE_FILTER)} b USING ({_TARGET_KEY}, t_ms)"""

CACHE_HIT_RATIO = f"""
    SELECT {_TARGET_KEY}, {T} AS t, a.value / greatest(a.value + b.value, 1) AS value
    FROM {instant_values_sql("pg_stat_database_blks_hit", _DATABASE_FILTER)} a
    JOIN {instant_values_sql("pg_stat_database_blks_read", _DATABASE_FILTER)} b USING ({_TARGET_KEY}, t_ms)"""

_LEGEND = f"concat_ws(' ', {_TARGET_KEY})"
_BROKER_PANEL = (
    f"SELECT 'brokers' AS panel, {_LEGEND} AS legend, t, value FROM ({BROKERS_ONLINE})"
)

INFRA_DASHBOARD = f"""{_BROKER_PANEL}
    UNION ALL SELECT 'consumer_lag', topic, t, value FROM ({CONSUMER_LAG})
    UNION ALL SELECT 'connections', state, t, value FROM ({CONNECTIONS_BY_STATE})
    UNION ALL SELECT 'transactions', {_LEGEND}, t, value FROM ({TRANSACTION_RATE})
    UNION ALL SELECT 'cache_hit_ratio', {_LEGEND}, t, value FROM ({CACHE_HIT_RATIO})"""

CURRENT_STATUS = f"""
    FROM ({_BROKER_PANEL} UNION ALL SELECT 'availability', job, t, value FROM ({AVAILABILITY}))
    WHERE epoch_ms(t) >= {LAST_MS} - 900000
    QUALIFY t = max(t) OVER (PARTITION BY panel, legend)"""

LIVE_DASHBOARDS = f"""
    WITH services(job, panel, legend, t, value) AS (
        SELECT job, 'throughput', job, t, value FROM ({THROUGHPUT})
        UNION ALL SELECT job, 'error_rate', job, t, value FROM ({ERROR_RATE})
        UNION ALL SELECT job, 'availability', 'availability', t, value FROM ({AVAILABILITY})
        UNION ALL SELECT job, 'latency', unnest(['p50', 'p95', 'p99']), t, unnest([p50, p95, p99])
            FROM ({LATENCY_PERCENTILES})
        UNION ALL SELECT job, 'requests', endpoint || ' ' || status, t, requests
            FROM ({REQUESTS_BY_ENDPOINT_STATUS})
        UNION ALL SELECT job, 'up', {_LEGEND}, t, value FROM ({TARGET_UP}))
    FROM (
        SELECT 'infrastructure' AS dashboard, * FROM ({INFRA_DASHBOARD})
        UNION ALL FROM services WHERE {SERVICE_FILTER})
    WHERE value IS NOT NULL AND epoch_ms(t) >= {LAST_MS} - 900000
    QUALIFY panel NOT IN ('availability', 'brokers')
        OR t = max(t) OVER (PARTITION BY dashboard, panel, legend)"""

_SAMPLES_WITH_PREVIOUS = f"""(
    SELECT *, lag(sample_value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY ms) AS earlier
    FROM {_SAMPLES} WHERE sample_value IS NOT NULL)"""

SAMPLE_INCREASES = f"""(
    SELECT *, CASE WHEN earlier IS NULL THEN 0 WHEN sample_value < earlier THEN sample_value
        ELSE sample_value - earlier END AS added
    FROM {_SAMPLES_WITH_PREVIOUS})"""

INSTANCE_HEALTH = f"""
    WITH scraped AS (
        SELECT job, instance_name, ms, bool_or(sample_value = 0) AS failed
        FROM {_SAMPLES_WITH_PREVIOUS} WHERE metric = 'up' GROUP BY ALL),
    ordered AS (
        SELECT *, ms - lag(ms) OVER w AS gap, count(*) FILTER (NOT failed) OVER w AS good_so_far
        FROM scraped WINDOW w AS (PARTITION BY job, instance_name ORDER BY ms)),
    measured AS (
        SELECT *, count(*) FILTER (failed) OVER (PARTITION BY job, instance_name, good_so_far)
            AS outage
        FROM ordered),
    drops AS (
        SELECT job, instance_name, count(DISTINCT ms) AS resets FROM {_SAMPLES_WITH_PREVIOUS}
        WHERE metric IN ('http_requests_total', 'pg_stat_database_xact_commit')
            AND sample_value < earlier
        GROUP BY ALL)
    SELECT job, instance_name, count(*) AS scrapes, avg((NOT failed)::INT) AS up_share,
        count(DISTINCT good_so_far) FILTER (failed) AS outages,
        max(outage) AS longest_outage_scrapes, max(gap) AS longest_gap_ms,
        coalesce(max(resets), 0) AS resets
    FROM measured LEFT JOIN drops USING (job, instance_name) GROUP BY job, instance_name"""

DOWNSAMPLED_SERIES = f"""
    SELECT {_SERIES_KEY}, to_timestamp(ms // 300000 * 300) AS block_start, count(*) AS samples,
        min(sample_value) AS min_value, max(sample_value) AS max_value,
        avg(sample_value) AS avg_value, arg_max(sample_value, ms) AS last_value,
        sum(added) FILTER (starts_with(metric, 'http_') OR starts_with(metric, 'pg_stat_database_'))
            AS growth
    FROM {SAMPLE_INCREASES} GROUP BY ALL"""

LABEL_CARDINALITY = f"""
    WITH known AS (SELECT DISTINCT {_SERIES_KEY} FROM metric_samples),
    entries(metric, label_name, value) AS (
        SELECT metric, name, json_extract_string(labels, '$."' || name || '"')
        FROM (SELECT *, unnest(json_keys(labels)) AS name FROM known)
        WHERE name NOT IN ('job', 'instance')
        UNION ALL SELECT metric, 'job', job FROM known
        UNION ALL SELECT metric, 'instance', instance_name FROM known)
    SELECT metric, label_name, sum(holders)::BIGINT AS series, count(*) AS distinct_values,
        first(value ORDER BY holders DESC, value) AS top_value, max(holders) AS top_series
    FROM (SELECT *, count(*) AS holders FROM entries GROUP BY ALL) GROUP BY metric, label_name"""
