"""DuckDB reference SQL for the ``requests`` queries, derived directly from their definitions."""

_ENDPOINT_KEY = "job, http_method, endpoint"

DISTINCT_REQUESTS = """(
    SELECT DISTINCT *, coalesce(route, url_path) AS endpoint,
        CASE WHEN exception_type IS NOT NULL OR status_code IS NULL THEN 500 ELSE status_code END
            AS status,
        to_timestamp(epoch_us(ts) // 60000000 * 60) AS minute_start
    FROM request_log)"""

_ERRORS = f"""(
    SELECT *, 'http_' || status AS error_type FROM {DISTINCT_REQUESTS}
    WHERE status BETWEEN 400 AND 599
    UNION ALL SELECT *, exception_type FROM {DISTINCT_REQUESTS} WHERE exception_type IS NOT NULL)"""

_REQUESTS_WITH_BUCKET_BOUNDS = f"""(
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0',
        '10.0', '+Inf']) AS le
    FROM {DISTINCT_REQUESTS})"""
_WITHIN_BOUND = "(le = '+Inf' OR duration_seconds <= TRY_CAST(le AS DOUBLE))"

REQUEST_COUNTS = f"""
    SELECT {_ENDPOINT_KEY}, status, count(*) AS requests FROM {DISTINCT_REQUESTS} GROUP BY ALL"""

ERROR_COUNTS = f"SELECT {_ENDPOINT_KEY}, error_type, count(*) AS errors FROM {_ERRORS} GROUP BY ALL"

LATENCY_HISTOGRAM = f"""
    SELECT {_ENDPOINT_KEY}, le, count(*) FILTER {_WITHIN_BOUND} AS bucket_count,
        count(*) AS total_count, sum(duration_seconds) AS total_seconds
    FROM {_REQUESTS_WITH_BUCKET_BOUNDS} GROUP BY ALL"""

SCRAPED_SAMPLES = f"""
    WITH gains(metric, job, http_method, endpoint, detail, ts, gain) AS (
        SELECT 'http_requests_total', {_ENDPOINT_KEY}, status::TEXT, ts, 1::DOUBLE
            FROM {DISTINCT_REQUESTS}
        UNION ALL SELECT 'http_request_errors_total', {_ENDPOINT_KEY}, error_type, ts, 1 FROM {_ERRORS}
        UNION ALL SELECT 'http_request_duration_seconds_bucket', {_ENDPOINT_KEY}, le, ts,
            {_WITHIN_BOUND}::INT FROM {_REQUESTS_WITH_BUCKET_BOUNDS}
        UNION ALL SELECT 'http_request_duration_seconds_count', {_ENDPOINT_KEY}, '', ts, 1
            FROM {DISTINCT_REQUESTS}
        UNION ALL SELECT 'http_request_duration_seconds_sum', {_ENDPOINT_KEY}, '', ts, duration_seconds
            FROM {DISTINCT_REQUESTS}),
    stepped AS (SELECT * EXCLUDE (ts), (epoch_us(ts) + 4999999) // 5000000 AS step FROM gains),
    padded AS (
        FROM stepped
        UNION ALL SELECT metric, {_ENDPOINT_KEY}, detail, 0,
            unnest(generate_series(min(step), (SELECT max(step) FROM stepped)))
        FROM stepped GROUP BY metric, {_ENDPOINT_KEY}, detail)
    SELECT metric, {_ENDPOINT_KEY}, detail, to_timestamp(step * 5) AS t,
        sum(sum(gain)) OVER (PARTITION BY metric, {_ENDPOINT_KEY}, detail ORDER BY step) AS value
    FROM padded GROUP BY metric, {_ENDPOINT_KEY}, detail, step"""

ERROR_BUDGET_BURN = f"""
    WITH counted AS (
        SELECT job, minute_start, count(*) AS requests,
            count(*) FILTER (status BETWEEN 500 AND 599) AS failed
        FROM {DISTINCT_REQUESTS} GROUP BY ALL),
    paired AS (
        SELECT m.*, p.requests AS n, p.failed AS bad,
            (epoch(m.minute_start) - epoch(p.minute_start)) / 60 AS age
        FROM counted m JOIN counted p ON p.job = m.job AND p.minute_start <= m.minute_start)
    SELECT job, minute_start, requests, failed,
        sum(bad) FILTER (age < 5) / sum(n) FILTER (age < 5) / 0.01 AS burn_rate_5m,
        sum(bad) FILTER (age < 60) / sum(n) FILTER (age < 60) / 0.01 AS burn_rate_60m,
        sum(bad) / sum(n) / 0.01 AS budget_used
    FROM paired GROUP BY ALL"""

LOAD_TEST_CHECK = f"""
    SELECT if(grouping(instance) = 1, 'all', 'instance') AS scope,
        coalesce(instance, '') AS instance_name, count(*) AS requests,
        count(*) FILTER (status NOT BETWEEN 200 AND 399) AS failed,
        failed / requests AS failure_rate, quantile_cont(duration_seconds, 0.95) * 1000 AS p95_ms,
        failure_rate < 0.01 AND p95_ms < 3000 AS passed
    FROM (SELECT * RENAME (instance_name AS instance) FROM {DISTINCT_REQUESTS})
    WHERE job = 'producer' AND http_method = 'POST' AND endpoint = '/events'
    GROUP BY ROLLUP (instance) HAVING count(*) > 0"""

MINUTE_HEALTH = f"""
    SELECT job, instance_name, minute_start, count(*) AS requests,
        count(*) FILTER (status BETWEEN 400 AND 599) + count(exception_type) AS errors,
        avg((status NOT BETWEEN 500 AND 599)::INT) AS availability,
        count(*) FILTER (duration_seconds > 1) AS slow_requests,
        avg(duration_seconds) AS mean_seconds
    FROM {DISTINCT_REQUESTS} GROUP BY ALL"""
