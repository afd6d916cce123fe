"""DuckDB reference SQL for the ``viewing`` queries, derived directly from their definitions."""

from watchtally.queries.product_sql import START_COUNT, current_events_sql

NORMALIZED_SEARCH_QUERY = (
    r"trim(regexp_replace(lower(search_query), '[ \t\n\r]+', ' ', 'g'), ' ')"
)

_PLAYBACK_KEY = "user_id, session_id, movie_id"
_PLAYBACK_EVENTS = f"""(
    FROM {current_events_sql()}
    WHERE event_type <> 'SEARCHED' AND session_id <> '' AND movie_id <> '')"""

PLAYBACK_SUMMARIES = f"""
    SELECT {_PLAYBACK_KEY}, min(event_time) AS first_time, max(event_time) AS last_time,
        first(device_type ORDER BY event_time, event_id) AS device_type, {START_COUNT} AS starts,
        count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses,
        max(progress_seconds) AS max_progress, bool_or(event_type = 'VIEW_FINISHED') AS finished,
        bool_or(event_type = 'LIKED') AS liked
    FROM {_PLAYBACK_EVENTS} GROUP BY {_PLAYBACK_KEY}"""

PLAYBACK_FUNNEL = f"""
    WITH ev AS {_PLAYBACK_EVENTS},
    starts AS (
        SELECT {_PLAYBACK_KEY}, min(event_time) AS started_at FROM ev
        WHERE event_type = 'VIEW_STARTED' GROUP BY ALL),
    finishes AS (
        SELECT {_PLAYBACK_KEY}, min(event_time) AS finished_at FROM ev JOIN starts USING ({_PLAYBACK_KEY})
        WHERE event_type = 'VIEW_FINISHED' AND event_time >= started_at GROUP BY ALL),
    likes AS (
        SELECT {_PLAYBACK_KEY}, min(event_time) AS liked_at FROM ev JOIN finishes USING ({_PLAYBACK_KEY})
        WHERE event_type = 'LIKED' AND event_time >= finished_at GROUP BY ALL)
    SELECT movie_id, count(*) AS started, count(finished_at) AS finished, count(liked_at) AS liked,
        finished / started AS finish_rate, liked / nullif(finished, 0) AS like_rate
    FROM starts LEFT JOIN finishes USING ({_PLAYBACK_KEY}) LEFT JOIN likes USING ({_PLAYBACK_KEY})
    GROUP BY movie_id"""

PAUSE_DURATIONS = f"""
    WITH followed AS (
        SELECT *, CASE WHEN lead(event_type) OVER w = 'VIEW_RESUMED'
            THEN epoch_ms(lead(event_time) OVER w) - epoch_ms(event_time) END AS millis
        FROM {_PLAYBACK_EVENTS} WHERE event_type <> 'LIKED'
        WINDOW w AS (PARTITION BY {_PLAYBACK_KEY} ORDER BY event_time, event_id))
    SELECT movie_id, device_type, count(*) AS pauses, count(millis) AS resumed,
        avg(millis) AS mean_pause_ms,
        list(millis ORDER BY millis NULLS LAST)[(count(millis) + 1) // 2] AS median_pause_ms
    FROM followed WHERE event_type = 'VIEW_PAUSED' GROUP BY movie_id, device_type"""

WATCH_TIME = f"""
    WITH followed AS (
        SELECT *, epoch_ms(event_time) AS began,
            lead(began) OVER (PARTITION BY {_PLAYBACK_KEY} ORDER BY event_time, event_id) AS ended
        FROM {current_events_sql()} WHERE starts_with(event_type, 'VIEW_') AND session_id <> ''),
    parts AS (
        SELECT *, unnest(range(epoch_ms(event_date), ended, 86400000)) AS midnight FROM followed
        WHERE event_type IN ('VIEW_STARTED', 'VIEW_RESUMED') AND ended > began)
    SELECT epoch_ms(midnight)::DATE AS watch_date, movie_id,
        sum(least(ended, midnight + 86400000) - greatest(began, midnight))::BIGINT AS watch_ms,
        count(DISTINCT (user_id, session_id)) AS playbacks, count(DISTINCT user_id) AS viewers
    FROM parts GROUP BY ALL"""

PEAK_CONCURRENCY = f"""
    WITH spans AS (
        SELECT epoch_ms(min(event_time)) AS began, epoch_ms(max(event_time)) AS ended
        FROM {_PLAYBACK_EVENTS} GROUP BY {_PLAYBACK_KEY} HAVING began < ended),
    moments AS (SELECT began AS moment, count(*) AS begun FROM spans GROUP BY began),
    counted AS (
        SELECT moment, begun, count(*) AS running
        FROM moments JOIN spans ON began <= moment AND moment < ended GROUP BY ALL)
    SELECT to_timestamp(floor(moment / 3600000) * 3600) AS hour_start, sum(begun)::BIGINT AS begun,
        max(running) AS peak,
        make_timestamptz(first(moment ORDER BY running DESC, moment) * 1000) AS peak_at
    FROM counted GROUP BY hour_start"""

TOP_SEARCHES = f"""
    SELECT search_date,
        row_number() OVER (PARTITION BY search_date ORDER BY searches DESC, phrase)::INT AS rank,
        phrase, searches, users
    FROM (
        SELECT event_date AS search_date, {NORMALIZED_SEARCH_QUERY} AS phrase, count(*) AS searches,
            count(DISTINCT user_id) AS users
        FROM {current_events_sql()} WHERE event_type = 'SEARCHED' AND phrase <> '' GROUP BY ALL)
    QUALIFY rank <= 10"""

SEARCH_TO_VIEW = f"""
    WITH ev AS {current_events_sql()},
    attributed AS (
        SELECT v.movie_id, s.search_query,
            (epoch_ms(v.event_time) - epoch_ms(s.event_time)) / 1000 AS wait
        FROM ev v JOIN ev s ON s.user_id = v.user_id
            AND epoch_ms(v.event_time) - epoch_ms(s.event_time) BETWEEN 0 AND 1800000
        WHERE v.event_type = 'VIEW_STARTED' AND s.event_type = 'SEARCHED'
        QUALIFY row_number() OVER (
            PARTITION BY v.user_id, v.session_id, v.event_time, v.event_id
            ORDER BY s.event_time DESC, s.event_id DESC, s.session_id DESC) = 1)
    SELECT {NORMALIZED_SEARCH_QUERY} AS phrase, movie_id, count(*) AS starts, avg(wait) AS mean_wait_seconds
    FROM attributed GROUP BY ALL"""

RELATED_MOVIES = f"""
    WITH seen AS (
        SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS viewers
        FROM {current_events_sql()}
        WHERE event_type = 'VIEW_STARTED' AND user_id NOT IN ('guest', '')
        GROUP BY user_id, movie_id),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS related_id, count(*) AS shared_viewers,
            count(*) / (any_value(a.viewers + b.viewers) - count(*)) AS jaccard
        FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
    SELECT movie_id,
        row_number() OVER (PARTITION BY movie_id ORDER BY shared_viewers DESC, related_id)::INT
            AS rank,
        related_id, shared_viewers, jaccard
    FROM pairs QUALIFY rank <= 10"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE members AS (
        SELECT DISTINCT user_id, session_id FROM view_events WHERE user_id NOT IN ('guest', '')),
    links AS (
        SELECT DISTINCT a.user_id AS here, b.user_id AS there
        FROM members a JOIN members b ON a.session_id = b.session_id AND a.session_id <> ''),
    reached(user_id, other) AS (
        SELECT user_id, user_id FROM members
        UNION SELECT user_id, there FROM reached JOIN links ON other = here)
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""

TRENDING_MOVIES = """
    WITH starts AS (
        SELECT DISTINCT user_id, session_id, event_time, event_id, movie_id FROM view_events
        WHERE event_type = 'VIEW_STARTED'),
    placed AS (
        SELECT movie_id, floor(epoch_ms(event_time) / 900000) - unnest(range(4)) AS slot
        FROM starts)
    SELECT to_timestamp(slot * 900) AS window_start,
        row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, movie_id)::INT AS rank,
        movie_id, count(*) AS views
    FROM placed GROUP BY slot, movie_id QUALIFY rank <= 10"""

USER_VISITS = """
    WITH marked AS (
        SELECT user_id, event_time,
            epoch_ms(event_time) - lag(epoch_ms(event_time))
                OVER (PARTITION BY user_id ORDER BY event_time) > 1800000 AS opens
        FROM (SELECT DISTINCT user_id, session_id, event_time, event_id FROM view_events)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
        FROM marked)
    SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events
    FROM numbered GROUP BY user_id, visit"""

FINISH_MATCHES = """
    SELECT s.user_id, s.session_id, s.movie_id, s.event_time AS started_at,
        min(f.event_time) AS finished_at,
        epoch_ms(min(f.event_time)) - epoch_ms(s.event_time) AS elapsed_ms
    FROM (FROM view_events WHERE event_type = 'VIEW_STARTED') s
    LEFT JOIN (FROM view_events WHERE event_type = 'VIEW_FINISHED') f
        ON s.user_id = f.user_id AND s.session_id = f.session_id AND s.movie_id = f.movie_id
        AND epoch_ms(f.event_time) BETWEEN epoch_ms(s.event_time)
            AND epoch_ms(s.event_time) + 6 * 3600000
    GROUP BY s.user_id, s.session_id, s.movie_id, s.event_time"""
