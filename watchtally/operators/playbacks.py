"""Playback metrics. A playback is one user's events for one movie in one session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.times import DAY, HOUR, MINUTE, period_number, period_start
from watchtally.operators.quantiles import exact_quantiles
from watchtally.operators.timeline import as_of, with_previous
from watchtally.schemas import PLAYBACK_KEY, VIEW_TYPES
from watchtally.sources.scratch import materialize

FINISH_WINDOW = 6 * HOUR
FUNNEL_SLICE = 15 * MINUTE


def playback_events(events: DataFrame) -> DataFrame:
    """Return the events that belong to a playback."""
    return events.filter(
        "event_type != 'SEARCHED' AND session_id != '' AND movie_id != ''"
    )


def playback_summaries(events: DataFrame) -> DataFrame:
    """Summarize each playback's time range, first device, pauses, maximum progress and outcome."""
    return (
        playback_events(events)
        .groupBy(*PLAYBACK_KEY)
        .agg(
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
            F.expr("min_by(device_type, struct(event_time, event_id)) AS device_type"),
            F.expr("count_if(event_type = 'VIEW_STARTED') AS starts"),
            F.expr("count_if(event_type = 'VIEW_PAUSED') AS pauses"),
            F.expr("max(progress_seconds) AS max_progress"),
            F.expr("bool_or(event_type = 'VIEW_FINISHED') AS finished"),
            F.expr("bool_or(event_type = 'LIKED') AS liked"),
        )
    )


def playback_funnel(events: DataFrame) -> DataFrame:
    """Count playbacks per movie at each step of the ordered funnel: started, finished, liked.

    Each playback is pre-aggregated to one row per time bucket, keeping only the two candidate
    finish times: the bucket's earliest, and its earliest at or after the bucket's first start.
    """
    finishes_after_start = F.expr("filter(ends, e -> e >= start)")
    buckets = (
        playback_events(events)
        .filter("event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'LIKED')")
        .groupBy(
            *PLAYBACK_KEY, period_number("event_time", FUNNEL_SLICE).alias("slice")
        )
        .agg(
            F.expr(
                "min(event_time) FILTER (WHERE event_type = 'VIEW_STARTED') AS start"
            ),
            F.expr(
                "collect_set(event_time) FILTER (WHERE event_type = 'VIEW_FINISHED') AS ends"
            ),
            F.expr("max(event_time) FILTER (WHERE event_type = 'LIKED') AS last_like"),
        )
        .withColumn(
            "ends", F.array(F.array_min("ends"), F.array_min(finishes_after_start))
        )
    )
    playbacks = (
        buckets.withColumn(
            "started_at", F.min("start").over(Window.partitionBy(*PLAYBACK_KEY))
        )
        .filter("started_at IS NOT NULL")
        .groupBy(*PLAYBACK_KEY)
        .agg(
            F.expr("min(array_min(filter(ends, e -> e >= started_at))) AS finished_at"),
            F.expr("max(last_like) AS last_like"),
        )
    )
    return (
        playbacks.groupBy("movie_id")
        .agg(
            F.expr("count(*) AS started"),
            F.expr("count(finished_at) AS finished"),
            F.expr("count_if(last_like >= finished_at) AS liked"),
        )
        .withColumn("finish_rate", F.try_divide("finished", "started"))
        .withColumn("like_rate", F.try_divide("liked", "finished"))
    )


def pause_durations(events: DataFrame) -> DataFrame:
    """Compute pause and resume counts and the mean and median pause duration per movie and device.

    A pause only counts as resumed, and has a duration, if the next control event is a resume.
    """
    keys = ["movie_id", "device_type"]
    transitions = _with_next(
        playback_events(events).filter("event_type != 'LIKED'"), "device_type"
    )
    duration_sql = "if(next.event_type = 'VIEW_RESUMED', next.at - at, NULL) AS length"
    pauses = materialize(
        transitions.filter("event_type = 'VIEW_PAUSED'").selectExpr(*keys, duration_sql)
    )
    totals = pauses.groupBy(*keys).agg(
        F.count("*").alias("pauses"),
        F.count("length").alias("resumed"),
        F.avg("length").alias("mean_pause_ms"),
    )
    medians = exact_quantiles(pauses, keys, "length", {"median_pause_ms": 0.5})
    return totals.join(medians, keys, "left")


def watch_time(events: DataFrame) -> DataFrame:
    """Compute watch time in milliseconds, playback count and viewer count per day and movie.

    A watch interval runs from a start or resume to the playback's next event, with no timeout.
    Intervals with no closing event are dropped. Intervals that span midnight are split by day.
    """
    day_ms = f"{DAY * 1000}L"
    view_events = events.filter(
        F.col("event_type").isin(*VIEW_TYPES) & (F.col("session_id") != "")
    )
    return (
        _with_next(view_events)
        .filter("event_type IN ('VIEW_STARTED', 'VIEW_RESUMED') AND next.at > at")
        .selectExpr(
            "*",
            f"explode(sequence(floor(at / {day_ms}), floor((next.at - 1) / {day_ms}))) AS n",
        )
        .groupBy(
            F.expr("date_from_unix_date(int(n)) AS watch_date"), "movie_id", "user_id"
        )
        .agg(
            F.expr(
                f"sum(least(next.at, (n + 1) * {day_ms}) - greatest(at, n * {day_ms})) AS watch_ms"
            ),
            F.count_distinct("session_id").alias("playbacks"),
        )
        .groupBy("watch_date", "movie_id")
        .agg(
            F.sum("watch_ms").alias("watch_ms"),
            F.sum("playbacks").alias("playbacks"),
            F.count("*").alias("viewers"),
        )
    )


def _with_next(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Pair each event's type and epoch milliseconds (``at``) with its playback's ``next`` event."""
    timestamped = events.selectExpr(
        *PLAYBACK_KEY,
        "event_id",
        "event_type",
        *extra_cols,
        "unix_millis(event_time) AS at",
    )
    # A lag in reverse time order is equivalent to a lead.
    return with_previous(
        timestamped,
        PLAYBACK_KEY,
        -F.col("at"),
        ["event_type", "at"],
        [F.desc("event_id")],
    ).withColumnRenamed("previous", "next")


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the start count, peak concurrency and peak time for each hour with new playbacks.

    The running count is partitioned by hour. Only the hourly net changes are summed globally, to
    get the number of playbacks already active at the start of each hour.
    """
    deltas = (
        playback_events(events)
        .groupBy(*PLAYBACK_KEY)
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .filter("first < last")
        .selectExpr("stack(2, first, 1, last, -1) AS (at, change)")
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS begun"))
        .withColumn("hour_start", period_start("at", HOUR))
    )
    hour_window = Window.partitionBy("hour_start").orderBy("at")
    hourly_stats = (
        deltas.withColumn("running", F.sum("change").over(hour_window))
        .groupBy("hour_start")
        .agg(
            F.sum("begun").alias("begun"),
            F.sum("change").alias("change"),
            F.expr(
                "min(struct(-running, at, running)) FILTER (WHERE begun > 0) AS best"
            ),
        )
    )
    active_at_start = F.sum("change").over(Window.orderBy("hour_start")) - F.col(
        "change"
    )
    return (
        hourly_stats.withColumn("peak", active_at_start + F.col("best.running"))
        .filter("begun > 0")
        .selectExpr("hour_start", "begun", "peak", "best.at AS peak_at")
    )


def match_finishes(events: DataFrame, window_seconds: int = FINISH_WINDOW) -> DataFrame:
    """Match each distinct start to its playback's next finish within ``window_seconds``, if any."""
    boundary_events = (
        events.filter("event_type IN ('VIEW_STARTED', 'VIEW_FINISHED')")
        .select(*PLAYBACK_KEY, "event_type", "event_time")
        .distinct()
    )
    finish_time = F.expr("if(event_type = 'VIEW_FINISHED', event_time, NULL)")
    elapsed_ms = "unix_millis(mark) - unix_millis(event_time)"
    return as_of(
        boundary_events, PLAYBACK_KEY, -F.unix_millis("event_time"), finish_time
    ).selectExpr(
        *PLAYBACK_KEY,
        "event_time AS started_at",
        f"if({elapsed_ms} <= {window_seconds * 1000}, mark, NULL) AS finished_at",
        f"nvl2(finished_at, {elapsed_ms}, NULL) AS elapsed_ms",
    )
