"""Active-user metrics by device, rolling window and weekly lifecycle stage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.numbers import ratio_or_zero
from watchtally.operators.activity import COUNT_EXPRESSIONS, user_days
from watchtally.operators.versions import with_event_date

# The length in days of each active-user window.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Count distinct users per day.

    ``raw`` needs no deduplication because all versions of an event share the same user and date.
    """
    by_date = with_event_date(raw).groupBy(F.col("event_date").alias("metric_date"))
    return by_date.agg(F.count_distinct("user_id").alias("dau"))


def metrics_by_device(events: DataFrame) -> DataFrame:
    """Aggregate events, users, conversion and finish progress by day and device.

    Subtotal rows are labelled ``all``.
    """
    return (
        user_days(events, "device_type")
        .cube("active_date", "device_type")
        .agg(
            F.count_distinct("user_id").alias("users"),
            *(F.sum(c).alias(c) for c in COUNT_EXPRESSIONS),
        )
        .select(
            F.expr("nvl(string(active_date), 'all') AS period"),
            F.expr("nvl(device_type, 'all') AS device"),
            "events",
            "users",
            ratio_or_zero("finishes", "starts").alias("view_conversion"),
            ratio_or_zero("finish_progress", "finishes").alias("avg_finish_progress"),
        )
    )


def rolling_active_users(raw: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users and ``stickiness`` (DAU / MAU) per day.

    Each active day is carried forward until the user's next one, so no user is counted twice on
    any date. Only counts aggregated by day and gap are exploded over the window, not user rows.
    """
    max_days = max(ACTIVE_WINDOWS.values())
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    return (
        with_event_date(raw)
        .select("user_id", "event_date")
        .distinct()
        .withColumn(
            "gap", F.least(F.datediff(next_active_date, "event_date"), F.lit(max_days))
        )
        .groupBy("event_date", "gap")
        .agg(F.count("*").alias("users"))
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS age")
        .groupBy(F.date_add("event_date", "age").alias("metric_date"))
        .agg(
            *(
                F.expr(f"sum(users) FILTER (WHERE age < {days}) AS {name}")
                for name, days in ACTIVE_WINDOWS.items()
            )
        )
        .filter("dau IS NOT NULL")
        .selectExpr("*", "dau / mau AS stickiness")
    )


def user_lifecycle(raw: DataFrame) -> DataFrame:
    """Count weekly active, new, retained, returning and lapsing (inactive next week) users."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    return (
        with_event_date(raw)
        .selectExpr(
            "user_id", "date_sub(event_date, weekday(event_date)) AS week_start"
        )
        .distinct()
        .select(
            "week_start",
            F.datediff("week_start", F.lag("week_start").over(user_window)).alias(
                "days_since"
            ),
            F.datediff(F.lead("week_start").over(user_window), "week_start").alias(
                "days_until"
            ),
        )
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(days_since IS NULL) AS new_users"),
            F.expr("count_if(days_since = 7) AS retained_users"),
            F.expr("count_if(days_since > 7) AS returning_users"),
            F.expr("count_if(days_until IS DISTINCT FROM 7) AS lapsing_users"),
        )
    )
