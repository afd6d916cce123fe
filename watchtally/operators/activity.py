"""Daily activity, first-view cohorts and retention.

Events are aggregated in two stages. ``user_days`` has one row per user and active day, which caps
even the most active user at one row per calendar day. ``day_totals`` has a few rows per day, from
which all daily metrics and the full retention matrix are derived without a self-join.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import with_shuffle_reuse
from watchtally.functions.numbers import ratio_or_zero
from watchtally.functions.times import add_days, make_days_df, is_in_days
from watchtally.operators.hot_keys import with_group_totals

RETENTION_HORIZON = 7

# Maps each stored daily metric name to its column in `daily_figures`.
METRIC_COLUMNS = {
    "DAU": "dau",
    "AVG_FINISH_PROGRESS": "avg_finish_progress",
    "VIEW_CONVERSION": "view_conversion",
    "RETENTION_D1": "retention_d1",
    "RETENTION_D7": "retention_d7",
}
# Dimension key and value for service-wide metrics.
OVERALL_DIMENSION = ("scope", "all")

# Additive counts from which all daily metrics are derived.
COUNT_EXPRESSIONS = {
    "events": "count(*)",
    "starts": "count_if(event_type = 'VIEW_STARTED')",
    "finishes": "count_if(event_type = 'VIEW_FINISHED')",
    "finish_progress": "sum(if(event_type = 'VIEW_FINISHED', progress_seconds, 0))",
}


def user_days(events: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate events, starts, finishes and total finish progress per user and active day."""
    active_date = F.col("event_date").alias("active_date")
    return events.groupBy("user_id", active_date, *dimensions).agg(*_count_columns())


def user_days_and_movie_views(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``user_days`` and ``ranking.movie_views``, sharing one scan within the same plan."""
    # Grouping sets would be equivalent, but Spark does not reuse the shuffle that follows them.
    stacked = events.selectExpr(
        "event_date",
        "event_type",
        "progress_seconds",
        "stack(2, user_id, NULL, NULL, movie_id) AS (user_id, movie_id)",
    )
    counts = with_shuffle_reuse(
        stacked.groupBy("event_date", "user_id", "movie_id").agg(*_count_columns())
    )
    users = counts.filter("user_id IS NOT NULL").withColumnRenamed(
        "event_date", "active_date"
    )
    movies = counts.filter("movie_id != ''").withColumnRenamed(
        "event_date", "metric_date"
    )
    return users.drop("movie_id"), movies.selectExpr(
        "metric_date", "movie_id", "starts AS views"
    )


def _count_columns() -> list[Column]:
    return [
        F.expr(expression).alias(name) for name, expression in COUNT_EXPRESSIONS.items()
    ]


def count_deltas(events: DataFrame) -> DataFrame:
    """Compute daily count deltas per user and per movie from events with a ``sign`` column.

    Each output row has either a ``user_id`` or a ``movie_id``.
    """
    stacked = events.selectExpr(
        "event_date AS active_date",
        "stack(2, user_id, NULL, NULL, movie_id) AS (user_id, movie_id)",
        "bigint(sign) AS events",
        "if(event_type = 'VIEW_STARTED', sign, 0) AS starts",
        "if(event_type = 'VIEW_FINISHED', sign, 0) AS finishes",
        "if(event_type = 'VIEW_FINISHED', sign * progress_seconds, 0) AS finish_progress",
    )
    grouped = stacked.groupBy("active_date", "user_id", "movie_id")
    return grouped.agg(*(F.sum(name).alias(name) for name in COUNT_EXPRESSIONS))


def first_starts(activity: DataFrame) -> DataFrame:
    """Return the date of each user's first playback start as ``cohort_date``."""
    starts_by_user = activity.filter("starts > 0").groupBy("user_id")
    return starts_by_user.agg(F.min("active_date").alias("cohort_date"))


def retention_days(cohort_days: Collection[date]) -> set[date]:
    """Return the cohort dates and every date in their retention windows."""
    return {
        add_days(day, age)
        for day in cohort_days
        for age in range(RETENTION_HORIZON + 1)
    }


def user_days_with_first_starts(
    activity: DataFrame, cohorts: DataFrame, days: Collection[date]
) -> DataFrame:
    """Union the activity for ``days`` with placeholder rows for ``first_starts`` on other dates."""
    other_cohorts = cohorts.filter(~is_in_days("cohort_date", days))
    placeholders = other_cohorts.selectExpr(
        "user_id", "cohort_date AS active_date", "1L AS starts"
    )
    return activity.unionByName(placeholders, allowMissingColumns=True)


def with_cohort(activity: DataFrame) -> DataFrame:
    """Add ``cohort_date``, the date of the user's first start, and ``day_number`` relative to it.

    ``activity`` must cover the full history. Users who never started a playback get nulls.
    """
    first_start = F.expr("min(if(starts > 0, active_date, NULL))")
    enriched = activity.withColumn(
        "cohort_date", first_start.over(Window.partitionBy("user_id"))
    )
    return enriched.withColumn("day_number", F.datediff("active_date", "cohort_date"))


def cohort_activity(activity: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Return one row per viewer and active day from 0 to ``horizon``, with the viewer's cohort."""
    within_horizon = with_cohort(activity).filter(
        F.col("day_number").between(0, horizon)
    )
    return within_horizon.select("user_id", "cohort_date", "day_number")


def returning_users(activity: DataFrame, day_number: int) -> DataFrame:
    """Return viewers with any event exactly ``day_number`` days after their first start."""
    return (
        cohort_activity(activity, day_number)
        .filter(F.col("day_number") == day_number)
        .drop("day_number")
    )


def user_cohorts(activity: DataFrame) -> DataFrame:
    """Return each viewer's cohort, its size, and retention flags for exactly day 1 and day 7."""
    viewers = (
        with_cohort(activity)
        .filter("cohort_date IS NOT NULL")
        .groupBy("user_id", "cohort_date")
        .agg(
            F.expr("bool_or(day_number = 1) AS returned_d1"),
            F.expr("bool_or(day_number = 7) AS returned_d7"),
        )
    )
    return with_group_totals(
        viewers, "cohort_date", "user_id", cohort_size=(F.sum, F.lit(1))
    )


def day_totals(activity: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Aggregate users and counts by day and cohort age. Ages outside 0 to ``horizon`` are null."""
    cohort_age = F.expr(
        f"if(day_number BETWEEN 0 AND {horizon}, day_number, NULL) AS day_number"
    )
    return (
        with_cohort(activity)
        .groupBy("active_date", cohort_age)
        .agg(
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in COUNT_EXPRESSIONS),
        )
    )


def daily_figures(totals: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Return one row per day with its event count, cohort size and the five metrics in wide format.

    If ``days`` is given, return exactly those days, zero-filling any that have no events.
    """
    if days is not None:
        date_spine = make_days_df(totals.sparkSession, days, "active_date")
        totals = totals.unionByName(date_spine, allowMissingColumns=True)
    # Attribute each total to its activity date and, on days 1 and 7, also to its cohort date.
    attributed = totals.selectExpr(
        "*",
        "explode(if(day_number IN (1, 7), array(0, day_number), array(0))) AS days_back",
    )
    daily_sums = attributed.groupBy(
        F.expr("date_sub(active_date, days_back) AS metric_date")
    ).agg(
        *(
            F.expr(f"sum({name}) FILTER (WHERE days_back = 0) AS {name}")
            for name in COUNT_EXPRESSIONS
        ),
        F.expr("sum(users) FILTER (WHERE days_back = 0) AS users"),
        F.expr("sum(users) FILTER (WHERE day_number = 0) AS cohort_size"),
        F.expr("sum(users) FILTER (WHERE days_back = 1) AS returned_d1"),
        F.expr("sum(users) FILTER (WHERE days_back = 7) AS returned_d7"),
    )
    return daily_sums.filter(is_in_days("metric_date", days)).select(
        "metric_date",
        F.zeroifnull("events").alias("events"),
        F.zeroifnull("cohort_size").alias("cohort_size"),
        F.zeroifnull("users").alias("dau"),
        ratio_or_zero("finish_progress", "finishes").alias("avg_finish_progress"),
        ratio_or_zero("finishes", "starts").alias("view_conversion"),
        ratio_or_zero("returned_d1", "cohort_size").alias("retention_d1"),
        ratio_or_zero("returned_d7", "cohort_size").alias("retention_d7"),
    )


def daily_metrics(totals: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Unpivot the five ``daily_figures`` metrics into the long format used for storage."""
    stack_args = ", ".join(
        f"'{name}', double({column})" for name, column in METRIC_COLUMNS.items()
    )
    unpivoted = daily_figures(totals, days).selectExpr(
        "metric_date",
        f"stack({len(METRIC_COLUMNS)}, {stack_args}) AS (metric_name, value)",
    )
    dimension_key, dimension_value = map(F.lit, OVERALL_DIMENSION)
    return unpivoted.select(
        "metric_date",
        "metric_name",
        dimension_key.alias("dimension_key"),
        dimension_value.alias("dimension_value"),
        "value",
    )


def retention_cohorts(
    totals: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Compute active users and retention rate by cohort and age, omitting ages with no users."""
    retention_counts = totals.filter("day_number IS NOT NULL").selectExpr(
        "date_sub(active_date, day_number) AS cohort_date",
        "day_number",
        "users AS users_returned",
    )
    # Every cohort member is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("users_returned").over(Window.partitionBy("cohort_date"))
    return (
        retention_counts.filter(is_in_days("cohort_date", days))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "users_returned / cohort_size AS retention_rate")
    )
