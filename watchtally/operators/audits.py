"""Data quality audits of the raw table: completeness, late-arriving data and restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import with_shuffle_reuse
from watchtally.functions.numbers import ratio_or_zero
from watchtally.functions.times import timestamp_literal, utc_day
from watchtally.operators.activity import RETENTION_HORIZON
from watchtally.operators.hot_keys import (
    look_up,
    prefilter_by_keys,
    prefilter_duplicates,
)
from watchtally.operators.quantiles import exact_quantiles
from watchtally.operators.versions import current_events, compare_event_type_snapshots
from watchtally.schemas import EVENT_KEY
from watchtally.sources.scratch import materialize


def reconcile_receipts(raw: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per receipt, how many current events carry its id, and the earliest of them.

    0 ``matches`` mean that an acknowledged event was lost; more than 1, that its id was reused.
    """
    event_cols = ("user_id", "movie_id", "event_type", "progress_seconds")
    sort_key = F.struct("event_time", "user_id", "session_id")
    matches = (
        current_events(prefilter_by_keys(raw, receipts, "event_id"), "progress_seconds")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("matches"),
            F.min_by(F.struct(*event_cols), sort_key).alias("earliest"),
        )
    )
    return look_up(receipts, matches, "event_id", "receipt_id").select(
        "receipt_id", "event_id", F.zeroifnull("matches").alias("matches"), "earliest.*"
    )


def days_to_restate(raw: DataFrame, since: datetime) -> DataFrame:
    """Return the dates whose aggregates may be affected by rows ingested at or after ``since``.

    Flags give the reason: the rows fall on that date (``has_events``), count towards its cohort's
    retention (``has_returns``), or move a user into or out of its cohort (``cohort_moved``).
    """
    by_user = Window.partitionBy("user_id")
    activity = (
        compare_event_type_snapshots(
            raw, F.col("ingested_at") < timestamp_literal(since)
        )
        .groupBy("user_id", "event_date")
        .agg(
            F.expr("bool_or(arrived_since) AS touched"),
            F.expr("bool_or(type_then = 'VIEW_STARTED') AS started_then"),
            F.expr("bool_or(type_now = 'VIEW_STARTED') AS started_now"),
        )
        .withColumn(
            "old_cohort",
            F.expr("min(if(started_then, event_date, NULL))").over(by_user),
        )
        .withColumn(
            "new_cohort", F.expr("min(if(started_now, event_date, NULL))").over(by_user)
        )
    )
    in_retention_window = (
        f"datediff(event_date, new_cohort) BETWEEN 0 AND {RETENTION_HORIZON}"
    )
    causes_sql = f"""stack(4,
        event_date, 'has_events',
        if({in_retention_window}, new_cohort, NULL), 'has_returns',
        if(old_cohort <=> new_cohort, NULL, old_cohort), 'cohort_moved',
        if(old_cohort <=> new_cohort, NULL, new_cohort), 'cohort_moved') AS (restate_date, cause)"""
    flags = ("has_events", "has_returns", "cohort_moved")
    return (
        activity.filter("touched")
        .selectExpr(causes_sql)
        .filter("restate_date IS NOT NULL")
        .groupBy("restate_date")
        .agg(*(F.expr(f"bool_or(cause = '{flag}') AS {flag}") for flag in flags))
    )


def compare_day_end_to_current(raw: DataFrame) -> DataFrame:
    """Compare each day's metrics as of the end of that day with their current values.

    A day is ``stale`` if a job that recomputes only the current day would leave it incorrect.
    """
    snapshots = {"closing": "type_then", "settled": "type_now"}
    count_exprs = {}
    for snapshot, type_col in snapshots.items():
        count_exprs[f"{snapshot}_events"] = F.count(type_col)
        count_exprs[f"{snapshot}_dau"] = F.expr(f"bigint(count({type_col}) > 0)")
        count_exprs[f"{snapshot}_starts"] = F.expr(
            f"count_if({type_col} = 'VIEW_STARTED')"
        )
        count_exprs[f"{snapshot}_finishes"] = F.expr(
            f"count_if({type_col} = 'VIEW_FINISHED')"
        )
    diff_exprs = (
        f"closing_{m} != settled_{m}" for m in ("events", "dau", "starts", "finishes")
    )
    return (
        compare_event_type_snapshots(raw, utc_day("ingested_at") <= F.col("event_date"))
        .groupBy(F.col("event_date").alias("metric_date"), "user_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy("metric_date")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .select(
            "metric_date",
            *(
                f"{snapshot}_{metric}"
                for metric in ("events", "dau")
                for snapshot in snapshots
            ),
            *(
                ratio_or_zero(f"{snapshot}_finishes", f"{snapshot}_starts").alias(
                    f"{snapshot}_conversion"
                )
                for snapshot in snapshots
            ),
            F.expr(" OR ".join(diff_exprs)).alias("stale"),
        )
    )


def ingest_quality(raw: DataFrame) -> DataFrame:
    """Report duplicates, updates, late and future-dated rows, and delays by ingest date and device.

    Most events are stored once, so their ids need no shuffle. All rows are counted as stored, then
    only the candidate duplicates are compared to correct the counts.
    """
    keys = ["ingest_date", "device_type"]
    ingest_cols = (
        utc_day("ingested_at").alias("ingest_date"),
        "device_type",
        (utc_day("event_time") < utc_day("ingested_at")).alias("is_late"),
        F.expr("unix_millis(ingested_at) - unix_millis(event_time) AS delay"),
    )
    # Spark also applies the rank limit before the shuffle, reducing skew from replayed events.
    version_rank = F.rank().over(
        Window.partitionBy(*reversed(EVENT_KEY)).orderBy("ingested_at")
    )
    candidates = prefilter_duplicates(raw, *EVENT_KEY)
    deduped = with_shuffle_reuse(
        candidates.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    )
    first_versions = (
        deduped.withColumn("turn", version_rank)
        .filter("turn = 1")
        .select(*ingest_cols)
        .groupBy(*keys)
    )
    corrections = materialize(
        deduped.select(
            *ingest_cols, F.expr("1 - copies AS weight"), F.expr("1 AS versions")
        ).unionByName(
            first_versions.agg(F.count("*").alias("first_versions")),
            allowMissingColumns=True,
        )
    )
    # The weights of a row's copies and its correction sum to 1, so exact duplicates count once.
    stored = raw.select(*ingest_cols, F.expr("1 AS weight"), F.expr("1 AS stored"))
    weighted = stored.unionByName(corrections, allowMissingColumns=True)
    counts = weighted.groupBy(*keys).agg(
        F.expr("count(stored) AS stored_rows"),
        F.expr("count(stored) - sum(weight) AS exact_repeats"),
        F.expr("count(versions) - nvl(sum(first_versions), 0) AS later_versions"),
        F.expr("sum(if(is_late, weight, 0)) AS late_rows"),
        F.expr("sum(if(delay < 0, weight, 0)) AS future_rows"),
    )
    quantiles = {"median_delay_ms": 0.5, "p99_delay_ms": 0.99}
    return counts.join(
        exact_quantiles(weighted, keys, "delay", quantiles, weight="weight"), keys
    )
