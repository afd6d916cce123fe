"""Product dashboard queries over the three aggregate tables."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import is_in_days
from watchtally.operators.activity import (
    METRIC_COLUMNS,
    OVERALL_DIMENSION,
    RETENTION_HORIZON,
)
from watchtally.operators.versions import latest_aggregates
from watchtally.schemas import (
    METRICS,
    SERVING_COLUMN_RENAMES,
    TOP_MOVIES,
    Section,
    parse_schema_fields,
)

HEATMAP_DAYS = 30


def retention_heatmap(
    cohorts: DataFrame, today: date, lookback_days: int = HEATMAP_DAYS
) -> DataFrame:
    """Pivot retention percentages by day number, with one row per cohort in the lookback window.

    Percentages are rounded half-even to one decimal place. Days with no returning users show 0.
    """
    percent_sql = "bround(users_returned * 1000 / cohort_size) / 10"
    return (
        cohorts.filter(F.col("cohort_date") >= today - timedelta(lookback_days))
        .groupBy("cohort_date")
        .agg(
            *(
                F.expr(
                    f"max(if(day_number = {day_number}, {percent_sql}, 0D)) AS day_{day_number}"
                )
                for day_number in range(RETENTION_HORIZON + 1)
            )
        )
    )


def lookup_metric(
    metrics: DataFrame,
    day: date,
    name: str,
    dimension: tuple[str, str] = OVERALL_DIMENSION,
) -> DataFrame:
    """Return the latest row, if any, for a full key in an analytical or serving metrics table."""
    filtered = metrics.filter(
        is_in_days("metric_date", [day]) & (F.col("metric_name") == name)
    )
    return _latest_metrics(filtered, dimension)


def lookup_metrics(
    metrics: DataFrame, dimension: tuple[str, str] = OVERALL_DIMENSION
) -> DataFrame:
    """Return each day's latest values for ``dimension``, pivoted to one column per metric."""
    return (
        _latest_metrics(metrics, dimension)
        .groupBy("metric_date")
        .agg(
            *(
                F.expr(
                    f"max(value_numeric) FILTER (WHERE metric_name = '{name}') AS {column}"
                )
                for name, column in METRIC_COLUMNS.items()
            ),
            F.max("computed_at").alias("computed_at"),
        )
    )


def _latest_metrics(metrics: DataFrame, dimension: tuple[str, str]) -> DataFrame:
    key, value = dimension
    filtered = metrics.filter(
        (F.col("dimension_key") == key) & (F.col("dimension_value") == value)
    )
    return latest_aggregates(
        filtered.withColumnsRenamed(SERVING_COLUMN_RENAMES), METRICS
    )


def dau_conversion_series(metrics: DataFrame) -> DataFrame:
    """Return each day's latest DAU and conversion percentage, ordered by date."""
    return (
        lookup_metrics(metrics.filter("metric_name IN ('DAU', 'VIEW_CONVERSION')"))
        .withColumn("conversion_percent", F.col("view_conversion") * 100)
        .select("metric_date", "dau", "conversion_percent", "computed_at")
        .orderBy("metric_date")
    )


def leaderboard(top_movies: DataFrame, day: date) -> DataFrame:
    """Return the latest stored ranking for ``day``, ordered by rank."""
    latest = latest_aggregates(
        top_movies.filter(is_in_days("metric_date", [day])), TOP_MOVIES
    )
    return latest.select("rank", "movie_id", "views").orderBy("rank")


def union_sections(tables: Mapping[Section, DataFrame]) -> DataFrame:
    """Union the three aggregate tables into a common schema, to list or compare whole stores."""

    def to_common_schema(section: Section) -> DataFrame:
        df = tables[section].withColumnsRenamed(SERVING_COLUMN_RENAMES)
        return df.selectExpr(
            f"'{section.name}' AS section",
            f"{section.day} AS row_date",
            f"string({section.item}) AS item",
            "movie_id" if section == TOP_MOVIES else "string(NULL) AS movie_id",
            f"double({section.measure}) AS amount",
            "computed_at",
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, tables))


def detect_serving_drift(
    actual: Mapping[Section, DataFrame], expected: Mapping[Section, DataFrame]
) -> DataFrame:
    """Count mismatches between the ``actual`` and ``expected`` serving rows per section and day.

    A row is ``missing`` if only in ``expected``, ``orphaned`` if only in ``actual``, and
    ``outdated`` if in both with different values. Days without mismatches are omitted.
    """

    def diff_section(section: Section) -> DataFrame:
        value_cols = parse_schema_fields(section.serving_schema).keys() - {
            *section.keys,
            "computed_at",
        }
        actual_df, expected_df = (
            tables[section]
            .withColumnsRenamed(SERVING_COLUMN_RENAMES)
            .select(*section.keys, F.struct(*sorted(value_cols)).alias(side))
            for tables, side in ((actual, "served"), (expected, "due"))
        )
        return actual_df.join(expected_df, list(section.keys), "full").selectExpr(
            f"'{section.name}' AS section",
            f"{section.day} AS row_date",
            "served IS NULL AS missing",
            "served != due AS outdated",
            "due IS NULL AS orphaned",
        )

    drift_flags = ("missing", "outdated", "orphaned")
    return (
        reduce(DataFrame.unionByName, map(diff_section, actual))
        .filter(" OR ".join(drift_flags))
        .groupBy("section", "row_date")
        .agg(*(F.count_if(flag).alias(flag) for flag in drift_flags))
    )
