"""Deduplication and upserts for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import utc_day
from watchtally.schemas import (
    RAW_EVENT,
    SHARED_USER_IDS,
    VERSION_ORDER,
    Section,
    parse_schema_fields,
)

# Spark sorts by these keys to group versions. Putting the timestamp first resolves nearly every
# comparison on the eight-byte sort prefix instead of comparing IDs, which saves about 40%.
_VERSION_GROUP_KEYS = ("event_time", "event_id", "user_id", "session_id", "event_date")


def latest_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest tuple of ``order_cols`` per key, along with any ``extra_aggs``.

    Uses an aggregation rather than a window so that partial aggregation removes duplicates
    before the shuffle, however many there are.
    """
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("latest"), *extra_aggs
    )
    return latest.select("*", "latest.*").drop("latest")


def version_order(*columns: str) -> tuple[str, ...]:
    """Return the ``VERSION_ORDER`` prefix covering ``columns``; later fields cannot affect them."""
    return VERSION_ORDER[: max(map(VERSION_ORDER.index, columns)) + 1]


def current_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each event, with its UTC ``event_date``.

    Pass the required non-key ``columns`` to prune the rest from the scan and the shuffle.
    A downstream filter on ``event_date`` still prunes the partitions of a stored table.
    """
    order_cols = version_order(*columns) if columns else VERSION_ORDER
    return latest_by(with_event_date(raw_events), _VERSION_GROUP_KEYS, order_cols)


def compacted_events(raw_events: DataFrame) -> DataFrame:
    """Whole current events, each with the number of stored ``versions`` that it replaces."""
    version_count = F.count("*").alias("versions")
    latest = latest_by(
        with_event_date(raw_events), _VERSION_GROUP_KEYS, VERSION_ORDER, version_count
    )
    return latest.select(*parse_schema_fields(RAW_EVENT), "versions")


def compare_event_type_snapshots(
    raw_events: DataFrame, in_snapshot: Column
) -> DataFrame:
    """Return each event's type among ``in_snapshot`` rows (null if absent) and its current type.

    ``arrived_since`` is true if any of the event's rows is outside the snapshot.
    """
    version = F.struct(*version_order("event_type"))
    return (
        with_event_date(raw_events)
        .groupBy(*_VERSION_GROUP_KEYS)
        .agg(
            F.max(F.when(in_snapshot, version))["event_type"].alias("type_then"),
            F.max(version)["event_type"].alias("type_now"),
            F.bool_or(~in_snapshot).alias("arrived_since"),
        )
    )


def version_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changelog for ``incoming``: ``sign`` is 1 for new versions, -1 for superseded."""
    order_cols = version_order("progress_seconds")
    version = F.struct(*order_cols)
    columns = (*_VERSION_GROUP_KEYS, *order_cols)
    all_versions = stored.select(*columns, F.lit(True).alias("is_stored")).union(
        incoming.select(*columns, F.lit(False))
    )
    return (
        all_versions.groupBy(*_VERSION_GROUP_KEYS)
        .agg(
            F.max(F.when(F.col("is_stored"), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "event_date", "user_id", "stack(2, -1, old, 1, new) AS (sign, version)"
        )
        .filter("version IS NOT NULL")
        .select("event_date", "user_id", "sign", "version.*")
    )


def with_event_date(raw_events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time``, unless the column already exists."""
    if "event_date" in raw_events.columns:
        return raw_events
    return raw_events.withColumn("event_date", utc_day("event_time"))


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Keep only events from signed-in users."""
    return events.filter(~F.col("user_id").isin(*SHARED_USER_IDS))


def latest_aggregates(stored: DataFrame, section: Section) -> DataFrame:
    """Return the most recently computed row per key from an aggregate table with multiple runs."""
    value_cols = [
        name for name in stored.columns if name not in (*section.keys, "computed_at")
    ]
    return latest_by(stored, section.keys, ("computed_at", *value_cols)).select(
        *stored.columns
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key; ``change`` is inserted, updated or kept."""
    payload = F.struct(*(name for name in target.columns if name not in keys))
    old = target.select(*keys, payload.alias("old"))
    new = updates.select(*keys, payload.alias("new"))
    merged = old.join(new, list(keys), "full").selectExpr(
        *keys,
        "coalesce(new, old) AS winner",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' "
        "ELSE 'updated' END AS change",
    )
    return merged.select(*keys, "winner.*", "change")
