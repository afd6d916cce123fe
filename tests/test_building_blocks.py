"""Check that skew-safe operators match their naive, single-task equivalents."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    at,
    make_df,
    collect_dicts,
    from_epoch_seconds,
    collect_tuples,
)
from watchtally.functions.arrays import build_count_index, count_up_to, running_sums
from watchtally.functions.times import iso_time, utc_day
from watchtally.operators import hot_keys
from watchtally.operators.ordering import with_prefix_sum
from watchtally.operators.quantiles import exact_quantiles
from watchtally.operators.time_ranges import TimeRanges
from watchtally.operators.timeline import SLICE_MILLIS, as_of, with_previous
from watchtally.session import overriding


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows on and near time slice boundaries, a third of them sharing one hot key."""
    rng = random.Random(7)
    rows = [
        (
            row_id,
            "hot" if row_id % 3 == 0 else f"key-{rng.randrange(60)}",
            rng.randrange(-20, 20) * SLICE_MILLIS + rng.choice([-1, 0, 0, 1, 77]),
            rng.choice([None, None, row_id]),
        )
        for row_id in range(900)
    ]
    return make_df(spark, rows, "id INT, key STRING, time BIGINT, value INT")


def test_with_previous_matches_lag_across_time_slices(skewed):
    expected_previous = F.lag(F.struct("id", "value")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    actual = with_previous(skewed, ["key"], F.col("time"), ["id", "value"], ["id"])
    assert_rows_equal(actual, skewed.withColumn("previous", expected_previous))


def test_as_of_join_finds_latest_value_with_unbounded_lookback(skewed):
    marks = F.when(F.col("value").isNotNull(), F.struct("time", "value"))
    expected_mark = F.max(marks).over(Window.partitionBy("key").orderBy("time"))[
        "value"
    ]
    actual = as_of(skewed, ["key"], F.col("time"), F.col("value"))
    assert_rows_equal(
        actual, skewed.withColumn("mark", expected_mark).filter("value IS NULL")
    )


def test_group_totals_match_window_aggregates(skewed):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {"least": F.min("id").over(window), "n": F.count("*").over(window)}
    )
    aggregations = {"least": (F.min, "id"), "n": (F.sum, F.lit(1))}
    assert_rows_equal(
        hot_keys.with_group_totals(skewed, "key", "id", **aggregations), expected
    )


@pytest.mark.parametrize("limit", [0, hot_keys.MAX_BROADCAST_BYTES])
def test_salted_and_broadcast_joins_match_plain_joins(
    spark, skewed, monkeypatch, limit
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", limit)
    lookup_df = make_df(
        spark, [("hot", 1), ("key-1", 2), ("absent", 3)], "key STRING, extra INT"
    )
    assert hot_keys.is_broadcastable(lookup_df) == bool(limit)
    joined_df = hot_keys.look_up(
        skewed, lookup_df, "key", "id", hot_keys.is_broadcastable(lookup_df)
    )
    assert_rows_equal(
        joined_df.fillna(-1), skewed.join(lookup_df, "key", "left").fillna(-1)
    )
    unmatched_df = hot_keys.skew_safe_anti_join(skewed, lookup_df, ["key"], ["id"])
    assert_rows_equal(unmatched_df, skewed.join(lookup_df, "key", "left_anti"))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_previous(df, ["key"], F.col("time"), ["id"], ["id"]),
        lambda df: as_of(df, ["key"], F.col("time"), F.col("value")),
        lambda df: hot_keys.with_group_totals(df, "key", "id", n=(F.sum, "id")),
        lambda df: hot_keys.look_up(df, df.groupBy("key").count(), "key", "id"),
    ],
    ids=["with_previous", "as_of", "with_group_totals", "look_up"],
)
def test_hot_key_is_distributed_across_partitions(spark, skewed, operator):
    force_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, force_shuffle_conf):
        result = operator(skewed)
        rows = collect_dicts(result.withColumn("task", F.spark_partition_id()))
    partition_counts = Counter(row["task"] for row in rows if row["key"] == "hot")
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100)
    candidates = set(collect_tuples(hot_keys.prefilter_by_keys(df, keys_df, "id")))
    assert set(collect_tuples(keys_df)) <= candidates and len(candidates) < 550


@pytest.mark.parametrize("interpolate", [False, True])
def test_quantiles_are_exact_across_magnitudes(spark, interpolate):
    rng = random.Random(3)
    groups = {
        "single": [4.0],
        "equal": [0.0] * 10,
        "hundred": [float(n) for n in range(100)],
        "one bin": [30 + rng.random() / 1e6 for _ in range(301)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
    }
    probabilities = {"least": 0.0, "p7": 0.07, "p50": 0.5, "p99": 0.99, "most": 1.0}

    def reference_quantile(values, probability):
        if interpolate:
            return float(np.quantile(values, probability))
        return sorted(values)[
            max(math.ceil(Fraction(str(probability)) * len(values)), 1) - 1
        ]

    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, rows, "name STRING, value DOUBLE")
    assert_rows_equal(
        exact_quantiles(df, ["name"], "value", probabilities, interpolate),
        [
            {"name": n}
            | {q: reference_quantile(v, p) for q, p in probabilities.items()}
            for n, v in groups.items()
        ],
    )


def test_array_cumulative_counts_and_running_sums(spark):
    arrays_df = spark.sql("SELECT array(1, 1, 3) AS items, sequence(1, 9) AS numbers")
    counts_expr = f"transform(sequence(0, 4), at -> {count_up_to('items', build_count_index('items'), 'at')})"
    assert collect_tuples(
        arrays_df.selectExpr(counts_expr, running_sums("numbers"))
    ) == [([0, 2, 2, 3, 3], [1, 3, 6, 10, 15, 21, 28, 36, 45])]


def test_dates_and_iso_timestamps_use_utc(spark):
    times = [
        at("1969-12-31T23:59:59.999"),
        at("2024-01-01T12"),
        at("2025-03-09T02:30:00.000001"),
    ]
    df = make_df(spark, [(time,) for time in times], "t TIMESTAMP")
    expected = [(time.date(), time.isoformat()) for time in times]
    assert collect_tuples(df.select(utc_day("t"), iso_time("t"))) == expected


def test_prefix_sums_accumulate_across_range_partitions(spark):
    rows = [("hot" if n % 3 else f"cold-{n % 7}", n, n % 5) for n in range(300)]
    df = make_df(spark, rows, "name STRING, turn INT, value BIGINT")
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_tuples(with_prefix_sum(df, "value", ["turn"], within=["name"]))
    expected_sums = [
        sum(r[2] for r in rows[:index] if r[0] == name) for name, index, _ in rows
    ]
    assert actual == sorted((*row, total) for row, total in zip(rows, expected_sums))


def test_time_ranges_cover_sparse_timestamps_and_exclude_largest_gaps(spark):
    timestamps_df = make_df(
        spark,
        [(from_epoch_seconds(n**3 * 50),) for n in range(-60, 60)],
        "ts TIMESTAMP",
    )
    ranges = TimeRanges.of(timestamps_df, "ts")
    assert timestamps_df.filter(ranges.may_hold("ts")).count() == 120
    assert ranges.days() == {time.date() for (time,) in collect_tuples(timestamps_df)}
    in_gap_df = make_df(
        spark, [(from_epoch_seconds(59**3 * 50 - 3600),)], "ts TIMESTAMP"
    )
    assert in_gap_df.filter(ranges.may_hold("ts")).isEmpty()
    assert not in_gap_df.filter(ranges.widened(3600, 0).may_hold("ts")).isEmpty()
