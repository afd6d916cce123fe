"""Tests for graph operators: linked accounts, related movies and movie PageRank."""

import random

import pytest

from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_event,
    make_df,
    query_duckdb,
    collect_tuples,
    write_rows,
)
from watchtally.operators import coviewing, flow, hot_keys
from watchtally.operators.households import linked_accounts
from watchtally.operators.versions import current_events
from watchtally.queries import viewing, viewing_sql
from watchtally.queries.raw_events_sql import CURRENT_EVENTS


def test_long_chain_and_large_shared_session_each_form_one_component(spark):
    chain = [f"chain-{n:03d}" for n in range(300)]
    random.Random(2).shuffle(chain)
    sessions = [
        (user, f"link-{n + offset}")
        for n, user in enumerate(chain)
        for offset in (0, 1)
    ]
    sessions += [(f"crowd-{n:03d}", "kiosk") for n in range(200)]
    sessions += [
        ("guest", "kiosk"),
        ("guest", "link-0"),
        ("alone", ""),
        ("crowd-000", ""),
    ]
    events_df = make_df(
        spark,
        [
            make_event("2024-01-01", user, session_id=session_id)
            for user, session_id in sessions
        ],
    )
    groups = linked_accounts(events_df).groupBy("group_id", "group_size").count()
    assert collect_tuples(groups) == [
        ("alone", 1, 1),
        ("chain-000", 300, 300),
        ("crowd-000", 200, 200),
    ]


@pytest.mark.parametrize("users_per_share", [20, coviewing.USERS_PER_SHARE])
@pytest.mark.parametrize("movies_per_block", [9, coviewing.MOVIES_PER_BLOCK])
def test_related_movies_are_exact_when_one_user_views_every_movie(
    spark, tmp_path, monkeypatch, movies_per_block, users_per_share
):
    monkeypatch.setattr(coviewing, "MOVIES_PER_BLOCK", movies_per_block)
    monkeypatch.setattr(coviewing, "USERS_PER_SHARE", users_per_share)
    monkeypatch.setattr(coviewing, "BLOCKS_PER_STRIP", 3)
    rng = random.Random(4)
    views = [("crawler", n) for n in range(200)]
    views += [
        (f"u-{rng.randrange(150)}", int(200 * rng.random() ** 4)) for _ in range(900)
    ]
    rows = [make_event("2024-01-01", user, movie=f"mv-{n}") for user, n in views]
    write_rows(f"{tmp_path}/view_events.parquet", rows)
    related_df = coviewing.related_movies(coviewing.viewings(make_df(spark, rows)))
    expected = query_duckdb(tmp_path, viewing_sql.RELATED_MOVIES)
    assert_rows_equal(related_df.select(*expected[0]), expected)


def test_related_movies_match_sql_without_catalog_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", 0)
    expected = query_duckdb(awkward_dir, viewing_sql.RELATED_MOVIES)
    assert_rows_equal(viewing.related_movies(spark, awkward_dir), expected)


def test_pagerank_converges_to_stationary_distribution(spark, any_dir):
    view_starts = query_duckdb(
        any_dir,
        f"""{CURRENT_EVENTS} WHERE event_type = 'VIEW_STARTED' AND user_id NOT IN ('guest', '')
            ORDER BY event_time, event_id, session_id""",
    )
    assert_rows_equal(
        viewing.compute_movie_pagerank(spark, any_dir),
        brute_force.compute_flow_ranks(view_starts),
    )


def test_pagerank_handles_cycles_and_dangling_nodes(spark):
    histories = {"a": "xyxy", "b": "zx", "c": "zw", "d": "vv"}
    view_starts = [
        make_event(f"2024-01-0{n}", user, movie=movie)
        for user, movies in histories.items()
        for n, movie in enumerate(movies, 1)
    ]
    ranks = flow.flow_rank(current_events(make_df(spark, view_starts)))
    assert_rows_equal(ranks, brute_force.compute_flow_ranks(view_starts))
