"""Tests for the union-find, tiling and array utilities shared by the operators."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_tuples
from tests.llm.helpers import (
    find_connected_components,
    make_corpus_df,
    make_edge_case_documents,
)
from watchtally.llm.batches import (
    normalize_texts,
    build_normalization_table,
    slice_by_size,
)
from watchtally.llm.components import find_roots, union_components
from watchtally.llm.corpus import select_rows_by_key, row_key
from watchtally.llm.tiling import compare_in_tiles
from watchtally.session import overriding
from watchtally.sources.scratch import materialize


def test_root_is_min_node_for_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    roots = find_roots(make_df(spark, edges * 2, "node BIGINT, other BIGINT"))
    assert collect_tuples(roots) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 300), 500)
    ]


def test_array_union_find_matches_brute_force():
    src, dst = np.random.default_rng(2).integers(80, size=(2, 60))
    edges = {frozenset(pair) for pair in zip(src, dst)}
    expected = find_connected_components(80, lambda a, b: {a, b} in edges)
    roots = union_components(
        union_components(np.arange(80), src[:30], dst[:30]), src[30:], dst[30:]
    )
    assert roots.tolist() == list(map(min, expected))


def test_tiling_compares_each_pair_once_and_splits_large_cells(spark):
    def emit_pairs(tile):
        left, right = (
            tile["node"].filter(tile[s]).to_pylist() for s in ("is_left", "is_right")
        )
        pairs = np.array([(a, b, len(tile)) for a in left for b in right], np.int64)
        return pa.table(list(pairs.reshape(-1, 3).T), ["probe", "member", "rows"])

    cells = {node: min(node // 3, 2) for node in range(90)}
    members = make_df(spark, list(cells.items()), "node BIGINT, cell BIGINT")
    schema = "probe LONG, member LONG, rows LONG"
    actual = collect_tuples(
        compare_in_tiles(
            members, F.col("node") % 2 == 0, emit_pairs, schema, tile_rows=8
        )
    )
    expected = [(a, b) for a in range(0, 90, 2) for b in cells if cells[a] == cells[b]]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(row[2] for row in actual) < 35


def test_select_rows_by_key_shuffles_each_side_once(spark, stored_plans):
    docs = materialize(make_corpus_df(spark, make_edge_case_documents()))
    keys = materialize(docs.select(row_key()))
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_tuples(
            materialize(select_rows_by_key(docs, keys))
        ) == collect_tuples(docs)
    assert stored_plans[-1].count("Exchange") == 2


def test_slice_by_size_preserves_row_boundaries_and_order():
    texts = pa.array(["a" * size for size in (3, 3, 50, 0, 3)])
    assert list(slice_by_size(texts, 8)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
    assert not list(slice_by_size(texts[:0], 8))


def test_normalize_texts_lowercases_and_ends_each_word_with_one_space():
    normalization_table = build_normalization_table(np.strings.isalpha)
    code_points, offsets = normalize_texts(
        ["", " Été, 2 X\n", "!?", "\U0010ffffa"], normalization_table
    )
    texts = ["".join(map(chr, code_points[a:b])) for a, b in pairwise(offsets)]
    assert texts == ["", "été x ", "", "a "]
