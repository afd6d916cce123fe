"""Tests that fuzzy matches of benchmark items have exact edit distances and no false positives."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_tuples
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from watchtally.llm.batches import lengths_to_offsets
from watchtally.llm.decontamination import drop_contaminated, flag_contamination
from watchtally.llm.edit_index import EditIndex, PackedTexts, infix_distance
from watchtally.operators import hot_keys

BENCHMARK_ITEMS = [
    generate_text(f"item {n}", 10 + 9 * n, lang)
    for n, lang in enumerate(["en", "fr", "es", "nl"])
]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id BIGINT, text STRING"))


def points(text):
    return np.array(list(map(ord, text)), np.uint32)


def make_texts(strings):
    return PackedTexts(
        points("".join(strings)), lengths_to_offsets(list(map(len, strings)))
    )


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev[i] + (text_char != pattern_char),
                    prev[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    assert infix_distance(points(pattern), points(text)) == min(costs)


def test_search_meets_recall_target_and_finds_all_exact_copies():
    rng = random.Random(5)
    items = [generate_text(n, rng.randint(7, 70)) for n in range(50)]
    texts = []
    for i in range(400):
        chars = list(items[i % 50])
        for _ in range(rng.randint(1, len(chars) // 10) if i >= 100 else 0):
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = rng.choice([[], ["x"], ["x", chars[pos]]])
        texts.append(
            generate_text(-i, 30)[:i] + "".join(chars) + generate_text(-i, i % 3)
        )

    matches = EditIndex(make_texts(items), 0.1, 0.95, seed=0).search(make_texts(texts))
    assert all(matches.get((i, i % 50)) == 0 for i in range(100))
    assert len(matches) - 100 >= 0.93 * 300
    for (i, item_idx), distance in matches.items():
        assert distance == infix_distance(points(items[item_idx]), points(texts[i]))
        assert item_idx == i % 50


def test_search_matches_long_item_with_missing_prefix():
    item = generate_text("very long", 3000)
    index = EditIndex(make_texts([item]), 0.1, 0.95, seed=0)
    assert index.search(make_texts([item[1500:], item[:9000]])) == {(0, 0): 1500}


def test_flags_contamination_regardless_of_case_spacing_and_block(spark):
    rows = [
        make_document(
            1, f"{generate_text(1)} {BENCHMARK_ITEMS[0].upper()}!! {generate_text(2)}"
        ),
        make_document(2, BENCHMARK_ITEMS[1].replace(" ", ",\n ") + BENCHMARK_ITEMS[2]),
        make_document(
            None,
            f"{generate_text('long', 30_000)} {BENCHMARK_ITEMS[3][:90]}zz{BENCHMARK_ITEMS[3][90:]}",
        ),
        make_document(
            4, f"{generate_text(4)} {BENCHMARK_ITEMS[3][:100]} {generate_text(5)} yes"
        ),
        make_document(5, generate_text("unnamed", 20)),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (None, generate_text("unnamed", 20)),
    ]
    items += [(7, None), (8, ""), (9, "Yes")]
    docs = make_corpus_df(spark, [*rows, rows[0], *make_edge_case_documents()])
    actual = collect_tuples(
        flag_contamination(docs, make_benchmark_df(spark, items), block_chars=400)
    )
    assert len(actual) == docs.count()
    assert sorted((row for row in actual if row[1]), key=str) == [
        (1, True, [0], 0),
        (1, True, [0], 0),
        (2, True, [1, 2], 0),
        (5, True, [], 0),
        (None, True, [3], 2),
    ]


def test_preserves_clean_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_BYTES", 0)
    docs = make_corpus_df(
        spark, [make_document(905, BENCHMARK_ITEMS[0]), *make_edge_case_documents()]
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS)))
    )
    assert collect_tuples(clean_docs) == collect_tuples(
        make_corpus_df(spark, make_edge_case_documents())
    )


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        make_corpus_df(spark, []), make_benchmark_df(spark, [(0, BENCHMARK_ITEMS[0])])
    ).isEmpty()
    actual = flag_contamination(
        make_corpus_df(spark, [make_document(1, BENCHMARK_ITEMS[0])]),
        make_benchmark_df(spark, []),
    )
    assert collect_tuples(actual) == [(1, False, [], None)]
    assert (
        EditIndex(make_texts(BENCHMARK_ITEMS), 0.1, 0.95, seed=0).search(
            make_texts(["", ""])
        )
        == {}
    )
