"""Source mixing meets its targets, interleaves sources and is deterministic."""

import random
from collections import Counter

import pytest

from tests.helpers import make_df, collect_dicts, collect_tuples
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from watchtally.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
LONGEST = 20


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    sources = ["b", None, "B", "é", "a10", "a2", "b"]
    docs = make_corpus_df(
        spark, [make_document(1, "", source=source) for source in sources]
    )
    weights = dict(collect_tuples(assign_cyclic_weights(docs)))
    assert weights == {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}


def test_interleaves_by_weight_and_redistributes_exhausted_source_budget(spark):
    rng = random.Random(1)
    sources = ["short"] * 10 + ["hot"] * 400 + [None] * 100
    rows = [
        make_document(n, generate_text(n, rng.randint(1, LONGEST)), source=s)
        for n, s in enumerate(sources)
    ]
    weights = make_df(
        spark, [("short", 5.0), ("hot", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    plan = collect_dicts(
        plan_mix(make_corpus_df(spark, rows), weights, budget=3000).drop("row_key")
    )

    capacity = 3 * sum(len(split_words(row[1])) for row in rows[:10])
    targets = {
        "short": capacity,
        "hot": (3000 - capacity) / 3,
        None: (3000 - capacity) * 2 / 3,
    }
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    sampled_words, position = Counter(), 0
    entries = (
        (start, row["size"], row["source"])
        for row in plan
        for start in row["positions"]
    )
    for start, size, source in sorted(entries):
        assert (
            start == position
            and abs(sampled_words["hot"] - sampled_words[None] / 2) <= LONGEST
        )
        sampled_words[source] += size
        position += size
    assert 3000 - LONGEST < position <= 3000 and sampled_words["short"] == capacity
    assert sampled_words == pytest.approx(targets, abs=2 * LONGEST)
    assert all(
        r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"] for r in plan
    )

    reordered_plan = plan_mix(
        make_corpus_df(spark, rows[::-1]).repartition(3), weights, budget=3000
    )
    assert collect_tuples(reordered_plan, "doc_id", "positions") == collect_tuples(
        plan, "doc_id", "positions"
    )


def test_edge_case_documents_are_sampled_intact_unless_empty_or_unweighted(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "x y", source="muted"),
        make_document(2, "x", source="other"),
    ]
    docs = make_corpus_df(spark, rows)
    weights = make_df(
        spark,
        [("web", 1.0), (None, 1.0), ("muted", 0.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix_documents(docs, weights, budget=10**6, max_epochs=2)
    assert mixed.dtypes == docs.dtypes
    expected = Counter(
        row[:2] for row in make_edge_case_documents() * 2 if split_words(row[1])
    )
    assert Counter(collect_tuples(mixed, "doc_id", "text")) == expected


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None)]], ids=["no rows", "no words"]
)
def test_empty_corpus_yields_no_samples(spark, rows):
    docs = make_corpus_df(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    assert collect_tuples(plan, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)
