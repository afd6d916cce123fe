"""Line deduplication matches an all-pairs comparison and runs entirely in the JVM."""

import random
import re
from itertools import batched, combinations

import numpy as np
import xxhash

from tests.helpers import count_bytes_written, collect_tuples
from tests.llm.helpers import (
    find_connected_components,
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from watchtally.llm.line_dedup import dedup_lines, permutation_masks
from watchtally.sources.scratch import materialize


def buckets(shingles):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode("utf-16-le"), 42) for shingle in shingles
    ]
    signature = (
        np.array(hashes, np.uint64).view(np.int64)[:, None] ^ permutation_masks(40)
    ).min(0)
    return set(batched(signature, 4))


def brute_force(rows):
    """Return the line numbers to remove per document, keeping each component's first line.

    LSH banding can miss a few similar pairs, so recall is asserted here; the rest must be exact.
    """
    lines = [
        (row[0], *entry) for row in rows for entry in enumerate(row[1].split("\n"))
    ]
    sets = [
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))} for *_, line in lines
    ]
    pairs = combinations(range(len(sets)), 2)
    bands = list(map(buckets, sets))
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
    edges = {(b, a) for a, b in similar_pairs if bands[a] & bands[b]}
    assert len(edges) >= 0.995 * len(similar_pairs)
    components = find_connected_components(len(sets), lambda *pair: pair in edges)
    removed = {row[0]: [] for row in rows}
    for (doc_id, line_number, _), component in zip(lines, components):
        if (doc_id, line_number) != min(lines[i][:2] for i in component):
            removed[doc_id].append(line_number)
    return removed


def apply_random_edits(line, num_edits, rng):
    words = line.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng.random(), 1, "es")
    return " ".join(words)


def test_near_duplicate_chains_and_clusters_match_brute_force(spark, stored_plans):
    rng = random.Random(1)
    lines = [generate_text(n, 40, rng.choice(["en", "fr"])) for n in range(40)]
    for i in range(260):
        original = lines[0] if i % 2 else rng.choice(lines)
        lines.append(apply_random_edits(original, rng.randrange(4), rng))
    rng.shuffle(lines)
    rows = [make_document(n, "\n".join(lines[n::60])) for n in range(60)]

    result = materialize(dedup_lines(make_corpus_df(spark, rows), block_lines=16))
    expected = brute_force(rows)
    assert dict(collect_tuples(result, "doc_id", "removed_lines")) == expected
    for doc_id, text in collect_tuples(result, "doc_id", "text"):
        doc_lines = enumerate(lines[doc_id::60])
        assert text == "\n".join(
            line for i, line in doc_lines if i not in expected[doc_id]
        )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(stored_plans)
    )


def items(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def count_compared_pairs(spark, description):
    """Count the pairs of set differences intersected by queries with this ``description``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    queries = [
        query
        for query in items(store.executionsList())
        if query.description() == description
    ]
    for query in (
        q for q in queries if "array_intersect" in q.physicalPlanDescription()
    ):
        entries = items(store.executionMetrics(query.executionId()).toSeq())
        metrics = {entry._1(): entry._2() for entry in entries}
        for node in items(store.planGraph(query.executionId()).allNodes()):
            if "array_intersect" in node.desc():
                row_count = metrics.get(node.metrics().head().accumulatorId(), "0")
                total += int(row_count.replace(",", ""))
    return total


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(2)
    rows = [
        make_document(n, apply_random_edits(generate_text("crowd", 60), n % 9, rng))
        for n in range(900)
    ]
    spark.sparkContext.setJobDescription("crowd of lines")
    try:
        result = dedup_lines(make_corpus_df(spark, rows), block_lines=16)
        assert dict(collect_tuples(result, "doc_id", "removed_lines")) == brute_force(
            rows
        )
    finally:
        spark.sparkContext.setJobDescription(None)
    assert 0 < count_compared_pairs(spark, "crowd of lines") < 10 * len(rows)


def test_disk_writes_are_bounded_for_low_similarity_lines(spark):
    rng = random.Random(4)
    edit_counts = [1, 2, 50, 60, 70, 80]
    rows = [
        make_document(
            n, apply_random_edits(generate_text(n // 6, 500), edit_counts[n % 6], rng)
        )
        for n in range(120)
    ]
    docs = materialize(make_corpus_df(spark, rows))
    removed = {}

    def run_dedup():
        removed.update(collect_tuples(dedup_lines(docs), "doc_id", "removed_lines"))

    assert (
        0
        < count_bytes_written(spark, run_dedup)
        < 6 * sum(len(row[1].encode()) for row in rows)
    )
    assert removed == brute_force(rows)


def test_deduplicates_long_lines_with_few_distinct_shingles(spark):
    rows = [
        make_document(1, "ab " * 400),
        make_document(2, "\n".join(["ab " * 500, "cd " * 400, "ab " * 4])),
        make_document(None, "\n".join(["cd " * 300, "ef " * 400, "ef " * 400])),
    ]
    result = collect_tuples(
        dedup_lines(make_corpus_df(spark, rows)), "doc_id", "removed_lines"
    )
    assert dict(result) == {1: [], 2: [0, 2], None: [0, 2]}


def test_handles_edge_case_documents(spark):
    rows = [
        make_document(1, "ok\n\n  ok\r\n \n\nOK\n\U0001f600\n\U0001f600\n"),
        make_document(None, "ok\nmine"),
        *make_edge_case_documents(),
        make_document(950, generate_text("long", 30_000) + " and more"),
    ]
    result = collect_tuples(dedup_lines(make_corpus_df(spark, rows)))
    assert len(result) == len(rows) and (900, None, 0, []) in result
    assert [row for row in result if row[3]] == [
        (1, "ok\n\n \n\nOK\n\U0001f600\n", 9, [2, 7]),
        (950, "", 1, [0]),
        (None, "mine", 2, [0]),
    ]
    assert {row[:2] for row in result if not row[3]} == {
        row[:2] for row in make_edge_case_documents()
    }


def test_hashes_each_document_once_and_compares_each_pair_once(spark, stored_plans):
    rows = [make_document(1, "é x é\n\té x é\né x é\f\n\x01é x é")]
    docs = materialize(make_corpus_df(spark, rows))
    assert collect_tuples(dedup_lines(docs), "removed_lines") == [([1, 2],)]
    explode_plans = [plan for plan in stored_plans if "posexplode" in plan]
    assert explode_plans and all(
        plan.index("posexplode") < plan.index("xxhash64(text") for plan in explode_plans
    )
    assert max(plan.count("array_intersect") for plan in stored_plans) == 1


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_lines(make_corpus_df(spark, [])).isEmpty()
