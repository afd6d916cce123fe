"""SimHash fingerprints and connected components match a reference implementation."""

import random

import pytest
import xxhash

from tests.helpers import make_df, collect_tuples
from tests.llm.helpers import (
    find_connected_components,
    make_corpus_df,
    make_document,
    min_member_id,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from watchtally.llm import simhash


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        {
            "doc_id": row[0],
            "fingerprint": fingerprint,
            "component_id": min_member_id(rows, component),
        }
        for row, fingerprint, component in zip(rows, fingerprints, components)
    ]


def test_components_match_brute_force(spark):
    rows = [
        make_document(n, f"{generate_text(n % 4, 900)} {generate_text(n, n // 4)}")
        for n in range(48)
    ]
    rows += [
        make_document(50, "One two"),
        make_document(51, "one\tTWO"),
        make_document(52, "a b c d"),
    ]
    rows += make_edge_case_documents()
    result = (
        simhash.simhash_components(make_corpus_df(spark, rows))
        .drop("root", "row_key")
        .collect()
    )
    unsigned = [
        row.asDict() | {"fingerprint": row.fingerprint % 2**64} for row in result
    ]
    assert collect_tuples(unsigned) == collect_tuples(brute_force(rows))
    assert len({row.component_id for row in result}) < len(
        {row.fingerprint for row in result}
    )


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(2, 64), (3, 8192)])
def test_pivot_partitioning_preserves_components_in_dense_clusters(
    spark, max_distance, tile_rows
):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for i in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            (fingerprints[0] if i % 2 else rng.choice(fingerprints)) ^ flip_mask
        )
    nodes = sorted({fingerprint - 2**63 for fingerprint in fingerprints})
    edges_df = simhash._build_edges(
        make_df(spark, zip(nodes), "node BIGINT"), max_distance, tile_rows
    )
    edges = set(map(frozenset, collect_tuples(edges_df)))

    def is_near_duplicate(a, b):
        return ((nodes[a] ^ nodes[b]) % 2**64).bit_count() <= max_distance

    components = find_connected_components(
        len(nodes), lambda a, b: {nodes[a], nodes[b]} in edges
    )
    assert components == find_connected_components(len(nodes), is_near_duplicate)


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    rows = [
        make_document(2, generate_text(1)),
        make_document(1, generate_text(1).upper()),
        *make_edge_case_documents(),
    ]
    docs = make_corpus_df(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_tuples(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (900,),
        (903,),
        (904,),
        (905,),
        (905,),
    ]


def test_empty_corpus_returns_no_components(spark):
    assert simhash.simhash_components(make_corpus_df(spark, [])).isEmpty()
