"""The indexed set-similarity join finds the same components as an all-pairs comparison."""

import random

from tests.helpers import collect_tuples
from tests.llm.helpers import find_connected_components
from watchtally.llm.similar_sets import merge_similar_components


def test_large_clusters_match_brute_force_including_pairs_at_threshold(spark):
    rng = random.Random(3)
    sets = [set(range(36)) ^ set(rng.sample(range(90), n % 14)) for n in range(150)]
    for _ in range(150):
        sets.append(rng.choice(sets) ^ set(rng.sample(range(90), rng.randint(7, 10))))
    nodes = [rng.getrandbits(63) for _ in sets]
    leader_sets = sets[13], sets[27]
    rows = [
        (n % 2, nodes[n], len(elements), sorted(elements ^ leader_sets[n % 2]))
        for n, elements in enumerate(sets)
    ]
    schema = "leader BIGINT, node BIGINT, size INT, difference ARRAY<BIGINT>"
    members = spark.createDataFrame(rows, schema)
    empty_roots = spark.createDataFrame([], "node BIGINT, root BIGINT")

    def compute_similarity(a, b):
        return (a % 2 == b % 2) * len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    components = find_connected_components(
        len(sets), lambda *pair: compute_similarity(*pair) >= 0.8
    )
    assert components != find_connected_components(
        len(sets), lambda *pair: compute_similarity(*pair) > 0.8
    )
    expected = {
        node: min(nodes[i] for i in component)
        for node, component in zip(nodes, components)
    }
    roots = merge_similar_components(members, empty_roots, 0.8, block_rows=4)
    root_by_node = dict(collect_tuples(roots, "node", "root"))
    assert {node: root_by_node.get(node, node) for node in nodes} == expected


def test_sketch_filter_keeps_pairs_at_threshold(spark):
    differences = [[], [*range(-20, 0)], [*range(-25, -5)], [*range(-31, -11)]]
    rows = [(9, node, 25 + len(added), added) for node, added in enumerate(differences)]
    schema = "leader BIGINT, node BIGINT, size INT, difference ARRAY<BIGINT>"
    empty_roots = spark.createDataFrame([], "node BIGINT, root BIGINT")
    roots = merge_similar_components(
        spark.createDataFrame(rows, schema), empty_roots, 0.8, block_rows=3
    )
    assert collect_tuples(roots, "node", "root") == [(2, 1)]
