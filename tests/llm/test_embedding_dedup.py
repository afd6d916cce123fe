"""Tests that the embedding range join matches a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_tuples
from tests.llm.helpers import (
    find_connected_components,
    min_member_id,
    with_conflicting_columns,
)
from watchtally.llm.embedding_dedup import find_embedding_components


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    columns = [[row[i] for row in rows] for i in (0, 1)]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, schema=schema))
    )


def brute_force(rows, threshold):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return [value / math.hypot(*vector) for value in vector] if is_valid else []

    def is_similar(a, b):
        return (
            0 < len(unit_vecs[a]) == len(unit_vecs[b])
            and math.sumprod(unit_vecs[a], unit_vecs[b]) >= threshold
        )

    unit_vecs = [normalize(vector) for _, vector in rows]
    expected = []
    for node, component in enumerate(find_connected_components(len(rows), is_similar)):
        vec_id = rows[node][0]
        min_id = min_member_id(rows, component)
        n_links = sum(is_similar(node, other) for other in component - {node})
        expected.append(
            dict(
                enumerate(
                    (vec_id, n_links, min_id, vec_id is not None and vec_id == min_id)
                )
            )
        )
    return collect_tuples(expected)


@pytest.mark.parametrize(
    ("length", "threshold", "tile_rows"), [(4, 0.95, 24), (12, 0.7, 8192)]
)
def test_links_across_cells_and_tiles_are_counted_once(
    spark, length, threshold, tile_rows
):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(260, length))
    dense_cluster = vectors[0] + rng.normal(size=(130, length)) * 0.15
    rows = list(
        enumerate(
            np.vstack([vectors, dense_cluster, vectors[:9], 3 * vectors[:4]]).tolist()
        )
    )
    actual = find_embedding_components(
        table(spark, rows), threshold, cell_rows=25, tile_rows=tile_rows
    )
    assert collect_tuples(actual) == brute_force(rows, threshold)


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_are_handled(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [-1.0, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.3]), (22, [1.0, 0.65]), (None, [0.0, -1.0]), (None, None)]
    rows += [(23, [1e300, 0.0]), (24, [1e-300, -0.0])]
    actual = collect_tuples(find_embedding_components(table(spark, rows)))
    assert actual == brute_force(rows, 0.95)
    assert (22, 1, 20, False) in actual


def test_empty_input_returns_no_rows(spark):
    actual = find_embedding_components(table(spark, []))
    assert (
        actual.columns == ["vec_id", "n_links", "component_id", "kept"]
        and actual.isEmpty()
    )
