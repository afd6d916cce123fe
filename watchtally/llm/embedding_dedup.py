"""Find near-duplicate vectors with an exact range join over the Voronoi cells of sampled pivots."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.batches import flat_items, concat_ranges
from watchtally.llm.components import name_components, union_components
from watchtally.llm.corpus import uniform_draw
from watchtally.llm.tiling import compare_in_tiles
from watchtally.operators.hot_keys import look_up
from watchtally.sources.scratch import materialize

# Tolerance that ensures floating-point error can only widen a cell boundary.
EPSILON = 1e-6
# Vectors per matrix multiplication, which bounds task memory.
STRIP_ROWS = 128


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 2048,
    max_pivots: int = 2048,
    tile_rows: int = 8192,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Exact duplicates are collapsed first. Each distinct vector is assigned to the cell of its
    nearest pivot and replicated to cells whose boundary is nearby. Cells are then joined
    independently, with large cells split into tiles. One pivot is sampled per ``cell_rows``
    vectors, up to ``max_pivots``. These settings affect only performance. Tasks return counts and
    spanning forests instead of all matching pairs.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it
    matches), ``component_id`` (the minimum id in its connected component), and ``kept`` (whether it
    has that id). An ``embedding`` that is null, empty or zero, or has a null or non-finite element,
    matches nothing. Vectors of different lengths never match. Duplicate rows match each other. Rows
    with a null id match as usual, but never provide a ``component_id`` and are not kept. Other
    columns are ignored, and empty input produces empty output.
    """
    vector = F.col("embedding")
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    digest = F.when(_is_finite_nonzero(vector), digest).alias("digest")
    hashed = embeddings.select("vec_id", vector, digest)
    unique_vectors = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    pivots = _sample_pivots(unique_vectors, cell_rows, max_pivots)
    cell_members = _assign_to_cells(
        unique_vectors, pivots, radius=math.sqrt(2 - 2 * threshold)
    )
    compare = partial(_link_tile, threshold=threshold, n_pivots=len(pivots))
    schema = "node LONG, other LONG, linked LONG"
    is_home_cell = F.expr("pivot = home")
    links = materialize(
        compare_in_tiles(cell_members, is_home_cell, compare, schema, tile_rows)
    )

    nodes = unique_vectors.select("node", "digest", "first_id", "copies").join(
        links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
    )
    components = name_components(nodes, links.select("node", "other"))
    return look_up(
        hashed.select("vec_id", "digest"), components, "digest", "vec_id"
    ).selectExpr(
        "vec_id",
        "nvl(linked, 0) + nvl(copies - 1, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
        "nvl(vec_id = nvl(component_id, vec_id), false) AS kept",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)


def _sample_pivots(
    unique_vectors: DataFrame, cell_rows: int, max_pivots: int
) -> list[np.ndarray]:
    n_vectors = max(unique_vectors.count(), 1)
    n_pivots = min(math.ceil(n_vectors / cell_rows), max_pivots)
    sampled = unique_vectors.filter(
        uniform_draw("digest") < (2 * n_pivots + 20) / n_vectors
    )
    pivot_rows = sampled.orderBy("digest").limit(n_pivots).select("embedding").collect()
    return [np.array(row.embedding, np.float64) for row in pivot_rows] or [np.ones(1)]


def _assign_to_cells(
    unique_vectors: DataFrame, pivots: list[np.ndarray], radius: float
) -> DataFrame:
    """Assign each vector to its nearest (``home``) pivot's cell and replicate it to nearby cells.

    The segment between two unit vectors in different cells crosses the hyperplane bisecting their
    pivots, so by the triangle inequality their distances to it sum to at most the distance between
    them. If they are within ``radius`` of each other, at least one is within ``radius / 2`` of the
    hyperplane and is replicated to the other's cell.
    """

    def assign_cells(vectors: pa.Array) -> pa.Array:
        values, offsets = flat_items(vectors)
        lengths = np.diff(offsets)
        assignments = [None] * len(vectors)
        for length in np.unique(lengths):
            unit_pivots = _l2_normalize(
                np.array([np.resize(pivot, length) for pivot in pivots])
            )
            sq_norms = (unit_pivots**2).sum(axis=1)
            pivot_distances = np.sqrt(
                np.maximum(
                    sq_norms[:, None] + sq_norms - 2 * unit_pivots @ unit_pivots.T, 0
                )
            )
            same_length = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length, math.ceil(len(same_length) / STRIP_ROWS)
            ):
                unit_vectors = _l2_normalize(
                    values[concat_ranges(offsets[rows], lengths[rows])].reshape(
                        -1, length
                    )
                )
                scores = unit_vectors @ unit_pivots.T - sq_norms / 2
                home_cells = scores.argmax(axis=1)
                margins = scores.max(axis=1, keepdims=True) - scores
                for row, home_cell, is_nearby in zip(
                    rows,
                    home_cells,
                    margins <= pivot_distances[home_cells] * radius / 2 + EPSILON,
                ):
                    assignments[row] = (home_cell, np.flatnonzero(is_nearby))
        return pa.array(
            assignments, pa.struct({"home": pa.int64(), "visits": pa.list_(pa.int64())})
        )

    assignments = F.arrow_udf(assign_cells, "home LONG, visits ARRAY<LONG>")(
        "embedding"
    ).alias("place")
    assigned = unique_vectors.select("node", "copies", "embedding", assignments)
    return assigned.withColumn("pivot", F.explode("place.visits")).selectExpr(
        f"bigint(size(embedding)) * {len(pivots)} + pivot AS cell",
        "node",
        "copies",
        "embedding",
        "pivot",
        "place.home",
        "if(pivot = place.home, place.visits, array()) AS visits",
    )


def _link_tile(tile: pa.Table, threshold: float, n_pivots: int) -> pa.Table:
    """Return the matching row count and tile-local root of each vector with a match in the tile."""
    columns = (
        tile[name].to_numpy()
        for name in ("node", "copies", "home", "is_left", "is_right")
    )
    nodes, copies, home_cells, is_left, is_right = columns
    vectors = _rescale_vectors(
        flat_items(tile["embedding"].combine_chunks())[0].reshape(len(tile), -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    assigned_cells, offsets = flat_items(tile["visits"].combine_chunks())
    in_cell = np.zeros((len(tile), n_pivots), bool)
    in_cell[np.repeat(np.arange(len(tile)), np.diff(offsets)), assigned_cells] = True

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    right_vectors = vectors[right_rows].T
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for start in range(0, len(left_rows), STRIP_ROWS):
        chunk = left_rows[start : start + STRIP_ROWS]
        similarities = vectors[chunk] @ right_vectors
        similarities /= np.outer(norms[chunk], norms[right_rows])
        left, right = np.divmod(
            np.flatnonzero(similarities >= threshold), max(len(right_rows), 1)
        )
        left, right = chunk[left], right_rows[right]
        # Vectors replicated to each other's cells are compared twice; count only in the lower cell.
        counted_elsewhere = (home_cells[right] < home_cells[left]) & in_cell[
            left, home_cells[right]
        ]
        keep_mask = np.where(
            home_cells[left] == home_cells[right],
            nodes[left] < nodes[right],
            ~counted_elsewhere,
        )
        left, right = left[keep_mask], right[keep_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "linked": link_counts}
    ).filter(link_counts > 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by a power of two to keep its squared norm in range."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)
