"""Connected components by union-find, over an edge DataFrame or in memory within one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.session import overriding
from watchtally.sources.scratch import keeps_only_its_result, materialize

EDGES_PER_TASK = 2_000_000
# The root of a large component is a hot join key. Force skew handling even if it adds a shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with columns ``node`` and ``other``. Each iteration attaches every
    node to its smallest neighbour, compresses paths, and contracts the remaining edges to the
    roots. The number of trees at least halves every two iterations, so long chains converge quickly.
    """
    with overriding(links.sparkSession, SKEW_JOIN_CONF):
        links = materialize(_orient_edges(links, "node", "other"))
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, links.count() // EDGES_PER_TASK)
        forest = links.limit(0)
        while not links.isEmpty():
            parents = links.groupBy("node").agg(F.min("root").alias("root"))
            parents = _compress_paths(
                materialize(parents.coalesce(n_partitions)), n_partitions
            )
            forest = forest.unionByName(parents)
            contracted = _follow_parents(
                _follow_parents(links, parents, "node"), parents, "root"
            )
            links = materialize(
                _orient_edges(contracted, "node", "root").coalesce(n_partitions)
            )
        return _compress_paths(forest, n_partitions)


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


@keeps_only_its_result
def name_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    nodes_with_roots = with_roots(nodes, find_roots(links))
    component_ids = materialize(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root").drop("first_id")


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the ``roots`` array after merging the components of each (``src``, ``dst``) edge."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _orient_edges(links: DataFrame, *endpoints: str) -> DataFrame:
    oriented = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _follow_parents(df: DataFrame, forest: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its parent in ``forest``, if it has one."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("above"))
    updated = df.join(parents, column, "left").withColumn(
        column, F.coalesce("above", column)
    )
    return updated.select(*df.columns)


def _compress_paths(forest: DataFrame, n_partitions: int) -> DataFrame:
    """Point every node directly at its root. Each iteration halves all path lengths."""
    while not forest.join(
        forest.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        forest = materialize(
            _follow_parents(forest, forest, "root").coalesce(n_partitions)
        )
    return forest
