"""Near-duplicate detection with SimHash (Charikar, 2002) and a pivot-based similarity join."""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.columns import compute_once
from watchtally.llm.components import name_components, union_components
from watchtally.llm.corpus import select_rows_by_key, row_key, text_or_empty
from watchtally.llm.tiling import compare_in_tiles
from watchtally.operators.hot_keys import look_up
from watchtally.sources.scratch import materialize

HASH_SEED = 42
# Pivot fingerprints: zero, then one per pair of adjacent bits, then random ones.
LOCAL_PIVOTS = np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)
SCATTERED_PIVOTS = np.random.default_rng(0).integers(1 << 64, size=31, dtype=np.uint64)
PIVOTS = np.concatenate([np.zeros(1, np.uint64), LOCAL_PIVOTS, SCATTERED_PIVOTS])
# Local pivot groups that must match within a bucket. Higher values give more, smaller buckets.
MIN_MATCHING_GROUPS = 3


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tile_rows: int = 8192,
) -> DataFrame:
    """Find connected components of document fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, the ``fingerprint`` as a signed 64-bit integer, the
    component's minimum id as ``component_id`` and minimum fingerprint as ``root``, and the
    ``row_key``. The search is exact, so no matching pair is missed.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero, which is matched
    like any other. Duplicate rows share a component; rows that only share an id are treated
    independently. Null ids are skipped, so ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    fingerprints = materialize(docs.select("doc_id", node, row_key()))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = name_components(
        nodes, _build_edges(nodes.select("node"), max_distance, tile_rows)
    )
    return look_up(fingerprints, components, "node", "row_key").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id", "root", "row_key"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component from ``simhash_components``, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by the smallest row key.
    """
    min_id_rows = simhash_components(docs, **options).filter("doc_id <=> component_id")
    return select_rows_by_key(
        docs, min_id_rows.groupBy("root").agg(F.min("row_key").alias("row_key"))
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    Only ASCII letters are lowercased. Repeated shingles count every time, and a text with fewer
    than ``shingle_words`` words forms a single shingle.
    """

    def hash_text(encoded: bytes) -> bytes:
        words = encoded.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(hash_text(value.as_py()) for value in texts), "<i8")
        )

    return F.arrow_udf(hash_batch, "long")(text.cast("binary"))


def _build_edges(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Build enough edges to connect all distinct fingerprints within ``max_distance`` bits."""
    bucketed = _assign_bucket_keys(nodes, max_distance)
    # Most buckets have a single row, so pack them into cells that fill a quarter of a tile.
    n_cells = bucketed.count() * 4 // tile_rows + 1
    packed = bucketed.withColumn("cell", F.pmod("key", F.lit(n_cells)))
    compare = partial(_build_tile_edges, max_distance=max_distance)
    return compare_in_tiles(
        packed, F.lit(True), compare, "node LONG, other LONG", tile_rows
    )


def _assign_bucket_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Derive bucket keys from pivot distances so that near duplicates share at least one key.

    Relative to the distance to zero, flipping a bit changes the distance to only one local pivot.
    So ``max_distance`` flips change at most that many groups of these relative distances.
    """

    def relative_distance(pivot: int) -> Column:
        return F.bit_count(F.col("node").bitwiseXOR(pivot)) - F.bit_count("node")

    groups = np.array_split(
        LOCAL_PIVOTS.view(np.int64), max_distance + MIN_MATCHING_GROUPS
    )
    group_hashes = {
        f"group_{index}": F.xxhash64(
            F.lit(index), *map(relative_distance, pivots.tolist())
        )
        for index, pivots in enumerate(groups)
    }
    hashed = nodes.select(
        compute_once("node", *(col.alias(name) for name, col in group_hashes.items()))
    )
    keys = F.array(
        *(
            F.xxhash64(*subset)
            for subset in combinations(group_hashes, MIN_MATCHING_GROUPS)
        )
    )
    return hashed.select("node", F.explode(keys).alias("key"))


def _build_tile_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of the near-duplicate fingerprints that share a bucket key.

    By the triangle inequality, two fingerprints' distances to any pivot differ by at most their
    Hamming distance. The last pivot bounds a range scan, the other pivots prune its candidates, and
    the exact Hamming distance is computed only for the remaining pairs.
    """
    fingerprints, node_index = np.unique(tile["node"].to_numpy(), return_inverse=True)
    bits = fingerprints.view(np.uint64)
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS).view(np.int8)
    sort_key = (
        np.unique(tile["key"].to_numpy(), return_inverse=True)[1] * 256
        + distances[node_index, -1]
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    right = right[np.argsort(sort_key[right])]
    cursor = np.searchsorted(sort_key[right], sort_key[left] - max_distance)
    end = np.searchsorted(sort_key[right], sort_key[left] + max_distance, side="right")

    roots = np.arange(len(fingerprints))
    probes = node_index[left]
    targets = node_index[right]
    while (is_active := cursor < end).any():
        probes = probes[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        candidates = targets[cursor]
        is_new_pair = (probes < candidates) & (roots[probes] != roots[candidates])
        src = probes[is_new_pair]
        dst = candidates[is_new_pair]
        within_bounds = (
            np.abs(distances[src] - distances[dst]).max(axis=1) <= max_distance
        )
        src, dst = src[within_bounds], dst[within_bounds]
        is_match = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
        roots = union_components(roots, src[is_match], dst[is_match])
        cursor = cursor + 1
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )
