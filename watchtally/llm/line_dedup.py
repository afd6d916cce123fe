"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions."""

import random
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.columns import compute_once
from watchtally.llm.components import SKEW_JOIN_CONF, find_roots, with_roots
from watchtally.llm.similar_sets import (
    UNCOMPRESSED_WRITE_OPTIONS,
    SetAccessor,
    is_similar,
    merge_similar_components,
    sketch_differences,
)
from watchtally.operators.hot_keys import is_broadcastable, prefilter_by_keys
from watchtally.session import overriding
from watchtally.sources.scratch import keeps_only_its_result, materialize

# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Must be a power of two. Lower values produce more rows; higher values compile to slower code.
SHINGLES_PER_ROW = 8
# Expected shingles per hash range of a line. Lower values skip more work but leave more ranges empty.
SHINGLES_PER_RANGE = 7


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 8,
    num_bands: int = 10,
    rows_per_band: int = 4,
    block_lines: int = 128,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence by ``doc_id`` and then position.

    Text is split on line feeds, and lines are trimmed for comparison. Two lines match if they share
    a MinHash band and the Jaccard similarity of their full character shingle sets is at least
    ``threshold``. Matches are grouped into connected components. The default bands give over 99%
    recall at similarity 0.8, and more above it. Lines and shingles are identified by 64-bit hashes.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, and
    the zero-based ``removed_lines``. Blank lines are always kept, null text stays null with zero
    lines, and lines shorter than a shingle match only exact duplicates. There is no length limit.
    Rows with the same id and text are treated as one document and get the same result. Other ties
    on id are broken by a hash of the text, and null ids sort last. Other columns are ignored.
    Empty input produces empty output.
    """

    @keeps_only_its_result
    def find_removals(docs: DataFrame) -> DataFrame:
        signatures = _distinct_lines(docs, shingle_size, num_bands, rows_per_band)
        groups = materialize(_find_candidate_groups(signatures))
        candidate_lines = materialize(_find_candidate_lines(docs, signatures, groups))
        comparisons = _compare_with_leaders(
            groups, candidate_lines, shingle_size, threshold
        )
        comparisons = materialize(
            sketch_differences(comparisons), **UNCOMPRESSED_WRITE_OPTIONS
        )
        roots = find_roots(
            comparisons.filter("similar").selectExpr("node", "leader AS other")
        )
        accessor = _shingle_sets(candidate_lines, shingle_size, threshold)
        roots = merge_similar_components(
            comparisons, roots, threshold, block_lines, accessor
        )
        return _find_lines_to_remove(with_roots(candidate_lines.drop("line"), roots))

    with overriding(docs.sparkSession, SHUFFLE_CLEANUP_CONF | SKEW_JOIN_CONF):
        return _remove_lines(docs, find_removals(docs))


def permutation_masks(count: int) -> list[int]:
    """Return one XOR mask per MinHash value, each a random permutation of the shingle hashes."""
    rng = random.Random(0)
    return [rng.getrandbits(64) - (1 << 63) for _ in range(count)]


def _document_key() -> Column:
    text_hash = F.xxhash64("text").alias("content")
    return F.struct(F.isnull("doc_id").alias("last"), "doc_id", text_hash).alias(
        "document"
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its hash (``node``) and position (``place``)."""
    # Compute the key first; in the same select as the explode it would be rehashed for every line.
    keyed = docs.select(_document_key(), "text")
    exploded = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    # Trimming scans the whole line, so skip it when neither end is whitespace.
    is_trimmed = F.expr("ascii(line) > 32 AND substring(binary(line), -1) > X'20'")
    line = F.when(is_trimmed, F.col("line")).otherwise(
        F.btrim("line", F.lit(" \t\r\v\f"))
    )
    position = F.struct("document", "number").alias("place")
    trimmed = exploded.select(compute_once(position, line.alias("line")))
    return trimmed.filter("line != ''").withColumn("node", F.xxhash64("line"))


def _distinct_lines(
    docs: DataFrame, shingle_size: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each distinct line's count (``copies``), one position hash, and LSH bucket per band.

    The few lines left without buckets by an empty hash range are reread and hashed as one range.
    """
    lsh_params = shingle_size, num_bands, rows_per_band
    signatures = materialize(
        _compute_line_signatures(_explode_lines(docs), *lsh_params, range_bits=6),
        **UNCOMPRESSED_WRITE_OPTIONS,
    )
    incomplete = materialize(signatures.filter("buckets IS NULL").drop("buckets"))
    keyed = docs.selectExpr("doc_id", "text", "xxhash64(doc_id) AS holder")
    retry_docs = prefilter_by_keys(keyed, incomplete, "holder")
    recomputed = _compute_line_signatures(
        prefilter_by_keys(_explode_lines(retry_docs), incomplete, "node"),
        *lsh_params,
        range_bits=0,
    )
    backfilled = materialize(
        incomplete.join(recomputed.select("node", "buckets"), "node"),
        **UNCOMPRESSED_WRITE_OPTIONS,
    )
    return (
        signatures.filter("buckets IS NOT NULL").unionByName(backfilled).drop("holder")
    )


def _compute_line_signatures(
    lines: DataFrame,
    shingle_size: int,
    num_bands: int,
    rows_per_band: int,
    range_bits: int,
) -> DataFrame:
    """Compute each distinct line's ``copies``, LSH ``buckets``, and one position and document hash.

    Spark interprets lambdas, so signatures are computed by aggregating rows of unrolled hashes,
    which supports code generation. UTF-16 encoding makes each shingle a constant-time slice.

    Hashes are split into ranges by their leading bits, up to ``range_bits`` (at most 6) for long
    lines. Each mask sorts one range first, so rows with no hash in that range are skipped. If the
    entire line has none, its buckets are null.
    """
    shingle_bytes = 2 * shingle_size
    # The offset's bits are zero in ``start``, so OR adds it without an overflow check.
    start_exprs = [f"(start | {2 * i})" for i in range(SHINGLES_PER_ROW)]
    hash_exprs = {
        f"hash_{i}": f"xxhash64(substring(data, if({pos} < last, {pos}, last), {shingle_bytes}))"
        for i, pos in enumerate(start_exprs)
    }
    bits_expr = (
        f"least(int(log2(greatest(last / {2 * SHINGLES_PER_RANGE}, 1))), {range_bits})"
    )
    # ``occupied`` is a bitmap with one bit per 1/64 of the hash space; a range is a ``run`` of bits.
    range_exprs = (
        f"shiftleft(run, int(shiftrightunsigned({name}, 58)) & aligned)"
        for name in hash_exprs
    )
    line_cols = "node", "witness", "holder"
    hashed = (
        lines.selectExpr(
            "node",
            "xxhash64(place) AS witness",
            "xxhash64(place.document.doc_id) AS holder",
            "encode(line, 'UTF-16LE') AS data",
        )
        .selectExpr("*", f"greatest(length(data) - {shingle_bytes - 1}, 1) AS last")
        .selectExpr("*", f"shiftright(64, {bits_expr}) AS span")
        .selectExpr(
            "*", "shiftrightunsigned(-1L, 64 - span) AS run", "-span AS aligned"
        )
        .selectExpr("*", f"explode(sequence(1, last, {2 * SHINGLES_PER_ROW})) AS start")
        .selectExpr("*", *(f"{hash_exprs[name]} AS {name}" for name in hash_exprs))
        .selectExpr(
            *line_cols, "start", *hash_exprs, f"{' | '.join(range_exprs)} AS occupied"
        )
    )
    minhash_exprs = {
        f"least_{i}": f"min(least({', '.join(f'{name} ^ {mask}L' for name in hash_exprs)}))"
        f" FILTER (WHERE (occupied & shiftleft(1L, {(mask >> 58) + 32})) != 0)"
        for i, mask in enumerate(permutation_masks(num_bands * rows_per_band))
    }
    signatures = hashed.groupBy("node").agg(
        F.expr("count_if(start = 1) AS copies"),
        F.expr("min(witness) AS witness"),
        F.expr("min(holder) AS holder"),
        *(F.expr(sql).alias(name) for name, sql in minhash_exprs.items()),
    )
    bands = enumerate(batched(minhash_exprs, rows_per_band))
    buckets = F.struct(*(F.xxhash64(*band).alias(f"band_{i}") for i, band in bands))
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in minhash_exprs))
    return signatures.select(
        *line_cols, "copies", F.when(is_complete, buckets).alias("buckets")
    )


def _shingle_hashes(line: Column, size: int) -> Column:
    """Hash a line's shingles, including duplicates, by slicing its UTF-32 encoding.

    The bytes are bound to a lambda variable because each column reference would copy them.
    """

    def hash_shingles(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data) - 4 * size + 1, F.lit(1)), F.lit(4)
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(data, start, 4 * size))
        )

    return F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]


def _find_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Pair each ``node`` in a shared bucket with the bucket's most frequent line (``leader``)."""
    entries = signatures.select(
        "node", "copies", F.explode(F.array("buckets.*")).alias("bucket")
    )
    collisions = materialize(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(prefilter_by_keys(entries, collisions, "bucket"))
    leader = F.max_by("node", F.struct("copies", "node")).alias("leader")
    pairs = members.join(materialize(members.groupBy("bucket").agg(leader)), "bucket")
    return pairs.filter("node != leader").select("leader", "node").distinct()


def _find_candidate_lines(
    docs: DataFrame, signatures: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find all occurrences of duplicate or candidate lines, keeping ``line`` once per candidate."""
    candidates = groups.selectExpr(
        "explode(array(leader, node)) AS node", "true AS candidate"
    )
    flagged = signatures.join(candidates.distinct(), "node", "left")
    nodes = materialize(
        flagged.filter("copies > 1 OR candidate").drop("copies", "buckets")
    )
    occurrences = prefilter_by_keys(_explode_lines(docs), nodes, "node").join(
        nodes, "node"
    )
    line_expr = "if(candidate AND xxhash64(place) = witness, line, NULL) AS line"
    return occurrences.selectExpr("node", "place", line_expr)


def _distinct_line_texts(candidate_lines: DataFrame) -> DataFrame:
    return (
        candidate_lines.filter("line IS NOT NULL")
        .select("node", "line")
        .dropDuplicates(["node"])
    )


def _compare_with_leaders(
    groups: DataFrame, candidate_lines: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each member's set ``size``, ``difference`` from its leader, and ``similar`` flag."""
    texts = _distinct_line_texts(candidate_lines)
    pairs = groups.join(texts.toDF("leader", "leading"), "leader").join(texts, "node")
    node_hashes, leader_hashes = (
        _shingle_hashes(F.col(c), shingle_size) for c in ("line", "leading")
    )
    group_cols = groups.columns
    hashed = pairs.select(
        compute_once(*group_cols, node_hashes.alias("own"), leader_hashes.alias("led"))
    )
    # In the same projection as a lambda, the set operations would also lose code generation.
    diffs = hashed.selectExpr(
        *group_cols,
        "size(array_distinct(own)) AS size",
        "array_except(own, led) AS added",
        "array_except(led, own) AS dropped",
    )
    size_sum = F.expr("2 * size - size(added) + size(dropped)")
    similar = is_similar(
        F.size("added") + F.size("dropped"), size_sum, threshold
    ).alias("similar")
    symmetric_diff = F.concat("added", "dropped").alias("difference")
    return diffs.select(*group_cols, "size", symmetric_diff, similar)


def _shingle_sets(
    candidate_lines: DataFrame, shingle_size: int, threshold: float
) -> SetAccessor:
    """Build an accessor that computes shingle hashes on demand.

    Lines are shuffled as text because their hashes take eight bytes per character.
    """

    def with_difference(members: DataFrame) -> DataFrame:
        nodes = members.selectExpr("explode(array(leader, node)) AS node")
        lines = prefilter_by_keys(candidate_lines, nodes, "node")
        return _compare_with_leaders(members, lines, shingle_size, threshold)

    def with_line(members: DataFrame) -> DataFrame:
        return members.join(
            _distinct_line_texts(prefilter_by_keys(candidate_lines, members, "node")),
            "node",
        )

    return SetAccessor(
        with_difference, with_line, _shingle_hashes(F.col("line"), shingle_size)
    )


def _find_lines_to_remove(occurrences: DataFrame) -> DataFrame:
    """Return ``removed_lines`` per ``document``: all but the first occurrence in each component."""
    first_positions = materialize(
        occurrences.groupBy("root").agg(F.min("place").alias("kept"))
    )
    duplicates = (
        occurrences.join(first_positions, "root")
        .filter("place != kept")
        .select("place.*")
    )
    line_numbers = F.sort_array(F.collect_set("number")).alias("removed_lines")
    return duplicates.groupBy("document").agg(line_numbers)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    removals = removals.hint(
        "broadcast" if is_broadcastable(removals) else "shuffle_hash"
    )
    joined = docs.select(_document_key(), "text").join(removals, "document", "left")
    removed = F.coalesce("removed_lines", F.array()).alias("removed_lines")
    split_docs = joined.select(
        compute_once("document", F.split("text", "\n").alias("lines"), removed)
    )
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    return split_docs.select(
        "document.doc_id",
        F.array_join(
            F.transform(keep_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        "removed_lines",
    )
