"""Components of similar sets within groups of candidates, exact and in built-in functions only.

A member of a group is a ``node`` under a ``leader``, with its set's ``size`` and its ``difference``
from a set that the whole group refers to. Two members differ exactly where their differences do.
The length of a difference is the member's ``distance``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import compute_once
from watchtally.llm.components import find_roots, with_roots
from watchtally.session import get_shuffle_partitions
from watchtally.sources.scratch import materialize

# Hashes neither repeat nor compress, so tables of them are stored as they are.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# Bounds are widened by this much, so that rounding loses no pair right at the threshold.
ROUNDING_TOLERANCE = 1e-3
# 64-bit words in a member's sketch. More words rule out more pairs of large sets, but take disk.
SKETCH_WORDS = 8


class SetAccessor(NamedTuple):
    """How to get the sets of some members, so that they need not be stored or shuffled for all.

    ``with_difference`` adds ``size`` and ``difference`` to stored members. ``with_content`` adds
    columns from which ``items`` yields a difference, repeats allowed; the whole set will do.
    """

    with_difference: Callable[[DataFrame], DataFrame]
    with_content: Callable[[DataFrame], DataFrame]
    items: Column


def symmetric_difference(one: Column | str, other: Column | str) -> Column:
    return F.concat(F.array_except(one, other), F.array_except(other, one))


def is_similar(differing: Column, sizes: Column, threshold: float) -> Column:
    """Jaccard similarity, from the sum of two sets' sizes and the items that only one holds."""
    return (sizes - differing) / (sizes + differing) >= threshold


def sketch_differences(members: DataFrame) -> DataFrame:
    """Replace each member's ``difference`` by its ``distance`` and a ``sketch`` of fixed size.

    Each item flips one bit, so two sketches differ in at most as many bits as their sets in items.
    """
    members = members.withColumn("distance", F.size("difference"))
    member = members.drop("difference").columns
    items = members.select(*member, F.explode_outer("difference").alias("item"))
    bits = items.selectExpr(*member, f"int(pmod(item, {64 * SKETCH_WORDS})) AS bit")
    words = (
        F.expr(f"bit_xor(if(shiftright(bit, 6) = {word}, shiftleft(1L, bit & 63), 0))")
        for word in range(SKETCH_WORDS)
    )
    return bits.groupBy(*member).agg(F.array(*words).alias("sketch"))


def merge_similar_components(
    members: DataFrame,
    roots: DataFrame,
    threshold: float,
    block_rows: int,
    sets: SetAccessor | None = None,
) -> DataFrame:
    """The ``roots`` after also linking every two similar ``members`` of a group.

    Only members outside their group's largest component need to look for a link. Up to
    ``block_rows`` of them meet the whole group. A group with more is a crowd, and is indexed.
    If ``sets`` is given, the members are their ``outlines``.
    """
    if sets is None:
        sets = _default_set_accessor(members)
        members = sketch_differences(members)
    members = materialize(with_roots(members, roots), **UNCOMPRESSED_WRITE_OPTIONS)
    divided = materialize(_find_multi_component_groups(members))
    is_crowd = F.col("outsiders") > block_rows
    few = members.join(divided.filter(~is_crowd), "leader")
    seats = materialize(
        _assign_block_members(_cross_component_candidates(few, threshold, block_rows))
    )
    links = _verify_candidates(sets.with_content(seats), sets.items, threshold)
    if divided.filter(is_crowd).isEmpty():
        return _merge_roots(roots, links)
    crowds = members.select("leader", "node", "root").join(
        divided.filter(is_crowd), "leader"
    )
    crowds = materialize(
        sets.with_difference(materialize(crowds)), **UNCOMPRESSED_WRITE_OPTIONS
    )
    crowds = materialize(
        _recenter_differences(crowds, threshold), **UNCOMPRESSED_WRITE_OPTIONS
    )
    roots = _merge_roots(roots, links.union(_build_hub_edges(crowds, threshold)))
    crowds = materialize(
        with_roots(crowds.drop("root"), roots), **UNCOMPRESSED_WRITE_OPTIONS
    )
    seats = materialize(
        _assign_block_members(_find_overlapping_pairs(crowds, block_rows))
    )
    links = _verify_candidates(
        seats.join(crowds, ["leader", "node"]), F.col("difference"), threshold
    )
    return _merge_roots(roots, links)


def _merge_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The ``roots`` after following ``links`` between some of them."""
    above = find_roots(links)
    moved = with_roots(roots.selectExpr("node AS member", "root AS node"), above)
    return materialize(moved.selectExpr("member AS node", "root").unionByName(above))


def _default_set_accessor(members: DataFrame) -> SetAccessor:
    def with_difference(rows: DataFrame) -> DataFrame:
        differences = members.select("leader", "node", "size", "difference")
        return rows.drop("size").join(differences, ["leader", "node"])

    return SetAccessor(with_difference, with_difference, F.col("difference"))


def _find_multi_component_groups(members: DataFrame) -> DataFrame:
    """Per group of several components its ``members``, its ``largest`` and the ``outsiders``."""
    components = members.groupBy("leader", "root").count()
    groups = components.groupBy("leader").agg(
        F.sum("count").alias("members"),
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return groups.filter("outsiders > 0")


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _may_be_similar(threshold: float, *bounds: Column) -> Column:
    """False if the triangle inequality, or ``bounds`` on the differing items, rule a pair out."""
    gaps = (
        F.expr(f"abs(target.{name} - visitor.{name})") for name in ("size", "distance")
    )
    return is_similar(
        F.greatest(*gaps, *bounds), F.expr("target.size + visitor.size"), threshold
    )


def _cross_component_candidates(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Each outsider as ``visitor`` of each possible ``target`` in its group's other components."""
    members = members.withColumn("blocks", F.ceil(F.col("members") / block_rows))
    member = "struct(node, root, size, distance, sketch)"
    targets = members.selectExpr(
        "leader", "pmod(node, blocks) AS block", "largest", f"{member} AS target"
    )
    outsiders = members.filter("root != largest").selectExpr(
        "leader", "explode(sequence(0, blocks - 1)) AS block", f"{member} AS visitor"
    )
    keys = ["leader", "block"]
    met = _repartition_by_keys(targets, *keys).join(
        _repartition_by_keys(outsiders, *keys), keys
    )
    apart = met.filter("target.root = largest OR target.root < visitor.root")
    flipped = (
        f"bit_count(target.sketch[{n}] ^ visitor.sketch[{n}])"
        for n in range(SKETCH_WORDS)
    )
    ends = (F.col(end).dropFields("sketch").alias(end) for end in ("target", "visitor"))
    return apart.filter(_may_be_similar(threshold, F.expr(" + ".join(flipped)))).select(
        *keys, *ends
    )


def _assign_block_members(pairs: DataFrame) -> DataFrame:
    """Once per ``block``, each member of its ``pairs``: if it ``is_target``, whom it ``visits``."""
    ends = "stack(2, target, NULL, visitor, target.node) AS (member, visited)"
    seats = pairs.selectExpr("leader", "block", ends).groupBy(
        "leader", "block", "member"
    )
    roles = seats.agg(
        F.bool_or(F.isnull("visited")).alias("is_target"),
        F.collect_list("visited").alias("visits"),
    )
    return roles.select("leader", "block", "member.*", "is_target", "visits")


def _verify_candidates(seats: DataFrame, items: Column, threshold: float) -> DataFrame:
    """A link between the roots of each visitor in ``seats`` and the similar members it visits.

    The ``items`` are computed and paired after the last shuffle, so neither takes disk.
    """
    keys = ["leader", "block"]

    def side(name: str, condition: str, *columns: str) -> DataFrame:
        own = compute_once("root", "size", *columns, items.alias("items"))
        sets = _repartition_by_keys(seats.filter(condition), *keys).select(*keys, own)
        sets = sets.withColumn("items", F.array_distinct("items"))
        return sets.withColumn("distance", F.size("items")).alias(name)

    visitors = side("visitor", "size(visits) > 0", "visits")
    met = visitors.join(side("target", "is_target", "node"), keys)
    pairs = met.filter(
        F.expr("array_contains(visits, node)") & _may_be_similar(threshold)
    )
    common = F.size(F.array_intersect("target.items", "visitor.items"))
    measures = compute_once(
        F.expr("target.root AS node"),
        F.expr("visitor.root AS other"),
        (F.expr("target.distance + visitor.distance") - 2 * common).alias("differing"),
        F.expr("target.size + visitor.size AS sizes"),
    )
    linked = pairs.select(measures).filter(
        is_similar(F.col("differing"), F.col("sizes"), threshold)
    )
    return linked.select("node", "other")


def _recenter_differences(crowds: DataFrame, threshold: float) -> DataFrame:
    """Restate each ``difference`` from the items that most of the crowd holds, with its ``excess``.

    The excess is how far a difference is longer than the set's own share of what a similar pair may
    differ in. Two members are similar if their differences overlap by their mean excess or more.
    """
    crowds = _repartition_by_keys(crowds, "node")
    items = crowds.select("leader", "members", F.explode("difference").alias("item"))
    usual = (
        items.groupBy("leader", "members", "item").count().filter("2 * count > members")
    )
    centres = materialize(
        usual.groupBy("leader").agg(F.collect_list("item").alias("centre"))
    )
    difference = symmetric_difference("difference", F.coalesce("centre", F.array()))
    excess = F.size("difference") - F.col("size") * ((1 - threshold) / (1 + threshold))
    centred = crowds.join(centres, "leader", "left").withColumn(
        "difference", difference
    )
    return centred.select(
        "leader", "node", "root", "size", "difference", excess.alias("excess")
    )


def _build_hub_edges(crowds: DataFrame, threshold: float) -> DataFrame:
    """Connect all pairs that are similar even without overlap, with at most one link per member.

    Both ends of such a pair are that similar to the hub too: their crowd's member of least excess.
    """
    members = crowds.withColumn("distance", F.size("difference"))
    hub = F.min(F.struct("excess", "root", "size", "distance")).alias("hub")
    met = members.join(materialize(members.groupBy("leader").agg(hub)), "leader")
    similar = is_similar(
        F.expr("distance + hub.distance"), F.expr("size + hub.size"), threshold
    )
    return met.filter(similar).selectExpr("root AS node", "hub.root AS other")


def _build_inverted_index(crowds: DataFrame) -> DataFrame:
    """A row per member and ``cell``: the items that the same members have in their differences.

    A pair overlaps at most by the items from its rarest common cell on. So ``reach`` is the largest
    excess that a similar member can have if this is that cell. Items of one component are left out.
    """
    member = ["leader", "node", "root", "excess"]
    items = _repartition_by_keys(crowds, "node").select(
        *member, F.explode("difference").alias("item")
    )
    held = items.groupBy("leader", "item").agg(
        F.count("*").alias("holders"),
        F.xxhash64("leader", F.bit_xor("node")).alias("cell"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    placed = items.join(
        materialize(held.filter("is_mixed"), **UNCOMPRESSED_WRITE_OPTIONS),
        ["leader", "item"],
    )
    cells = (
        placed.repartition("leader", "node").groupBy(*member, "holders", "cell").count()
    )
    commonest_first = Window.partitionBy("leader", "node").orderBy(
        F.desc("holders"), "cell"
    )
    reach = (
        2 * F.sum("count").over(commonest_first) - F.col("excess") + ROUNDING_TOLERANCE
    )
    return cells.select(*member, "cell", reach.alias("reach"))


def _find_overlapping_pairs(crowds: DataFrame, block_rows: int) -> DataFrame:
    """Once each, the pairs from different components that reach each other in some cell.

    The member of lower excess is the target, so it reaches its own excess, which few do in a common
    cell. A cell's targets lie on two shelves, the largest component's and the others'. A member
    visits a shelf only if the shelf's bounds leave room for a new link.
    """
    entries = materialize(_build_inverted_index(crowds), **UNCOMPRESSED_WRITE_OPTIONS)
    targets = entries.filter("reach >= excess").join(
        materialize(_find_multi_component_groups(crowds)), "leader"
    )
    targets = targets.withColumn("shelf", F.expr("root = largest"))
    shelves = targets.groupBy("cell", "shelf").agg(
        F.min("excess").alias("least_excess"),
        F.max("reach").alias("most_reach"),
        F.expr("if(min(root) = max(root), min(root), NULL) AS only_root"),
        F.ceil(F.count("*") / block_rows).alias("blocks"),
    )
    shelves = materialize(shelves, **UNCOMPRESSED_WRITE_OPTIONS)
    targets = targets.join(shelves, ["cell", "shelf"]).withColumn(
        "block", F.pmod("node", "blocks")
    )
    visits = entries.join(shelves, "cell").filter(
        "least_excess <= least(excess, reach) AND excess <= most_reach AND NOT root <=> only_root"
    )
    visitors = visits.selectExpr(
        "cell",
        "shelf",
        "explode(sequence(0, blocks - 1)) AS block",
        "struct(node, root, excess, reach) AS visitor",
    )
    met = targets.join(visitors, ["cell", "shelf", "block"]).filter(
        "(excess < visitor.excess OR excess = visitor.excess AND node < visitor.node)"
        " AND root != visitor.root AND excess <= visitor.reach AND visitor.excess <= reach"
    )
    pairs = met.select(
        "leader",
        F.pmod("node", F.ceil(F.col("members") / block_rows)).alias("block"),
        F.struct("node").alias("target"),
        F.struct(F.col("visitor.node").alias("node")).alias("visitor"),
    )
    return pairs.distinct()
