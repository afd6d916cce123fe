"""Group accounts that are linked, directly or transitively, by shared sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.operators.hot_keys import look_up, with_group_totals
from watchtally.operators.versions import filter_signed_in_events
from watchtally.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def linked_accounts(raw: DataFrame) -> DataFrame:
    """Return each signed-in user's group id (the group's minimum user id) and group size."""
    signed_in = filter_signed_in_events(raw)
    session_users = (
        signed_in.filter("session_id != ''").select("session_id", "user_id").distinct()
    )
    # Link each user to the session's minimum user id to connect the session with the fewest edges.
    edges = (
        with_group_totals(
            session_users, "session_id", "user_id", other=(F.min, "user_id")
        )
        .selectExpr("user_id AS node", "other")
        .filter("node != other")
    )
    groups = with_group_totals(
        connected_components(edges),
        "component",
        "node",
        group_id=(F.min, "node"),
        group_size=(F.sum, F.lit(1)),
    )
    return (
        signed_in.select("user_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "nvl(group_id, user_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each node in a (``node``, ``other``) edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by
    a constant factor each time, so even a long chain needs only O(log n) iterations.
    """
    components = edges.selectExpr("node", "other AS component").limit(0)
    mappings = []
    while not (edges := materialize(edges.distinct())).isEmpty():
        adjacency = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        node_key, other_key = (
            f"struct(xxhash64({len(mappings)}, {c}), {c} AS name)"
            for c in adjacency.columns
        )
        min_key = F.expr(f"least({node_key}, {other_key})")
        labelled_edges = materialize(
            with_group_totals(
                adjacency, "node", "other", lowest=(F.min, min_key)
            ).selectExpr("node", "other", "lowest.name AS leader")
        )
        mappings.append(labelled_edges.select("node", "leader").distinct())
        edges = (
            labelled_edges.groupBy(
                F.least("node", "other"), F.greatest("node", "other")
            )
            .agg(F.min("leader").alias("node"), F.max("leader").alias("other"))
            .select("node", "other")
            .filter("node != other")
        )
    for mapping in reversed(mappings):
        joined = look_up(
            mapping, components.withColumnRenamed("node", "leader"), "leader", "node"
        )
        components = joined.selectExpr("node", "nvl(component, leader) AS component")
    return materialize(components)
