"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989)."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.corpus import select_rows_by_key, row_key, text_or_empty
from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.operators.ordering import with_prefix_sum
from watchtally.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "source IS NULL AS last", "1 AS one")
    )
    ranked = with_prefix_sum(materialize(sources), "one", ["last", "source"])
    weight = F.lit([float(w) for w in cycle])[
        (F.col("before") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in a mix of ``budget`` words.

    Each source queues its documents in shuffled order, repeated ``max_epochs`` times. An entry's
    virtual finish time is the source's cumulative word count through that entry, divided by the
    source's weight. Entries are range-sorted by finish time and cut off at the budget, which
    defaults to the corpus size. Every prefix of the mix then matches the target proportions to
    within one document per source, and an exhausted source's share is redistributed to the others.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` and ``source_size`` in words,
    the source's ``target``, the number of words ``taken``, the starting word offset of each copy
    (``positions``), and ``row_key``. Documents are never truncated. Null or empty texts and sources
    without a positive weight are never selected. Null is treated as a regular source, ids may be
    null, and duplicate rows are queued separately. Ties are broken by source and then shuffle
    order, so results are deterministic. Other columns are ignored. Empty input produces empty
    output.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(row_key(), _null_safe_source_key(), word_count, shuffle_key, row_id)
    )
    sources, budget = _allocate_budget(doc_sizes, weights, budget, max_epochs)

    shuffled = with_prefix_sum(
        doc_sizes, "size", ["draw", "row_key", "row"], within=["flow"]
    )
    entries = look_up(
        shuffled, sources, "flow", "row", is_broadcastable(sources)
    ).withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    finish_time = F.expr("(epoch * source_size + before + size) / weight")
    is_eligible = F.expr("size > 0 AND weight > 0")
    scheduled = entries.withColumn(
        "finish", F.when(is_eligible, finish_time).otherwise(math.inf)
    ).drop("before")
    queue = with_prefix_sum(scheduled, "size", ["finish", "flow", "draw", "row"])

    position = F.when(
        is_eligible & (F.col("before") + F.col("size") <= budget), F.col("before")
    )
    plan = queue.groupBy("row", "row_key", "flow", "size", "source_size", "target").agg(
        F.sort_array(F.collect_list(position)).alias("positions")
    )
    selected_words = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        selected_words,
        "flow.*",
        "positions",
        "row_key",
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` selects it."""
    plan = plan_mix(docs, weights, **options)
    return select_rows_by_key(docs, plan.select("row_key", F.explode("positions")))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("flow")


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return each source's weighted fair share of the budget, and the resolved budget.

    Uses water-filling: the level (words per unit of weight) is raised until the shortfall from
    exhausted sources has been redistributed.
    """
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(weights, "flow", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * level)
        total_words, allocated, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        budget = (total_words or 0) if budget is None else budget
        if not active_weight or (budget - allocated) / active_weight <= level:
            return (
                sources.withColumn("target", F.least(weight * level, capacity)),
                budget,
            )
        level = (budget - allocated) / active_weight
