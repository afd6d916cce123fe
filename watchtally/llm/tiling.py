"""Pairwise comparisons within cells, tiled so that large cells are split across tasks."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.operators.hot_keys import is_broadcastable, look_up
from watchtally.session import get_shuffle_partitions
from watchtally.sources.scratch import materialize


def compare_in_tiles(
    members: DataFrame,
    probe_condition: Column,
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Compare each row matching ``probe_condition`` with all ``members`` of the same ``cell``.

    Probes (left) and members (right) are hashed by ``node`` into blocks of about ``tile_rows``
    rows. ``compare_fn`` receives one block from each side as a single table, flagged with
    ``is_left`` and ``is_right``. Each probe-member pair appears in exactly one tile, and a cell
    that fits in one tile is shuffled only once.
    """
    members = members.withColumn("is_probe", probe_condition)
    block_counts = members.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if("is_probe") / tile_rows), F.lit(1)).alias("lefts"),
        F.ceil(F.count("*") / tile_rows).alias("rights"),
    )
    large_cells = materialize(block_counts.filter("rights > 1"))
    joined = look_up(
        members, large_cells, "cell", "node", is_broadcastable(large_cells)
    ).fillna(1, ["lefts", "rights"])
    left_block, right_block = (
        F.pmod(F.xxhash64("node"), F.col(count_col))
        for count_col in ("lefts", "rights")
    )
    width = F.col("rights")
    num_tiles = F.col("lefts") * F.col("rights")
    column_tiles = F.sequence(right_block, num_tiles - 1, width)
    row_tiles = F.sequence(left_block * width, left_block * width + width - 1)
    tile_ids = F.when(
        F.col("is_probe") & (num_tiles > 1), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    tiled = joined.withColumn("tile", F.explode(tile_ids)).select(
        *members.drop("is_probe").columns,
        "tile",
        (F.col("is_probe") & (F.expr("tile DIV rights") == left_block)).alias(
            "is_left"
        ),
        (F.col("tile") % width == right_block).alias("is_right"),
    )
    repartitioned = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), "cell", "tile"
    )
    return repartitioned.groupBy("cell", "tile").applyInArrow(
        lambda tile: compare_fn(tile), schema
    )
