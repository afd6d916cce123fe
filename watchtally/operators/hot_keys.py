"""Joins and group totals that stay parallel when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import with_shuffle_reuse
from watchtally.functions.numbers import salt

# 64-bit words in the bitmap of `possibly_among`: the most rows that it can broadcast.
BITMAP_WORDS = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Put totals of each ``key`` group on all its rows, without gathering the group in one task.

    A total is an aggregate that can be applied to its own results (min, max or sum) and its input.
    ``spread_by`` is a column that varies within a group.
    """
    salted = with_shuffle_reuse(rows).withColumn("salt", salt(spread_by))
    parts = salted.groupBy(key, "salt").agg(
        *(total(value).alias(name) for name, (total, value) in totals.items())
    )
    group = Window.partitionBy(key)
    whole = parts.withColumns(
        {name: total(name).over(group) for name, (total, _) in totals.items()}
    )
    return salted.join(whole, [key, "salt"]).select(*rows.columns, *totals)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    small: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` that has one row per ``key``.

    A table found ``small`` by ``is_small`` is broadcast. Otherwise each of its rows is copied to
    just the salts at which its key occurs, so a hot key is joined in many tasks.
    """
    if small:
        return rows.join(F.broadcast(table), key, "left")
    salted = with_shuffle_reuse(rows).withColumn("salt", salt(spread_by))
    copies = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(copies, [key, "salt"], "left").drop("salt")


def skew_safe_anti_join(
    rows: DataFrame, unwanted: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """An anti-join that broadcasts the ``unwanted`` keys if they are few, and else salts them."""
    unwanted = unwanted.select(*keys).distinct()
    if is_broadcastable(unwanted):
        return rows.join(F.broadcast(unwanted), list(keys), "left_anti")
    salted = with_shuffle_reuse(rows).withColumn("salt", salt(*spread_by))
    copies = salted.select(*keys, "salt").distinct().join(unwanted, list(keys))
    return salted.join(copies, [*keys, "salt"], "left_anti").drop("salt")


def is_broadcastable(table: DataFrame) -> bool:
    """Measure whether a table may be broadcast. This runs a job, so pass one cheap to read."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= MAX_BROADCAST_BYTES


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """Drop most ``rows`` whose keys are not in ``wanted`` before any shuffle; keep all that are.

    The wanted keys are hashed into a bitmap of fixed size, so the broadcast is bounded however
    many there are. More keys only let more unwanted rows through.
    """
    hashed = f"xxhash64({', '.join(keys)})"
    word = F.expr(f"pmod(shiftright({hashed}, 6), {BITMAP_WORDS})")
    bit = f"shiftleft(1L, int({hashed} & 63))"
    bitmap = wanted.groupBy(word.alias("word")).agg(F.expr(f"bit_or({bit}) AS bits"))
    is_set = (word == F.col("word")) & F.expr(f"(bits & {bit}) != 0")
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def prefilter_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop most ``rows`` whose keys occur only once; keep all that share theirs with another.

    Only a hash of the keys is shuffled. A collision merely lets more rows through.
    """
    hashed = rows.withColumn("key_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("key_hash").count().filter("count > 1")
    return prefilter_by_keys(hashed, repeated, "key_hash").drop("key_hash")
