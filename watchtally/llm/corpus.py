"""Helpers for reading, identifying, sampling and selecting corpus rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` by CRC-32. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a compact key shared only by identical rows, even if ids are null or duplicated."""
    row_hash = F.xxhash64(F.struct("*").cast("string"), F.isnull("text"))
    # Match the stored type exactly so joins on this key need no cast or second shuffle.
    return (
        F.struct("doc_id", row_hash)
        .cast("STRUCT<doc_id: LONG, content: LONG>")
        .alias("row_key")
    )


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the matching row of ``docs`` for each occurrence of a ``row_key`` in ``selected_keys``.

    Selection logic works on compact keys; only this step shuffles the full document text.
    """
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return selected_keys.select("row_key").join(keyed_docs, "row_key").select("row.*")


def uniform_draw(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
