"""Optimizer barriers that control where an expression is evaluated in a query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(*columns: Column | str) -> Column:
    """Project ``columns`` so that downstream operators reuse them instead of recomputing them.

    Spark inlines projected expressions into the filters and lambdas that use them, which repeats
    expensive work such as parsing. The single-row generator used here prevents that inlining.
    """
    return F.inline(F.array(F.struct(*columns)))


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier to ``df`` so that branches of one plan can reuse its shuffles.

    Spark only reuses a shuffle when the subplans below it are identical, so this blocks each
    branch's predicate pushdown and column pruning.
    """
    return df.select(compute_once(*df.columns))
