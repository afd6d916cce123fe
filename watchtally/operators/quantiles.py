"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.columns import with_shuffle_reuse
from watchtally.operators.hot_keys import prefilter_by_keys

# Histogram bins per power of two, giving a relative bin width of about 0.07%.
BINS_PER_OCTAVE = 1024
# Offset that keeps the base-2 logarithm positive, even for the smallest double.
_LOG_FLOOR = 1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute one column per named quantile for each group with a non-null ``value_col``.

    Quantile ``q`` is the smallest value whose cumulative fraction of rows is at least ``q``
    (nearest rank) or, with ``interpolate``, the linear interpolation at zero-based position
    ``q * (n - 1)``. ``weight`` optionally names a column of frequency weights. A negative weight
    retracts other rows with the same group and value, and must leave a net count of at least one.

    Spark's ``percentile`` holds all of a group's values in one task. This instead uses a histogram
    to locate the narrow bin containing each target rank, then shuffles and sorts only those bins.
    """
    probabilities = {name: Fraction(str(q)) for name, q in quantiles.items()}
    ranks = {
        name: _quantile_ranks_sql(q, interpolate) for name, q in probabilities.items()
    }
    count_expr, columns = (
        (F.sum(weight), [value_col, weight]) if weight else (F.count("*"), [value_col])
    )
    binned = df.filter(F.col(value_col).isNotNull()).select(
        *keys, *columns, _bin_index(value_col).alias("bin")
    )
    group_window = Window.partitionBy(*keys)
    rank_filters = (
        f"({low} <= below + held AND {high} > below)" for low, high in ranks.values()
    )
    target_bins = with_shuffle_reuse(
        binned.groupBy(*keys, "bin")
        .agg(count_expr.alias("held"))
        .withColumn("n", F.sum("held").over(group_window))
        .withColumn(
            "below", F.sum("held").over(group_window.orderBy("bin")) - F.col("held")
        )
        .filter(" OR ".join(rank_filters))
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy(value_col)
    cumulative_counts = (
        prefilter_by_keys(binned, target_bins, *keys, "bin")
        .groupBy(*keys, "bin", value_col)
        .agg(count_expr.alias("copies"))
        .join(target_bins, [*keys, "bin"])
        .withColumn("reached", F.col("below") + F.sum("copies").over(bin_window))
    )

    def build_quantile_expr(name: str) -> Column:
        low, high = (
            f"min({value_col}) FILTER (WHERE reached >= {rank})" for rank in ranks[name]
        )
        if not interpolate:
            return F.expr(low)
        numerator, denominator = probabilities[name].as_integer_ratio()
        return F.expr(
            f"{low} + ({high} - {low}) * ((max(n) - 1) * {numerator} % {denominator} / {denominator})"
        )

    return cumulative_counts.groupBy(*keys).agg(
        *(build_quantile_expr(name).alias(name) for name in quantiles)
    )


def _quantile_ranks_sql(probability: Fraction, interpolate: bool) -> tuple[str, str]:
    """Build integer-only SQL for a quantile's one-based lower and upper ranks in ``n`` values."""
    numerator, denominator = probability.as_integer_ratio()
    if interpolate:
        position = f"(n - 1) * {numerator}"
        return (
            f"{position} div {denominator} + 1",
            f"({position} + {denominator - 1}) div {denominator} + 1",
        )
    rank = f"greatest((n * {numerator} + {denominator - 1}) div {denominator}, 1)"
    return rank, rank


def _bin_index(value_col: str) -> Column:
    """Return a log-scale bin index that is non-decreasing in the value, for any sign or scale."""
    magnitude = (
        f"floor((log2(abs(double({value_col}))) + {_LOG_FLOOR}) * {BINS_PER_OCTAVE})"
    )
    return F.expr(f"coalesce(bigint(sign({value_col})) * {magnitude}, 0)")
