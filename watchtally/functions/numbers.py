"""Safe division, and salting to spread a hot key across tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def salt(*columns: Column | str) -> Column:
    """Hash columns that vary within a hot key to a deterministic salt below ``NUM_SALT_BUCKETS``."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALT_BUCKETS))
