"""Time ranges covered by a batch, used for data skipping in table lookups."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import DAY, MINUTE, add_days, period_number

SLOT_SECONDS = 10 * MINUTE
# Maximum ranges per predicate. Above this, ranges are merged and the shortest gaps are scanned too.
MAX_RANGES = 32


@dataclass(frozen=True)
class TimeRanges:
    """A set of ten-minute slots indexed from the epoch. Its size is bounded by the time span."""

    slots: frozenset[int] = frozenset()

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "TimeRanges":
        slots = df.select(period_number(time_col, SLOT_SECONDS)).distinct().collect()
        return cls(frozenset(slot for (slot,) in slots))

    def widened(self, before: int, after: int) -> "TimeRanges":
        """Return the ranges padded by ``before`` and ``after`` seconds, rounded up to whole slots."""
        offsets = range(-before // SLOT_SECONDS, -(-after // SLOT_SECONDS) + 1)
        return TimeRanges(
            frozenset(slot + offset for slot in self.slots for offset in offsets)
        )

    def days(self) -> set[date]:
        return {
            add_days(date(1970, 1, 1), slot * SLOT_SECONDS // DAY)
            for slot in self.slots
        }

    def may_hold(self, time_col: str) -> Column:
        """Build a Parquet pushdown predicate that covers all slots and possibly some gaps."""
        if not (slots := sorted(self.slots)):
            return F.lit(False)
        gaps = [(prev + 1, curr) for prev, curr in pairwise(slots) if curr > prev + 1]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        edges = sorted(
            [slots[0], *(edge for gap in largest_gaps for edge in gap), slots[-1] + 1]
        )
        bounds = [f"timestamp_seconds({edge * SLOT_SECONDS})" for edge in edges]
        predicates = (
            f"{time_col} >= {a} AND {time_col} < {b}"
            for a, b in zip(bounds[::2], bounds[1::2])
        )
        return F.expr(" OR ".join(predicates))
