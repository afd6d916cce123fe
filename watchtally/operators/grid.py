"""Fixed-interval time grid for evaluating telemetry."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from watchtally.functions.times import MICROS_PER_SECOND, epoch_micros

DEFAULT_STEP = 5


@dataclass(frozen=True)
class Grid:
    """Times every ``step`` seconds from ``first`` to ``last`` inclusive, in epoch seconds."""

    first: int
    last: int
    step: int = DEFAULT_STEP

    @classmethod
    def within(
        cls, start_micros: int, end_micros: int, step: int = DEFAULT_STEP
    ) -> "Grid":
        """Build a grid of the multiples of ``step`` between two times in epoch microseconds."""
        interval_micros = step_micros(step)
        return cls(
            -(-start_micros // interval_micros) * step,
            end_micros // interval_micros * step,
            step,
        )

    @classmethod
    def covering(
        cls,
        samples: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        step: int = DEFAULT_STEP,
    ) -> "Grid":
        """Build a grid from ``start`` to ``end``, defaulting to the samples' min and max ``ts``."""
        min_ts, max_ts = (0, 0) if start and end else time_range(samples) or (0, -1)
        return cls.within(
            epoch_micros(start) if start else min_ts,
            epoch_micros(end) if end else max_ts,
            step,
        )

    @property
    def size(self) -> int:
        return max((self.last - self.first) // self.step + 1, 0)

    def only_last(self) -> "Grid":
        return replace(self, first=self.last)

    def times(self, spark: SparkSession) -> DataFrame:
        """Return one row per evaluation time ``t``."""
        seconds = spark.range(self.first, self.last + 1, self.step)
        return seconds.selectExpr("timestamp_seconds(id) AS t")


def step_micros(step: int) -> int:
    """Convert ``step`` from seconds to microseconds, raising ``ValueError`` if it is below 1."""
    if step < 1:
        raise ValueError("the step must be at least one second")
    return step * MICROS_PER_SECOND


def time_range(df: DataFrame) -> tuple[int, int] | None:
    """Return the min and max ``ts`` in epoch microseconds, or ``None`` if ``df`` is empty."""
    min_ts, max_ts = df.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    return None if min_ts is None else (min_ts, max_ts)
