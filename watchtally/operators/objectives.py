"""Evaluate service-level indicators (SLIs) against their SLOs and failure thresholds."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import MINUTE
from watchtally.operators import panels
from watchtally.operators.alerts import COMPARED_DECIMALS
from watchtally.operators.grid import Grid

INDICATOR_WINDOW = 2 * MINUTE

_COMPARISONS = {">=": operator.ge, "<=": operator.le}


@dataclass(frozen=True)
class Indicator:
    """A service-level indicator with a target (``slo``) and a hard failure threshold.

    ``measure`` returns at most one row with ``t`` and ``value`` per grid timestamp.
    """

    name: str
    measure: Callable[[DataFrame, Grid], DataFrame]
    slo: float
    failure_threshold: float
    comparison: str

    def __post_init__(self):
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"{self.name} must compare with >= or <=, not {self.comparison!r}"
            )


def _availability(samples: DataFrame, grid: Grid) -> DataFrame:
    return panels.availability(
        panels.filter_by_jobs(samples), grid, INDICATOR_WINDOW, by=()
    )


def _error_rate(samples: DataFrame, grid: Grid) -> DataFrame:
    return panels.error_rate(
        panels.filter_by_jobs(samples), grid, INDICATOR_WINDOW, by=()
    )


def _intake_latency(samples: DataFrame, grid: Grid) -> DataFrame:
    return panels.p95_latency(
        panels.filter_by_jobs(samples, ["producer"]), grid, INDICATOR_WINDOW, by=()
    )


# Default SLIs: name, measure, SLO, failure threshold and comparison operator.
STANDARD_INDICATORS = (
    Indicator("api_availability", _availability, 0.99, 0.95, ">="),
    Indicator("api_error_rate", _error_rate, 0.01, 0.05, "<="),
    Indicator("producer_p95_latency_seconds", _intake_latency, 2.0, 3.0, "<="),
)


def indicator_results(
    samples: DataFrame,
    grid: Grid,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
) -> DataFrame:
    """Return the ``value`` and the ``passed`` and ``met_slo`` flags per indicator and ``t``.

    The value defaults to 0 if no samples were scraped. If samples exist but the value is undefined,
    such as latency without traffic, it is null and both flags are false.
    """
    return reduce(
        DataFrame.unionByName,
        (_evaluate_indicator(samples, grid, sli) for sli in indicators),
    )


def _evaluate_indicator(
    samples: DataFrame, grid: Grid, indicator: Indicator
) -> DataFrame:
    measurements = indicator.measure(samples, grid).selectExpr(
        "t", "value", "true AS measured"
    )
    values = (
        grid.times(samples.sparkSession)
        .join(measurements, "t", "left")
        .selectExpr("t", "if(measured, value, 0D) AS value")
    )
    compare = _COMPARISONS[indicator.comparison]
    passed, met_slo = (
        F.coalesce(
            compare(F.round("value", COMPARED_DECIMALS), threshold), F.lit(False)
        )
        for threshold in (indicator.failure_threshold, indicator.slo)
    )
    return values.select(
        F.lit(indicator.name).alias("name"),
        "t",
        "value",
        F.lit(float(indicator.slo)).alias("slo"),
        F.lit(float(indicator.failure_threshold)).alias("failure_threshold"),
        F.lit(indicator.comparison).alias("comparison"),
        passed.alias("passed"),
        met_slo.alias("met_slo"),
    )
