"""Predict from first-day activity whether a new viewer will return within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.models.logistic import fit_probability
from watchtally.operators.activity import RETENTION_HORIZON, user_days, with_cohort
from watchtally.operators.versions import filter_signed_in_events
from watchtally.sources.scratch import keeps_only_its_result, materialize

_FIRST_DAY_COUNTS = ("events", "starts", "finishes")
_FEATURES = (
    *(f"log1p({count_col})" for count_col in _FIRST_DAY_COUNTS),
    "least(finishes / starts, 1)",
    "log1p(earlier_days)",
)


@keeps_only_its_result
def predict_returns(
    events: DataFrame, first_cohort: date, last_cohort: date
) -> DataFrame:
    """Score the signed-in viewers in the given cohorts, with the actual outcome in ``returned``.

    The model trains only on cohorts whose retention window ended before ``first_cohort``.
    """
    viewers = materialize(
        with_cohort(user_days(filter_signed_in_events(events)))
        .filter(F.col("cohort_date") <= last_cohort)
        .groupBy("user_id", "cohort_date")
        .agg(
            *(
                F.expr(f"sum(if(day_number = 0, {name}, 0)) AS {name}")
                for name in _FIRST_DAY_COUNTS
            ),
            F.expr("count_if(day_number < 0) AS earlier_days"),
            F.expr(
                f"bool_or(day_number BETWEEN 1 AND {RETENTION_HORIZON}) AS returned"
            ),
        )
    )
    training_data = viewers.filter(
        F.col("cohort_date") < first_cohort - timedelta(RETENTION_HORIZON)
    )
    probability = fit_probability(training_data, _FEATURES, "returned")
    return viewers.filter(F.col("cohort_date") >= first_cohort).select(
        "user_id", "cohort_date", "returned", probability.alias("probability")
    )
