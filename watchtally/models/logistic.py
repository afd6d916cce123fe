"""Fit and apply a logistic regression on features defined as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARIZATION = 0.01


def fit_probability(
    training_data: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its predicted probability as a Column.

    If the training data is empty or has only one class, return the smoothed positive rate.
    """
    num_rows, num_positives = training_data.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    feature_cols = [F.expr(feature).cast("double") for feature in features]
    assembled = training_data.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(assembled)
    weights = model.coefficients.toArray().tolist()
    weighted_terms = (column * weight for column, weight in zip(feature_cols, weights))
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))
