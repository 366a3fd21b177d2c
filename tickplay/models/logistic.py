"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.session import materialize

# Default train/test cutoff: models train on earlier data and are evaluated on the rest.
TRAINING_END = datetime(2025, 3, 14, tzinfo=UTC)

# Keeps every probability strictly between 0 and 1.
_MAX_LOGIT = 12.0


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float = 1e-3,
) -> Column:
    """Return the probability that `label` is true, as an expression over the non-null `features`.

    Duplicate training rows are aggregated into sample weights, so the solver iterates over
    distinct rows only. Falls back to a smoothed base rate unless both classes are present.
    """
    numeric_features = [feature.cast("double") for feature in features]
    examples = train_df.groupBy(
        F.array(*numeric_features).alias("x"), label.cast("double").alias("label")
    )
    examples = materialize(examples.count(), "examples")
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))

    estimator = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("x")))
    terms = (
        feature * float(weight)
        for feature, weight in zip(numeric_features, model.coefficients)
    )
    logit = F.greatest(
        F.least(sum(terms, model.intercept), F.lit(_MAX_LOGIT)), F.lit(-_MAX_LOGIT)
    )
    return 1 / (1 + F.exp(-logit))
