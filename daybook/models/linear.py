"""Linear and logistic regression with a split in time."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, isnotnull, lit, when

from daybook.sources.scratch import materialize

# Enough ridge penalty to settle features that are constant or repeat each other.
_REG_PARAM = 1e-3


def fit_and_predict(
    examples: DataFrame,
    features: Sequence[str],
    holdout_from: date,
    prior: float,
    logistic: bool = False,
) -> DataFrame:
    """Learn ``label`` from the labelled examples dated before the split, and predict all later ones.

    Adds ``prediction`` and ``training_mean``. With nothing to learn from, both are ``prior``.
    """
    is_training = (col("date") < holdout_from) & isnotnull("label")
    known = when(is_training, col("label"))
    labels = Observation()
    observed = examples.observe(
        labels, avg(known).alias("mean"), (F.min(known) < F.max(known)).alias("vary")
    )
    stored = materialize(observed, "examples")

    mean = lit(prior if labels.get["mean"] is None else labels.get["mean"])
    prediction = (
        _fit(stored.filter(is_training), features, logistic)
        if labels.get["vary"]
        else mean
    )
    return stored.filter(col("date") >= holdout_from).withColumns(
        {"prediction": prediction, "training_mean": mean}
    )


def _fit(training: DataFrame, features: Sequence[str], logistic: bool) -> Column:
    """The fitted model as a column expression, which predicts inside generated code."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training
    )
    if logistic:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, tol=0.01
        ).fit(vectors)
    else:
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(vectors)
    terms = (
        float(weight) * col(feature)
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    linear = sum(terms, lit(model.intercept))
    return 1 / (1 + exp(-linear)) if logistic else linear
