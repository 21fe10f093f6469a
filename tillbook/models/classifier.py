"""Logistic regression that returns the fitted model as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.plans.scratch import materialize_with_metrics, scratch_scope

# L2 regularization strength as an equivalent sample size, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 3


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit `label` on numeric, non-null `features` and return its probability as an expression.

    Identical examples are first aggregated into weighted rows. With low-cardinality features, the
    data is scanned once and the optimizer iterates over a small table. If either class is missing,
    the smoothed base rate is returned.
    """
    with scratch_scope():
        weighted_examples, metrics = materialize_with_metrics(
            examples.groupBy(
                F.array(*features).cast("array<double>").alias("inputs"),
                label.cast("int").alias("label"),
            ).agg(F.sum(weight).alias("weight")),
            seen=F.sum("weight"),
            positive=F.sum(F.col("weight") * F.col("label")),
        )
        total_weight = metrics["seen"] or 0
        positive_weight = metrics["positive"] or 0
        if positive_weight in (0, total_weight):
            return F.lit((positive_weight + 1) / (total_weight + 2))
        estimator = LogisticRegression(
            weightCol="weight", regParam=_PRIOR_EXAMPLES / total_weight, tol=1e-5
        )
        model = estimator.fit(
            weighted_examples.withColumn("features", array_to_vector("inputs"))
        )
    terms = [
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
