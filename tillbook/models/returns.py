"""Predict the probability that an order is returned, using features known at order time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_where
from tillbook.models.classifier import fit_probability
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize_with_metrics
from tillbook.schema import COMPLETED, RETURNED

_CATEGORICAL_FEATURES = ("category", "payment_method")
# Pseudo-count of orders at the overall return rate, added to smooth rare feature values.
_PRIOR_ORDERS = 20


def return_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed and returned orders before `cutoff`, and score those on or after it.

    The features are log price, discount, and the target-encoded category and payment method
    (log odds ratios against the overall return rate). Unseen values are treated as average.
    """
    discount = F.col("discount_percent")
    was_returned = F.col("was_returned")
    labelled_orders = orders.filter(
        F.col("order_status").isin(COMPLETED, RETURNED)
    ).withColumns(
        {
            "was_returned": F.col("order_status") == RETURNED,
            "log_price": F.rint(F.log("unit_price") * 10) / 10,
            "discount": F.when(discount.between(0, 1), F.round(discount, 2)).otherwise(
                0
            ),
        }
    )
    is_training = F.col("order_date") < cutoff
    returned_count, completed_count = (
        sum_where(flag, F.col("count")) for flag in (was_returned, ~was_returned)
    )
    training_counts, metrics = materialize_with_metrics(
        labelled_orders.filter(is_training)
        .groupBy(*_CATEGORICAL_FEATURES, "log_price", "discount", was_returned)
        .count(),
        rate=(returned_count + 1) / (returned_count + completed_count + 2),
    )
    log_odds_ratio = F.log(
        (returned_count / metrics["rate"] + _PRIOR_ORDERS)
        / (completed_count / (1 - metrics["rate"]) + _PRIOR_ORDERS)
    )
    encoded_cols = {feature: f"{feature}_effect" for feature in _CATEGORICAL_FEATURES}

    def add_target_encodings(df: DataFrame) -> DataFrame:
        for feature, encoded_col in encoded_cols.items():
            encodings = training_counts.groupBy(feature).agg(
                log_odds_ratio.alias(encoded_col)
            )
            df = join_groups(df, encodings, [feature])
        return df.fillna(0.0, list(encoded_cols.values()))

    features = [
        F.col(name) for name in ("log_price", "discount", *encoded_cols.values())
    ]
    probability = fit_probability(
        add_target_encodings(training_counts), features, was_returned, F.col("count")
    )
    return add_target_encodings(labelled_orders.filter(~is_training)).select(
        "order_id",
        "order_timestamp",
        "was_returned",
        probability.alias("return_probability"),
    )
