"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.classifier import fit_probability
from tillbook.operators.cleaning import is_completed

# Frequency features weight every order by its age, using exponential decay with these half-lives.
_HABIT_HALF_LIFE_DAYS = 90
_RECENT_HALF_LIFE_DAYS = 30


def churn_risk(orders: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Predict each existing customer's probability of no sale within `horizon_days` from `cutoff`.

    The model is trained on a snapshot taken one horizon earlier, so all labels are known by the
    cutoff. The `churned` output column is the actual outcome and does not affect the prediction.
    """
    inactive_days = F.col("silent_days")
    daily_rate = F.col("all_orders") / (F.col("first_age") - inactive_days + 30)
    missed_orders = F.sqrt(daily_rate * inactive_days)
    frequency_features = [
        F.log1p("habit_orders"),
        F.log1p("recent_orders"),
        F.log(daily_rate),
    ]
    features = [
        F.round(value, 1)
        for value in (
            F.log1p(inactive_days),
            F.log1p(missed_orders),
            *frequency_features,
        )
    ]
    examples = _build_customer_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    probability = fit_probability(examples, features, F.col("churned"), F.lit(1))
    return _build_customer_features(orders, cutoff, horizon_days).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "churned",
        probability.alias("churn_probability"),
    )


def _build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features as of `cutoff` and the `churned` label for the horizon.

    Frequency features include orders of any status, since a returned order still shows activity.
    """
    age = F.col("age")
    is_past_sale = is_completed() & (age > 0)
    past_age = F.when(age > 0, age)
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .withColumn("age", F.datediff(F.lit(cutoff), "order_date"))
        .filter(age > -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_past_sale).alias("past_orders"),
            F.min(F.when(is_past_sale, age)).alias("recency_days"),
            F.min(past_age).alias("silent_days"),
            F.max(past_age).alias("first_age"),
            F.count(past_age).alias("all_orders"),
            F.sum(F.pow(0.5, past_age / _HABIT_HALF_LIFE_DAYS)).alias("habit_orders"),
            F.sum(F.pow(0.5, past_age / _RECENT_HALF_LIFE_DAYS)).alias("recent_orders"),
            (F.count_if(is_completed() & (age <= 0)) == 0).alias("churned"),
        )
        .filter(F.col("past_orders") > 0)
    )
