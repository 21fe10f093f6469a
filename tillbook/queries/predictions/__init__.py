"""Model queries. Predictive models train up to a cutoff and are compared with later actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.models import churn, demand, recommendations, returns, segments
from tillbook.queries.inputs import history

CUTOFF = date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and order value."""
    return cast_decimals_to_double(segments.customer_segments(history(spark, data_dir)))


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the return probability of each order placed on or after the cutoff."""
    return returns.return_risk(history(spark, data_dir), cutoff)


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the 90 days from the cutoff."""
    return churn.churn_risk(history(spark, data_dir), cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per category for the 28 days from the cutoff."""
    return demand.demand_forecast(history(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    return recommendations.recommend(history(spark, data_dir), cutoff)


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit units per order as a function of discount for each category."""
    return demand.fit_discount_response(history(spark, data_dir))
