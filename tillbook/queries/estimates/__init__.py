"""Approximate queries that use sketches to avoid the shuffle cost of exact aggregation."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.plans.scratch import materialize
from tillbook.queries.inputs import history, read_raw_history


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by category and month, with all totals, from stored sketches."""
    sketches_df = materialize(
        sketches.build_customer_sketches(history(spark, data_dir))
    )
    return sketches.estimate_distinct_customers(sketches_df)


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over rolling 7-day and 30-day windows for each day."""
    return sketches.estimate_rolling_customers(history(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of sale value by month and payment method."""
    return sketches.estimate_order_value_percentiles(history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and cities that each account for at least 0.5% of all orders."""
    return sketches.find_heavy_hitters(read_raw_history(spark, data_dir))
