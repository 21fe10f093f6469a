"""Cleaned orders, and sales by category, payment method, city and time."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators import distributions, kpis, trends, views
from tillbook.operators.cleaning import RowCounts, clean_orders
from tillbook.plans.explain import describe_plan
from tillbook.queries.inputs import history, read_raw_history
from tillbook.schema import CLEAN_ORDER_SCHEMA, ORDER_COLUMNS

log = logging.getLogger(__name__)

WEEKDAY_SALES_SQL = """
SELECT category,
       weekday(order_date) + 1 AS iso_weekday,
       count(*) AS order_count,
       count_if(is_successful_sale) AS completed_orders,
       sum(net_revenue) AS revenue
FROM transactions_view
GROUP BY ALL
"""


def clean_transactions(
    spark: SparkSession, data_dir: str, report: Observation | str = "cleaning"
) -> DataFrame:
    """Return valid orders with blanks filled and amounts, success flag and date parts added.

    Running an action on the result publishes the `raw_rows` and `valid_rows` metrics to `report`,
    or to query listeners under that name if `report` is a string.
    """
    raw_orders = read_raw_history(spark, data_dir).observe(
        report, *RowCounts.aggregates()
    )
    derived_columns = [
        name for name in CLEAN_ORDER_SCHEMA.names if name not in ORDER_COLUMNS
    ]
    return cast_decimals_to_double(
        clean_orders(raw_orders).select(*ORDER_COLUMNS, *derived_columns)
    )


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sales, units, average order value and customers per category, best first."""
    return cast_decimals_to_double(kpis.category_kpis(history(spark, data_dir)))


def payment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue and average sale value per payment method, best first."""
    return cast_decimals_to_double(kpis.payment_kpis(history(spark, data_dir)))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category and log the query plan without executing it."""
    revenue = cast_decimals_to_double(
        kpis.revenue_by_category(history(spark, data_dir))
    )
    log.info("plan of revenue by category:\n%s", describe_plan(revenue))
    return revenue


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue, using SQL over `transactions_view`."""
    return cast_decimals_to_double(views.top_cities(history(spark, data_dir)))


def analyst_sql(
    spark: SparkSession, data_dir: str, text: str = WEEKDAY_SALES_SQL
) -> DataFrame:
    """Run ad hoc SQL on the cleaned orders in `transactions_view` (default: sales per weekday)."""
    return cast_decimals_to_double(views.run_sql(history(spark, data_dir), text))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube over category, payment method and month, with all subtotals."""
    return cast_decimals_to_double(kpis.revenue_cube(history(spark, data_dir)))


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount cost and sales performance per category and discount band."""
    return cast_decimals_to_double(
        kpis.discount_band_performance(history(spark, data_dir))
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and 99th percentile of sale value per category."""
    return cast_decimals_to_double(
        distributions.order_value_percentiles(history(spark, data_dir))
    )


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of day, to find the peak trading hours."""
    return cast_decimals_to_double(trends.hourly_revenue(history(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its month-over-month change and three-month moving average."""
    return cast_decimals_to_double(trends.monthly_trend(history(spark, data_dir)))


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category revenue with 7-day average, prior-week and month-to-date values."""
    return cast_decimals_to_double(
        trends.daily_category_trend(history(spark, data_dir))
    )


def local_day_revenue(
    spark: SparkSession, data_dir: str, zone: str = "+05:30"
) -> DataFrame:
    """Return revenue and peak hour per day in the business's local time zone."""
    return cast_decimals_to_double(
        trends.local_day_revenue(history(spark, data_dir), zone)
    )
