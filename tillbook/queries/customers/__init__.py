"""Customer spend, segmentation and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators import accounts, customers, kpis, spend
from tillbook.queries.inputs import history
from tillbook.sources.tables import read_table


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named customer's cumulative spend after every sale."""
    return cast_decimals_to_double(spend.running_spend(history(spark, data_dir)))


def customer_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's trailing 30-day sales count and spend as of each sale."""
    return cast_decimals_to_double(spend.trailing_spend(history(spark, data_dir)))


def customer_enriched_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by account segment and home city, including unmatched sales."""
    accounts_df = read_table(spark, data_dir, "customer_accounts")
    return cast_decimals_to_double(
        kpis.revenue_by_account_segment(history(spark, data_dir), accounts_df)
    )


def merged_account_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its surviving account after merges and their combined spend."""
    accounts_df = read_table(spark, data_dir, "customer_accounts")
    return cast_decimals_to_double(
        accounts.merged_account_spend(history(spark, data_dir), accounts_df)
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, first and last sale, longest purchase gap and top category."""
    return cast_decimals_to_double(customers.lifetime_summary(history(spark, data_dir)))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend to show revenue concentration."""
    return cast_decimals_to_double(customers.spend_ranking(history(spark, data_dir)))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(customers.rfm_scores(history(spark, data_dir)))


def top_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two customers in each city with their share of its revenue."""
    return cast_decimals_to_double(
        customers.top_customers_per_city(history(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of first-time buyers."""
    return cast_decimals_to_double(customers.cohort_retention(history(spark, data_dir)))


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, retained, returning and lapsed customers by month."""
    return customers.monthly_movement(history(spark, data_dir))
