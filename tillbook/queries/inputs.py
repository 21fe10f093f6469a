"""Readers for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_orders
from tillbook.sources.tables import read_table


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history."""
    return read_table(spark, data_dir, "raw_transactions")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order history."""
    return clean_orders(read_raw_history(spark, data_dir))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw feeds of new orders and order updates."""
    return read_table(spark, data_dir, "daily_orders"), read_table(
        spark, data_dir, "order_updates"
    )
