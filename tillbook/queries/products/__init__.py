"""Product performance and market basket queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators import baskets, journeys, products
from tillbook.queries.inputs import history
from tillbook.sources.tables import read_table


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the two highest revenues in each category, including ties."""
    return cast_decimals_to_double(
        products.top_products_per_category(history(spark, data_dir))
    )


def product_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue with its rank and dense rank within its category."""
    return cast_decimals_to_double(
        products.product_revenue_ranks(history(spark, data_dir))
    )


def product_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and cancellation rates per product, and the resulting lost revenue."""
    return cast_decimals_to_double(
        products.product_status_rates(history(spark, data_dir))
    )


def catalog_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with sales: unsold and unlisted products, and sales below list price."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return cast_decimals_to_double(
        products.catalog_sell_through(history(spark, data_dir), catalog)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers buy on the same day, with their lift."""
    return baskets.find_frequent_pairs(history(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are bought together into bundle candidates."""
    return baskets.affinity_groups(history(spark, data_dir))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over customers' consecutive purchases."""
    return journeys.product_page_rank(history(spark, data_dir))
