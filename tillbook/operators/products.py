"""Product rankings and performance. Products are keyed by category and name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total, sum_where
from tillbook.operators.cleaning import order_value, filter_completed_orders
from tillbook.operators.distributions import compute_rank_stats
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize
from tillbook.schema import CANCELLED, RETURNED

PRODUCT_KEY = ("category", "product_name")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    rank_column: str,
    places: int,
) -> DataFrame:
    """Return the rows with each group's top `places` values, ties included, and their dense rank.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*group_keys).orderBy(F.desc(value_column))
    )
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= places)


def product_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue for each product with at least one sale."""
    return (
        filter_completed_orders(orders)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("net_revenue").alias("product_revenue"))
    )


def top_products_per_category(orders: DataFrame, places: int = 2) -> DataFrame:
    """Return the top products by revenue in each category, sorted by category and rank."""
    top_products = top_n_per_group(
        product_revenue(orders),
        ["category"],
        "product_revenue",
        "rank_in_category",
        places,
    )
    return top_products.orderBy("category", "rank_in_category", "product_name")


def product_revenue_ranks(orders: DataFrame) -> DataFrame:
    """Return each product's revenue with its rank and dense rank within the category."""
    revenues = materialize(product_revenue(orders))
    rank_stats = compute_rank_stats(revenues, ["category"], "product_revenue")
    return join_groups(revenues, rank_stats, ["category", "product_revenue"]).select(
        *PRODUCT_KEY,
        "product_revenue",
        (F.col("rows_above") + 1).cast("int").alias("rank_with_gaps"),
        (F.col("values_above") + 1).cast("int").alias("rank_in_category"),
    )


def product_status_rates(orders: DataFrame) -> DataFrame:
    """Compute each product's return rate, cancellation rate and resulting lost revenue.

    The category's overall return rate is included for comparison.
    """
    status = F.col("order_status")
    per_product = materialize(
        orders.groupBy(*PRODUCT_KEY).agg(
            F.count("*").alias("order_count"),
            F.count_if(status == RETURNED).alias("returned"),
            F.count_if(status == CANCELLED).alias("cancelled"),
            sum_where(status.isin(RETURNED, CANCELLED), order_value()).alias(
                "lost_revenue"
            ),
        )
    )
    per_category = per_product.groupBy("category").agg(
        (F.sum("returned") / F.sum("order_count")).alias("category_return_rate")
    )
    return join_groups(per_product, per_category, ["category"]).select(
        *PRODUCT_KEY,
        "order_count",
        (F.col("returned") / F.col("order_count")).alias("return_rate"),
        (F.col("cancelled") / F.col("order_count")).alias("cancel_rate"),
        "category_return_rate",
        "lost_revenue",
    )


def catalog_sell_through(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize sales for every listed or sold product, including orders below list price.

    `listing` is `sold`, `unsold` (listed, but without a sale) or `unlisted` (sold, but not in
    the catalog). Catalog rows are unioned with the sales as rows with a null quantity, because a
    full outer join supports neither broadcasting nor splitting a best seller's skewed partition.
    """
    listed = catalog.select(*PRODUCT_KEY, "list_price", F.lit(True).alias("is_listed"))
    sales = filter_completed_orders(orders).select(
        *PRODUCT_KEY, "unit_price", "quantity", "net_revenue"
    )
    listing_status = (
        F.when(F.count("is_listed") == 0, "unlisted")
        .when(F.count("quantity") == 0, "unsold")
        .otherwise("sold")
    )
    return (
        join_groups(sales, listed, PRODUCT_KEY)
        .unionByName(listed, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(
            listing_status.alias("listing"),
            F.max("list_price").alias("list_price"),
            total("quantity").alias("units_sold"),
            total("net_revenue").alias("product_revenue"),
            F.count_if(F.col("unit_price") < F.col("list_price")).alias(
                "orders_below_list"
            ),
        )
    )
