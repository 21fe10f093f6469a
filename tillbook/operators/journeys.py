"""Transitions between customers' consecutive purchases. Products are identified by name only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_where
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.graphs import page_rank
from tillbook.plans.ordered import OrderedGroups, Lag
from tillbook.plans.scratch import materialize


def count_purchase_transitions(orders: DataFrame) -> DataFrame:
    """Count (as `weight`) how often customers bought `target` right after a different `source`.

    First purchases and consecutive purchases of the same product are counted under a null source.
    """
    sort_cols = ["order_timestamp", "order_id", "product_name"]
    purchases = filter_completed_orders(
        orders, "customer_id", "product_name", "order_timestamp"
    )
    return (
        OrderedGroups.of(
            purchases.select("customer_id", *sort_cols), ["customer_id"], sort_cols
        )
        .scan(before=Lag(F.col("product_name")))
        .rows.groupBy(
            F.when(F.col("before") != F.col("product_name"), F.col("before")).alias(
                "source"
            ),
            F.col("product_name").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def product_page_rank(orders: DataFrame) -> DataFrame:
    """Return each sold product's weighted in-degree and PageRank in the transition graph."""
    transitions = materialize(count_purchase_transitions(orders))
    is_edge = F.col("source").isNotNull()
    products = transitions.groupBy(F.col("target").alias("node")).agg(
        sum_where(is_edge, F.col("weight")).alias("incoming_weight")
    )
    scores = page_rank(products.select("node"), transitions.filter(is_edge))
    return products.join(scores, "node").withColumnRenamed("node", "product_name")
