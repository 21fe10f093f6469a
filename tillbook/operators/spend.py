"""Cumulative and trailing-window customer spend as of each sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.timestamps import hours_interval
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.plans.ordered import OrderedGroups, RunningSum
from tillbook.schema import UNKNOWN_CUSTOMER


def running_spend(orders: DataFrame) -> DataFrame:
    """Return each sale with the customer's cumulative spend up to and including it.

    Sales without a customer name are omitted from the output but count towards later totals.
    Timestamp ties are broken by order id, revenue and name, so the result is deterministic.
    """
    sales = filter_completed_orders(orders).select(
        "customer_id", "customer_name", "order_id", "order_timestamp", "net_revenue"
    )
    sort_columns = ["order_timestamp", "order_id", "net_revenue", "customer_name"]
    return (
        OrderedGroups.of(sales, ["customer_id"], sort_columns)
        .scan(running_total_spend=RunningSum(F.col("net_revenue")))
        .rows.filter(F.col("customer_name") != UNKNOWN_CUSTOMER)
    )


def trailing_spend(orders: DataFrame, days: int = 30) -> DataFrame:
    """Return each sale with the customer's sales count and spend over the trailing `days` days.

    The window includes the sale itself. Output columns are named after the window length, such as
    `orders_30d` and `spend_30d`. Sales without a customer or timestamp are excluded.

    A sliding window frame would re-aggregate the whole window for every row. Instead, each sale
    is added to a running sum at its timestamp and subtracted `days` later, so the cost stays
    linear for high-volume customers.
    """
    placed_at = F.col("order_timestamp")
    revenue = F.col("net_revenue")

    def make_event(timestamp: Column, weight: int) -> Column:
        is_query = F.lit(weight == 0)
        return F.struct(
            timestamp.alias("order_timestamp"),
            is_query.alias("is_reading"),
            F.lit(weight).alias("weight"),
            F.when(is_query, F.col("order_id")).alias("order_id"),
        )

    add_event = make_event(placed_at, 1)
    expire_event = make_event(placed_at + hours_interval(24 * days), -1)
    query_event = make_event(placed_at, 0)
    events = filter_completed_orders(orders, "customer_id", "order_timestamp").select(
        "customer_id",
        "net_revenue",
        F.inline(F.array(add_event, expire_event, query_event)),
    )
    return (
        OrderedGroups.of(events, ["customer_id"], ["order_timestamp", "is_reading"])
        .scan(
            orders=RunningSum(F.col("weight")),
            spend=RunningSum(revenue * F.col("weight")),
        )
        .rows.filter("is_reading")
        .select(
            "customer_id",
            "order_id",
            "order_timestamp",
            "net_revenue",
            F.col("orders").alias(f"orders_{days}d"),
            F.coalesce("spend", F.lit(0)).alias(f"spend_{days}d"),
        )
    )
