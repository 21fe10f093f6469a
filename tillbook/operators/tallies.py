"""Pre-aggregated orders, which the standard reports accept in place of individual orders.

An aggregate holds the sums `quantity` and `net_revenue` and the counts `order_rows` (all orders)
and `priced_rows` (orders with non-null revenue). Orders can be added and retracted exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ADDITIVE_COLUMNS = ("order_rows", "priced_rows", "quantity", "net_revenue", "buyers")


def is_preaggregated(orders: DataFrame) -> bool:
    """Return whether `orders` is pre-aggregated, so that one row may represent several orders."""
    return {"order_rows", "priced_rows"} <= set(orders.columns)


def order_count(orders: DataFrame) -> str:
    """Return the SQL aggregate that counts orders, whether or not they are pre-aggregated."""
    return "sum(order_rows)" if is_preaggregated(orders) else "count(*)"


def priced_count_sql(orders: DataFrame) -> str:
    """Like `order_count`, but count only orders with non-null revenue."""
    return "sum(priced_rows)" if is_preaggregated(orders) else "count(net_revenue)"


def to_signed_deltas(signed_orders: DataFrame) -> DataFrame:
    """Convert orders with a `sign` (1 to add, -1 to retract) into aggregate deltas."""
    return signed_orders.withColumns(
        {
            "order_rows": F.col("sign"),
            "priced_rows": F.expr("if(net_revenue IS NULL, 0, sign)"),
            "quantity": F.expr("sign * quantity"),
            "net_revenue": F.expr("if(sign < 0, -net_revenue, net_revenue)"),
        }
    )


def sum_aggregates(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the additive columns by order status and `group_keys`."""
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in _ADDITIVE_COLUMNS
        if name in df.columns
    ]
    return df.groupBy("order_status", *group_keys).agg(*sums)


def drop_retracted_groups(df: DataFrame) -> DataFrame:
    """Drop fully retracted groups from `sum_aggregates` output.

    Revenue is reset to null where no priced orders remain, as if the retracted orders had never
    been added.
    """
    revenue = F.expr("if(priced_rows > 0, net_revenue, NULL)")
    return df.filter("order_rows > 0").withColumn("net_revenue", revenue)
