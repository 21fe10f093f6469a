"""Cleaned orders as a SQL view, for those who would rather write SQL than Python."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tillbook.operators.tallies import order_count, priced_count_sql
from tillbook.schema import UNKNOWN_CITY

ORDERS_VIEW = "transactions_view"

# The average is `functions.money.divide_to_cents`, spelled in SQL.
_TOP_CITIES_SQL = f"""
WITH per_city AS (
    SELECT city, {{sales}} AS sales, sum(net_revenue) AS revenue, {{priced}} AS priced
    FROM {ORDERS_VIEW}
    WHERE is_successful_sale AND city <> :placeholder
    GROUP BY city
)
SELECT city,
       sales AS total_orders,
       revenue AS city_revenue,
       round(try_divide(revenue - try_mod(revenue, priced * 0.001), priced), 2)
           AS city_avg_order_value
FROM per_city
ORDER BY city_revenue DESC NULLS LAST, city
LIMIT :places
"""


def register_view(
    orders: DataFrame, name: str = ORDERS_VIEW, shared: bool = False
) -> None:
    """Make `orders` available to SQL under `name`.

    The view belongs to the session. A `shared` one is visible to all sessions of the application
    instead, as `global_temp.<name>`.
    """
    if shared:
        orders.createOrReplaceGlobalTempView(name)
    else:
        orders.createOrReplaceTempView(name)


def run_sql(
    orders: DataFrame, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Answer SQL `text` in which `orders` is `transactions_view`.

    `parameters` fill the text's `:name` markers as values, so they need no quoting.
    """
    register_view(orders)
    return orders.sparkSession.sql(text, args=dict(parameters or {}))


def top_cities(orders: DataFrame, places: int = 5) -> DataFrame:
    """The known cities with the highest revenue. Ties go to the city that sorts first."""
    text = _TOP_CITIES_SQL.format(
        sales=order_count(orders), priced=priced_count_sql(orders)
    )
    return run_sql(orders, text, {"placeholder": UNKNOWN_CITY, "places": places})
