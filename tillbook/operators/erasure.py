"""Remove personal data (PII) from the orders of customers who requested erasure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.joins import semi_join, anti_join
from tillbook.plans.scratch import materialize
from tillbook.schema import UNKNOWN_CITY, UNKNOWN_CUSTOMER

_PLACEHOLDERS = {"customer_name": UNKNOWN_CUSTOMER, "city": UNKNOWN_CITY}


def get_erasure_requests(accounts: DataFrame) -> DataFrame:
    """Materialize the `customer_id` of every account that requested erasure."""
    return materialize(
        accounts.filter("erasure_requested_on IS NOT NULL").select("customer_id")
    )


def find_unerased_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the orders of customers in `requests` that still contain a name or city."""
    has_pii = F.array(*_PLACEHOLDERS) != F.lit(list(_PLACEHOLDERS.values()))
    return semi_join(orders.filter(has_pii), requests)


def anonymise_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all `orders`, masking name and city with placeholders for customers in `requests`."""
    placeholder_cols = {
        name: F.lit(placeholder) for name, placeholder in _PLACEHOLDERS.items()
    }
    anonymised_orders = semi_join(orders, requests).withColumns(placeholder_cols)
    return anti_join(orders, requests).unionByName(anonymised_orders)
