"""Canonical definitions of order validity, order amounts and sales.

Every job, daily load and micro-batch rebuilds these expressions. Most are SQL strings, which
need a single JVM call, whereas each Column operator needs about a dozen.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.functions.text import fill_blank
from tillbook.functions.timestamps import month_label
from tillbook.schema import (
    CLEAN_ORDER_SCHEMA,
    COMPLETED,
    UNKNOWN_CITY,
    UNKNOWN_CUSTOMER,
)


@dataclass(frozen=True)
class RowCounts:
    """Row counts before and after cleaning."""

    raw_rows: int
    valid_rows: int

    @property
    def dropped_rows(self) -> int:
        """The number of rows that failed validation."""
        return self.raw_rows - self.valid_rows

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the count expressions over raw orders, for use with `agg` or `observe`."""
        return [
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid()).alias("valid_rows"),
        ]

    @classmethod
    def of(cls, raw: DataFrame) -> "RowCounts":
        """Count raw and valid orders in a single scan of the three validated columns."""
        return cls(*raw.agg(*cls.aggregates()).first())

    def __str__(self) -> str:
        return f"{self.raw_rows} raw rows, {self.valid_rows} valid, {self.dropped_rows} dropped"


def is_valid() -> Column:
    """Check that an order has an id and a positive quantity and price; null means invalid."""
    return F.expr("order_id IS NOT NULL AND quantity > 0 AND unit_price > 0")


def is_completed() -> Column:
    """Check that an order's status is exactly COMPLETED; a null status evaluates to null."""
    return F.expr(f"order_status = '{COMPLETED}'")


def order_value() -> Column:
    """Return a cleaned order's amount after discount, regardless of status."""
    return round_to_cents(F.expr("gross_amount - discount_amount"))


def recognised_revenue_columns(amount: Column) -> dict[str, Column]:
    """Return the revenue columns, recognising `amount` only for completed orders."""
    return {
        "net_revenue": F.when(is_completed(), amount).otherwise(0),
        "is_successful_sale": is_completed(),
    }


def filter_valid_orders(raw: DataFrame) -> DataFrame:
    """Return the valid rows of `raw`, unchanged."""
    return raw.filter(is_valid())


def with_amounts(raw: DataFrame) -> DataFrame:
    """Add `gross_amount`, `discount_amount`, `net_revenue` and `is_successful_sale`.

    A null discount is not treated as 0: it makes the revenue of a completed order null.
    """
    return (
        raw.withColumn("gross_amount", round_to_cents(F.expr("unit_price * quantity")))
        .withColumn(
            "discount_amount", round_to_cents(F.expr("gross_amount * discount_percent"))
        )
        .withColumns(recognised_revenue_columns(order_value()))
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Drop invalid orders, fill in blank names and cities, and add amounts and date parts.

    Any extra columns in `raw` come first, followed by those of `schema.CLEAN_ORDER_SCHEMA`.
    Requires no shuffle and also supports streaming DataFrames.
    """
    extra_cols = [
        f"`{name}`" for name in raw.columns if name not in CLEAN_ORDER_SCHEMA.names
    ]
    order_date = F.expr("date(order_timestamp)")
    return (
        with_amounts(filter_valid_orders(raw))
        .withColumns(
            {
                "customer_name": fill_blank("customer_name", UNKNOWN_CUSTOMER),
                "city": fill_blank("city", UNKNOWN_CITY),
                "order_date": order_date,
                "order_month": month_label(order_date),
                "order_hour": F.hour("order_timestamp"),
            }
        )
        .selectExpr(*extra_cols, *CLEAN_ORDER_SCHEMA.names)
    )


def filter_completed_orders(orders: DataFrame, *non_null_cols: str) -> DataFrame:
    """Filter cleaned `orders` to completed ones with no nulls in `non_null_cols`."""
    completed = orders.filter(is_completed())
    for column in non_null_cols:
        completed = completed.filter(f"{column} IS NOT NULL")
    return completed
