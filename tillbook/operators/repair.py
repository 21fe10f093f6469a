"""Deduplication and imputation. Unlike row-level cleaning, these depend on other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import filter_valid_orders
from tillbook.plans.ordered import OrderedGroups, RunningMax
from tillbook.schema import ORDER_COLUMNS, UNKNOWN_CITY, UNKNOWN_CUSTOMER


def deduplicate_orders(raw: DataFrame) -> DataFrame:
    """Return the latest valid row per order id, with the id's valid row count as `source_rows`.

    Ties are broken by the greatest values in the remaining columns, so the result does not depend
    on input order.
    """
    tiebreakers = [
        name for name in ORDER_COLUMNS if name not in ("order_id", "order_timestamp")
    ]
    return (
        filter_valid_orders(raw)
        .groupBy("order_id")
        .agg(
            F.max(F.struct("order_timestamp", *tiebreakers)).alias("kept"),
            F.count("*").alias("source_rows"),
        )
        .select("order_id", "kept.*", "source_rows")
        .select(*ORDER_COLUMNS, "source_rows")
    )


def backfill_blanks(raw: DataFrame) -> DataFrame:
    """Forward-fill blank names and cities of valid orders with the customer's last known value.

    Orders with the same timestamp can fill each other, and ties go to the greatest value. Orders
    without a customer or timestamp are neither filled nor used as a source. Remaining blanks are
    set to the column's placeholder.
    """

    def nullify_missing(column: str, placeholder: str) -> Column:
        return F.when(~F.col(column).isin("", placeholder), F.col(column)).alias(column)

    def last_non_null(column: str) -> RunningMax:
        candidate = F.struct("order_timestamp", F.col(column).alias("value"))
        return RunningMax(F.when(F.col(column).isNotNull(), candidate))

    key_columns = ["order_id", "customer_id", "order_timestamp"]
    orders = filter_valid_orders(raw).select(
        *key_columns,
        nullify_missing("customer_name", UNKNOWN_CUSTOMER),
        nullify_missing("city", UNKNOWN_CITY),
    )
    name, city = F.col("customer_name"), F.col("city")
    is_fillable = (
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    has_blank = name.isNull() | city.isNull()

    # A row with a blank is scanned twice: first as a fill source, then as a fill target after all
    # source rows with the same timestamp.
    target_flags = F.when(has_blank, F.lit([False, True])).otherwise(F.lit([False]))
    # Group orders without a customer or timestamp by all columns, so they cannot fill each other.
    isolation_key = F.when(~is_fillable, F.struct(*orders.columns))
    exploded = orders.withColumn("apart", isolation_key).withColumn(
        "takes", F.explode(target_flags)
    )
    filled = (
        OrderedGroups.of(
            exploded, ["customer_id", "apart"], ["order_timestamp", "takes"]
        )
        .scan(last_name=last_non_null("customer_name"), last_city=last_non_null("city"))
        .rows.filter(F.col("takes") == has_blank)
    )
    return filled.select(
        *key_columns,
        F.coalesce(name, "last_name.value", F.lit(UNKNOWN_CUSTOMER)).alias(
            "customer_name"
        ),
        F.coalesce(city, "last_city.value", F.lit(UNKNOWN_CITY)).alias("city"),
        (name.isNull() & F.col("last_name").isNotNull()).alias("name_backfilled"),
        (city.isNull() & F.col("last_city").isNotNull()).alias("city_backfilled"),
    )
