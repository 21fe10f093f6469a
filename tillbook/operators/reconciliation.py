"""Reports on revenue recognition, reconciliation, restatements and late-arriving orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total, sum_where
from tillbook.functions.text import fill_blank
from tillbook.functions.timestamps import month_label, month_start
from tillbook.operators.cleaning import (
    is_completed,
    order_value,
    filter_valid_orders,
    with_amounts,
)
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize
from tillbook.schema import CANCELLED, COMPLETED, ORDER_COLUMNS, PENDING, RETURNED


def audit_revenue_recognition(orders: DataFrame) -> DataFrame:
    """Compare recognized revenue with the value of all cleaned orders, per status.

    `violations` counts orders that are not completed but have revenue or the success flag. It is
    0 for correct data, so this also works as a data quality check on any data lake.
    """
    is_recorded_as_sale = ~F.col("net_revenue").eqNullSafe(0) | F.col(
        "is_successful_sale"
    )
    is_violation = ~F.col("order_status").eqNullSafe(COMPLETED) & is_recorded_as_sale
    return orders.groupBy("order_status").agg(
        is_completed().alias("is_successful_sale"),
        F.count("*").alias("order_count"),
        total(order_value()).alias("unguarded_revenue"),
        total("net_revenue").alias("net_revenue"),
        (total(order_value()) - total("net_revenue")).alias("overstatement"),
        F.count_if(is_violation).alias("violations"),
    )


def revenue_reconciliation(orders: DataFrame) -> DataFrame:
    """Break down monthly gross order value into seven amounts that reconcile to the cent."""
    status = F.col("order_status")
    gross = F.col("gross_amount")
    is_other = status.isNull() | ~status.isin(COMPLETED, CANCELLED, RETURNED, PENDING)
    is_discount_missing = is_completed() & F.col("discount_percent").isNull()
    return (
        orders.groupBy(month_start("order_date").alias("order_month"))
        .agg(
            total(gross).alias("gross_total"),
            sum_where(status == CANCELLED, gross).alias("cancelled_gross"),
            sum_where(status == RETURNED, gross).alias("returned_gross"),
            sum_where(status == PENDING, gross).alias("pending_gross"),
            sum_where(is_other, gross).alias("other_gross"),
            sum_where(is_discount_missing, gross).alias("unknown_discount_gross"),
            sum_where(is_completed(), F.col("discount_amount")).alias("discounts"),
            total("net_revenue").alias("net_revenue"),
        )
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def restatement_diff(raw: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the orders a restated export would add, remove or change, with the revenue impact.

    The export replaces every day and category for which it has a valid row, so only those are
    compared. An order is unchanged if both sides have the same rows with the same counts.
    """
    scope = {
        "scope_date": F.col("order_timestamp").cast("date"),
        "scope_category": fill_blank("category", None),
    }
    new = filter_valid_orders(restated).withColumns(scope)
    scope_keys = materialize(new.select(*scope).distinct())
    old = join_groups(
        filter_valid_orders(raw).withColumns(scope),
        scope_keys,
        list(scope),
        "left_semi",
    )
    versions = (
        old.select(*ORDER_COLUMNS, F.lit(False).alias("is_new"))
        .unionByName(new.select(*ORDER_COLUMNS, F.lit(True).alias("is_new")))
        .groupBy(*ORDER_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
    )
    row_count_delta = F.col("after") - F.col("before")
    change_type = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(F.bool_or(row_count_delta != 0), "changed")
    )
    return (
        with_amounts(versions)
        .groupBy("order_id")
        .agg(
            change_type.alias("change_type"),
            F.sum("before").alias("old_rows"),
            F.sum("after").alias("new_rows"),
            total(F.col("net_revenue") * row_count_delta).alias("revenue_change"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by arrival date and lateness in calendar days.

    `arrivals` holds cleaned orders with a `received_at` column.
    """
    delivery_date = F.col("received_at").cast("date")
    delivery_rows = F.sum("order_rows").over(Window.partitionBy("delivery_date"))
    return (
        arrivals.groupBy(
            delivery_date.alias("delivery_date"),
            F.datediff(delivery_date, "order_date").alias("days_late"),
        )
        .agg(
            F.count("*").alias("order_rows"), total("net_revenue").alias("net_revenue")
        )
        .withColumn("share_of_delivery", F.col("order_rows") / delivery_rows)
    )
