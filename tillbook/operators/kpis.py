"""Sales KPIs by category, payment method, discount and customer segment.

These are plain aggregations. Partial aggregation runs in each task before the shuffle, so a
skewed category or customer shuffles no more data than any other key.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import divide_to_cents
from tillbook.functions.timestamps import month_label, month_start
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.tallies import is_preaggregated, order_count, priced_count_sql
from tillbook.plans.tasks import repartition_by_row_count

# Inclusive upper bounds of the discount bands. Anything above the last is invalid.
DISCOUNT_BANDS = {
    "none": Decimal("0"),
    "low": Decimal("0.10"),
    "medium": Decimal("0.25"),
    "high": Decimal("1"),
}

# Cube dimensions and the bit each sets in `rollup_level` when it is rolled up.
_CUBE_GROUPING_BITS = {"category": 4, "payment_method": 2, "month": 1}
_CUBE_SALES_PER_TASK = 250_000


def category_kpis(orders: DataFrame, customer_rsd: float | None = None) -> DataFrame:
    """Compute revenue, sales, units, average order value and distinct customers per category.

    Results are sorted by revenue descending. Customer counts are exact unless `customer_rsd`, a
    relative standard error, is set; approximating them avoids shuffling customer ids.
    Pre-aggregated input uses its `buyers` column instead.
    """
    if is_preaggregated(orders):
        customer_count = F.sum("buyers")
    elif customer_rsd is None:
        customer_count = F.count_distinct("customer_id")
    else:
        customer_count = F.approx_count_distinct("customer_id", customer_rsd)
    return (
        filter_completed_orders(orders)
        .groupBy("category")
        .agg(
            F.sum("net_revenue").alias("total_net_revenue"),
            F.expr(order_count(orders)).alias("completed_orders"),
            F.sum("quantity").alias("total_units_sold"),
            _mean_revenue(orders).alias("avg_order_value"),
            customer_count.alias("unique_customers"),
        )
        .orderBy(F.desc("total_net_revenue"), "category")
    )


def payment_kpis(orders: DataFrame) -> DataFrame:
    """Compute sales, revenue and average value per payment method, by revenue descending."""
    return (
        filter_completed_orders(orders)
        .groupBy("payment_method")
        .agg(
            F.expr(order_count(orders)).alias("transaction_count"),
            F.sum("net_revenue").alias("total_revenue"),
            _mean_revenue(orders).alias("avg_transaction_value"),
        )
        .orderBy(F.desc("total_revenue"), "payment_method")
    )


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Sum revenue per category, using one scan of six columns and one small shuffle."""
    return (
        filter_completed_orders(orders)
        .groupBy("category")
        .agg(F.sum("net_revenue").alias("revenue"))
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Compute sales KPIs by category, payment method and month, including all subtotals.

    `rollup_level` is a bitmask of the rolled-up dimensions (4 for category, 2 for payment method,
    1 for month) that distinguishes subtotals from real nulls. Each customer is counted in only
    one cell per subtotal, which makes all measures additive, so the cube's 8x row expansion
    applies only to the aggregated cells.
    """
    sales = filter_completed_orders(orders).withColumn(
        "month", month_start("order_date")
    )
    per_customer = sales.groupBy(*_CUBE_GROUPING_BITS, "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("net_revenue").alias("revenue"),
        F.count("net_revenue").alias("amounts"),
    )
    first_flags = _first_occurrence_flags()
    cells = (
        repartition_by_row_count(
            per_customer, "customer_id", sales.count(), _CUBE_SALES_PER_TASK
        )
        .withColumns(first_flags)
        .groupBy(*_CUBE_GROUPING_BITS)
        .agg(
            *[F.sum(name).alias(name) for name in ("orders", "revenue", "amounts")],
            F.array(*map(F.count_if, sorted(first_flags))).alias("customers_by_level"),
        )
    )
    level = F.grouping_id().cast("int")
    customers = F.array(
        *[F.sum(F.get("customers_by_level", i)) for i in range(len(first_flags))]
    )
    return (
        cells.cube(*_CUBE_GROUPING_BITS)
        .agg(
            level.alias("rollup_level"),
            F.sum("orders").alias("completed_orders"),
            F.sum("revenue").alias("total_net_revenue"),
            divide_to_cents(F.sum("revenue"), F.sum("amounts")).alias(
                "avg_order_value"
            ),
            F.get(customers, level).alias("unique_customers"),
        )
        .select(
            "rollup_level",
            "category",
            "payment_method",
            month_label(F.col("month")).alias("order_month"),
            "completed_orders",
            "total_net_revenue",
            "avg_order_value",
            "unique_customers",
        )
    )


def discount_band_performance(orders: DataFrame) -> DataFrame:
    """Compute sales, units, total discount and revenue per category and discount band."""
    discount = F.col("discount_percent")
    band = F.when(discount.isNull(), "unknown").when(discount < 0, "invalid")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    return (
        filter_completed_orders(orders)
        .groupBy("category", band.otherwise("invalid").alias("discount_band"))
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("gross_amount").alias("gross_total"),
            F.sum("discount_amount").alias("discount_total"),
            F.sum("net_revenue").alias("total_net_revenue"),
        )
    )


def revenue_by_account_segment(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute sales, distinct customers and revenue per account segment and home city.

    Sales with no matching account are kept in a separate row. Aggregating per customer before
    the join removes join key skew and avoids a distinct count.
    """
    per_customer = (
        filter_completed_orders(orders)
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("revenue"))
    )
    profiles = accounts.select(
        "customer_id", "segment", "home_city", F.lit(True).alias("found")
    )
    return (
        per_customer.join(profiles, "customer_id", "left")
        .groupBy(
            F.col("found").isNotNull().alias("has_account"), "segment", "home_city"
        )
        .agg(
            F.sum("orders").alias("completed_orders"),
            F.count("customer_id").alias("unique_customers"),
            F.sum("revenue").alias("total_net_revenue"),
        )
    )


def _mean_revenue(orders: DataFrame) -> Column:
    return divide_to_cents(F.sum("net_revenue"), F.expr(priced_count_sql(orders)))


def _first_occurrence_flags() -> dict[str, Column]:
    """Build one flag per `rollup_level` that marks each customer's first row in a subtotal.

    A customer has at most one row per cell. Every subset of the three dimensions is a prefix of
    one of their rotations, so three sorts cover all levels.
    """
    flags, dimensions = {}, list(_CUBE_GROUPING_BITS)
    for rotation in range(len(dimensions)):
        sort_columns = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy("customer_id").orderBy(*sort_columns)
        for prefix_length in range(len(sort_columns) + 1):
            subtotal_key = F.struct("customer_id", *sort_columns[:prefix_length])
            is_first = ~subtotal_key.eqNullSafe(F.lag(subtotal_key).over(window))
            level = sum(
                _CUBE_GROUPING_BITS[name] for name in sort_columns[prefix_length:]
            )
            flags[f"first_{level}"] = F.col("customer_id").isNotNull() & is_first
    return flags
