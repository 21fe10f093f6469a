"""Sketch-based approximations, for when exact results would shuffle every customer or value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.timestamps import month_label, month_start
from tillbook.operators.cleaning import filter_completed_orders, filter_valid_orders

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The rank error of an approximate percentile is at most 1/5000 of its group's row count.
_PERCENTILE_ACCURACY = 5000


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count sales and build a mergeable HLL sketch of `customers` per category and month."""
    return (
        filter_completed_orders(orders)
        .groupBy("category", month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("completed_orders"), _customer_sketch())
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Roll up sales and approximate distinct customers from `build_customer_sketches` output.

    `rollup_level` is 0 per category and month, 1 per category, 2 per month and 3 overall.
    The orders are not rescanned. Sketches from several loads may be passed together, even for
    the same category and month.
    """
    return (
        sketches.cube("category", "order_month")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("completed_orders").alias("completed_orders"),
            _estimate_union(F.col("customers")).alias("approx_customers"),
        )
        .select(
            "rollup_level",
            "category",
            "order_month",
            "completed_orders",
            "approx_customers",
        )
    )


def estimate_rolling_customers(
    orders: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day with a sale.

    One sketch is built per day and merged into every window that includes that day.
    """
    daily_sketches = (
        filter_completed_orders(orders, "customer_id", "order_timestamp")
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), _customer_sketch())
    )
    age = F.col("age")
    estimates = [
        _estimate_union(F.when(age < days, F.col("customers"))).alias(
            f"customers_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("order_date", age).alias("order_date"))
        .agg(
            F.max(F.when(age == 0, F.col("orders"))).alias("completed_orders"),
            *estimates,
        )
        .filter(F.col("completed_orders").isNotNull())
    )


def estimate_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 completed order value per month and payment method."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    revenue = F.col("net_revenue").cast("double")
    estimates = F.percentile_approx(
        revenue, list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_completed_orders(orders, "net_revenue")
        .groupBy(month_start("order_date").alias("order_month"), "payment_method")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def find_heavy_hitters(
    raw: DataFrame,
    dimensions: Sequence[str] = ("customer_id", "product_name", "city"),
    one_in: int = 200,
) -> DataFrame:
    """Find the values of each string column that occur in at least `1 / one_in` of valid orders.

    The first pass builds a fixed-size frequent-items summary per column, which may have false
    positives but no false negatives. The second pass counts only those candidates. In both
    passes, shuffle size is independent of column cardinality.
    """
    orders = filter_valid_orders(raw).select(*dimensions)
    frequent_items = orders.freqItems(list(dimensions), 1 / (one_in + 1)).first()
    candidates = [
        F.when(
            F.col(name).isin([value for value in values if value]), F.col(name)
        ).alias(name)
        for name, values in zip(dimensions, frequent_items)
    ]
    # Non-candidates are grouped under null, so the total order count needs no extra scan.
    total_orders = F.sum("approx_orders").over(Window.partitionBy("dimension"))
    return (
        orders.unpivot([], candidates, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("approx_orders"))
        .withColumn("is_heavy", F.col("approx_orders") * one_in >= total_orders)
        .filter(F.col("is_heavy") & F.col("dimension_value").isNotNull())
        .drop("is_heavy")
    )


def _customer_sketch() -> Column:
    return F.hll_sketch_agg(_customer_key(), _HLL_LG_CONFIG_K).alias("customers")


def _customer_key() -> Column:
    """Hash non-null customer ids, because sketches skip empty strings, which are valid ids."""
    return F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))


def _estimate_union(sketches: Column) -> Column:
    """Merge a group's sketches and estimate the distinct count.

    An unmerged sketch's estimate depends on insertion order. Merging it with itself forces an
    estimate from the registers alone, so the same customers always give the same result.
    """
    union = F.hll_union_agg(sketches)
    return F.hll_sketch_estimate(F.hll_union(union, union))
