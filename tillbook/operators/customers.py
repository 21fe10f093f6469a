"""Customer profiles, rankings and cohorts. Sales with a null customer id are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.timestamps import (
    month_label,
    month_start,
    calendar_months_between,
)
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.distributions import compute_rank_stats
from tillbook.operators.products import top_n_per_group
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, materialize_with_metrics
from tillbook.schema import UNKNOWN_CITY

RFM_BUCKETS = 5


def lifetime_summary(orders: DataFrame) -> DataFrame:
    """Summarise each customer's sales, spend, first and last sale, longest gap and top category.

    Ties for favourite category go to the one that sorts first. Aggregation state per customer is
    bounded by the number of distinct dates and categories, not by the number of orders.
    """
    dates = F.col("sale_dates")
    gap_days = F.transform(
        dates, lambda date, index: F.datediff(date, F.get(dates, index - 1))
    )
    return (
        filter_completed_orders(orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("completed_orders"),
            total("net_revenue").alias("total_spend"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
            F.sort_array(F.collect_set("order_date")).alias("sale_dates"),
            F.mode("category", deterministic=True).alias("favourite_category"),
        )
        .withColumn("sale_dates", F.array_max(gap_days))
        .withColumnRenamed("sale_dates", "longest_gap_days")
    )


def spend_ranking(orders: DataFrame) -> DataFrame:
    """Rank customers by descending spend, with cumulative spend and share (ties included)."""
    customers = materialize(
        filter_completed_orders(orders, "customer_id")
        .groupBy("customer_id")
        .agg(total("net_revenue").alias("total_spend"))
    )
    rank_stats = compute_rank_stats(
        customers.withColumn("everyone", F.lit(True)), ["everyone"], "total_spend"
    )
    return join_groups(customers, rank_stats, ["total_spend"]).select(
        "customer_id",
        "total_spend",
        (F.col("rows_above") + 1).alias("spend_rank"),
        F.col("sum_from_top").alias("cumulative_spend"),
        F.try_divide(F.col("sum_from_top").cast("double"), "group_sum").alias(
            "cumulative_share"
        ),
    )


def compute_rfm_metrics(
    orders: DataFrame, amount_col: str, total_col: str
) -> DataFrame:
    """Compute each customer's `recency_days`, `frequency` and sum of `amount_col`.

    Recency is relative to the latest sale across customers. Sales with no timestamp are excluded.
    """
    customers, metrics = materialize_with_metrics(
        filter_completed_orders(orders, "customer_id", "order_timestamp")
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            total(amount_col).alias(total_col),
        ),
        day=F.max("last_day"),
    )
    recency = (F.lit(metrics["day"]).cast("int") - F.col("last_day")).alias(
        "recency_days"
    )
    return customers.select("customer_id", recency, "frequency", total_col)


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend.

    A score is 1 + floor(5 * fraction of customers with a strictly worse value), so ties get equal
    scores. Only the quintile thresholds (at most 15 values) are collected to the driver, which
    avoids three joins against the customer table.
    """
    customers = compute_rfm_metrics(orders, "net_revenue", "monetary")
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "score", "merit"
    )
    thresholds = (
        compute_rank_stats(unpivoted, ["score"], "merit")
        .groupBy(
            "score",
            F.expr(f"1 + {RFM_BUCKETS} * rows_below div group_rows").alias("grade"),
        )
        .agg(F.min("merit").alias("begins_at"))
        .collect()
    )
    scores = {score_col: F.lit(1) for score_col in rank_exprs}
    for score_col, bucket, lower_bound in sorted(thresholds):
        scores[score_col] = F.when(
            rank_exprs[score_col] >= lower_bound, bucket
        ).otherwise(scores[score_col])
    return customers.withColumns(scores)


def top_customers_per_city(orders: DataFrame, top_n: int = 2) -> DataFrame:
    """Return the top customers by revenue in each known city, with their share of its revenue."""
    customer_revenue = materialize(
        filter_completed_orders(orders, "customer_id")
        .filter(F.col("city") != UNKNOWN_CITY)
        .groupBy("city", "customer_id")
        .agg(total("net_revenue").alias("customer_revenue"))
    )
    city_revenue = customer_revenue.groupBy("city").agg(
        F.sum("customer_revenue").alias("city_revenue")
    )
    top_customers = top_n_per_group(
        customer_revenue, ["city"], "customer_revenue", "rank_in_city", top_n
    )
    share = F.try_divide(F.col("customer_revenue").cast("double"), "city_revenue")
    return (
        top_customers.join(city_revenue, "city")
        .withColumn("city_share", share)
        .drop("city_revenue")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        _active_months(orders)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("spend").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            month_label(F.col("cohort")).alias("cohort_month"),
            calendar_months_between("cohort", "month").alias("months_since"),
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def monthly_movement(orders: DataFrame) -> DataFrame:
    """Count each month's customers as new, retained from the prior month or returning after a gap.

    `lapsed_customers` bought in the prior month but not in the current one.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    gap_months = calendar_months_between(F.lag("month").over(customer_window), "month")
    # Emit each customer for the purchase month and again for the next month, to detect churn.
    is_active = F.col("ahead") == 0
    retained_count = F.count_if(is_active & (F.col("pause") == 1))
    return (
        _active_months(orders)
        .withColumn("pause", gap_months)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", "ahead").alias("order_month"))
        .agg(
            F.count_if(is_active).alias("active_customers"),
            F.count_if(is_active & F.col("pause").isNull()).alias("new_customers"),
            retained_count.alias("retained_customers"),
            F.count_if(is_active & (F.col("pause") > 1)).alias("returning_customers"),
            (F.count_if(~is_active) - retained_count).alias("lapsed_customers"),
        )
        .filter(F.col("active_customers") > 0)
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def _active_months(orders: DataFrame) -> DataFrame:
    """Aggregate spend per customer and active month, limiting each customer to a row per month."""
    return (
        filter_completed_orders(orders, "customer_id", "order_timestamp")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total("net_revenue").alias("spend"))
    )
