"""Revenue trends. Windows run over daily or monthly totals, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import divide_to_cents, mean_amount, total
from tillbook.functions.timestamps import month_label, month_start
from tillbook.operators.cleaning import filter_completed_orders


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate sales and revenue by hour of day. Sales without a timestamp get a separate row."""
    return (
        filter_completed_orders(orders)
        .groupBy("order_hour")
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum("net_revenue").alias("total_revenue"),
        )
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, its month-over-month change and its three-month moving average.

    Lags use calendar months: a month without sales has no row but still counts towards the offset.
    """
    monthly_totals = (
        filter_completed_orders(orders, "order_timestamp")
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("net_revenue").alias("earned"))
    )

    def lag_months(offset: int, column: str) -> Column:
        return F.max(F.when(F.col("age") == offset, F.col(column)))

    # Explode each month so it contributes to its own window and those of the next two months.
    return (
        monthly_totals.withColumn("age", F.explode(F.lit([0, 1, 2])))
        .groupBy(month_label(F.add_months("month", "age")).alias("order_month"))
        .agg(
            lag_months(0, "orders").alias("completed_orders"),
            lag_months(0, "earned").alias("revenue"),
            (lag_months(0, "earned") - lag_months(1, "earned")).alias("revenue_change"),
            mean_amount("earned").alias("moving_avg_revenue"),
        )
        .filter(F.col("completed_orders").isNotNull())
    )


def daily_category_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with its 7-day average, 7-day lag and month-to-date sum.

    Days without a sale have no row and count as 0.
    """
    daily_totals = (
        filter_completed_orders(orders, "order_timestamp")
        .groupBy("category", "order_date")
        .agg(total("net_revenue").alias("revenue"))
        .withColumn("day_no", F.unix_date("order_date"))
    )
    category_window = Window.partitionBy("category").orderBy("day_no")
    revenue_7d = F.sum("revenue").over(category_window.rangeBetween(-6, 0))
    revenue_week_before = F.sum("revenue").over(category_window.rangeBetween(-7, -7))
    month_window = Window.partitionBy("category", month_start("order_date")).orderBy(
        "day_no"
    )
    return daily_totals.select(
        "category",
        "order_date",
        "revenue",
        divide_to_cents(revenue_7d, F.lit(7)).alias("avg_revenue_7d"),
        F.coalesce(revenue_week_before, F.lit(0)).alias("revenue_week_before"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
    )


def local_day_revenue(orders: DataFrame, time_zone: str) -> DataFrame:
    """Compute each day's revenue and peak hour in a business time zone.

    `time_zone` is a name such as `Europe/Paris` or an offset such as `+05:30`. `shifted_orders`
    counts sales whose local and UTC dates differ. Ties for peak revenue go to the earliest hour.
    """
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "order_timestamp")
    local_date = F.col("local_time").cast("date")
    return (
        filter_completed_orders(orders, "order_timestamp")
        .withColumn("local_time", local_time)
        .groupBy(local_date.alias("local_date"), F.hour("local_time").alias("hour"))
        .agg(
            F.count("*").alias("orders"),
            total("net_revenue").alias("earned"),
            F.count_if(local_date != F.col("order_date")).alias("shifted"),
        )
        .groupBy("local_date")
        .agg(
            F.sum("orders").alias("completed_orders"),
            F.sum("earned").alias("revenue"),
            F.sum("shifted").alias("shifted_orders"),
            F.max_by("hour", F.struct("earned", -F.col("hour"))).alias("peak_hour"),
        )
    )
