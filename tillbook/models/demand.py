"""Demand forecasting and discount response modeling by category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.operators.cleaning import filter_completed_orders
from tillbook.plans.scratch import materialize

# A category's history restarts after a sales gap longer than this. Otherwise a single order from
# a POS terminal with an unset clock would add decades of zero-demand days.
_MAX_GAP_DAYS = 365


def demand_forecast(
    orders: DataFrame, cutoff: date, horizon_days: int = 28, half_life_days: float = 42
) -> DataFrame:
    """Return forecast and actual daily units per category, starting at `cutoff`.

    The forecast is the store-wide median for the weekday, multiplied by the category's median
    share of that baseline. Medians are robust to bulk orders and cover all days since sales began.
    Each day's weight decays exponentially with a half-life of `half_life_days`.
    """
    day_no, units = F.col("day_no"), F.col("units")
    weekday = F.pmod(day_no, F.lit(7))
    daily_sales = materialize(
        filter_completed_orders(orders, "category", "order_timestamp")
        .groupBy("category", F.datediff("order_date", F.lit(cutoff)).alias("day_no"))
        .agg(F.sum("quantity").alias("units"))
        .filter(day_no < horizon_days)
    )
    history = daily_sales.filter(day_no < 0).withColumn("weekday", weekday)
    decay = 0.5 ** (1 / half_life_days)

    daily_totals = _with_first_day(
        history.groupBy("weekday", "day_no").agg(F.sum(units).alias("units"))
    )
    weekday_medians = _time_decayed_median(
        daily_totals, "weekday", units, F.col("weekday") - 7, 7, decay
    ).collect()
    baseline = F.lit(_weekday_levels(weekday_medians))[weekday]

    category_sales = _with_first_day(history, "category")
    shares = _time_decayed_median(
        category_sales, "category", F.try_divide(units, baseline), F.lit(-1), 1, decay
    )
    return (
        shares.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(daily_sales, ["category", "day_no"], "left")
        .select(
            "category",
            F.date_add(F.lit(cutoff), day_no).alias("forecast_date"),
            F.coalesce(units, F.lit(0)).alias("actual_units"),
            (baseline * F.col("median")).alias("forecast_units"),
        )
    )


def _weekday_levels(medians: list[Row]) -> list[float]:
    """Return the seven weekday baselines, imputing the mean for weekdays not yet observed."""
    levels = [0.0] * 7
    if medians:
        unobserved_days = max(7 + medians[0].first_day, 0)
        levels[:unobserved_days] = [
            sum(row.median for row in medians) / len(medians)
        ] * unobserved_days
    for row in medians:
        levels[row.weekday] = row.median
    return levels


def _with_first_day(daily_sales: DataFrame, *group_cols: str) -> DataFrame:
    """Add the `first_day` of each group's latest sales period. Expects one row per group and day."""
    window = Window.partitionBy(*group_cols)
    gap_days = F.col("day_no") - F.lag("day_no").over(window.orderBy("day_no"))
    is_start = F.coalesce(gap_days > _MAX_GAP_DAYS, F.lit(True))
    return daily_sales.withColumn(
        "first_day", F.max(F.when(is_start, F.col("day_no"))).over(window)
    )


def _time_decayed_median(
    daily_sales: DataFrame,
    group_col: str,
    value: Column,
    last_day: Column,
    step: int,
    decay: float,
) -> DataFrame:
    """Compute each group's weighted `median` over every `step`th day from `last_day` backward.

    The range ends at `first_day`. Missing days count as 0 but need no rows, because the total
    weight is the sum of a geometric series.
    """
    day_count = F.floor((last_day - F.col("first_day")) / step) + 1
    total_weight = (1 - F.pow(F.lit(decay**step), day_count)) / (1 - decay**step)
    window = Window.partitionBy(group_col).orderBy(value.desc(), "day_no")
    cumulative_weight = F.sum(F.pow(F.lit(decay), last_day - F.col("day_no"))).over(
        window
    )
    return (
        daily_sales.filter(day_count > 0)
        .withColumn("median", F.when(2 * cumulative_weight >= total_weight, value))
        .groupBy(group_col, "first_day")
        .agg(F.coalesce(F.max("median"), F.lit(0.0)).alias("median"))
    )


def fit_discount_response(orders: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity sold on discount for each category.

    Only discounts between 0 and 1 are used. The fit is null with fewer than two distinct
    discounts, and `r_squared` is also null when the quantity is constant.
    """

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    regression_cols = ("quantity", "discount_percent")
    can_fit = has_variance("discount_percent")
    return (
        filter_completed_orders(orders)
        .filter(F.col("discount_percent").between(0, 1))
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.when(can_fit, F.regr_slope(*regression_cols)).alias("slope"),
            F.when(can_fit, F.regr_intercept(*regression_cols)).alias("intercept"),
            F.when(
                can_fit & has_variance("quantity"), F.regr_r2(*regression_cols)
            ).alias("r_squared"),
        )
    )
