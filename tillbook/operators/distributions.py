"""Exact ranks and percentiles without sorting a whole group in a single task.

Spark's built-in `percentile` buffers all of a group's values in one task's memory, and `rank`
sorts them there. This module first counts rows per distinct value, then derives each value's rank
from a range-partitioned running sum over the counts.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import filter_completed_orders
from tillbook.plans.joins import join_groups
from tillbook.plans.ordered import OrderedGroups, RunningSum


def compute_rank_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute per-group rank statistics for the numeric column `value_col`. Nulls rank lowest.

    Returns one row per group and distinct value, with the columns:

    - `rows_below`, `rows_equal`, `rows_above`: counts of rows with a lower, equal and higher value
    - `values_above`: the number of distinct higher values
    - `sum_from_top`: the sum over all rows with an equal or higher value
    - `group_rows`, `group_sum`: the group's row count and sum
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("rows_equal")
    )
    ordered_counts = OrderedGroups.stored(value_counts, group_cols, [value_col])
    measures = {
        "rows": F.col("rows_equal"),
        "values": F.lit(1),
        "sum": F.coalesce(F.col(value_col) * F.col("rows_equal"), F.lit(0)),
    }
    running_totals = ordered_counts.scan(
        **{f"{name}_so_far": RunningSum(measure) for name, measure in measures.items()}
    )
    group_totals = ordered_counts.rows.groupBy(*group_cols).agg(
        *[F.sum(measure).alias(f"group_{name}") for name, measure in measures.items()]
    )
    return join_groups(running_totals.rows, group_totals, group_cols).select(
        *group_cols,
        value_col,
        (F.col("rows_so_far") - F.col("rows_equal")).alias("rows_below"),
        "rows_equal",
        (F.col("group_rows") - F.col("rows_so_far")).alias("rows_above"),
        (F.col("group_values") - F.col("values_so_far")).alias("values_above"),
        (F.col("group_sum") - F.col("sum_so_far") + measures["sum"]).alias(
            "sum_from_top"
        ),
        "group_rows",
        "group_sum",
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return `group_rows` and one percentile of `value_col` per entry in `quantiles`, by group.

    Null values are excluded. For n sorted values, quantile p is at zero-based index p * (n - 1),
    interpolated linearly between the two nearest values.
    """

    def get_position(quantile: float) -> Column:
        return F.lit(Decimal(str(quantile))) * (F.col("group_rows") - 1)

    def get_value_at(index: Column) -> Column:
        offset = index.cast("long") - F.col("rows_below")
        return F.max(
            F.when((offset >= 0) & (offset < F.col("rows_equal")), F.col(value_col))
        )

    def interpolate(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position % 1)

    return (
        compute_rank_stats(
            df.filter(F.col(value_col).isNotNull()), group_cols, value_col
        )
        .groupBy(*group_cols, "group_rows")
        .agg(
            *[
                interpolate(get_position(quantile)).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )


def order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of revenue per sale, by category."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    percentiles = exact_percentiles(
        filter_completed_orders(orders), ["category"], "net_revenue", quantiles
    )
    return percentiles.withColumnRenamed("group_rows", "order_count")
