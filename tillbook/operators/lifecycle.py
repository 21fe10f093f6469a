"""Order status history and transitions, derived from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.timestamps import MICROS_PER_HOUR, epoch_micros
from tillbook.operators.cleaning import filter_valid_orders
from tillbook.plans.ordered import Lead, OrderedGroups, Lag, RunningSum

# These columns sort updates from oldest to newest. Arrival time is ignored.
UPDATE_SORT_COLUMNS = ("updated_at", "update_id")


def status_history(updates: DataFrame) -> DataFrame:
    """Build each order's status history (SCD Type 2), with periods numbered from 1.

    Consecutive valid updates with the same status form one period, which lasts until the next one
    begins. Duplicate deliveries of an update count once.
    """
    changes = filter_valid_orders(updates).select(
        "order_id", *UPDATE_SORT_COLUMNS, "order_status"
    )
    is_same_status = F.col("before.order_status").eqNullSafe(F.col("order_status"))
    is_period_start = F.col("before").isNull() | ~is_same_status
    is_duplicate = F.col("before.update_id").eqNullSafe(F.col("update_id"))
    is_current = F.bool_or(F.col("next_at").isNull())
    return (
        OrderedGroups.of(changes, ["order_id"], UPDATE_SORT_COLUMNS)
        .scan(
            before=Lag(F.struct("update_id", "order_status")),
            next_at=Lead(F.col("updated_at")),
        )
        .scan(period_no=RunningSum(is_period_start.cast("int")))
        .rows.groupBy(
            "order_id",
            F.col("period_no").cast("int").alias("period_no"),
            "order_status",
        )
        .agg(
            F.min("updated_at").alias("valid_from"),
            F.when(~is_current, F.max("next_at")).alias("valid_to"),
            F.count_if(~is_duplicate).alias("update_count"),
            is_current.alias("is_current"),
        )
    )


def status_transitions(arrivals: DataFrame, updates: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the order age in hours at the time.

    An order's initial status comes from its first valid arrival, if any. Later statuses come from
    its valid updates.
    """
    initial_statuses = (
        filter_valid_orders(arrivals)
        .groupBy("order_id")
        .agg(F.min_by("order_status", "arrival_id").alias("order_status"))
    )
    age = epoch_micros(F.col("updated_at")) - epoch_micros(F.col("order_timestamp"))
    changes = filter_valid_orders(updates).select(
        "order_id",
        *UPDATE_SORT_COLUMNS,
        "order_status",
        (age / MICROS_PER_HOUR).alias("age_hours")
    )
    status_pairs = (
        OrderedGroups.of(changes, ["order_id"], UPDATE_SORT_COLUMNS)
        .opened_by(initial_statuses)
        .scan(before=Lag(F.struct("order_status")))
        .rows.filter(F.col("before").isNotNull())
    )
    from_status = F.col("before.order_status")
    to_status = F.col("order_status")
    return (
        status_pairs.filter(~from_status.eqNullSafe(to_status))
        .groupBy(from_status.alias("from_status"), to_status.alias("to_status"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg("age_hours").alias("avg_age_hours"),
            F.max("age_hours").alias("max_age_hours"),
        )
    )
