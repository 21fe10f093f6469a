"""A materialized table of daily category KPIs that is refreshed incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.timestamps import month_label
from tillbook.lake.merging import VERSION_SCHEMA, Merge
from tillbook.lake.partitions import (
    BY_DATE,
    BY_DATE_AND_CATEGORY,
    BY_MONTH,
    Partition,
    get_source_files,
    filter_by_files,
    in_partitions,
)
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.plans.scratch import empty_table, scratch_scope
from tillbook.schema import CLEAN_ORDER_SCHEMA, build_schema
from tillbook.sources.storage import Folder

# The order columns needed to compute the KPIs.
_KPI_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "quantity",
    "net_revenue",
)
_KPI_INPUT_SCHEMA = build_schema(
    StructType(
        [
            CLEAN_ORDER_SCHEMA[name]
            for name in (*_KPI_INPUT_COLUMNS, *BY_DATE_AND_CATEGORY)
        ]
    ),
    VERSION_SCHEMA,
)


def daily_category_kpis(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders, units, revenue and distinct customers by date and category."""
    return (
        filter_completed_orders(orders)
        .groupBy(*BY_DATE_AND_CATEGORY)
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("net_revenue").alias("total_net_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


class KpiTable:
    """`daily_category_kpis` over the latest version of every order, materialized in `folder`.

    Distinct customer counts are not additive, so a few columns of the current orders are stored
    alongside the KPIs and used to recompute affected groups. The orders are partitioned by date
    and the small KPI table by month. Neither is partitioned by category, because a partition path
    cannot distinguish an empty string from null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        kpi_schema = _compute_kpis_with_month(
            empty_table(spark, _KPI_INPUT_SCHEMA)
        ).schema
        self._orders = Lake(spark, f"{folder}/orders", BY_DATE, _KPI_INPUT_SCHEMA)
        self._figures = Lake(spark, f"{folder}/kpis", BY_MONTH, kpi_schema)
        Folder(spark, self._figures.path).create()

    def read(self) -> DataFrame:
        """Read the stored KPIs."""
        return self._figures.read().drop(*BY_MONTH)

    def refresh(self, changes: DataFrame) -> set[Partition]:
        """Merge cleaned arrivals and updates, and return the affected (date, category) groups.

        The KPIs are written before the orders. After a failure between the two writes, the same
        changes still count as new, so a retry refreshes the same groups.
        """
        self._orders.prepare()
        self._figures.prepare()
        existing = self._orders.read_with_files()
        with scratch_scope():
            merge = Merge.plan(existing, changes, BY_DATE_AND_CATEGORY)
            if merge.touched:
                self._recount(existing.drop("file"), merge)
                self._orders.patch(
                    merge.files,
                    merge.applied_to(filter_by_files(existing, merge.files)),
                )
        return merge.touched

    def _recount(self, existing: DataFrame, merge: Merge) -> None:
        days = {(day,) for day, _ in merge.touched}
        months = {(day and day.isoformat()[:7],) for (day,) in days}
        is_affected = in_partitions(BY_DATE_AND_CATEGORY, merge.touched)
        orders = merge.applied_to(
            existing.filter(in_partitions(BY_DATE, days)).filter(is_affected)
        )
        kpis = self._figures.read_with_files().filter(in_partitions(BY_MONTH, months))
        unchanged = kpis.filter(~is_affected).drop("file")
        self._figures.patch(
            get_source_files(kpis),
            unchanged.unionByName(_compute_kpis_with_month(orders)),
        )


def _compute_kpis_with_month(orders: DataFrame) -> DataFrame:
    return daily_category_kpis(orders).withColumn(
        "order_month", month_label(F.col("order_date"))
    )
