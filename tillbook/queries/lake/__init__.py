"""End-to-end data lake jobs. Each builds its own lake and queries the written files."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total, cast_decimals_to_double
from tillbook.lake import inspection, loading, maintenance
from tillbook.lake.kpi_table import KpiTable
from tillbook.lake.layers import LayeredLake
from tillbook.lake.merging import (
    VERSIONED_ORDER_SCHEMA,
    merge_updates,
    find_candidate_partitions,
)
from tillbook.lake.partitions import (
    BY_CATEGORY,
    BY_DATE,
    BY_DATE_AND_CATEGORY,
    BY_MONTH,
)
from tillbook.lake.retention import apply_retention
from tillbook.lake.snapshots import Snapshot, SnapshotLake
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import clean_orders
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import create_scratch_path
from tillbook.plans.together import run_concurrently
from tillbook.queries.inputs import read_feeds, read_raw_history
from tillbook.releases import DailyReleases
from tillbook.schema import CLEAN_ORDER_SCHEMA
from tillbook.sources.deliveries import (
    filter_by_delivery_date,
    list_delivery_dates,
    split_delivery_dates,
)
from tillbook.sources.tables import read_table

log = logging.getLogger(__name__)

_RELEASE_METRICS_SCHEMA = """release_date date, category string, lake_rows long, completed_orders long,
    total_net_revenue double, unique_customers long"""


def lake_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders to a lake partitioned by category and read them back."""
    lake = _build_history_lake(spark, data_dir)
    log.info("wrote the partitions %s", lake.partitions())
    return cast_decimals_to_double(lake.read())


def lake_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's size and a summary of each category."""
    return cast_decimals_to_double(
        inspection.summarize_categories(_build_history_lake(spark, data_dir))
    )


def lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per partition, to detect skew and small files."""
    return inspection.get_partition_sizes(_build_history_lake(spark, data_dir))


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each lake column."""
    return inspection.profile_columns(
        Lake.open(spark, _build_history_lake(spark, data_dir).path)
    )


def lake_preview_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic 50-row preview of the lake to a single CSV file and return it."""
    lake = _build_history_lake(spark, data_dir)
    return cast_decimals_to_double(
        inspection.export_preview(lake, create_scratch_path(spark, "preview"))
    )


def lake_pruned_read(
    spark: SparkSession, data_dir: str, category: str = "Books"
) -> DataFrame:
    """Read one category's orders, using partition pruning to skip the other categories."""
    orders = (
        _build_history_lake(spark, data_dir)
        .read()
        .filter(F.col("category") == category)
    )
    columns = [
        "order_id",
        "category",
        "product_name",
        "order_status",
        "order_date",
        "net_revenue",
    ]
    return cast_decimals_to_double(orders.select(*columns))


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily deliveries into date/category partitions; rerun the last to show idempotency."""
    arrivals = read_table(spark, data_dir, "daily_orders")
    lake = _create_arrival_lake(spark)
    days = list_delivery_dates(arrivals)
    for day in days + days[-1:]:
        loading.load_delivery(arrivals, day, lake)
    return cast_decimals_to_double(lake.read())


def resumable_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load interrupted between writing and recording a delivery; return its ledger."""
    arrivals = read_table(spark, data_dir, "daily_orders")
    lake = _create_arrival_lake(spark)
    ledger_path = create_scratch_path(spark, "ledger")
    if days := list_delivery_dates(arrivals):
        *completed_days, interrupted_day = days[: (len(days) + 1) // 2]
        loading.DailyLoader(lake, ledger_path).catch_up(arrivals, completed_days)
        loading.load_delivery(arrivals, interrupted_day, lake)
    restarted_loader = loading.DailyLoader(lake, ledger_path)
    restarted_loader.catch_up(arrivals)
    return restarted_loader.ledger()


def partition_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions covered by the corrected export and return the lake's rows."""
    lake = _build_history_lake(spark, data_dir, BY_DATE_AND_CATEGORY)
    loading.restate_partitions(read_table(spark, data_dir, "restated_orders"), lake)
    return cast_decimals_to_double(lake.read())


def late_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's late-arriving orders and status changes, and return the lake's rows."""
    lake = Lake(
        spark,
        _build_history_lake(spark, data_dir, BY_DATE).path,
        BY_DATE,
        VERSIONED_ORDER_SCHEMA,
    )
    updates = read_table(spark, data_dir, "order_updates")
    days = list_delivery_dates(updates)
    # Skip the partition lookup for a single delivery, which scans the lake only once anyway.
    partitions_by_day = (
        find_candidate_partitions(updates, lake)
        if len(days) > 1
        else dict.fromkeys(days)
    )
    for day in days:
        merge_updates(
            filter_by_delivery_date(updates, day), lake, partitions_by_day[day]
        )
    return cast_decimals_to_double(
        lake.read().select(*CLEAN_ORDER_SCHEMA.names, "update_id")
    )


def immutable_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's updates into a lake of immutable files and return the merge ledger."""
    lake, _ = _build_layered_lake(spark, data_dir, keep_stale=False)
    ledger = lake.ledger().withColumn("delivery", F.to_date("delivery"))
    return cast_decimals_to_double(ledger.withColumnRenamed("delivery", "merge_date"))


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries, roll back the middle one and return the orders that change."""
    lake, deliveries = _build_layered_lake(spark, data_dir, keep_stale=True)
    if not deliveries:
        deliveries = [
            lake.merge(read_table(spark, data_dir, "order_updates"), "nothing").name
        ]
    return cast_decimals_to_double(
        lake.withdraw(deliveries[(len(deliveries) - 1) // 2])
    )


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every delivery date and return each release's category metrics."""
    job = DailyReleases(spark, create_scratch_path(spark, "releases"))
    job.seed(read_raw_history(spark, data_dir))
    arrivals, updates = read_feeds(spark, data_dir)
    for day in list_delivery_dates(arrivals, updates):
        job.run_day(day, arrivals, updates)
    metrics = spark.createDataFrame([], _RELEASE_METRICS_SCHEMA)
    for release in job.releases():
        row_counts = release.report("category_rows").withColumn(
            "release_date", F.lit(release.day)
        )
        release_metrics = cast_decimals_to_double(
            join_groups(row_counts, release.report("category_kpis"), BY_CATEGORY)
        )
        metrics = metrics.union(release_metrics.select(*metrics.columns))
    return metrics.fillna(0, ["completed_orders", "unique_customers"])


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily category KPIs from each day's orders and updates, rerunning the last day."""
    arrivals, updates = read_feeds(spark, data_dir)
    changes = clean_orders(arrivals.unionByName(updates, allowMissingColumns=True))
    table = KpiTable(spark, create_scratch_path(spark, "kpis"))
    days = list_delivery_dates(changes)
    for day in days + days[-1:]:
        table.refresh(filter_by_delivery_date(changes, day))
    return cast_decimals_to_double(table.read())


def lake_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily snapshots of the merged updates and aggregate each by order status."""
    return cast_decimals_to_double(
        _read_dated_snapshots(_build_daily_snapshots(spark, data_dir))
        .groupBy("snapshot_date", "order_status")
        .agg(
            F.count("*").alias("order_count"), total("net_revenue").alias("net_revenue")
        )
    )


def snapshot_retention(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Expire old snapshots, apply erasure requests and return the latest `keep` snapshots."""
    lake = _build_daily_snapshots(spark, data_dir)
    log.info(
        "%s",
        apply_retention(lake, keep, read_table(spark, data_dir, "customer_accounts")),
    )
    customer_columns = ["customer_id", "customer_name", "city"]
    order_columns = [
        "order_id",
        "update_id",
        *customer_columns,
        "category",
        "order_status",
        "order_timestamp",
    ]
    return _read_dated_snapshots(lake).select("snapshot_date", *order_columns)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the order snapshots taken before and after merging the change feed."""
    lake = SnapshotLake(spark, create_scratch_path(spark, "snapshots"))
    arrivals, updates = map(loading.lake_rows, read_feeds(spark, data_dir))
    base_snapshot = lake.merge(arrivals, "arrivals")
    return cast_decimals_to_double(
        lake.changes(base_snapshot, lake.merge(updates, "updates"))
    )


def concurrent_lake_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into one lake concurrently and return the current orders.

    Each loader commits its feed in two batches and reads the lake after each, while the other may
    be writing. The result is the same as loading the feeds sequentially.
    """
    lake = SnapshotLake(spark, create_scratch_path(spark, "snapshots"))

    def load_feed(name: str, feed: DataFrame) -> None:
        for start_date, end_date in split_delivery_dates(2, feed):
            lake.merge(
                loading.lake_rows(filter_by_delivery_date(feed, start_date, end_date)),
                f"{name} until {end_date}",
            )
            snapshot = lake.latest()
            log.info(
                "snapshot %d holds %d orders",
                snapshot.number,
                lake.read(snapshot).count(),
            )

    named_feeds = zip(("arrivals", "updates"), read_feeds(spark, data_dir))
    run_concurrently(
        spark, {name: partial(load_feed, name, feed) for name, feed in named_feeds}
    )
    return cast_decimals_to_double(
        lake.read().select(*CLEAN_ORDER_SCHEMA.names, "arrival_id", "update_id")
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files left by daily appends and return per-partition metrics."""
    arrivals = read_table(spark, data_dir, "daily_orders")
    lake = Lake(spark, create_scratch_path(spark, "lake"))
    for day in list_delivery_dates(arrivals):
        lake.append(
            loading.lake_rows(filter_by_delivery_date(arrivals, day)).select(
                *CLEAN_ORDER_SCHEMA.names
            )
        )
    file_stats = maintenance.compact(lake)
    metrics = (
        lake.read()
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("distinct_orders"),
            total("net_revenue").alias("total_net_revenue"),
        )
    )
    return cast_decimals_to_double(join_groups(metrics, file_stats, BY_CATEGORY))


def lake_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a lake from category to date/category partitioning and summarize each partition."""
    target_lake = Lake(spark, create_scratch_path(spark, "lake"), BY_DATE_AND_CATEGORY)
    maintenance.migrate(_build_history_lake(spark, data_dir), target_lake)
    return cast_decimals_to_double(
        target_lake.read()
        .groupBy(*BY_DATE_AND_CATEGORY)
        .agg(
            F.count("*").alias("row_count"),
            total("net_revenue").alias("total_net_revenue"),
        )
    )


def lake_name_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the names and cities of customers with erasure requests and return the lake's rows."""
    lake = _build_history_lake(spark, data_dir, BY_DATE)
    maintenance.erase_pii(lake, read_table(spark, data_dir, "customer_accounts"))
    return cast_decimals_to_double(lake.read())


def _build_history_lake(
    spark: SparkSession, data_dir: str, partition_columns: tuple[str, ...] = BY_CATEGORY
) -> Lake:
    lake = Lake(spark, create_scratch_path(spark, "lake"), partition_columns)
    loading.export_orders(read_raw_history(spark, data_dir), lake)
    return lake


def _build_daily_snapshots(spark: SparkSession, data_dir: str) -> SnapshotLake:
    """Build a lake with one snapshot per day of the change feed, named by its ISO date."""
    updates = read_table(spark, data_dir, "order_updates")
    lake = SnapshotLake(spark, create_scratch_path(spark, "snapshots"))
    for day in list_delivery_dates(updates):
        lake.merge(
            loading.lake_rows(filter_by_delivery_date(updates, day)), day.isoformat()
        )
    return lake


def _read_dated_snapshots(lake: SnapshotLake) -> DataFrame:
    """Union the orders of all readable snapshots, adding a `snapshot_date` column."""
    snapshot_dfs = [
        lake.read(snapshot).withColumn(
            "snapshot_date", F.lit(snapshot.name).try_cast("date")
        )
        for snapshot in lake.snapshots() or [Snapshot()]
    ]
    return reduce(DataFrame.union, snapshot_dfs)


def _build_layered_lake(
    spark: SparkSession, data_dir: str, keep_stale: bool
) -> tuple[LayeredLake, list[str]]:
    """Load the history, merge each day's updates and return the lake and the delivery names."""
    lake = LayeredLake(spark, create_scratch_path(spark, "layers"), BY_MONTH)
    lake.add(read_raw_history(spark, data_dir), "history")
    updates = read_table(spark, data_dir, "order_updates")
    days = list_delivery_dates(updates)
    return lake, [
        lake.merge(filter_by_delivery_date(updates, day), str(day), keep_stale).name
        for day in days
    ]


def _create_arrival_lake(spark: SparkSession) -> Lake:
    return Lake(
        spark,
        create_scratch_path(spark, "lake"),
        BY_DATE_AND_CATEGORY,
        loading.LOADED_ARRIVAL_SCHEMA,
    )
