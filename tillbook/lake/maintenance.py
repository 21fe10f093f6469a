"""Maintenance jobs that rewrite existing lake data. Each is safe to rerun after an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.lake.partitions import (
    Partition,
    get_source_files,
    filter_by_files,
    get_partitions,
)
from tillbook.lake.table import Lake, LakeValidationError
from tillbook.operators.cleaning import recognised_revenue_columns
from tillbook.operators.erasure import (
    anonymise_orders,
    get_erasure_requests,
    find_unerased_orders,
)
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, scratch_scope
from tillbook.schema import CLEAN_ORDER_SCHEMA
from tillbook.session import default_settings
from tillbook.sources.storage import Folder

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each task reads files from only a few partitions. Keeping a writer open for each avoids a sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def compact(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions that have at least twice the target file count for their size.

    The original files are retained until row counts are validated for every rewritten partition.
    Returns each partition with its `files_before` and `files_after`.
    """
    lake.prepare()
    partition_cols = list(lake.partition_by)
    before_df = materialize(
        lake.files()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("files_before"),
            F.ceil(F.sum("length") / target_file_bytes).alias("files_wanted"),
        )
    )
    _rewrite_to_target_file_counts(
        lake, before_df.filter("files_before >= 2 * files_wanted").drop("files_before")
    )
    after_df = (
        lake.files().groupBy(*partition_cols).agg(F.count("*").alias("files_after"))
    )
    return join_groups(before_df.drop("files_wanted"), after_df, partition_cols)


def migrate(source: Lake, target: Lake) -> None:
    """Copy a lake to a different partition layout, leaving the source unchanged.

    Raises `LakeValidationError` if the row count, revenue or checksum over all columns differs
    between source and target for any category.
    """
    if Folder(source.spark, source.path).overlaps(Folder(target.spark, target.path)):
        raise ValueError(
            f"the new lake {target.path} must lie apart from the old one, {source.path}"
        )

    def compute_totals(df: DataFrame) -> DataFrame:
        checksum = F.sum(F.xxhash64(*source.schema.names).cast("decimal(19)"))
        return df.groupBy("category").agg(F.count("*"), F.sum("net_revenue"), checksum)

    source_df = source.read()
    target.overwrite(source_df)
    _validate_totals_match(compute_totals(source_df), compute_totals(target.read()))


def repair_revenue(lake: Lake) -> DataFrame:
    """Repair a legacy lake that recognised revenue regardless of order status.

    Removes revenue from orders that are not completed and backfills `is_successful_sale` for all
    orders. Only affected files are rewritten. Returns row counts, correction counts and revenue
    per partition.
    """
    lake = lake.widened(CLEAN_ORDER_SCHEMA)
    lake.prepare()
    partition_cols = list(lake.partition_by)
    existing_df = lake.read_with_files()
    repaired_cols = recognised_revenue_columns(F.col("net_revenue"))
    needs_repair = {
        name: ~F.col(name).eqNullSafe(value) for name, value in repaired_cols.items()
    }
    file_stats = materialize(
        existing_df.groupBy(*partition_cols, "file").agg(
            F.count_if(needs_repair["net_revenue"]).alias("corrected"),
            F.count_if(needs_repair["is_successful_sale"]).alias("unflagged"),
            F.sum("net_revenue").alias("revenue"),
        )
    )
    if affected_files := get_source_files(
        file_stats.filter("corrected + unflagged > 0")
    ):
        # Rows stay in their partitions, so the files can be rewritten without a shuffle.
        repaired_df = filter_by_files(existing_df, affected_files).withColumns(
            repaired_cols
        )
        with default_settings(lake.spark, _UNSORTED_WRITE_SETTINGS):
            lake.patch(affected_files, repaired_df.limit(0), unmoved=repaired_df)
    before_df = file_stats.groupBy(*partition_cols).agg(
        F.sum("corrected").alias("corrected_rows"),
        F.sum("revenue").alias("revenue_before"),
    )
    after_df = (
        lake.read()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_successful_sale").alias("successful_rows"),
            F.sum("net_revenue").alias("revenue_after"),
        )
    )
    return join_groups(after_df, before_df, partition_cols).select(
        *partition_cols,
        "row_count",
        "successful_rows",
        "corrected_rows",
        "revenue_before",
        "revenue_after",
    )


def erase_pii(lake: Lake, accounts: DataFrame) -> set[Partition]:
    """Anonymise the name and city in all orders of customers who requested erasure.

    Only files containing that PII are replaced, leaving no copy of it behind. Amounts and row
    counts are unchanged. Returns the affected partitions.
    """
    lake.prepare()
    existing_df = lake.read_with_files()
    with scratch_scope():
        requests = get_erasure_requests(accounts)
        locations = get_partitions(
            find_unerased_orders(existing_df, requests), [*lake.partition_by, "file"]
        )
        if files := {location[-1] for location in locations}:
            lake.patch(
                files, anonymise_orders(filter_by_files(existing_df, files), requests)
            )
    return {location[:-1] for location in locations}


def _rewrite_to_target_file_counts(lake: Lake, partitions: DataFrame) -> None:
    """Redistribute the rows of each given partition across `files_wanted` output files."""
    partition_cols = list(lake.partition_by)
    target_file_counts = {
        tuple(partition): num_files for *partition, num_files in partitions.collect()
    }
    if not target_file_counts:
        return

    def count_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*partition_cols).count()

    # Assign a partition's output files to consecutive tasks so that no two collapse into one file.
    num_tasks = sum(target_file_counts.values())
    file_index = F.monotonically_increasing_id() % F.col("files_wanted")
    task_index = (
        F.pmod(F.hash(*partition_cols) + file_index, F.lit(num_tasks))
        .cast("int")
        .alias("task_no")
    )
    existing_df = lake.read(target_file_counts)
    lake.rewrite(
        target_file_counts,
        join_groups(existing_df, partitions, partition_cols).select(
            *existing_df.columns, task_index
        ),
        check=lambda staged_df: _validate_totals_match(
            count_rows(existing_df), count_rows(staged_df)
        ),
        tasks=num_tasks,
    )


def _validate_totals_match(expected: DataFrame, actual: DataFrame) -> None:
    """Compare two aggregates on the driver. Each must have at most one row per partition."""
    differences = sorted(map(str, set(expected.collect()) ^ set(actual.collect())))
    if differences:
        raise LakeValidationError(
            f"the copy differs from the original in {differences}"
        )
