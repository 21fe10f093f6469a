"""Maintenance for a continuously loaded lake, performed between runs of its ingestion stream."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.lake.maintenance import compact, erase_pii
from tillbook.lake.merging import VERSIONED_ORDER_SCHEMA, merge_updates
from tillbook.lake.partitions import get_source_files, filter_by_files
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import RowCounts
from tillbook.plans.joins import semi_join, anti_join
from tillbook.plans.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceResult:
    """Row counts for the `updates`, and each partition's `files` before and after compaction."""

    updates: RowCounts
    files: DataFrame


def run_maintenance(
    lake: Lake, updates: DataFrame, accounts: DataFrame
) -> MaintenanceResult:
    """Merge raw `updates`, erase the PII of customers who requested it, and compact files.

    Every step is journalled and idempotent, so an interrupted run can safely be retried. The
    stream's commit markers are preserved, so no batch is loaded twice afterwards.
    """
    lake = lake.widened(VERSIONED_ORDER_SCHEMA)
    counts = merge_updates(updates, lake)
    _drop_superseded(lake)
    erased_partitions = erase_pii(lake, accounts)
    log.info(
        "upkeep of %s erased details in %d partitions",
        lake.path,
        len(erased_partitions),
    )
    return MaintenanceResult(counts, compact(lake))


def _drop_superseded(lake: Lake) -> None:
    """Drop late-arriving rows that were appended after an update to their order was merged."""
    stored_df = lake.read_with_files()
    with scratch_scope():
        updated_df = stored_df.filter("update_id IS NOT NULL")
        superseded_keys = materialize(
            updated_df.selectExpr("order_id", "bigint(NULL) AS update_id")
        )
        if files := get_source_files(semi_join(stored_df, superseded_keys)):
            lake.patch(
                files, anti_join(filter_by_files(stored_df, files), superseded_keys)
            )
