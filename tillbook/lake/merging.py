"""Copy-on-write order upserts that rewrite only the files containing superseded rows."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tillbook.lake.loading import stage_lake_rows_with_counts, lake_rows
from tillbook.lake.partitions import (
    Partition,
    PartitionKey,
    filter_by_files,
    in_partitions,
    get_partitions,
)
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import RowCounts
from tillbook.plans.joins import split_anti_join, semi_join, anti_join
from tillbook.plans.scratch import materialize, materialize_with_metrics, scratch_scope
from tillbook.schema import CLEAN_ORDER_SCHEMA, build_schema

log = logging.getLogger(__name__)

# An order's versions are ordered by these columns; greater is newer. Nulls sort first, so an update
# supersedes an arrival, which supersedes a historical row (null in all three columns).
VERSION_SCHEMA = build_schema(
    updated_at=TimestampNTZType(), update_id=LongType(), arrival_id=LongType()
)
VERSIONED_ORDER_SCHEMA = build_schema(CLEAN_ORDER_SCHEMA, VERSION_SCHEMA)

# Unchanged rows from files below this size are shuffled with the changes and written with them.
_LARGE_FILE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Merge:
    """A merge plan: the rows to upsert, the affected partitions and the files to rewrite."""

    winners: DataFrame
    touched: set[Partition]
    files: set[str]

    @classmethod
    def plan(
        cls, existing_df: DataFrame, changes: DataFrame, partition_cols: Sequence[str]
    ) -> "Merge":
        """Select the latest change per order, if it is newer than all of that order's stored rows.

        Stale and duplicate changes are dropped, making merges idempotent and order-independent.
        Only IDs, version columns, `partition_cols` and `file` (if present) are read from
        `existing_df`. The selected changes are conformed to the existing schema.
        """
        changes = changes.to(existing_df.drop("file").schema)
        version = F.struct(*VERSION_SCHEMA.names)
        key = PartitionKey.of(changes.schema, partition_cols)
        file_col = (
            F.col("file")
            if "file" in existing_df.columns
            else F.lit(None).cast("string")
        )
        matched_df = semi_join(
            existing_df, changes.select("order_id").distinct()
        ).select(
            "order_id",
            version.alias("old_version"),
            F.struct(key.encoded().alias("place"), file_col.alias("file")).alias("old"),
        )
        incoming_df = changes.select(
            "order_id", version.alias("version"), F.struct("*").alias("row")
        )
        exploded_df, metrics = materialize_with_metrics(
            incoming_df.unionByName(matched_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max_by("row", "version").alias("row"),
                F.coalesce(F.max("version") > F.max("old_version"), F.lit(True)).alias(
                    "is_newer"
                ),
                F.collect_set("old").alias("olds"),
            )
            .filter("is_newer")
            .select("row.*", F.posexplode_outer("olds").alias("copy_no", "old")),
            entered=F.collect_set(key.encoded()),
            left=F.collect_set("old.place"),
            files=F.collect_set("old.file"),
        )
        upserts_df = exploded_df.filter("copy_no IS NULL OR copy_no = 0").drop(
            "copy_no", "old"
        )
        return cls(
            upserts_df,
            key.decoded(metrics["entered"] + metrics["left"]),
            set(metrics["files"]),
        )

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return `existing_df` with the planned upserts applied."""
        return anti_join(existing_df, self.winners.select("order_id")).unionByName(
            self.winners
        )

    def patch(self, lake: Lake, existing_df: DataFrame) -> None:
        """Apply the merge to `lake`. `existing_df` must come from `lake.read_with_files()`.

        Unchanged rows in large files stay in their partition, so they are copied without a shuffle.
        """
        is_large = F.col("_metadata.file_size") >= _LARGE_FILE_BYTES
        large_df, small_df = (
            filter_by_files(existing_df.filter(cond), self.files)
            for cond in (is_large, ~is_large)
        )
        unshuffled_df, shuffled_df = split_anti_join(
            large_df, self.winners.select("order_id")
        )
        merged_df = self.applied_to(small_df)
        if shuffled_df is not None:
            merged_df = merged_df.unionByName(shuffled_df)
        lake.patch(self.files, merged_df, unmoved=unshuffled_df)


def find_candidate_partitions(
    updates: DataFrame, lake: Lake
) -> defaultdict[date, set[Partition]]:
    """Map each delivery of raw `updates` to the partitions that may hold its orders at merge time.

    The lake's IDs are scanned once for all deliveries. The result is valid only if deliveries are
    merged in date order with no other writes in between. Partition values are returned as strings.
    """
    lake = lake.widened(VERSIONED_ORDER_SCHEMA)
    lake.prepare()
    version = F.struct("updated_at", "update_id")
    delivery_date = F.expr("date(received_at) AS day")
    partition_key = F.struct(
        *[F.col(name).cast("string").alias(name) for name in lake.partition_by]
    )
    with scratch_scope():
        incoming_df = materialize(
            lake_rows(updates).select(
                "order_id",
                delivery_date,
                version.alias("version"),
                partition_key.alias("entered"),
            )
        )
        matched_df = semi_join(
            lake.read(), incoming_df.select("order_id").distinct()
        ).select("order_id", version.alias("old_version"), partition_key.alias("held"))
        orders = (
            incoming_df.unionByName(matched_df, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.collect_set("day").alias("days"),
                F.collect_set("held").alias("held"),
                F.collect_set("entered").alias("entered"),
                (F.min_by("version", "day") > F.max("old_version")).alias("first_wins"),
            )
        )
        # An order stays in its current partitions until a newer update moves it to its own.
        candidate_partitions = F.expr(
            "CASE WHEN day = array_min(days) THEN held"
            " WHEN first_wins THEN entered ELSE concat(held, entered) END"
        )
        candidates_df = orders.withColumn("day", F.explode("days")).select(
            "day", F.inline(candidate_partitions)
        )
        partitions_by_day = defaultdict(set)
        for day, *partition in get_partitions(candidates_df, candidates_df.columns):
            partitions_by_day[day].add(tuple(partition))
    return partitions_by_day


def merge_orders(
    changes: DataFrame,
    lake: Lake,
    candidate_partitions: Collection[Partition] | None = None,
) -> set[Partition]:
    """Upsert cleaned arrivals or updates into a lake with any partition layout.

    The lake's schema is extended with the `VERSION_SCHEMA` columns. A change replaces all existing
    rows for its order across partitions, or is inserted if there are none. Returns the partitions
    in which rows were added or removed.

    Scans the whole lake unless `candidate_partitions` is given, in which case those partitions
    must contain all existing rows for the changed orders.
    """
    lake = lake.widened(VERSIONED_ORDER_SCHEMA)
    lake.prepare()
    existing_df = lake.read_with_files()
    if candidate_partitions is not None:
        existing_df = existing_df.filter(
            in_partitions(lake.partition_by, candidate_partitions)
        )
    with scratch_scope():
        merge_plan = Merge.plan(existing_df, changes, lake.partition_by)
        if merge_plan.touched:
            merge_plan.patch(lake, existing_df)
    return merge_plan.touched


def merge_updates(
    updates: DataFrame,
    lake: Lake,
    candidate_partitions: Collection[Partition] | None = None,
) -> RowCounts:
    """Clean raw updates, upsert them with `merge_orders`, and return valid and dropped row counts.

    To merge several deliveries in sequence, pass each delivery's entry from
    `find_candidate_partitions` as `candidate_partitions`.
    """
    with scratch_scope():
        changes, counts = stage_lake_rows_with_counts(updates)
        affected_partitions = merge_orders(changes, lake, candidate_partitions)
    log.info("merged updates into %d partitions: %s", len(affected_partitions), counts)
    return counts
