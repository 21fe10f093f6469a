"""Load raw orders into a lake: full loads, daily incremental loads and partition restatements."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tillbook.lake.partitions import BY_DATE_AND_CATEGORY
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import RowCounts, clean_orders, is_valid
from tillbook.plans.scratch import materialize
from tillbook.schema import CLEAN_ORDER_SCHEMA, build_schema
from tillbook.sources.deliveries import filter_by_delivery_date, list_delivery_dates
from tillbook.sources.storage import Folder, create_append_writer

log = logging.getLogger(__name__)

LOADED_ARRIVAL_SCHEMA = build_schema(
    build_schema(arrival_id=LongType()), CLEAN_ORDER_SCHEMA
)

LEDGER_ENTRY_SCHEMA = build_schema(
    delivery_date=DateType(),
    raw_rows=LongType(),
    valid_rows=LongType(),
    dropped_rows=LongType(),
    partitions_touched=LongType(),
    lake_rows_after=LongType(),
)


def lake_rows(raw_orders: DataFrame) -> DataFrame:
    """Clean raw orders for storage in a lake, converting empty categories to null."""
    return clean_orders(_with_partition_values(raw_orders))


def stage_lake_rows_with_counts(raw_orders: DataFrame) -> tuple[DataFrame, RowCounts]:
    """Materialize `lake_rows` as a scratch table and collect row counts in a single pass."""
    observation = Observation()
    staged_df = materialize(
        lake_rows(raw_orders.observe(observation, *RowCounts.aggregates()))
    )
    return staged_df, RowCounts(**observation.get)


def export_orders(raw_orders: DataFrame, lake: Lake) -> RowCounts:
    """Clean `raw_orders` and overwrite the lake with them in a single pass.

    Rows are cleaned and counted after the shuffle. This avoids shuffling derived columns and keeps
    the counts exact even if Spark rereads some input after losing an executor.
    """
    observation = Observation()
    lake.overwrite(
        _with_partition_values(raw_orders),
        finish=lambda df: clean_orders(
            df.observe(observation, *RowCounts.aggregates())
        ),
    )
    counts = RowCounts(**observation.get)
    log.info("exported to %s: %s", lake.path, counts)
    return counts


def restate_partitions(restated_orders: DataFrame, lake: Lake) -> None:
    """Overwrite only the (date, category) partitions that have valid rows in a corrected export."""
    if lake.partition_by != BY_DATE_AND_CATEGORY:
        raise ValueError(
            f"{lake.path} is not partitioned by date and category; migrate it first"
        )
    lake.overwrite_partitions(lake_rows(restated_orders))


def load_delivery(
    arrivals: DataFrame, delivery_date: date, lake: Lake
) -> tuple[RowCounts, int]:
    """Append the orders received on `delivery_date` to a lake with `LOADED_ARRIVAL_SCHEMA`.

    Only arrivals not already in the lake are appended. Existing files are never rewritten,
    late-arriving orders overwrite nothing, and rerunning a completed or failed load creates no
    duplicates. Returns the delivery's row counts and the number of partitions its valid rows span.
    """
    lake.prepare()
    delivery_df = _with_partition_values(
        filter_by_delivery_date(arrivals, delivery_date)
    )
    partitions, min_id, max_id, *counts = delivery_df.agg(
        F.collect_set(F.when(is_valid(), F.struct(*lake.partition_by))),
        F.min("arrival_id"),
        F.max("arrival_id"),
        *RowCounts.aggregates(),
    ).first()
    if partitions:
        lake.expect(partitions)
        cleaned_df = clean_orders(delivery_df).select(*LOADED_ARRIVAL_SCHEMA.names)
        # IDs mostly increase over time, so the range filter lets Parquet skip other days' files.
        existing_df = lake.read(partitions).filter(
            F.col("arrival_id").between(min_id, max_id)
        )
        lake.append(cleaned_df.join(existing_df, "arrival_id", "left_anti"))
    log.info(
        "loaded the delivery of %s into %d partitions", delivery_date, len(partitions)
    )
    return RowCounts(*counts), len(partitions)


@dataclass(frozen=True)
class DailyLoader:
    """Loads deliveries in date order, tracking progress in a ledger so that it can resume."""

    lake: Lake
    ledger_path: str

    def ledger(self) -> DataFrame:
        """Return one row of load metrics per completed delivery."""
        Folder(self.lake.spark, self.ledger_path).create()
        return self.lake.spark.read.schema(LEDGER_ENTRY_SCHEMA).parquet(
            self.ledger_path
        )

    def catch_up(
        self, arrivals: DataFrame, dates: Iterable[date] | None = None
    ) -> list[date]:
        """Load and record the deliveries missing from the ledger, optionally limited to `dates`.

        Returns the dates loaded. A delivery that was written but not recorded is safely reloaded.
        """
        completed_dates = {
            day for (day,) in self.ledger().select("delivery_date").collect()
        }
        pending_dates = sorted(
            set(list_delivery_dates(arrivals) if dates is None else dates)
            - completed_dates
        )
        for day in pending_dates:
            self._record(day, *load_delivery(arrivals, day, self.lake))
        return pending_dates

    def _record(self, day: date, counts: RowCounts, num_partitions: int) -> None:
        row_counts = (counts.raw_rows, counts.valid_rows, counts.dropped_rows)
        metrics = zip(
            LEDGER_ENTRY_SCHEMA.names,
            (day, *row_counts, num_partitions, self.lake.read().count()),
        )
        single_row_df = self.lake.spark.range(1, numPartitions=1)
        entry_df = single_row_df.withColumns(
            {name: F.lit(value) for name, value in metrics}
        )
        create_append_writer(entry_df.to(LEDGER_ENTRY_SCHEMA)).parquet(self.ledger_path)


def _with_partition_values(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.withColumns(
        {
            "category": F.expr("nullif(category, '')"),
            "order_date": F.expr("date(order_timestamp)"),
        }
    )
