"""Streaming order ingestion: CSV export loading, deduplication and change feed upserts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.lake.loading import lake_rows
from tillbook.lake.merging import VERSIONED_ORDER_SCHEMA, merge_orders
from tillbook.lake.partitions import BY_DATE
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import filter_valid_orders
from tillbook.schema import ARRIVAL_SCHEMA
from tillbook.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, StreamJob
from tillbook.streaming.stores import BatchLog


class ExportsToLake(StreamJob):
    """Cleans raw orders and appends them exactly once to a lake table partitioned by category.

    Each micro-batch adds one file per category, or several for a large one, and is recorded with a
    commit marker. The output is a regular lake table that supports merges, erasure and compaction
    between job runs.
    """

    @property
    def lake(self) -> Lake:
        """The target lake table."""
        return Lake(self.spark, f"{self.folder}/lake")

    def writers(self, raw_orders: DataFrame) -> dict[str, DataStreamWriter]:
        self.lake.prepare()
        return {"lake": lake_rows(raw_orders).writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        return self.lake.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = replace(self.lake, spark=batch_df.sparkSession)
        lake.patch((), batch_df.to(lake.schema), receipt=f"batch-{batch_id}")


class ArrivalsToLake(ExportsToLake):
    """Variant of `ExportsToLake` for arrivals that partitions by date and retains `arrival_id`."""

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, f"{self.folder}/lake", BY_DATE, VERSIONED_ORDER_SCHEMA)


class OrderDeduplication(StreamJob):
    """Emits the first valid arrival of each order, dropping duplicates however late they arrive.

    Within a batch, `dropDuplicates` would keep an arbitrary row rather than the first. Instead, the
    state counts arrivals per order, and an order is new if all of them are in the current batch.
    """

    settings = ROCKSDB_STATE_STORE_SETTINGS

    @property
    def _output(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/orders", ARRIVAL_SCHEMA)

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        valid_arrivals = filter_valid_orders(arrivals)
        counts = valid_arrivals.groupBy("order_id").count()
        return {
            "orders": self.for_each_batch_with_totals(
                valid_arrivals, counts, self._pass_on
            )
        }

    def result(self) -> DataFrame:
        return self._output.read()

    def _pass_on(self, arrivals: DataFrame, counts: DataFrame, batch_id: int) -> None:
        sort_key = F.struct("received_at", "arrival_id").alias("receipt")
        first_arrivals = (
            arrivals.select("order_id", sort_key, F.struct("*").alias("row"))
            .unionByName(counts, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.min_by("row", "receipt").alias("first"),
                (F.count("row") == F.max("count")).alias("is_new"),
            )
        )
        self._output.append(first_arrivals.filter("is_new").select("first.*"), batch_id)


class StatusUpsert(StreamJob):
    """Upserts the change feed into a table holding the current version of each order."""

    @property
    def lake(self) -> Lake:
        """The table of current orders."""
        return Lake(
            self.spark, f"{self.folder}/orders", BY_DATE, VERSIONED_ORDER_SCHEMA
        )

    def seed(self, arrivals: DataFrame) -> None:
        """Upsert the latest valid arrival of each order, unless the order was already updated."""
        merge_orders(lake_rows(arrivals), self.lake)

    def writers(self, updates: DataFrame) -> dict[str, DataStreamWriter]:
        return {"orders": self.for_each_batch(lake_rows(updates), self._merge)}

    def result(self) -> DataFrame:
        return self.lake.read()

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        merge_orders(changes, self.lake)
