"""Base class for streaming jobs: output location, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.plans.scratch import create_scratch_path, scratch_scope
from tillbook.session import default_settings, forced_settings

# Use RocksDB for per-order or per-customer state, which would outgrow executor memory. Changelog
# checkpointing uploads only each batch's state changes.
ROCKSDB_STATE_STORE_SETTINGS = MappingProxyType(
    {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
)


class StreamJob(ABC):
    """A streaming job that stores its outputs, state and checkpoints in `folder`.

    A new instance with the same folder resumes from the last checkpoint. `state_partitions` cannot
    be changed after the first start, so size it for the expected peak load. It defaults to the
    session's number of shuffle partitions.
    """

    settings: Mapping[str, str] = MappingProxyType({})

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.state_partitions = state_partitions

    @abstractmethod
    def writers(self, *feeds: DataFrame) -> dict[str, DataStreamWriter]:
        """Return stream writers by query name, configured except for trigger and checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(self, *feeds: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job on streaming `feeds`, with a trigger like `processingTime="1 minute"`."""
        shuffle_conf = {"spark.sql.shuffle.partitions": self.state_partitions}
        with default_settings(self.spark, self.settings), forced_settings(
            self.spark, shuffle_conf
        ):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", self.checkpoint(name))
                .start()
                for name, writer in self.writers(*feeds).items()
            ]

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*feeds, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def finish(self, *feeds: DataFrame) -> None:
        """Run `catch_up` on the final input, then flush any output still waiting for more data."""
        self.catch_up(*feeds)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the query `name`."""
        return f"{self.folder}/checkpoints/{name}"

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls `handler` with each micro-batch of `df` and its batch ID.

        The batch is materialized first, so `handler` can reread it and join it like any table.
        Spark replays the batch after a failure, so `handler` must be idempotent.
        """

        def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                path = f"{create_scratch_path(self.spark, 'batch')}/rows"
                batch_df.write.parquet(path)
                handler(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)

        return df.writeStream.foreachBatch(materialize_and_handle)

    def for_each_batch_with_totals(
        self,
        df: DataFrame,
        totals: DataFrame,
        handler: Callable[[DataFrame, DataFrame, int], None],
    ) -> DataStreamWriter:
        """Like `for_each_batch`, but `handler` also receives the `totals` for the batch's keys.

        `totals` is a cumulative aggregation of `df`, up to and including the current batch.
        Spark keeps it in the state store, so per-batch cost does not grow with stream history.
        """
        combined = df.select(F.struct("*").alias("row")).unionByName(
            totals.select(F.struct("*").alias("total")), allowMissingColumns=True
        )

        def split_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            split_dfs = (
                batch_df.dropna(subset=column).select(f"{column}.*")
                for column in ("row", "total")
            )
            handler(*split_dfs, batch_id)

        return self.for_each_batch(combined, split_and_handle).outputMode("update")
