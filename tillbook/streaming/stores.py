"""Idempotent micro-batch sinks. Writing the same batch twice does not change the result."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillbook.lake.partitions import (
    Partition,
    get_source_files,
    in_partitions,
    get_partitions,
)
from tillbook.lake.table import Lake
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import empty_table, write_table
from tillbook.schema import build_schema
from tillbook.sources.storage import Folder, OwnFolder

_COMPLETION_MARKER = "complete.json"


@dataclass(frozen=True)
class BatchLog:
    """An append-only sink with one partition per micro-batch, overwritten on retry."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's output to its partition."""
        write_table(df.to(self.schema), f"{self.path}/batch={batch_id}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches if `batch_ids` is None."""
        if not Folder(self.spark, self.path).exists():
            return empty_table(self.spark, self.schema)
        df = self.spark.read.schema(
            build_schema(self.schema, batch=LongType())
        ).parquet(self.path)
        return (
            df if batch_ids is None else df.filter(F.col("batch").isin(batch_ids))
        ).drop("batch")


class VersionedTable:
    """A table that each micro-batch fully replaces without affecting concurrent readers.

    Each version is written to a new directory and becomes visible once complete. The latest
    `versions_kept` versions written by this instance are retained for in-progress reads.
    """

    def __init__(self, spark: SparkSession, path: str, versions_kept: int = 20):
        self._root = Folder(spark, path)
        self._versions_kept = versions_kept
        self._written: list[OwnFolder] = []

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch as a new version and delete expired versions."""
        self._written.append(self._root.new_child(f"batch-{batch_id:012}"))
        df.write.parquet(f"{self._written[-1].path}/rows")
        self._written[-1].write_json(_COMPLETION_MARKER, {})
        while len(self._written) > self._versions_kept:
            self._written.pop(0).remove()

    def read(self) -> DataFrame:
        """Read the latest complete version."""
        for version in map(self._root.child, reversed(self._root.names())):
            if version.has(_COMPLETION_MARKER):
                return self._root.spark.read.parquet(f"{version.path}/rows")
        raise FileNotFoundError(f"no batch has been stored in {self._root.path} yet")


@dataclass(frozen=True)
class TimePartitionedLog:
    """An append-only sink partitioned by time bucket (`span`), so reads can prune old data."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from a previous attempt."""
        output_df = df.select(
            *self.schema.names, "span", F.lit(batch_id).alias("batch")
        )
        writer = output_df.hint("rebalance", "span").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=["span", "batch"])

    def read(self, first_bucket: float, last_bucket: float) -> DataFrame:
        """Read an inclusive range of time buckets, with the `span` and `batch` columns."""
        schema = build_schema(self.schema, span=LongType(), batch=LongType())
        partition_paths = [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name.startswith("span=")
            and first_bucket <= int(name.removeprefix("span=")) <= last_bucket
        ]
        if not partition_paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )


def upsert_totals(
    table: Lake, totals: DataFrame, keys: Sequence[str]
) -> set[Partition]:
    """Upsert update-mode aggregation output by `keys` and return the affected partitions."""
    table.prepare()
    affected_partitions = get_partitions(totals, table.partition_by)
    if affected_partitions:
        existing = table.read_with_files().filter(
            in_partitions(table.partition_by, affected_partitions)
        )
        unchanged = join_groups(existing.drop("file"), totals, keys, "left_anti")
        table.patch(get_source_files(existing), unchanged.unionByName(totals))
    return affected_partitions
