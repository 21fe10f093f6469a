"""A Parquet lake with Hive-style partition folders, which any Parquet reader can open.

A lake supports one writer at a time, and readers may see partial writes. Where isolation matters,
use `snapshots.SnapshotLake`.
"""

import io
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from itertools import zip_longest
from typing import Any, Literal
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from tillbook.lake.notes import (
    HIVE_DEFAULT_PARTITION,
    LakeMetadata,
    encode_partition_value,
    folder_value,
    needs_surrogate,
)
from tillbook.lake.partitions import (
    BY_CATEGORY,
    Partition,
    PartitionKey,
    in_partitions,
    get_partitions,
)
from tillbook.plans.scratch import empty_table, write_with_metrics
from tillbook.schema import CLEAN_ORDER_SCHEMA, build_schema
from tillbook.session import default_settings
from tillbook.sources.storage import (
    Folder,
    OwnFolder,
    create_append_writer,
    limit_listing_parallelism,
)

log = logging.getLogger(__name__)

_JOURNAL_DIR = "_rewrites"
# Changes are staged here first. With a single writer, each write can overwrite the previous one.
_STAGING_DIR = f"{_JOURNAL_DIR}/staged"
_COMMIT_MARKERS_DIR = "_receipts"
# Readers ignore files and folders with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# The schema of Spark's binary file source.
_BINARY_FILE_SCHEMA = build_schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)
_WRITE_SETTINGS = {
    # Partitions above this size, in shuffle bytes, are split across write tasks.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Opening a file costs more than writing a small one, so parallelize small partitions too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Tasks that copy files sort their rows, which take about 8x their on-disk size in memory.
_COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "64m"}


class LakeValidationError(RuntimeError):
    """Raised when data meant to replace or copy a lake's rows fails validation."""


@dataclass(frozen=True)
class Lake:
    """The lake at `path`. Empty strings in partition columns are stored and read back as null.

    Other strings round-trip exactly. Those that cannot be folder names are stored under surrogates.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = BY_CATEGORY
    schema: StructType = field(default_factory=lambda: CLEAN_ORDER_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Lake":
        """Open an existing lake of orders, discovering its partition columns and schema.

        Raises `LakeValidationError` while a rewrite is pending, because rows may be missing.
        """
        root = Folder(spark, path)
        if not root.exists():
            raise FileNotFoundError(f"there is no lake at {path}")
        if _find_pending_rewrites(root):
            raise LakeValidationError(
                f"a job is rewriting {path}, or was stopped and must run again"
            )
        partition_by = _infer_partition_columns(root)
        if partition_by is None:
            return cls(spark, path)
        if not partition_by:
            raise ValueError(
                f"{path} is not a lake: it holds more than partition folders"
            )
        stored_schema = LakeMetadata(root).schema()
        if stored_schema is None:
            # Another program wrote this lake, so infer the schema from its files.
            with limit_listing_parallelism(spark):
                stored_schema = spark.read.parquet(path, mergeSchema=True).schema
        # Use the declared partition types: Spark's inference would turn a category "007" into 7.
        declared = {
            column.name: column
            for column in CLEAN_ORDER_SCHEMA
            if column.name in partition_by
        }
        schema = StructType(
            [declared.get(column.name, column) for column in stored_schema]
        )
        return cls(spark, path, partition_by, schema)

    @classmethod
    def open_for_writing(cls, spark: SparkSession, path: str) -> "Lake":
        """Open the lake as its single writer, first recovering any interrupted rewrite."""
        if Folder(spark, path).exists():
            cls(spark, path).prepare()
        return cls.open(spark, path)

    def widened(self, schema: StructType) -> "Lake":
        """Return this lake with any new columns of `schema`, read as null where files lack them."""
        missing = [column for column in schema if column.name not in self.schema.names]
        return replace(self, schema=StructType([*self.schema, *missing]))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole lake, or only `partitions` without scanning other files."""
        folders = (
            [self.path] if partitions is None else self._folders_around(partitions)
        )
        df = self._load("parquet", self.schema, folders).selectExpr(*self.schema.names)
        df = self._with_texts(df)
        if partitions is None:
            return df
        return df.where(in_partitions(self.partition_by, partitions))

    def read_with_files(self) -> DataFrame:
        """Read all rows with their source `file`, for use with `filter_by_files` and `patch`."""
        df = self._load("parquet", self.schema, [self.path])
        file_expr = f"substring_index(_metadata.file_path, '/', -{len(self.partition_by) + 1}) AS file"
        return self._with_texts(df.selectExpr(*self.schema.names, file_expr))

    def files(self) -> DataFrame:
        """List each data file's partition, `path` and `length` without opening any file."""
        schema = build_schema(
            _BINARY_FILE_SCHEMA,
            StructType([self.schema[name] for name in self.partition_by]),
        )
        files = self._load(
            "binaryFile", schema, [self.path] if self._root.holds("*=*") else []
        )
        return self._with_texts(files.select(*self.partition_by, "path", "length"))

    def partitions(self) -> list[Partition]:
        """List the partitions that have files, sorted with nulls first."""
        partitions = get_partitions(self.files(), self.partition_by)
        return sorted(
            partitions,
            key=lambda values: [(value is not None, value) for value in values],
        )

    def prepare(self) -> None:
        """Create the lake if needed, and recover any interrupted `patch` or `rewrite`.

        Call this before reading rows that a write will depend on.
        """
        root = self._root
        if root.has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a stream, which would not see other writes"
            )
        root.create()
        for entry in _find_pending_rewrites(root):
            plan = entry.read_json("plan.json")
            schema = StructType.fromJson(plan["schema"])
            Lake(self.spark, self.path, tuple(plan["partition_by"]), schema)._carry_out(
                plan
            )
            entry.write_json("finished.json", {})
            log.warning("finished an interrupted rewrite of %s", self.path)

    def overwrite(
        self, df: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Overwrite the whole lake with `df`, which must not read from it.

        `finish` is a row-wise transformation that runs in the write tasks, after the shuffle.
        Folders with non-lake content are rejected, so that a mistyped path cannot delete files.
        """
        for name in self._root.names():
            if "=" not in name and not name.startswith(_HIDDEN_PREFIXES):
                raise FileExistsError(f"{self.path} is not a lake: it holds {name}")
        self._write(finish(self._by_partition(df)), overwrite="static")

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, leaving existing files unchanged."""
        self.prepare()
        self._write(self._by_partition(df), overwrite=None)

    def expect(self, partitions: Iterable[Partition]) -> None:
        """Register the surrogates of `partitions` before an `append`, in case it is interrupted."""
        values = {value for partition in partitions for value in partition}
        LakeMetadata(self._root).add_texts(
            value for value in values if folder_value(value) != value
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, which must not read from the lake."""
        self.prepare()
        self._write(self._by_partition(df), overwrite="dynamic")

    def patch(
        self,
        files: Collection[str],
        df: DataFrame,
        receipt: str | None = None,
        unmoved: DataFrame | None = None,
    ) -> None:
        """Replace the rows in `files` with `df`, which may read from the lake itself.

        The rows are written once, in their final form, to the lake's staging folder. The new files
        are then renamed over the old ones, with a journal that lets `prepare` recover from a crash.
        No other file is touched. `receipt` is an idempotency key: a committed patch is skipped.

        `unmoved` holds additional rows read from `files` without a shuffle. They are already
        clustered by partition, so the tasks that read them also write them.
        """
        self.prepare()
        if receipt and self._root.child(_COMMIT_MARKERS_DIR).has(receipt):
            return
        staging = replace(self, path=f"{self.path}/{_STAGING_DIR}")
        clustered_df = self._by_partition(df)
        settings = {}
        if unmoved is not None:
            clustered_df = unmoved.unionByName(clustered_df)
            settings = _COPY_SETTINGS
        with default_settings(self.spark, settings):
            self._write(clustered_df, overwrite="static", path=staging.path)
        old_files = self._by_folder(files)
        new_files = self._by_folder(staging.files().inputFiles())

        moves, emptied = {}, []
        for folder in old_files.keys() | new_files.keys():
            if not new_files[folder] and len(
                _list_visible_names(self._root.child(folder))
            ) == len(old_files[folder]):
                emptied.append(_parse_partition_values(folder))
                continue
            for name in old_files[folder][len(new_files[folder]) :]:
                staging._root.child(folder).write_bytes(name, self._file_without_rows())
                new_files[folder].append(name)
            pairs = zip_longest(new_files[folder], old_files[folder])
            moves[folder] = [(name, old_name or name) for name, old_name in pairs]
        self._commit(
            {"moves": moves, "emptied": emptied, "receipt": receipt}, self.schema
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        check: Callable[[DataFrame], None] = lambda staged_df: None,
        tasks: int | None = None,
    ) -> None:
        """Replace the entire contents of `partitions` with `df`, which may read from the lake.

        Unlike `patch`, this can reduce the file count, at the cost of a second write. Spark
        overwrites a partition by deleting its files and then moving the new ones in, so the rows
        are staged first, and a journal entry lets `prepare` replay the overwrite from staging.

        `check` validates the staged rows and may raise to leave the lake unchanged. If `tasks` is
        set, `task_no` assigns each row to a write task, which controls which rows share a file.
        """
        self.prepare()
        key = PartitionKey.of(self.schema, self.partition_by)
        path = f"{self.path}/{_STAGING_DIR}"
        staged_df, metrics = write_with_metrics(
            df, path, filled=F.collect_set(key.encoded())
        )
        written = key.decoded(metrics["filled"])
        staging_dir = OwnFolder(self.spark, path)
        with staging_dir.removed_on_error():
            if unexpected := written - set(partitions):
                raise LakeValidationError(
                    f"the rows would also replace the partitions {unexpected}"
                )
            check(staged_df)
        emptied = [
            list(map(folder_value, partition))
            for partition in set(partitions) - written
        ]
        self._commit({"tasks": tasks, "emptied": emptied}, staged_df.schema)
        staging_dir.remove()

    @property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    def _commit(self, plan: dict[str, Any], schema: StructType) -> None:
        plan = {**plan, "schema": schema.jsonValue(), "partition_by": self.partition_by}
        entry = self._root.child(_JOURNAL_DIR).new_child("rewrite")
        entry.write_json("plan.json", plan)
        self._carry_out(plan)
        entry.remove()

    def _carry_out(self, plan: dict[str, Any]) -> None:
        """Apply a journal entry. This is idempotent."""
        root = self._root
        if "moves" not in plan:
            self._copy_staged(StructType.fromJson(plan["schema"]), plan["tasks"])
        for folder, renames in plan.get("moves", {}).items():
            source = root.child(f"{_STAGING_DIR}/{folder}")
            target = root.child(folder)
            target.create()
            for name, new_name in renames:
                if source.has(name):
                    source.move_file(name, target, new_name)
        for partition in plan["emptied"]:
            self._overwrite_with_no_rows(partition)
        if plan.get("receipt"):
            root.child(f"{_COMMIT_MARKERS_DIR}/{plan['receipt']}").create()

    def _copy_staged(self, schema: StructType, tasks: int | None) -> None:
        df = self.spark.read.schema(schema).parquet(f"{self.path}/{_STAGING_DIR}")
        if tasks:
            df = df.repartitionById(tasks, "task_no").drop("task_no")
        else:
            df = self._by_partition(df)
        self._write(df, overwrite="dynamic")

    def _by_folder(self, files: Iterable[str]) -> dict[str, list[str]]:
        """Group file names by partition folder. `files` may be full URLs or URL suffixes."""
        names_by_folder = defaultdict(list)
        for file in sorted(files):
            *folders, name = map(
                unquote, file.split("/")[-len(self.partition_by) - 1 :]
            )
            names_by_folder["/".join(folders)].append(name)
        return names_by_folder

    def _file_without_rows(self) -> bytes:
        """Build an empty Parquet placeholder for a file with no replacement, until compaction."""
        buffer = io.BytesIO()
        arrow_table = to_arrow_schema(self.schema).empty_table()
        pq.write_table(arrow_table.drop_columns(list(self.partition_by)), buffer)
        return buffer.getvalue()

    def _overwrite_with_no_rows(self, partition: Partition) -> None:
        """Truncate `partition` explicitly, as a dynamic overwrite skips partitions with no rows."""
        partition_spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        self.spark.sql(
            "INSERT OVERWRITE {table} WITH ('partitionOverwriteMode' = 'static')"
            f" PARTITION ({partition_spec}) SELECT * FROM {{nothing}}",
            args=dict(zip(self.partition_by, partition)),
            table=self._load("parquet", self.schema, [self.path]),
            nothing=empty_table(self.spark, self.schema).drop(*self.partition_by),
        )

    def _folders_around(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the paths to list for `partitions`, pruning other days if partitioned by date."""
        column = self.partition_by[0]
        if self.schema[column].dataType != DateType():
            return [self.path]
        root = self._root
        names = {f"{column}={day or HIVE_DEFAULT_PARTITION}" for day, *_ in partitions}
        return [f"{self.path}/{name}" for name in sorted(names) if root.has(name)]

    def _load(
        self, file_format: str, schema: StructType, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                folders, file_format, schema, basePath=self.path
            )

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so each small partition goes to one task and large ones are split."""
        return df.hint("rebalance", *self.partition_by)

    def _write(
        self,
        df: DataFrame,
        overwrite: Literal["static", "dynamic"] | None,
        path: str | None = None,
    ) -> None:
        """Write `df` in the lake's layout, and record its schema and surrogates in the metadata."""
        encoded_df, observation = df, Observation()
        if string_cols := {name: F.col(name) for name in self._text_columns}:
            unsafe_values = [
                F.collect_set(F.when(needs_surrogate(col), col))
                for col in string_cols.values()
            ]
            encoded_df = df.observe(
                observation, F.concat(*unsafe_values).alias("texts")
            )
            encoded_df = encoded_df.withColumns(
                {name: encode_partition_value(col) for name, col in string_cols.items()}
            )
        if overwrite:
            writer = encoded_df.write.mode("overwrite").option(
                "partitionOverwriteMode", overwrite
            )
        else:
            writer = create_append_writer(encoded_df)
        with default_settings(self.spark, _WRITE_SETTINGS):
            writer.partitionBy(*self.partition_by).parquet(
                path or self.path, compression="snappy"
            )
        metadata = LakeMetadata(self._root)
        metadata.add_schema(df.schema)
        metadata.add_texts(observation.get["texts"] if string_cols else ())

    @property
    def _text_columns(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    def _with_texts(self, df: DataFrame) -> DataFrame:
        """Decode surrogates to their original values. Partition pruning still works afterwards."""
        originals = self._text_columns and LakeMetadata(self._root).texts()
        return df.replace(originals, subset=self._text_columns) if originals else df


def _list_visible_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(_HIDDEN_PREFIXES)]


def _parse_partition_values(folder: str) -> list[str | None]:
    values = (unquote(part.partition("=")[2]) for part in folder.split("/"))
    return [None if value == HIVE_DEFAULT_PARTITION else value for value in values]


def _find_pending_rewrites(root: Folder) -> list[Folder]:
    journal = root.child(_JOURNAL_DIR)
    entries = map(journal.child, journal.names())
    return [
        entry
        for entry in entries
        if entry.has("plan.json") and not entry.has("finished.json")
    ]


def _infer_partition_columns(folder: Folder) -> tuple[str, ...] | None:
    """Infer partition columns from the first data file's path. Returns None if there is no file."""
    for name in _list_visible_names(folder):
        if "=" not in name:
            return ()
        if (nested_columns := _infer_partition_columns(folder.child(name))) is not None:
            return (name.partition("=")[0], *nested_columns)
    return None
