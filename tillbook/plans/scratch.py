"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import default_settings
from tillbook.sources.storage import Folder, OwnFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's configured checkpoint folder.

    If unset, fall back to a temporary folder in local mode and raise ValueError otherwise.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, _get_local_temp_folder())


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a scratch folder under the checkpoint folder.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = get_checkpoint_folder(spark).new_child(f"tillbook-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, label).path


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write's shuffle files are deleted when the write finishes.

    Otherwise they remain until garbage collection, so a multi-step job needs enough disk space
    for the shuffle files of all its steps at once.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in loops."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with a nullable version of `schema`."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return write_table(rows.observe(observation, *metric_cols), path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read it back.

    This truncates the lineage, so a reused result is computed only once. It also gives Spark
    accurate size statistics: a join broadcasts the result if it is under the session's broadcast
    threshold and shuffles it otherwise.
    """
    return write_table(rows, _create_table_path(rows))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass."""
    return write_with_metrics(rows, _create_table_path(rows), **metrics)


def _create_table_path(rows: DataFrame) -> str:
    return f"{create_scratch_path(rows.sparkSession, 'table')}/rows"


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillbook-")
