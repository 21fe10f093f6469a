"""Directory and metadata file utilities built on the Hadoop FileSystem API."""

import json
import secrets
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.session import default_settings


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer for `df` with an isolated staging directory.

    By default, all writes to a path stage committed task output in the same directory, so an
    append would also publish files left behind by a crashed application.
    """
    attempt_id = 1 + secrets.randbits(30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString().rstrip("/")

    def child(self, name: str) -> "Folder":
        """Return the subdirectory `name`, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        shorter, longer = sorted((f"{self.uri}/", f"{other.uri}/"), key=len)
        return longer.startswith(shorter)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._files.exists(self._entry(name))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob `pattern`."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return len(self._files.listStatus(self._location, glob_filter)) > 0

    def rename_to(self, target: "Folder") -> bool:
        """Move the directory with a single rename and return whether it succeeded."""
        return self._files.rename(self._location, target._location)

    def move_file(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file into `target` as `new_name`, overwriting any existing file."""
        source = self._entry(name)
        destination = target._entry(new_name)
        if not self._files.rename(source, destination):
            jvm = self.spark._jvm
            rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
            context = context_cls.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, destination, options)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._entry(name), epoch_millis, -1)

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a new JSON metadata file."""
        self.write_bytes(name, json.dumps(content, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new small file."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON metadata file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        folder = OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        folder.create()
        return folder

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self._location, name)


class OwnFolder(Folder):
    """A directory this run created, usually via `Folder.new_child`. Only these can be deleted."""

    def child(self, name: str) -> "OwnFolder":
        """Return the subdirectory `name`, also owned by this run."""
        return OwnFolder(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._files.deleteOnExit(self._location)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the directory if the block raises an exception."""
        try:
            yield
        except Exception:
            self.remove()
            raise
