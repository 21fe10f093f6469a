"""Python worker utilities: package distribution, Arrow batch sizing and shared storage access."""

import io
import weakref
import zipfile
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillbook.plans.scratch import get_checkpoint_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE.parent).as_posix(), path.read_bytes()
                )
        folder = get_checkpoint_folder(spark).new_child("tillbook-code")
        folder.remove_on_exit()
        folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")
        _shipped_contexts.add(spark.sparkContext)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless a size is already configured.

    The operators process smaller chunks anyway, and several copies of each batch are held
    off-heap. The setting is not restored, because lazy results are evaluated later.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
