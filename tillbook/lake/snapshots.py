"""Snapshot-isolated storage of merged orders, for lakes with concurrent writers and readers.

Each load writes the date partitions it changes to a new folder and never modifies an existing one.
A snapshot maps each order date to the folder that holds it, so unchanged partitions are shared
rather than copied. Commits are atomic and use optimistic concurrency: when two loads conflict, one
must retry on top of the other's snapshot.
"""

import random
import time
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.lake.merging import VERSION_SCHEMA, VERSIONED_ORDER_SCHEMA, Merge
from tillbook.lake.partitions import BY_DATE
from tillbook.lake.table import Lake
from tillbook.lake.versions import Manifest, VersionLog
from tillbook.plans.scratch import empty_table, scratch_scope
from tillbook.sources.storage import Folder, OwnFolder, limit_listing_parallelism

_UNDATED = "undated"
_INITIAL_BACKOFF_SECONDS = 0.1


class ExpiredSnapshotError(LookupError):
    """Raised when a published snapshot is no longer retained."""


@dataclass(frozen=True)
class Snapshot:
    """One version of the lake. `loads` maps each order date to the load whose folder holds it.

    `since` is the first version number of the history that was readable at publish time.
    """

    number: int = 0
    name: str = ""
    loads: Mapping[str, str] = field(default_factory=dict)
    since: int = 1

    def is_base_of(self, load_name: str) -> bool:
        """Return whether the given load was written on top of this snapshot."""
        return load_name.startswith(f"{_load_prefix(self)}-")


@dataclass(frozen=True)
class StagedSnapshot:
    """A snapshot whose data is written but not yet visible to readers."""

    snapshot: Snapshot
    folder: OwnFolder


@dataclass
class VacuumResult:
    """The `files` and `bytes` deleted. `left` lists unreferenced folders owned by other runs."""

    files: int = 0
    bytes: int = 0
    left: list[str] = field(default_factory=list)


class SnapshotLake:
    """A versioned orders table at `path`. Earlier snapshots stay readable until they expire."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = Folder(spark, f"{path}/loads")
        self._versions = VersionLog(Folder(spark, path))
        self._own_loads: dict[str, OwnFolder] = {}

    def snapshots(self) -> list[Snapshot]:
        """Return the retained snapshots, oldest first."""
        latest = self.latest()
        manifests = map(self._versions.numbered, range(latest.since, latest.number + 1))
        return [
            snapshot
            for manifest in manifests
            for snapshot in _parse_snapshots(manifest)
        ]

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty one if none has been published."""
        return _parse_snapshots(self._versions.latest() or {})[-1]

    def named(self, name: str) -> Snapshot:
        """Return the snapshot published under `name`. Raises if it is unknown or has expired."""
        if manifest := self._versions.named(name):
            return self._as_kept(_parse_snapshots(manifest)[-1])
        raise KeyError(f"no snapshot is named {name!r}")

    def read(
        self,
        snapshot: Snapshot | None = None,
        dates: Iterable[date | None] | None = None,
    ) -> DataFrame:
        """Read the orders in `snapshot` (default: the latest), optionally limited to `dates`."""
        snapshot = snapshot or self.latest()
        days = snapshot.loads.keys()
        days = days if dates is None else days & set(map(_day_label, dates))
        # Retry if retention replaces the folders while they are being listed.
        while True:
            snapshot = self._as_kept(snapshot)
            try:
                orders = self.read_days((day, snapshot.loads[day]) for day in days)
                if self._as_kept(snapshot) == snapshot:
                    return orders
            except AnalysisException:
                if self._as_kept(snapshot) == snapshot:
                    raise

    def changes(self, earlier: Snapshot, later: Snapshot) -> DataFrame:
        """Return the orders `added` or `changed` between two snapshots, with the revenue delta.

        This is a change feed for downstream tables. Partitions both snapshots share are not read.
        """
        earlier = self._as_kept(earlier)
        later = self._as_kept(later)

        def read_unshared_orders(
            snapshot: Snapshot, other: Snapshot, side: str
        ) -> DataFrame:
            version = F.struct(*VERSION_SCHEMA.names).alias("version")
            revenue = F.coalesce("net_revenue", F.lit(0)).alias("revenue")
            orders = self.read_days(snapshot.loads.items() - other.loads.items())
            return orders.select(
                "order_id", F.struct(version, "order_status", revenue).alias(side)
            )

        return (
            read_unshared_orders(later, earlier, "new")
            .join(read_unshared_orders(earlier, later, "old"), "order_id", "left")
            .filter("new.version IS DISTINCT FROM old.version")
            .selectExpr(
                "order_id",
                "if(old IS NULL, 'added', 'changed') AS change_type",
                "old.order_status AS status_before",
                "new.order_status AS status_after",
                "new.revenue - coalesce(old.revenue, 0) AS revenue_change",
            )
        )

    def merge(self, changes: DataFrame, name: str, attempts: int = 10) -> Snapshot:
        """Upsert cleaned new orders or updates into the latest snapshot and publish it as `name`.

        Idempotent: nothing is written if `name` is already published. Commit conflicts are retried
        with exponential backoff and jitter, up to `attempts` tries in total.
        """
        for _ in attempts_with_backoff(attempts, repr(name)):
            base = self.latest()
            if published := self._versions.named(name):
                return _parse_snapshots(published)[-1]
            staged = self.draft(base, changes, name)
            if self.publish(staged):
                return staged.snapshot
            staged.folder.remove()

    def draft(self, base: Snapshot, changes: DataFrame, name: str) -> StagedSnapshot:
        """Stage a snapshot by writing the date partitions of `base` that `changes` affect."""
        with scratch_scope():
            merge = Merge.plan(self.read(base), changes, BY_DATE)
            dates = [day for (day,) in merge.touched]
            folder = self.write_days(base, merge.applied_to(self.read(base, dates)))
        replaced_days = set(map(_day_label, dates))
        loads = {
            day: load for day, load in base.loads.items() if day not in replaced_days
        }
        loads.update(dict.fromkeys(_list_days(folder), folder.name))
        return StagedSnapshot(
            Snapshot(base.number + 1, name, loads, base.since), folder
        )

    def publish(self, staged: StagedSnapshot) -> bool:
        """Commit a staged snapshot. Returns False if another load has taken its version number."""
        return self._versions.publish(asdict(staged.snapshot), staged.folder)

    def replace_history(self, retained: list[Snapshot]) -> bool:
        """Atomically replace the history with `retained`. Returns False on a commit conflict."""
        *earlier, last = retained
        new_snapshot = replace(last, number=last.number + 1, since=last.number + 1)
        manifest = {**asdict(new_snapshot), "earlier": list(map(asdict, earlier))}
        staging_dir = self._loads.new_child(_load_prefix(last))
        try:
            return self._versions.publish(manifest, staging_dir)
        finally:
            staging_dir.remove()

    def loads(self) -> list[str]:
        """List the names of all load folders, published or not."""
        return self._loads.names()

    def sweep(self, loads: Iterable[str]) -> VacuumResult:
        """Vacuum unreferenced data from `loads`. Do not pass loads that may still be published."""
        referenced = {
            entry for snapshot in self.snapshots() for entry in snapshot.loads.items()
        }
        live_loads = {load for _, load in referenced}
        result = VacuumResult()
        for load in loads:
            folder = self._own_loads.get(load) or self._loads.child(load)
            day_dirs = [
                _day_folder(day)
                for day in _list_days(folder)
                if (day, load) not in referenced
            ]
            unreferenced = (
                map(folder.child, day_dirs) if load in live_loads else [folder]
            )
            for candidate in filter(Folder.exists, unreferenced):
                if isinstance(candidate, OwnFolder):
                    num_files, num_bytes = candidate.size()
                    candidate.remove()
                    result.files, result.bytes = (
                        result.files + num_files,
                        result.bytes + num_bytes,
                    )
                else:
                    result.left.append(candidate.path)
        return result

    def read_days(
        self, days: Iterable[tuple[str, str]], located: bool = False
    ) -> DataFrame:
        """Read the orders for (day, load) pairs. If `located`, add `day` and `load` columns."""
        paths = [
            f"{self._loads.path}/{load}/{_day_folder(day)}"
            for day, load in sorted(days)
        ]
        if paths:
            reader, file_path = self._spark.read.schema(VERSIONED_ORDER_SCHEMA), F.col(
                "_metadata.file_path"
            )
            with limit_listing_parallelism(self._spark):
                orders = reader.parquet(*paths, recursiveFileLookup=True)
        else:
            orders, file_path = empty_table(self._spark, VERSIONED_ORDER_SCHEMA), F.lit(
                ""
            )
        if not located:
            return orders
        path_pattern = f"([^/]+)/{_day_folder('([^/]+)')}/[^/]+$"
        load, day = (
            F.regexp_extract(file_path, path_pattern, group) for group in (1, 2)
        )
        return orders.withColumns({"day": day, "load": load})

    def write_days(self, base: Snapshot, orders: DataFrame) -> OwnFolder:
        """Write `orders`, partitioned by date, as a new load for the version after `base`."""
        folder = self._loads.new_child(_load_prefix(base))
        self._own_loads[folder.name] = folder
        day = F.coalesce(F.col("order_date").cast("string"), F.lit(_UNDATED))
        df = orders.withColumn("day", day)
        with folder.removed_on_error():
            Lake(
                self._spark, folder.child("orders").path, ("day",), df.schema
            ).overwrite(df)
        return folder

    def _as_kept(self, snapshot: Snapshot) -> Snapshot:
        """Resolve `snapshot` to its current state, which retention may have rewritten."""
        since = self.latest().since
        if not 0 < snapshot.number < since:
            return snapshot
        for retained in _parse_snapshots(self._versions.numbered(since)):
            if retained.name == snapshot.name:
                return retained
        raise ExpiredSnapshotError(f"the snapshot {snapshot.name!r} has expired")


def attempts_with_backoff(attempts: int, job_name: str) -> Iterator[int]:
    """Yield attempt numbers with exponential backoff and jitter, then raise `TimeoutError`."""
    for attempt in range(attempts):
        yield attempt
        time.sleep(random.uniform(0, _INITIAL_BACKOFF_SECONDS * 2**attempt))
    raise TimeoutError(
        f"other loads got ahead of {job_name} {attempts} times; run it again"
    )


def _parse_snapshots(manifest: Manifest) -> list[Snapshot]:
    """Parse a manifest into any earlier snapshots carried over by retention, then its own."""
    current = {key: value for key, value in manifest.items() if key != "earlier"}
    return [Snapshot(**entry) for entry in (*manifest.get("earlier", ()), current)]


def _load_prefix(base: Snapshot) -> str:
    return f"load-{base.number + 1}"


def _list_days(load_dir: Folder) -> list[str]:
    names = load_dir.child("orders").names()
    return [name.removeprefix("day=") for name in names if name.startswith("day=")]


def _day_folder(day: str) -> str:
    return f"orders/day={day}"


def _day_label(day: date | None) -> str:
    return day.isoformat() if day else _UNDATED
