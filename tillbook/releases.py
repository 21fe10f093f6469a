"""Daily batch job: ingest orders and updates, then publish the lake and reports as one release."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import RELEASE_REPORTS, ReportStore
from tillbook.lake.layers import LayeredLake, LakeState, get_latest_updates
from tillbook.lake.loading import stage_lake_rows_with_counts
from tillbook.lake.merging import VERSIONED_ORDER_SCHEMA
from tillbook.lake.partitions import BY_DATE_AND_CATEGORY
from tillbook.operators.cleaning import RowCounts
from tillbook.plans.scratch import materialize
from tillbook.plans.together import run_concurrently
from tillbook.sources.deliveries import filter_by_delivery_date
from tillbook.sources.storage import Folder

__all__ = ["RELEASE_REPORTS", "DailyReleases", "Release"]

log = logging.getLogger(__name__)

_HISTORY = "history"
# Lists the folders of the previous releases whose aggregates a release builds on.
_PREVIOUS_AGGREGATES_FILE = "earlier_books.json"


@dataclass(frozen=True)
class Release:
    """An immutable daily snapshot of the lake and its reports. Later runs never remove it."""

    _lake: LayeredLake
    _state: LakeState

    @property
    def day(self) -> date:
        """The latest delivery date included in the release."""
        return date.fromisoformat(self._state.name)

    @property
    def counts(self) -> RowCounts:
        """The raw and valid row counts of that day's delivery."""
        return RowCounts(**self._state.facts)

    def orders(self) -> DataFrame:
        """Read the orders as of this release."""
        return self._lake.read(self._state)

    def report(self, name: str) -> DataFrame:
        """Read the report `name`, which must be one of `RELEASE_REPORTS`."""
        previous_folders = _list_aggregate_folders(self._lake, self._state)[:-1]
        return _open_aggregate_store(self._lake, self._state, previous_folders).report(
            name
        )


class DailyReleases:
    """Manages the daily releases at `path`. Orders common to several releases are stored once."""

    def __init__(self, spark: SparkSession, path: str):
        self._lake = LayeredLake(spark, path, BY_DATE_AND_CATEGORY)

    def seed(self, history: DataFrame) -> None:
        """Load the raw order history that the first release builds on, unless already loaded."""
        self._lake.add(history, _HISTORY)

    def releases(self) -> list[Release]:
        """Return the published releases, oldest first."""
        states = [state for state in self._lake.states() if not state.is_compaction]
        return [
            Release(self._lake, state) for state in states if state.name != _HISTORY
        ]

    def run_day(self, day: date, arrivals: DataFrame, updates: DataFrame) -> Release:
        """Ingest the raw arrivals and updates received on `day` and publish them with reports.

        Publishing is atomic and idempotent: readers never see a partial run, and rerunning a
        published day is a no-op.
        """

        def ingest_delivery(state: LakeState) -> LakeState:
            delivery = filter_by_delivery_date(
                arrivals.unionByName(updates, allowMissingColumns=True), day
            )
            staged_rows, counts = stage_lake_rows_with_counts(delivery)
            orders = staged_rows.filter("update_id IS NULL")
            changes = staged_rows.filter("update_id IS NOT NULL")
            return replace(self._write(state, orders, changes), facts=asdict(counts))

        release = Release(self._lake, self._lake.step(day.isoformat(), ingest_delivery))
        log.info("released %s: %s", day, release.counts)
        return release

    def compact(self) -> None:
        """Compact the existing daily layers so that later runs need not read each separately.

        The next run recomputes its reports from the full lake.
        """
        self._lake.compact()

    def _write(
        self, state: LakeState, orders: DataFrame, updates: DataFrame
    ) -> LakeState:
        """Write a day's layers and aggregates. Scan the lake only if no prior aggregates exist."""
        lake = self._lake
        latest_state = self._lake.latest()
        previous_folders = (
            _list_aggregate_folders(lake, latest_state)
            if _open_aggregate_store(lake, latest_state, []).has_tallies()
            else []
        )
        Folder(lake.spark, lake.path_of(state)).write_json(
            _PREVIOUS_AGGREGATES_FILE, previous_folders
        )
        report_store = _open_aggregate_store(lake, state, previous_folders)
        jobs = {"orders": partial(lake.with_orders, state, orders)}
        latest_updates = get_latest_updates(updates)
        if previous_folders:
            delivery = materialize(
                orders.to(VERSIONED_ORDER_SCHEMA).union(latest_updates)
            )
            latest_updates = delivery.filter("update_id IS NOT NULL")
            jobs["book"] = partial(report_store.write, delivery)
        jobs["updates"] = partial(
            lake.with_updates, state, latest_updates, are_newest=True
        )
        results = run_concurrently(lake.spark, jobs)
        state = replace(results["orders"], updates=results["updates"].updates)
        if not previous_folders:
            report_store.write(lake.read(state))
        return state


def _list_aggregate_folders(lake: LayeredLake, state: LakeState) -> list[str]:
    """List the aggregate folders up to and including `state`; empty if it has no aggregates."""
    folder = Folder(lake.spark, lake.path_of(state))
    return (
        [*folder.read_json(_PREVIOUS_AGGREGATES_FILE), state.folder]
        if folder.has(_PREVIOUS_AGGREGATES_FILE)
        else []
    )


def _open_aggregate_store(
    lake: LayeredLake, state: LakeState, previous_folders: list[str]
) -> ReportStore:
    paths = tuple(lake.path_of(LakeState(folder=folder)) for folder in previous_folders)
    return ReportStore(lake.spark, lake.path_of(state), paths)
