"""Expire old snapshots and erase PII from the retained ones.

Date partitions containing PII to erase are copied in anonymised form, once each no matter how many
snapshots share them. A single commit then expires the old snapshots and points the rest at the
copies. Files are deleted only after the commit, so an interruption at any point leaves every
readable snapshot intact.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillbook.lake.snapshots import (
    Snapshot,
    SnapshotLake,
    VacuumResult,
    attempts_with_backoff,
)
from tillbook.operators.erasure import (
    anonymise_orders,
    get_erasure_requests,
    find_unerased_orders,
)
from tillbook.plans.scratch import scratch_scope


@dataclass(frozen=True)
class RetentionResult:
    """The names of the `expired` snapshots and the result of vacuuming unreferenced files."""

    expired: list[str]
    sweep: VacuumResult


def apply_retention(
    lake: SnapshotLake, retain_last: int, accounts: DataFrame, max_attempts: int = 10
) -> RetentionResult:
    """Expire all but the latest `retain_last` snapshots and apply the accounts' erasure requests.

    This is idempotent and does not add or remove rows in retained snapshots. Only files written by
    `lake` in this run are deleted. Other unreferenced files are listed in `sweep.left`, and erasure
    is not complete until the lake's owner deletes them.
    """
    if retain_last < 1:
        raise ValueError("at least the newest snapshot must be kept")
    with scratch_scope():
        requests = get_erasure_requests(accounts)
        for _ in attempts_with_backoff(max_attempts, "retention"):
            loads, snapshots = lake.loads(), lake.snapshots()
            if not snapshots:
                return RetentionResult([], VacuumResult())
            retained = _erase_pii_from_snapshots(
                lake, snapshots[-retain_last:], requests
            )
            # A load that looks abandoned may still be running. Claiming its version forces a retry.
            can_skip_commit = retained == snapshots and not any(
                map(retained[-1].is_base_of, loads)
            )
            if can_skip_commit or lake.replace_history(retained):
                return RetentionResult(
                    [snapshot.name for snapshot in snapshots[:-retain_last]],
                    lake.sweep(loads),
                )


def _erase_pii_from_snapshots(
    lake: SnapshotLake, snapshots: list[Snapshot], requests: DataFrame
) -> list[Snapshot]:
    """Write anonymised copies of affected partitions and return snapshots that reference them."""
    partitions = {
        partition for snapshot in snapshots for partition in snapshot.loads.items()
    }
    unerased_df = find_unerased_orders(
        lake.read_days(partitions, located=True), requests
    ).select("day", "load")
    affected_partitions = set(map(tuple, unerased_df.distinct().collect()))
    rewritten_loads, anonymised_snapshots = {}, []
    for snapshot in snapshots:
        if (
            to_rewrite := (snapshot.loads.items() & affected_partitions)
            - rewritten_loads.keys()
        ):
            folder = lake.write_days(
                snapshots[-1], anonymise_orders(lake.read_days(to_rewrite), requests)
            )
            rewritten_loads.update(dict.fromkeys(to_rewrite, folder.name))
        loads = {
            day: rewritten_loads.get((day, load), load)
            for day, load in snapshot.loads.items()
        }
        anonymised_snapshots.append(replace(snapshot, loads=loads))
    return anonymised_snapshots
