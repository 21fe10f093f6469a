"""Tests for snapshot atomicity, durability and isolation under concurrent loads."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Barrier

import pytest

from tests.rows import create_cleaned_df, update, values
from tillbook.lake.snapshots import SnapshotLake
from tillbook.schema import UPDATE_SCHEMA


@pytest.fixture
def lake(spark, tmp_path):
    return SnapshotLake(spark, str(tmp_path))


@pytest.fixture
def change(spark):
    def create_update_df(order_id, placed_at="2025-01-01", update_id=1):
        row = update(update_id, "2025-01-09", order_id, order_timestamp=placed_at)
        return create_cleaned_df(spark, [row], UPDATE_SCHEMA)

    return create_update_df


def test_merge_reuses_unchanged_partitions_and_preserves_earlier_snapshots(
    lake, change
):
    first = lake.merge(change("moves", placed_at=None).union(change("stays")), "first")
    second = lake.merge(change("moves", "2025-01-02", update_id=2), "second")

    unchanged = ("stays", date(2025, 1, 1))
    first_df = lake.read(lake.named("first"))
    assert values(first_df, "order_id", "order_date") == [("moves", None), unchanged]
    assert values(lake.read(), "order_id", "order_date") == [
        ("moves", date(2025, 1, 2)),
        unchanged,
    ]
    assert second.loads["2025-01-01"] == first.loads["2025-01-01"]
    assert lake.merge(change("again"), "first") == first
    assert lake.snapshots() == [first, second]


def test_unpublished_draft_is_not_visible_to_readers(lake, change):
    lake.draft(lake.latest(), change("unfinished"), "stopped")
    assert lake.read().isEmpty()
    lake.merge(change("finished"), "next")
    assert values(lake.read(), "order_id") == [("finished",)]


def test_exactly_one_concurrent_draft_is_published(lake, change):
    drafts = [lake.draft(lake.latest(), change(name), name) for name in "abc"]
    barrier = Barrier(len(drafts))

    def publish(draft):
        barrier.wait()
        return lake.publish(draft)

    with ThreadPoolExecutor(len(drafts)) as pool:
        outcomes = list(pool.map(publish, drafts))
    assert sorted(outcomes) == [False, False, True]
    assert values(lake.read(), "order_id") == [("abc"[outcomes.index(True)],)]


def test_concurrent_loads_commit_atomically_without_lost_updates(lake, change):
    def load(name):
        lake.merge(change(f"{name}1").union(change(f"{name}2", "2025-01-02")), name)

    observed_counts = set()
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(load, name) for name in "abc"]
        while not all(future.done() for future in futures):
            observed_counts.add(lake.read().count())
    for completed_future in futures:
        completed_future.result()

    assert observed_counts <= {0, 2, 4, 6}
    assert [lake.read(snapshot).count() for snapshot in lake.snapshots()] == [2, 4, 6]


def test_snapshot_diff_skips_shared_partitions(lake, change):
    base_snapshot = lake.merge(
        change("moves").union(change("stays", "2024-12-31")), "first"
    )
    lake.merge(change("moves", "2025-01-02", update_id=2), "second")
    changes_df = lake.changes(base_snapshot, lake.merge(change("new"), "third"))

    actual = values(changes_df, "order_id", "change_type", "revenue_change")
    assert actual == [("moves", "changed", 0), ("new", "added", 10)]
    assert not any("2024-12-31" in path for path in changes_df.inputFiles())


def test_merge_raises_after_repeated_commit_conflicts(lake, change, monkeypatch):
    monkeypatch.setattr(SnapshotLake, "publish", lambda *_: False)
    with pytest.raises(TimeoutError, match="2 times"):
        lake.merge(change("unlucky"), "load", attempts=2)
