"""Retention expires old snapshots and erases PII from retained ones without dropping rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    create_cleaned_df,
    data_files,
    file_versions,
    create_df,
    update,
    values,
)
from tillbook.cli import main
from tillbook.lake.retention import RetentionResult, apply_retention
from tillbook.lake.snapshots import ExpiredSnapshotError, SnapshotLake, VacuumResult
from tillbook.schema import ACCOUNT_SCHEMA, UPDATE_SCHEMA

ERASED_PII = ("Unknown Customer", "Unknown City")
SECOND_SNAPSHOT_ROWS = [
    ("bo", 2, "Bo", "Northam"),
    ("changes", 3, *ERASED_PII),
    ("stays", 1, *ERASED_PII),
]
THIRD_SNAPSHOT_ROWS = [
    ("bo", 2, "Bo", "Northam"),
    ("changes", 4, *ERASED_PII),
    ("stays", 1, *ERASED_PII),
]


def create_update_df(spark, update_id, order_id, order_timestamp, customer_name="Ada"):
    customer = {"customer_id": customer_name.lower(), "customer_name": customer_name}
    row = update(
        update_id, "2025-01-09", order_id, order_timestamp=order_timestamp, **customer
    )
    return create_cleaned_df(spark, [row], UPDATE_SCHEMA)


def orders(lake, name):
    return values(
        lake.read(lake.named(name)), "order_id", "update_id", "customer_name", "city"
    )


def read_stored_names(folder):
    columns = (
        pq.ParquetFile(file).read()["customer_name"] for file in data_files(folder)
    )
    return {name for column in columns for name in column.to_pylist()}


@pytest.fixture
def lake(spark, tmp_path):
    lake = SnapshotLake(spark, str(tmp_path))
    initial_df = create_update_df(spark, 1, "stays", None).union(
        create_update_df(spark, 2, "bo", "2025-01-01", "Bo")
    )
    lake.merge(initial_df, "first")
    lake.merge(create_update_df(spark, 3, "changes", "2025-01-02"), "second")
    lake.merge(create_update_df(spark, 4, "changes", "2025-01-02"), "third")
    return lake


@pytest.fixture
def accounts(spark):
    erasure_request = {"customer_id": "ada", "erasure_requested_on": date(2025, 2, 1)}
    return create_df(spark, [erasure_request, {"customer_id": "bo"}], ACCOUNT_SCHEMA)


def test_retention_erases_pii_and_vacuums_expired_snapshots(
    spark, lake, accounts, tmp_path
):
    first_snapshot = lake.named("first")
    unaffected_files = {
        file for file in file_versions(tmp_path) if "2025-01-01" in str(file[0])
    }
    result = apply_retention(lake, 2, accounts)

    assert result.expired == ["first"] and not result.sweep.left
    assert result.sweep.files >= 3 and result.sweep.bytes > 0
    assert (orders(lake, "second"), orders(lake, "third")) == (
        SECOND_SNAPSHOT_ROWS,
        THIRD_SNAPSHOT_ROWS,
    )
    assert read_stored_names(tmp_path) == {"Bo", "Unknown Customer"}
    assert len(data_files(tmp_path)) == 4 and unaffected_files < file_versions(tmp_path)
    with pytest.raises(ExpiredSnapshotError):
        lake.named("first")
    with pytest.raises(ExpiredSnapshotError):
        lake.read(first_snapshot)

    state_before = lake.snapshots(), file_versions(tmp_path)
    assert apply_retention(lake, 2, accounts) == RetentionResult([], VacuumResult())
    lake.merge(create_update_df(spark, 9, "repeated", None), "first")
    assert (lake.snapshots(), file_versions(tmp_path)) == state_before

    lake.merge(create_update_df(spark, 5, "young", None, "Cy"), "fourth")
    assert (orders(lake, "second"), orders(lake, "third")) == (
        SECOND_SNAPSHOT_ROWS,
        THIRD_SNAPSHOT_ROWS,
    )
    assert apply_retention(lake, 1, accounts).expired == ["second", "third"]
    assert orders(lake, "fourth") == [
        *THIRD_SNAPSHOT_ROWS,
        ("young", 5, "Cy", "Northam"),
    ]


def test_unpublished_draft_is_vacuumed_and_cannot_be_published(
    spark, lake, accounts, tmp_path
):
    draft = lake.draft(
        lake.latest(), create_update_df(spark, 5, "late", None, "Cy"), "stopped"
    )
    assert apply_retention(lake, 5, accounts.limit(0)).expired == []
    assert read_stored_names(tmp_path) == {"Ada", "Bo"}
    assert not lake.publish(draft)
    assert [snapshot.name for snapshot in lake.snapshots()] == [
        "first",
        "second",
        "third",
    ]


def test_interrupted_retention_leaves_snapshots_intact(
    lake, accounts, tmp_path, monkeypatch
):
    for step in ("replace_history", "sweep"):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(SnapshotLake, step, lambda *_: 1 / 0)
            apply_retention(lake, 2, accounts)
        assert len(orders(lake, "second")) == len(orders(lake, "third")) == 3
    apply_retention(lake, 2, accounts)
    assert (
        read_stored_names(tmp_path) == {"Bo", "Unknown Customer"}
        and len(data_files(tmp_path)) == 4
    )


def test_read_concurrent_with_retention_uses_rewritten_files(
    spark, lake, accounts, tmp_path, monkeypatch
):
    reader = SnapshotLake(spark, str(tmp_path))

    def read_days_after_retention(days):
        apply_retention(lake, 2, accounts)
        return lake.read_days(days)

    monkeypatch.setattr(reader, "read_days", read_days_after_retention)
    assert orders(reader, "second") == SECOND_SNAPSHOT_ROWS


def test_files_from_previous_runs_are_listed_but_not_deleted(
    lake, accounts, tmp_path, tmp_path_factory, capsys
):
    accounts_path = str(tmp_path_factory.mktemp("shop") / "accounts")
    accounts.write.parquet(accounts_path)
    files_before = data_files(tmp_path)
    assert main(["retain", accounts_path, str(tmp_path), "--keep", "2"]) == 0

    listed_paths = [Path(line) for line in capsys.readouterr().out.splitlines()]
    files_with_pii = {
        file for file in files_before if "Ada" in read_stored_names(file.parent)
    }
    assert set().union(*map(data_files, listed_paths)) == files_with_pii
    assert files_before < data_files(tmp_path)
    assert (orders(lake, "second"), orders(lake, "third")) == (
        SECOND_SNAPSHOT_ROWS,
        THIRD_SNAPSHOT_ROWS,
    )


def test_latest_snapshot_cannot_expire(spark, accounts, tmp_path):
    with pytest.raises(ValueError, match="newest"):
        apply_retention(SnapshotLake(spark, str(tmp_path)), 0, accounts)
