"""Tests for layered lakes and daily releases: files are immutable and every step is atomic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.costs import collect_job_metrics
from tests.rows import (
    make_arrival,
    data_files,
    file_versions,
    create_df,
    make_order,
    update,
    values,
)
from tillbook import books
from tillbook.lake.layers import LayeredLake
from tillbook.lake.versions import VersionLog
from tillbook.releases import RELEASE_REPORTS, DailyReleases
from tillbook.schema import ARRIVAL_SCHEMA, UPDATE_SCHEMA
from tillbook.session import default_settings

JAN_2, JAN_3 = date(2025, 1, 2), date(2025, 1, 3)


@pytest.fixture
def lake(spark, tmp_path):
    lake = LayeredLake(spark, str(tmp_path))
    lake.add(
        create_df(
            spark, [make_order("twice"), make_order("twice"), make_order("other")]
        ),
        "history",
    )
    return lake


@pytest.fixture
def bad(spark):
    numbered_ids = enumerate(["twice", "other", "new"], 1)
    return create_df(
        spark,
        [update(n, "2025-01-05", order_id, quantity=9) for n, order_id in numbered_ids],
        UPDATE_SCHEMA,
    )


@pytest.fixture
def stale(spark):
    return create_df(
        spark, [update(4, "2025-01-04", "other", quantity=2)], UPDATE_SCHEMA
    )


def test_merges_write_only_applied_updates_and_record_ledger_entries(
    lake, bad, stale, tmp_path
):
    files_before = file_versions(tmp_path)
    lake.merge(bad, "first")
    files_after_merge = file_versions(tmp_path)
    lake.merge(stale, "second")
    lake.merge(bad, "first")

    assert files_before < files_after_merge == file_versions(tmp_path)
    assert values(lake.ledger()) == [
        ("first", 1, 2, 0, 3, 3, 270),
        ("second", 0, 0, 1, 0, 3, 270),
    ]
    with pytest.raises(ValueError, match="stale"):
        lake.withdraw("first")


def test_withdraw_permanently_restores_superseded_rows(
    spark, lake, bad, stale, tmp_path
):
    lake.merge(bad, "bad", keep_stale=True)
    lake.merge(stale, "later", keep_stale=True)
    files_before = file_versions(tmp_path)

    expected_changes = [
        ("new", 3, None, 0, -90),
        ("other", 2, 4, 1, -70),
        ("twice", 1, None, 2, -70),
    ]
    assert values(LayeredLake(spark, str(tmp_path)).withdraw("bad")) == expected_changes
    lake.merge(bad, "bad", keep_stale=True)
    assert values(lake.withdraw("bad")) == expected_changes
    assert values(lake.read(), "order_id", "quantity") == [
        ("other", 2),
        ("twice", 1),
        ("twice", 1),
    ]
    assert file_versions(tmp_path) == files_before
    with pytest.raises(KeyError):
        lake.withdraw("history")


def test_compaction_does_not_affect_rows_or_subsequent_operations(
    spark, lake, stale, tmp_path
):
    def create_update_df(update_id, day, order_id):
        return create_df(
            spark,
            [update(update_id, f"2025-01-0{day}", order_id, quantity=update_id)],
            UPDATE_SCHEMA,
        )

    lake.merge(stale, "first", keep_stale=True)
    previous_version = lake.merge(
        create_update_df(5, 5, "other"), "second", keep_stale=True
    )
    files_before = file_versions(tmp_path)
    expected_rows = [("other", 5), ("twice", 1), ("twice", 1)]

    compacted_version = lake.compact()
    assert lake.compact() == compacted_version and files_before < file_versions(
        tmp_path
    )
    assert all(compacted_version.folder in file for file in lake.read().inputFiles())
    assert values(lake.read()) == values(lake.read(previous_version))
    for name in ("second", compacted_version.name):
        with pytest.raises(KeyError, match="compaction"):
            lake.withdraw(name)

    lake.add(create_df(spark, [make_order("other")]), "resent")
    lake.merge(create_update_df(6, 6, "twice"), "third", keep_stale=True)
    assert values(lake.withdraw("third")) == [("twice", 6, None, 2, -40)]
    assert values(lake.read(), "order_id", "quantity") == expected_rows


def test_release_is_atomic_and_immutable(spark, tmp_path, monkeypatch):
    job = DailyReleases(spark, str(tmp_path))
    job.seed(create_df(spark, [make_order("old")]))
    arrivals = [
        make_arrival(1, "2025-01-02", None),
        make_arrival(2, "2025-01-03", "o2"),
    ]
    updates = [
        update(n, f"2025-01-0{n}", order_id, quantity=n)
        for n, order_id in ((2, "o2"), (3, "old"))
    ]
    feeds = create_df(spark, arrivals, ARRIVAL_SCHEMA), create_df(
        spark, updates, UPDATE_SCHEMA
    )
    first_release = job.run_day(JAN_2, *feeds)
    snapshot_df = first_release.orders()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionLog, "publish", lambda *_: 1 / 0)
        job.run_day(JAN_3, *feeds)
    assert job.releases() == [first_release]

    job.compact()
    second_release = job.run_day(JAN_3, *feeds)
    assert [job.run_day(JAN_2, *feeds), second_release] == job.releases()
    assert str(first_release.counts) == "2 raw rows, 1 valid, 1 dropped"
    assert values(snapshot_df, "order_id", "quantity") == [("o2", 2), ("old", 1)]
    assert values(second_release.report("top_cities")) == [("Northam", 2, 50, 25)]
    assert not any(first_release.report(name).isEmpty() for name in RELEASE_REPORTS)


def test_subsequent_release_writes_only_incremental_changes(spark, tmp_path):
    job = DailyReleases(spark, str(tmp_path))
    job.seed(create_df(spark, [make_order(f"old-{n}") for n in range(500)]))
    arrivals = [
        make_arrival(1, "2025-01-02", "o1"),
        make_arrival(2, "2025-01-03", "o2"),
    ]
    feeds = create_df(spark, arrivals, ARRIVAL_SCHEMA), create_df(
        spark, [], UPDATE_SCHEMA
    )
    job.run_day(JAN_2, *feeds)
    files_before = data_files(tmp_path)

    spend_df = job.run_day(JAN_3, *feeds).report("customer_running_spend")
    assert values(spend_df, "running_total_spend") == [(10 * n,) for n in range(1, 503)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in data_files(tmp_path) - files_before
        )
        < 50
    )


def test_release_does_not_rescan_orders_per_report(spark, tmp_path):
    row_count = 1000
    job = DailyReleases(spark, str(tmp_path))
    job.seed(
        create_df(
            spark,
            [make_order(f"old-{n // 2}", customer_id=None) for n in range(row_count)],
        )
    )
    # A sale with a null timestamp sorts first, so it changes every other sale's running total.
    undated_arrival = make_arrival(
        1, "2025-01-03", customer_id=None, order_timestamp=None
    )
    feeds = create_df(spark, [undated_arrival], ARRIVAL_SCHEMA), create_df(
        spark, [], UPDATE_SCHEMA
    )

    assert (
        row_count
        <= collect_job_metrics(spark, lambda: job.run_day(JAN_2, *feeds)).rows_read
        < 5.5 * row_count
    )
    assert (
        row_count
        <= collect_job_metrics(spark, lambda: job.run_day(JAN_3, *feeds)).rows_read
        < 5.5 * row_count
    )
    spend_df = job.releases()[-1].report("customer_running_spend")
    assert values(spend_df, "running_total_spend") == [
        (10 * n,) for n in range(1, row_count + 2)
    ]


def test_initial_book_coalesces_small_partitions_into_one_file(spark, tmp_path):
    days = [str(JAN_2 - timedelta(days=n)) for n in range(24)]
    job = DailyReleases(spark, str(tmp_path))
    job.seed(create_df(spark, [make_order(day, order_timestamp=day) for day in days]))
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with default_settings(spark, scan_settings):
        job.run_day(
            JAN_2,
            create_df(spark, [], ARRIVAL_SCHEMA),
            create_df(spark, [], UPDATE_SCHEMA),
        )
    assert len(list(tmp_path.glob("steps/*/entries/*.parquet"))) == 1


def test_book_is_rebuilt_from_lake_after_layout_change(spark, tmp_path, monkeypatch):
    job = DailyReleases(spark, str(tmp_path))
    arrivals = [
        make_arrival(1, "2025-01-02", "o1"),
        make_arrival(2, "2025-01-03", "o2"),
    ]
    feeds = create_df(spark, arrivals, ARRIVAL_SCHEMA), create_df(
        spark, [], UPDATE_SCHEMA
    )
    with monkeypatch.context() as patch:
        patch.setattr(books, "_TALLIES", "tallies")
        job.run_day(JAN_2, *feeds)
    assert values(job.run_day(JAN_3, *feeds).report("category_rows")) == [("Books", 2)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_incremental_reports_match_full_recompute(spark, tmp_path):
    rare_values = {
        "category": "Toys",
        "city": "Ely",
        "payment_method": None,
        "customer_id": "c2",
    }
    history = [
        make_order("early", order_timestamp="2024-05-01", customer_name=None),
        *[make_order("twice", order_timestamp="2024-06-01"), make_order("kept")] * 2,
        make_order("moves", **rare_values),
        make_order("unpriced", customer_id=None, discount_percent=None, category=""),
        make_order("priced", customer_id=None, order_timestamp=None, category=""),
    ]
    arrivals = [
        make_arrival(1, "2025-01-03", "moves"),
        make_arrival(2, "2025-01-04", "twice"),
        make_arrival(3, "2025-01-04", "kept"),
        make_arrival(4, "2025-01-04", "new", customer_id=None, discount_percent=None),
    ]
    updates = [
        update(1, "2025-01-02", "again", quantity=7),
        *[update(2, "2025-01-03", "twice", quantity=3)] * 2,
        update(3, "2025-01-03", "moves"),
        update(4, "2025-01-03", "priced", order_status="RETURNED"),
        update(3, "2025-01-03", "moves", received_at="2025-01-04"),
        update(5, "2025-01-01", "twice", quantity=9, received_at="2025-01-04"),
        update(6, "2025-01-04", "again", **rare_values),
    ]
    feeds = create_df(spark, arrivals, ARRIVAL_SCHEMA), create_df(
        spark, updates, UPDATE_SCHEMA
    )
    DailyReleases(spark, str(tmp_path)).seed(create_df(spark, history))
    for day in (2, 3, 4, 5):
        release = DailyReleases(spark, str(tmp_path)).run_day(
            date(2025, 1, day), *feeds
        )
        orders_df = release.orders().localCheckpoint()
        for name, build_report in RELEASE_REPORTS.items():
            stored_df = release.report(name)
            expected_df = build_report(orders_df)
            assert (stored_df.dtypes, values(stored_df)) == (
                expected_df.dtypes,
                values(expected_df),
            ), (day, name)
