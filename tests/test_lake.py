"""Tests for lake writes, loads, merges and maintenance, including which files each modifies."""

import csv
import shutil
from dataclasses import replace
from datetime import date
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.costs import collect_job_metrics
from tests.rows import (
    make_arrival,
    create_cleaned_df,
    data_files,
    file_versions,
    create_df,
    make_order,
    update,
    values,
    write_tables,
)
from tillbook.lake import inspection, landing, loading, maintenance
from tillbook.lake.kpi_table import KpiTable
from tillbook.lake.merging import (
    VERSIONED_ORDER_SCHEMA,
    merge_updates,
    find_candidate_partitions,
)
from tillbook.lake.partitions import BY_CATEGORY, BY_DATE_AND_CATEGORY
from tillbook.lake.table import Lake, LakeValidationError
from tillbook.operators.cleaning import RowCounts, order_value
from tillbook.plans.explain import describe_plan
from tillbook.queries.lake import lake_compaction, lake_partitions, late_status_upsert
from tillbook.schema import ACCOUNT_SCHEMA, ARRIVAL_SCHEMA, UPDATE_SCHEMA
from tillbook.session import default_settings
from tillbook.sources.deliveries import filter_by_delivery_date
from tillbook.sources.storage import Folder
from tillbook.sources.tables import read_table

JAN_1, JAN_2, JAN_3 = (date(2025, 1, day) for day in (1, 2, 3))


class SimulatedOutage(Exception):
    """Raised to simulate a cluster failure."""


@pytest.fixture
def lake_of(spark, tmp_path):
    def create_lake(rows, layout=BY_CATEGORY):
        lake = Lake(spark, str(tmp_path / "lake"), layout)
        loading.export_orders(create_df(spark, rows), lake)
        return lake

    return create_lake


def fail_during_partition_overwrite(monkeypatch, job, losing=()):
    """Fail `job` mid-overwrite, deleting the files in `losing` before new ones are in place."""

    def fail(*_):
        for file in losing:
            file.unlink()
        raise SimulatedOutage

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(Lake, "_carry_out", fail)
        job()


def test_category_partitions_round_trip_and_are_readable_individually(spark, lake_of):
    names = [
        "007",
        "7",
        "2025-01-01",
        "Books",
        "Books ",
        "books",
        "a/b: 5% & 'c' \\ ${d}",
        "本",
    ]
    names += [
        "__HIVE_DEFAULT_PARTITION__",
        "long " * 60,
        "/" * 90,
        "no\0name",
        "~" + "0" * 64,
    ]
    lake = lake_of(
        [make_order(name, category=name) for name in names]
        + [make_order("", category="")]
    )

    assert lake.partitions() == [(None,), *((name,) for name in sorted(names))]
    for name in [*names, None]:
        assert values(lake.read([(name,)]), "order_id", "category") == [
            (name or "", name)
        ]
    assert Lake.open(spark, lake.path) == lake


def test_encoded_category_partition_is_pruned_merged_and_emptied(spark, lake_of):
    long_name = "long " * 60
    reserved_name = "__HIVE_DEFAULT_PARTITION__"
    lake = lake_of([make_order("moves", category=long_name), make_order("stays")])
    plan = describe_plan(
        lake.read().filter(F.col("category") == long_name), "formatted"
    )
    assert "PartitionFilters" in plan
    merge_updates(
        create_df(
            spark,
            [update(1, "2025-01-05", "moves", category=reserved_name)],
            UPDATE_SCHEMA,
        ),
        lake,
    )
    assert lake.partitions() == [("Books",), (reserved_name,)]


def test_open_does_not_read_data_files(spark, lake_of):
    lake = lake_of([make_order()])
    for file in data_files(lake.path):
        file.write_text("spoiled on purpose")
    assert Lake.open(spark, lake.path) == lake


def test_open_reads_numeric_categories_as_strings(spark, lake_of):
    lake = Lake.open(
        spark, lake_of([make_order(category="007")], BY_DATE_AND_CATEGORY).path
    )
    assert lake.partitions() == [(JAN_1, "007")]


def test_export_overwrites_all_partitions_and_uses_snappy(spark, lake_of):
    lake = lake_of([make_order("old", category="Toys")])
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        counts = loading.export_orders(
            create_df(spark, [make_order("new"), make_order(None)]), lake
        )

    assert counts == RowCounts(raw_rows=2, valid_rows=1)
    assert values(lake.read(), "order_id") == [("new",)]
    (file,) = data_files(lake.path)
    assert file.parent.name == "category=Books"
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_export_and_open_reject_non_lake_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        loading.export_orders(
            create_df(spark, [make_order()]), Lake(spark, str(tmp_path))
        )
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(ValueError, match="not a lake"):
        Lake.open(spark, str(tmp_path))


def test_row_counts_are_exact_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    raw_df = create_df(spark, [make_order(str(n), quantity=n % 4) for n in range(40)])
    flaky_df = raw_df.coalesce(2).mapInArrow(fail_first_attempt, raw_df.schema)
    lake = Lake(spark, str(tmp_path / "lake"))
    assert loading.export_orders(flaky_df, lake) == RowCounts(
        raw_rows=40, valid_rows=30
    )
    assert lake.read().count() == 30
    result = landing.land_orders(flaky_df, str(tmp_path / "landing"))
    assert (result.quarantined_rows, result.quarantined.count()) == (10, 10)


def test_date_partitioned_read_lists_only_requested_partitions(lake_of):
    timestamps = ["2025-01-01", "2025-01-02", None]
    lake = lake_of(
        [make_order(order_timestamp=ts) for ts in timestamps], BY_DATE_AND_CATEGORY
    )
    df = lake.read([(JAN_2, "Books"), (None, "Books"), (JAN_3, "Books")])
    assert values(df, "order_date") == [(None,), (JAN_2,)]
    assert len(df.inputFiles()) == 2
    assert lake.read([(JAN_3, "Books")]).isEmpty()


def test_preview_writes_single_sorted_csv_and_preserves_special_characters(
    lake_of, tmp_path
):
    name = ' Bo "B", 本 '
    lake = lake_of(
        [
            make_order(f"{n:02d}", customer_name=name, category=str(n % 3))
            for n in range(60)
        ]
    )
    inspection.export_preview(lake, str(tmp_path / "preview"))

    (file,) = (tmp_path / "preview").glob("*.csv")
    rows = list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))
    assert list(rows[0]) == lake.schema.names
    assert [row["order_id"] for row in rows] == [f"{n:02d}" for n in range(50)]
    assert {row["customer_name"] for row in rows} == {name}
    assert {row["order_timestamp"] for row in rows} == {"2025-01-01 10:00:00"}


def test_restatement_overwrites_only_affected_partitions(spark, lake_of):
    lake = lake_of(
        [make_order("gone"), make_order("stays", category="Toys")], BY_DATE_AND_CATEGORY
    )
    toys_files = {file for file in data_files(lake.path) if "Toys" in str(file)}
    restated_df = create_df(
        spark, [make_order("new"), make_order("invalid", category="Toys", quantity=0)]
    )
    for _ in range(2):
        loading.restate_partitions(restated_df, lake)
        assert values(lake.read(), "order_id") == [("new",), ("stays",)]
    assert toys_files < data_files(lake.path)


def test_restatement_rejects_lake_not_partitioned_by_date(spark, lake_of):
    with pytest.raises(ValueError, match="migrate"):
        loading.restate_partitions(
            create_df(spark, [make_order()]), lake_of([make_order()])
        )


class TestDailyLoads:
    @pytest.fixture
    def arrivals(self, spark):
        rows = [
            make_arrival(1, "2025-01-01 23:59:59.999999"),
            make_arrival(2, "2025-01-02 00:00", order_timestamp="2025-01-01 08:00"),
            make_arrival(3, "2025-01-02 09:00", order_timestamp=None, category=""),
            make_arrival(4, "2025-01-03 09:00", quantity=0),
        ]
        return create_df(spark, rows, ARRIVAL_SCHEMA)

    @pytest.fixture
    def lake(self, spark, tmp_path):
        return Lake(
            spark,
            str(tmp_path / "lake"),
            BY_DATE_AND_CATEGORY,
            loading.LOADED_ARRIVAL_SCHEMA,
        )

    def test_replay_appends_only_missing_rows(self, arrivals, lake):
        loading.load_delivery(arrivals, JAN_1, lake)
        files_after_jan_1 = data_files(lake.path)
        loading.load_delivery(arrivals, JAN_2, lake)
        files_after_jan_2 = data_files(lake.path)
        loading.load_delivery(arrivals, JAN_2, lake)
        assert files_after_jan_1 < files_after_jan_2 == data_files(lake.path)

        min(files_after_jan_2 - files_after_jan_1).unlink()
        loading.load_delivery(arrivals, JAN_2, lake)
        stored_rows = values(lake.read(), "arrival_id", "order_date")
        assert stored_rows == [(1, JAN_1), (2, JAN_1), (3, None)]

    def test_task_output_from_failed_load_is_not_committed(self, arrivals, lake):
        orphaned_output = replace(
            lake, path=f"{lake.path}/_temporary/0/task_202501010000_0001_m_000000"
        )
        loading.load_delivery(arrivals, JAN_1, orphaned_output)
        loading.load_delivery(arrivals, JAN_1, lake)
        assert values(lake.read(), "arrival_id") == [(1,)]

    def test_loader_resumes_from_ledger(self, arrivals, lake, tmp_path):
        ledger_path = str(tmp_path / "ledger")
        assert loading.DailyLoader(lake, ledger_path).catch_up(arrivals, [JAN_1]) == [
            JAN_1
        ]
        loading.load_delivery(arrivals, JAN_2, lake)

        restarted_loader = loading.DailyLoader(lake, ledger_path)
        assert restarted_loader.catch_up(arrivals) == [JAN_2, JAN_3]
        assert restarted_loader.catch_up(arrivals) == []
        assert values(restarted_loader.ledger()) == [
            (JAN_1, 1, 1, 0, 1, 1),
            (JAN_2, 2, 2, 0, 2, 3),
            (JAN_3, 1, 0, 1, 0, 3),
        ]


class TestMerges:
    def test_partition_change_removes_old_rows_and_preserves_other_files(
        self, spark, lake_of
    ):
        history = [
            make_order("moves", category="a/b"),
            make_order("moves", category=None, order_timestamp=None),
            make_order("stays"),
        ]
        lake = lake_of(history, BY_DATE_AND_CATEGORY)
        books_files = {
            file for file in file_versions(lake.path) if "Books" in str(file)
        }
        updates = [
            update(1, "2025-01-05", "moves", category="Toys"),
            update(2, "2025-01-06", None),
        ]

        counts = merge_updates(create_df(spark, updates, UPDATE_SCHEMA), lake)
        assert counts.dropped_rows == 1
        stored_rows = values(lake.read(), "order_id", "category")
        assert stored_rows == [("moves", "Toys"), ("stays", "Books")]
        assert lake.partitions() == [(JAN_1, "Books"), (JAN_1, "Toys")]
        assert books_files < file_versions(lake.path)

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_rewrites_only_files_containing_updated_orders(self, spark, lake_of):
        lake = lake_of([make_order("stays")])
        unaffected_files = file_versions(lake.path)
        for order_ids in (["first", "neighbour"], ["second"]):
            lake.append(
                create_cleaned_df(
                    spark, [make_order(order_id) for order_id in order_ids]
                )
            )
        updates = [
            update(1, "2025-01-05", order_id, quantity=2)
            for order_id in ("first", "second")
        ]

        merge_updates(create_df(spark, updates, UPDATE_SCHEMA), lake)
        stored_rows = values(spark.read.parquet(lake.path), "order_id", "quantity")
        assert stored_rows == [
            ("first", 2),
            ("neighbour", 1),
            ("second", 2),
            ("stays", 1),
        ]
        assert (
            unaffected_files < file_versions(lake.path)
            and len(data_files(lake.path)) == 3
        )

    @pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
    def test_unchanged_rows_in_large_file_are_not_shuffled(
        self, spark, lake_of, monkeypatch, broadcast_limit
    ):
        def count_and_repartition(lake, df):
            shuffled_counts.append(df.count())
            return repartition(lake, df)

        order_ids = sorted(sha256(str(n).encode()).hexdigest() for n in range(10_000))
        lake = lake_of([make_order(order_id) for order_id in order_ids])
        repartition = Lake._by_partition
        shuffled_counts = []
        monkeypatch.setattr(Lake, "_by_partition", count_and_repartition)
        with default_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            for n, order_id in enumerate([order_ids[0], order_ids[1], order_ids[1]]):
                update_row = update(n, "2025-01-05", order_id, quantity=n + 2)
                merge_updates(create_df(spark, [update_row], UPDATE_SCHEMA), lake)

        assert shuffled_counts == [1, 1, 1]
        expected = [
            (order_ids[0], 2),
            (order_ids[1], 4),
            *((order_id, 1) for order_id in order_ids[2:]),
        ]
        assert values(lake.read(), "order_id", "quantity") == expected

    def test_upsert_avoids_full_scan_per_delivery(self, spark, tmp_path):
        row_count = 1000
        history = [
            make_order(f"old-{n}", order_timestamp="2024-01-01")
            for n in range(row_count)
        ]
        updates = [
            update(n, f"2025-01-0{n}", order_id)
            for n, order_id in enumerate(["o1", "o1", None], 1)
        ]
        data_dir = write_tables(
            tmp_path, raw_transactions=history, order_updates=updates
        )
        metrics = collect_job_metrics(
            spark, lambda: late_status_upsert(spark, data_dir)
        )
        # The history is scanned twice: once to load it and once to find matching orders.
        assert row_count <= metrics.rows_read < 2.5 * row_count

    @pytest.mark.usefixtures("as_on_a_cluster")
    def test_candidate_partitions_account_for_moved_orders_and_stale_updates(
        self, spark, lake_of
    ):
        history = [
            make_order("", category="", order_timestamp=None),
            make_order("", category="x" * 300),
            *[make_order("stays", category="Art")] * 2,
        ]
        updates = [
            update(1, "2025-01-01", "", order_timestamp="1582-10-10"),
            update(2, "2025-01-01", None, category="Art"),
            update(3, "2025-01-01", "outlasts"),
            *[update(4, "2025-01-03", "", category="Toys")] * 2,
            update(5, "2025-01-03", "outlasts"),
        ]
        lake = lake_of(history, BY_DATE_AND_CATEGORY)
        updates_df = create_df(spark, updates, UPDATE_SCHEMA)
        intervening_update = update(6, "2025-01-02", "outlasts", category="Zoo")
        merge_updates(create_df(spark, [intervening_update], UPDATE_SCHEMA), lake)
        assert (
            find_candidate_partitions(create_df(spark, [], UPDATE_SCHEMA), lake) == {}
        )
        partitions_by_day = find_candidate_partitions(updates_df, lake)
        assert {category for _, category in partitions_by_day[JAN_1]} == {
            None,
            "x" * 300,
            "Zoo",
        }
        assert {category for _, category in partitions_by_day[JAN_3]} == {
            "Books",
            "Toys",
            "Zoo",
        }

        for day in (JAN_1, JAN_3):
            merge_updates(
                filter_by_delivery_date(updates_df, day), lake, partitions_by_day[day]
            )
        stored_rows = values(lake.read(), "order_id", "category")
        assert stored_rows == [
            ("", "Toys"),
            ("outlasts", "Books"),
            ("stays", "Art"),
            ("stays", "Art"),
        ]

    def test_partially_committed_merge_recovers_without_external_state(
        self, spark, lake_of, tmp_path, monkeypatch
    ):
        def move_then_fail(*args):
            original_move_file(*args)
            raise SimulatedOutage

        lake = lake_of(
            [
                make_order("moves"),
                make_order("book"),
                make_order("toy", category="Toys"),
            ]
        )
        updates_df = create_df(
            spark, [update(1, "2025-01-05", "moves", category="Toys")], UPDATE_SCHEMA
        )
        original_move_file = Folder.move_file
        with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
            patch.setattr(Folder, "move_file", move_then_fail)
            merge_updates(updates_df, lake)

        copy_path = shutil.copytree(lake.path, tmp_path / "copy")
        stored_rows = values(
            Lake.open_for_writing(spark, str(copy_path)).read(), "order_id", "category"
        )
        assert stored_rows == [("book", "Books"), ("moves", "Toys"), ("toy", "Toys")]

    def test_stale_and_duplicate_updates_write_nothing(self, spark, lake_of):
        lake = lake_of([make_order(order_status="PENDING")])
        latest_update = update(1, "2025-01-05")
        merge_updates(create_df(spark, [latest_update], UPDATE_SCHEMA), lake)
        files_before = file_versions(lake.path)

        stale_update = update(9, "2025-01-04", order_status="CANCELLED")
        merge_updates(
            create_df(spark, [stale_update, latest_update], UPDATE_SCHEMA), lake
        )
        assert file_versions(lake.path) == files_before
        assert values(lake.read(), "order_status", "net_revenue") == [("COMPLETED", 10)]

    def test_merge_preserves_rows_dated_in_gregorian_cutover_gap(self, spark, lake_of):
        overrides = {"order_timestamp": "1582-10-10"}
        lake = lake_of([make_order("neighbour", **overrides)], BY_DATE_AND_CATEGORY)
        merge_updates(
            create_df(
                spark, [update(1, "2025-01-05", "new", **overrides)], UPDATE_SCHEMA
            ),
            lake,
        )
        assert values(lake.read(), "order_id") == [("neighbour",), ("new",)]

    def test_interrupted_merge_recovers_without_data_loss(
        self, spark, lake_of, monkeypatch
    ):
        lake = lake_of([make_order("changes"), make_order("neighbour")])
        updates_df = create_df(
            spark, [update(1, "2025-01-05", "changes", quantity=2)], UPDATE_SCHEMA
        )
        fail_during_partition_overwrite(
            monkeypatch,
            lambda: merge_updates(updates_df, lake),
            losing=data_files(lake.path),
        )
        assert lake.read().isEmpty()

        merge_updates(updates_df, lake)
        assert values(lake.read(), "order_id", "quantity") == [
            ("changes", 2),
            ("neighbour", 1),
        ]
        merge_updates(
            create_df(
                spark, [update(2, "2025-01-06", "changes", quantity=3)], UPDATE_SCHEMA
            ),
            lake,
        )
        lake.prepare()
        assert values(lake.read(), "order_id", "quantity") == [
            ("changes", 3),
            ("neighbour", 1),
        ]

    def test_layout_is_detected_after_merge_empties_date_partition(
        self, spark, lake_of
    ):
        lake = lake_of([make_order(order_timestamp="2020-01-01")], BY_DATE_AND_CATEGORY)
        merge_updates(create_df(spark, [update(1, "2025-01-05")], UPDATE_SCHEMA), lake)
        assert Lake.open(spark, lake.path).partitions() == [(JAN_1, "Books")]

    def test_lake_opens_only_for_writing_after_interrupted_merge(
        self, spark, lake_of, monkeypatch
    ):
        lake = lake_of([make_order()], BY_DATE_AND_CATEGORY)
        updates_df = create_df(spark, [update(1, "2025-01-05")], UPDATE_SCHEMA)
        fail_during_partition_overwrite(
            monkeypatch,
            lambda: merge_updates(updates_df, lake),
            losing=data_files(lake.path),
        )
        with pytest.raises(LakeValidationError, match="must run again"):
            Lake.open(spark, lake.path)

        recovered_lake = Lake.open_for_writing(spark, lake.path)
        assert recovered_lake.partitions() == [(JAN_1, "Books")]
        assert values(recovered_lake.read(), "update_id") == [(1,)]

    def test_open_detects_versioned_schema_after_merge(self, spark, lake_of):
        lake = lake_of(
            [make_order("a", category="Art"), make_order("z", category="Zoo")]
        )
        merge_updates(create_df(spark, [update(1, "2025-01-05")], UPDATE_SCHEMA), lake)
        assert set(Lake.open(spark, lake.path).schema.names) == set(
            VERSIONED_ORDER_SCHEMA.names
        )

    def test_kpi_refresh_updates_only_affected_partitions(
        self, spark, tmp_path, monkeypatch
    ):
        table = KpiTable(spark, str(tmp_path))
        arrivals = [
            make_arrival(1, "2025-01-01", "moves"),
            make_arrival(2, "2025-01-02", category=""),
            make_arrival(3, "2025-02-01", "later"),
        ]
        table.refresh(create_cleaned_df(spark, arrivals, ARRIVAL_SCHEMA))
        (other_day_file,) = file_versions(tmp_path / "orders" / "order_date=2025-01-02")
        (other_month_file,) = file_versions(tmp_path / "kpis" / "order_month=2025-02")
        date_update = update(1, "2025-01-04", "moves", order_timestamp="2025-01-03")
        updates_df = create_cleaned_df(spark, [date_update], UPDATE_SCHEMA)

        fail_during_partition_overwrite(monkeypatch, lambda: table.refresh(updates_df))
        assert table.refresh(updates_df) == {(JAN_1, "Books"), (JAN_3, "Books")}
        assert table.refresh(updates_df) == set()
        assert values(table.read()) == [
            (JAN_2, "", 1, 1, 10, 1),
            (JAN_3, "Books", 1, 1, 10, 1),
            (date(2025, 2, 1), "Books", 1, 1, 10, 1),
        ]
        assert {other_day_file, other_month_file} < file_versions(tmp_path)


class TestMaintenance:
    @pytest.fixture
    def fragmented(self, spark, lake_of):
        lake = lake_of([make_order("toy", category="Toys")])
        for batch in range(4):
            lake.append(
                create_cleaned_df(
                    spark, [make_order(f"{batch}-{n}") for n in range(50)]
                )
            )
        return lake

    def test_compaction_merges_small_files_and_preserves_rows(self, fragmented):
        rows_before = values(fragmented.read())
        toys_files = data_files(Path(fragmented.path, "category=Toys"))
        report = maintenance.compact(fragmented)
        assert values(report, "category", "files_after") == [("Books", 1), ("Toys", 1)]
        assert values(fragmented.read()) == rows_before
        assert toys_files < data_files(fragmented.path)

    def test_compaction_splits_large_partition_by_target_file_size(self, fragmented):
        books_dir = Path(fragmented.path, "category=Books")
        total_bytes = sum(file.stat().st_size for file in data_files(books_dir))
        maintenance.compact(fragmented, target_file_bytes=total_bytes // 2 + 1)
        assert len(data_files(books_dir)) == 2

    def test_compaction_skips_partition_near_target_file_count(self, fragmented):
        books_files = data_files(Path(fragmented.path, "category=Books"))
        total_bytes = sum(file.stat().st_size for file in books_files)
        maintenance.compact(fragmented, target_file_bytes=total_bytes // 3 + 1)
        assert books_files < data_files(fragmented.path)

    def test_rewrite_leaves_files_unchanged_when_validation_fails(self, fragmented):
        def fail_validation(staged):
            raise LakeValidationError

        files_before = data_files(fragmented.path)
        with pytest.raises(LakeValidationError):
            fragmented.rewrite(
                [("Books",)], fragmented.read().limit(1), check=fail_validation
            )
        fragmented.prepare()
        assert data_files(fragmented.path) == files_before

    def test_rewrite_rejects_rows_outside_target_partitions(self, fragmented):
        with pytest.raises(LakeValidationError, match="Toys"):
            fragmented.rewrite([("Books",)], fragmented.read())

    def test_migration_detects_corrupted_row(
        self, spark, lake_of, tmp_path, monkeypatch
    ):
        source_lake = lake_of([make_order()])
        original_overwrite = Lake.overwrite

        def overwrite_with_corrupted_rows(target_lake, df):
            original_overwrite(target_lake, df.withColumn("city", F.lit("Elsewhere")))

        monkeypatch.setattr(Lake, "overwrite", overwrite_with_corrupted_rows)
        with pytest.raises(LakeValidationError):
            maintenance.migrate(
                source_lake, Lake(spark, str(tmp_path / "new"), BY_DATE_AND_CATEGORY)
            )

    def test_migration_rejects_target_overlapping_source(
        self, spark, lake_of, tmp_path
    ):
        source_lake = lake_of([make_order()])
        with pytest.raises(ValueError, match="apart"):
            maintenance.migrate(
                source_lake, Lake(spark, f"file:{tmp_path}", BY_DATE_AND_CATEGORY)
            )
        assert source_lake.read().count() == 1

    def test_repair_recovers_from_interruption_and_is_idempotent(
        self, spark, tmp_path, monkeypatch
    ):
        expected_df = create_cleaned_df(
            spark, [make_order(order_status=s) for s in ("COMPLETED", "RETURNED", None)]
        )
        faulty_df = expected_df.withColumn("net_revenue", order_value()).drop(
            "is_successful_sale"
        )
        lake = Lake(spark, str(tmp_path))
        lake.overwrite(faulty_df)

        faulty_files = data_files(tmp_path)
        fail_during_partition_overwrite(
            monkeypatch, lambda: maintenance.repair_revenue(lake), losing=faulty_files
        )
        maintenance.repair_revenue(lake)
        assert values(lake.read()) == values(expected_df)
        repaired_files = file_versions(tmp_path)
        assert values(maintenance.repair_revenue(lake)) == [("Books", 3, 1, 0, 10, 10)]
        assert file_versions(tmp_path) == repaired_files

    def test_repair_reports_corrections(self, spark, tmp_path):
        rows = [
            make_order(),
            make_order(order_status="RETURNED", quantity=2),
            make_order(order_status=None),
        ]
        rows += [
            make_order(order_status="PENDING", discount_percent=None),
            make_order(category="Toys"),
        ]
        lake = Lake(spark, str(tmp_path))
        faulty_df = create_cleaned_df(spark, rows).withColumn(
            "net_revenue", order_value()
        )
        lake.overwrite(faulty_df.drop("is_successful_sale"))
        report = values(maintenance.repair_revenue(lake))
        assert report == [("Books", 4, 1, 3, 40, 10), ("Toys", 1, 1, 0, 10, 10)]

    def test_repair_does_not_shuffle_orders(self, spark, tmp_path):
        categories = ("Books", None, "x" * 300)
        statuses = ("COMPLETED", "RETURNED", None)
        rows = [
            make_order(category=category, order_status=status)
            for category in categories
            for status in statuses
        ]
        expected_df = create_cleaned_df(spark, rows * 100)
        lake = Lake(spark, str(tmp_path))
        lake.overwrite(
            expected_df.withColumn("net_revenue", order_value()).drop(
                "is_successful_sale"
            )
        )

        assert (
            0
            < collect_job_metrics(
                spark, lambda: maintenance.repair_revenue(lake)
            ).rows_shuffled
            < 100
        )
        assert values(lake.read()) == values(expected_df)
        assert len(data_files(tmp_path)) == len(categories)

    def test_erased_pii_is_absent_from_all_data_files(self, spark, lake_of):
        lake = lake_of(
            [
                make_order(),
                make_order(customer_id="c2", customer_name="Bo", category="Toys"),
            ]
        )
        affected_files = file_versions(Path(lake.path, "category=Books"))
        lake.append(
            create_cleaned_df(spark, [make_order(customer_id="c3", customer_name="Cy")])
        )
        unaffected_files = file_versions(lake.path) - affected_files
        accounts_df = create_df(
            spark,
            [{"customer_id": "c1", "erasure_requested_on": JAN_2}],
            ACCOUNT_SCHEMA,
        )

        assert maintenance.erase_pii(lake, accounts_df) == {("Books",)}
        assert maintenance.erase_pii(lake, accounts_df) == set()
        names = [
            pq.read_table(file)["customer_name"].to_pylist()
            for file in data_files(lake.path)
        ]
        assert sorted(names) == [["Bo"], ["Cy"], ["Unknown Customer"]]
        assert unaffected_files < file_versions(lake.path)


def test_compaction_query_reports_all_rows_and_one_file_per_partition(
    spark, awkward_data
):
    stored_rows = loading.lake_rows(
        read_table(spark, awkward_data, "daily_orders")
    ).collect()
    report = lake_compaction(spark, awkward_data).collect()
    assert {partition.category for partition in report} == {
        row.category for row in stored_rows
    }
    for (
        category,
        row_count,
        distinct_orders,
        revenue,
        files_before,
        files_after,
    ) in report:
        rows = [row for row in stored_rows if row.category == category]
        assert (row_count, distinct_orders) == (
            len(rows),
            len({row.order_id for row in rows}),
        )
        assert revenue == float(sum(row.net_revenue or 0 for row in rows))
        assert files_before > files_after == 1


def test_partition_query_counts_all_rows(spark, awkward_data):
    stored_df = loading.lake_rows(read_table(spark, awkward_data, "raw_transactions"))
    report = lake_partitions(spark, awkward_data)
    assert values(report, "category", "row_count") == values(
        stored_df.groupBy("category").count()
    )
    assert all(row.stored_bytes > row.file_count > 0 for row in report.collect())
