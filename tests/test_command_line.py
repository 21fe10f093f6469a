"""End-to-end tests for the batch job and other CLI commands, using synthetic orders."""

import pytest

from tests.rows import make_arrival, create_df, update, values
from tillbook.cli import main
from tillbook.lake.table import Lake
from tillbook.schema import ARRIVAL_SCHEMA, UPDATE_SCHEMA


@pytest.fixture
def tillbook(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_missing_input_exits_with_error_and_writes_nothing(tillbook, tmp_path):
    assert tillbook("run", tmp_path / "nowhere.csv", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_load_and_stream_commands_ingest_arrivals(spark, tillbook, tmp_path):
    input_dir = tmp_path / "inbox"
    lake_dir = tmp_path / "lake"
    duplicate_arrivals = [make_arrival(1, "2025-01-01"), make_arrival(2, "2025-01-02")]
    create_df(spark, duplicate_arrivals, ARRIVAL_SCHEMA).write.parquet(str(input_dir))

    assert (
        tillbook(
            "load", input_dir, lake_dir, tmp_path / "ledger", "--day", "2025-01-02"
        )
        == 0
    )
    assert values(Lake.open(spark, str(lake_dir)).read(), "arrival_id") == [(2,)]
    assert tillbook("stream", "deduplication", tmp_path / "job", input_dir) == 0
    assert values(
        spark.read.parquet(str(tmp_path / "job" / "orders")), "arrival_id"
    ) == [(1,)]


def test_snapshots_and_stored_kpis_reflect_arrivals_and_updates(
    spark, tillbook, tmp_path, capsys
):
    lake_dir = tmp_path / "lake"
    metrics_dir = tmp_path / "figures"
    create_df(spark, [make_arrival(1, "2025-01-01")], ARRIVAL_SCHEMA).write.parquet(
        str(tmp_path / "arrived")
    )
    updates_df = create_df(spark, [update(1, "2025-01-02", quantity=3)], UPDATE_SCHEMA)
    updates_df.write.parquet(str(tmp_path / "changed"))
    for name in ("arrived", "changed"):
        assert tillbook("publish", tmp_path / name, lake_dir, name) == 0
        assert tillbook("refresh", tmp_path / name, metrics_dir) == 0
    assert values(
        spark.read.parquet(str(metrics_dir / "kpis")), "total_net_revenue"
    ) == [(30,)]

    capsys.readouterr()
    query = "SELECT sum(net_revenue) AS all FROM transactions_view"
    assert tillbook("sql", lake_dir, query, "--snapshot", "arrived") == 0
    assert "|10.00|" in capsys.readouterr().out


def test_query_command_explains_plan_or_writes_output(
    spark, tillbook, awkward_data, tmp_path, capsys
):
    assert tillbook("query", "quality_audit", awkward_data, "--explain") == 0
    assert "Physical Plan" in capsys.readouterr().out
    assert (
        tillbook("query", "quality_audit", awkward_data, "--output", tmp_path / "audit")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 1
