"""Tests for streaming jobs across restarts and at watermark and timeout boundaries."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.rows import make_arrival, create_df, update, values
from tillbook.cli import main
from tillbook.lake.upkeep import run_maintenance
from tillbook.schema import ACCOUNT_SCHEMA, ARRIVAL_SCHEMA, UPDATE_SCHEMA
from tillbook.streaming.alerts import PendingTimeouts
from tillbook.streaming.customers import OrderSessions, RunningSpend
from tillbook.streaming.dashboards import CategoryKpis, HourlyRevenue
from tillbook.streaming.ingest import ExportsToLake, OrderDeduplication


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a source directory and reads it as a stream."""

    def append_to_source(rows, schema=ARRIVAL_SCHEMA):
        source_dir = str(tmp_path / schema.names[0])
        create_df(spark, rows, schema).write.mode("append").parquet(source_dir)
        return spark.readStream.schema(schema).parquet(source_dir)

    return append_to_source


def test_running_stream_updates_output_table(spark, tmp_path, deliver):
    job = CategoryKpis(spark, str(tmp_path / "job"))
    (query,) = job.start(deliver([make_arrival(1, "2025-01-01")]))
    try:
        query.processAllAvailable()
        assert values(job.result()) == [("Books", 10, 1, 1, 10, 1)]
        deliver([make_arrival(2, "2025-01-02", quantity=2)])
        query.processAllAvailable()
        assert values(job.result()) == [("Books", 30, 2, 3, 15, 1)]
    finally:
        query.stop()


def test_watermark_advances_over_time_but_not_on_future_dated_orders(
    spark, tmp_path, deliver
):
    job = HourlyRevenue(spark, str(tmp_path / "job"))
    late = {"order_timestamp": "2025-01-01 10:59"}
    future_dated = {"order_timestamp": "2030-01-01"}
    batches = [
        [
            make_arrival(1, "2025-01-01 10:00"),
            make_arrival(2, "2025-01-01 10:00", **future_dated),
        ],
        [make_arrival(3, "2025-01-02 10:59")],
        [
            make_arrival(4, "2025-01-02 10:59", **late),
            make_arrival(5, "2025-01-02 10:59:01", **late),
        ],
        [
            make_arrival(6, "2025-01-09 10:00"),
            make_arrival(7, "2025-01-09 10:00", order_timestamp=None),
        ],
        [make_arrival(8, "2025-01-09 10:01")],
    ]
    for batch in batches:
        job.catch_up(deliver(batch))

    assert values(job.result(), "hour_start", "completed_orders") == [
        (datetime(2025, 1, 1, 10), 2),
        (datetime(2025, 1, 2, 10), 1),
        (datetime(2025, 1, 9, 10), 2),
        (datetime(2030, 1, 1), 1),
    ]
    assert values(job.set_aside(), "arrival_id") == [(5,), (7,)]
    assert spark.read.format("statestore").load(job.checkpoint("totals")).count() == 2


def test_late_order_merges_two_sessions(spark, tmp_path, deliver):
    job = OrderSessions(spark, str(tmp_path / "job"))
    timestamps = ["2025-01-01 10:00", "2025-01-01 11:00", "2025-01-01 11:30:00.000001"]
    job.catch_up(
        deliver([make_arrival(index, ts) for index, ts in enumerate(timestamps)])
    )
    assert job.result().count() == 3

    late_order = make_arrival(3, "2025-01-02 10:30", order_timestamp="2025-01-01 10:30")
    job.catch_up(deliver([late_order, make_arrival(4, "2025-01-05")]))
    first, second, third = map(datetime.fromisoformat, timestamps)
    assert values(job.result(), "session_start", "session_end", "order_count") == [
        (first, second, 3),
        (third, third, 1),
        (datetime(2025, 1, 5), datetime(2025, 1, 5), 1),
    ]


def test_alert_fires_only_after_deadline_and_is_not_retracted(spark, tmp_path, deliver):
    job = PendingTimeouts(spark, str(tmp_path / "job"))
    order_ids = ["settled before", "settled in time", "settled too late"]
    pending = [
        make_arrival(index, "2025-01-02", order_id, order_status="PENDING")
        for index, order_id in enumerate(order_ids)
    ]
    job.catch_up(
        deliver(pending),
        deliver([update(1, "2025-01-01", order_ids[0])], UPDATE_SCHEMA),
    )
    job.catch_up(
        deliver([]), deliver([update(2, "2025-01-03", order_ids[1])], UPDATE_SCHEMA)
    )
    assert job.result().isEmpty()

    job.catch_up(
        deliver([]),
        deliver([update(3, "2025-01-03 00:00:00.000001", order_ids[2])], UPDATE_SCHEMA),
    )
    assert values(job.result(), "order_id", "deadline") == [
        (order_ids[2], datetime(2025, 1, 3))
    ]


def test_lagging_source_does_not_trigger_false_alerts(spark, tmp_path, deliver):
    def make_pending(arrival_id, received_at, order_id):
        return make_arrival(arrival_id, received_at, order_id, order_status="PENDING")

    job = PendingTimeouts(spark, str(tmp_path / "job"))
    first_batch = [
        make_pending(1, "2025-01-01", "update lags"),
        make_arrival(2, "2025-01-04"),
    ]
    job.catch_up(deliver(first_batch), deliver([], UPDATE_SCHEMA))

    settlements = [
        update(1, "2025-01-02", "update lags"),
        update(2, "2025-01-05", "order lags"),
    ]
    job.catch_up(
        deliver([]), deliver([*settlements, update(3, "2025-01-09")], UPDATE_SCHEMA)
    )

    last_batch = [
        make_pending(3, "2025-01-05", "order lags"),
        make_pending(4, "2025-01-10", "never settled"),
    ]
    job.finish(
        deliver([*last_batch, make_arrival(5, "2025-01-12")]),
        deliver([], UPDATE_SCHEMA),
    )
    assert values(job.result(), "order_id") == [("never settled",)]


def test_finish_without_new_input_flushes_remaining_alerts_once(
    spark, tmp_path, deliver
):
    job = PendingTimeouts(spark, str(tmp_path / "job"))
    arrivals = deliver(
        [
            make_arrival(1, "2025-01-01", order_status="PENDING"),
            make_arrival(2, "2025-01-05"),
        ]
    )
    updates = deliver([], UPDATE_SCHEMA)
    job.catch_up(arrivals, updates)
    assert job.result().isEmpty()

    source_dirs = [str(tmp_path / name) for name in ("arrival_id", "update_id")]
    assert (
        main(["stream", "pending-timeouts", job.folder, *source_dirs, "--finish"]) == 0
    )
    assert values(job.result(), "arrival_id") == [(1,)]
    job.finish(arrivals, updates)
    job.finish(arrivals, deliver([update(1, "2025-01-09")], UPDATE_SCHEMA))
    job.finish(
        deliver([make_arrival(3, "2025-01-06", order_status="PENDING")]), updates
    )
    assert values(job.result(), "arrival_id") == [(1,), (3,)]


def test_reads_are_consistent_while_stream_is_writing(spark, tmp_path, deliver):
    job = CategoryKpis(spark, str(tmp_path / "job"), state_partitions=3)
    job.catch_up(deliver([make_arrival(1, "2025-01-01")]))
    (query,) = job.start(deliver([make_arrival(2, "2025-01-02")]), availableNow=True)
    while query.isActive:
        assert values(job.result(), "completed_orders") in ([(1,)], [(2,)])
    assert values(job.result(), "completed_orders") == [(2,)]
    assert len(list(Path(job.checkpoint("kpis")).glob("state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_deduplication_emits_order_once_despite_out_of_order_arrivals(
    spark, tmp_path, deliver
):
    job = OrderDeduplication(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver([make_arrival(3, "2025-01-02"), make_arrival(2, "2025-01-02")])
    )
    job.catch_up(
        deliver([make_arrival(1, "2025-01-01"), make_arrival(4, "2025-01-03", "o2")])
    )
    assert values(job.result(), "order_id", "arrival_id") == [("o1", 2), ("o2", 4)]
    assert any(Path(job.checkpoint("orders")).rglob("*.changelog"))


def test_micro_batch_receives_balances_only_for_its_customers(spark, tmp_path, deliver):
    captured_balances = []

    class RunningSpendSpy(RunningSpend):
        def _add_up(self, sales, closing_balances, batch_id):
            captured_balances.append(values(closing_balances, "customer_id", "spend"))
            super()._add_up(sales, closing_balances, batch_id)

    job = RunningSpendSpy(spark, str(tmp_path / "job"))
    null_discount = {"discount_percent": None}
    first_batch = [
        make_arrival(1, "2025-01-01", **null_discount),
        make_arrival(2, "2025-01-01", customer_id="c2"),
    ]
    job.catch_up(deliver(first_batch))
    job.catch_up(
        deliver(
            [
                make_arrival(3, "2025-01-02", **null_discount),
                make_arrival(4, "2025-01-02"),
            ]
        )
    )

    assert captured_balances == [[("c1", None), ("c2", 10)], [("c1", 10)]]
    totals = values(job.result(), "arrival_id", "running_total_spend")
    assert totals == [(1, None), (2, 10), (3, None), (4, 10)]
