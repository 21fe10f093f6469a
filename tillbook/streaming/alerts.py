"""Alerts for pending orders that are not settled within a timeout."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tillbook.functions.timestamps import MICROS_PER_HOUR, epoch_micros, hours_interval
from tillbook.operators.cleaning import is_valid
from tillbook.plans.joins import join_groups
from tillbook.plans.together import run_concurrently
from tillbook.schema import CANCELLED, COMPLETED, PENDING, RETURNED, build_schema
from tillbook.sources.storage import Folder
from tillbook.streaming.job import StreamJob
from tillbook.streaming.stores import BatchLog, TimePartitionedLog

_PENDING_ORDER_SCHEMA = build_schema(
    arrival_id=LongType(),
    order_id=StringType(),
    customer_id=StringType(),
    received_at=TimestampNTZType(),
)
_SETTLEMENT_SCHEMA = build_schema(order_id=StringType(), received_at=TimestampNTZType())

# High watermarks in epoch microseconds: `arrivals` and `updates` track each feed, and `judged`
# tracks how far deadlines have been evaluated. A key is absent until its watermark is first set.
Clocks = dict[str, int]


class PendingTimeouts(StreamJob):
    """Monitors arrivals and updates, and emits an alert for each pending arrival that times out.

    An update that completes, cancels or returns the order settles it if received within
    `patience_hours` before or after the arrival. Either feed may lag behind the other, so an alert
    is emitted only once the updates watermark passes its deadline. At `finish` no updates are in
    flight, so the later of the two feeds' watermarks is used.

    A stream-stream join would match every duplicate of an order with each of its updates, and
    filtered-out rows would not advance its watermark. Instead, pending orders and settlements are
    written to append-only tables partitioned by time bucket (`span`). Each order is evaluated once,
    when the watermark passes its deadline, by reading only the surrounding buckets.
    """

    patience_hours = 24

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder, state_partitions)
        alert_schema = build_schema(_PENDING_ORDER_SCHEMA, deadline=TimestampNTZType())
        self._alerts = BatchLog(spark, f"{folder}/alerts", alert_schema)
        self._flushed_alerts = BatchLog(spark, f"{folder}/flushed_alerts", alert_schema)
        self._orders = TimePartitionedLog(
            spark, f"{folder}/waiting", _PENDING_ORDER_SCHEMA
        )
        self._settlements = TimePartitionedLog(
            spark, f"{folder}/settlements", _SETTLEMENT_SCHEMA
        )
        self._clocks = Folder(spark, f"{folder}/clocks")
        self._patience_micros = self.patience_hours * MICROS_PER_HOUR

    def writers(
        self, arrivals: DataFrame, updates: DataFrame
    ) -> dict[str, DataStreamWriter]:
        status = F.col("order_status")
        is_pending = (is_valid() & (status == PENDING)).alias("waits")
        is_settlement = (
            is_valid() & status.isin(COMPLETED, CANCELLED, RETURNED)
        ).alias("settles")
        arrival_events = arrivals.select(
            F.lit("arrivals").alias("feed"), *_PENDING_ORDER_SCHEMA.names, is_pending
        )
        update_events = updates.select(
            F.lit("updates").alias("feed"), *_SETTLEMENT_SCHEMA.names, is_settlement
        )
        events = arrival_events.unionByName(update_events, allowMissingColumns=True)
        return {"alerts": self.for_each_batch(events, self._watch)}

    def result(self) -> DataFrame:
        # A flush commits when its watermarks are saved. Otherwise a later batch re-evaluates it.
        flushes = [name for name in self._clocks.names() if name.endswith("-flush")]
        flushed_alerts = self._flushed_alerts.read(
            [int(name.removesuffix("-flush")) for name in flushes]
        )
        return self._alerts.read().unionByName(flushed_alerts)

    def finish(self, *feeds: DataFrame) -> None:
        """Catch up, then flush alerts for deadlines only the arrivals have passed. Idempotent."""
        super().finish(*feeds)
        if batch_ids := [int(name) for name in self._clocks.names() if name.isdigit()]:
            watermarks = self._clocks_after(last_batch_id := max(batch_ids))
            evaluated_until = watermarks.get("judged", -math.inf)
            cutoff = max(watermarks.values(), default=-math.inf)
            if evaluated_until < cutoff:
                self._flushed_alerts.append(
                    self._overdue(evaluated_until, cutoff), last_batch_id
                )
                self._clocks.write_json(
                    f"{last_batch_id}-flush", watermarks | {"judged": cutoff}
                )

    def _watch(self, events: DataFrame, batch_id: int) -> None:
        micros = epoch_micros(F.col("received_at"))
        bucketed = events.withColumn("span", self._span())
        feed_stats_df = events.groupBy("feed").agg(
            F.max(micros), F.min(F.when(F.col("waits"), micros))
        )
        jobs = {
            "receipts": feed_stats_df.collect,
            "orders": partial(self._orders.append, bucketed.filter("waits"), batch_id),
            "settlements": partial(
                self._settlements.append, bucketed.filter("settles"), batch_id
            ),
        }
        feed_stats = run_concurrently(self.spark, jobs)["receipts"]

        watermarks = self._clocks_after(batch_id - 1)
        evaluated_until = watermarks.get("judged", -math.inf)
        for feed, latest, _ in feed_stats:
            watermarks[feed] = max(latest, watermarks.get(feed, latest))
        if (
            cutoff := max(evaluated_until, watermarks.get("updates", -math.inf))
        ) > -math.inf:
            watermarks["judged"] = cutoff
            overdue = self._overdue(evaluated_until, cutoff)
            # Late arrivals may have deadlines that the watermark has already passed.
            for _, _, earliest in feed_stats:
                if (
                    earliest is not None
                    and earliest + self._patience_micros < evaluated_until
                ):
                    overdue = overdue.union(
                        self._overdue(earliest, evaluated_until, batch_id)
                    )
            self._alerts.append(overdue, batch_id)
        if not self._clocks.has(str(batch_id)):
            self._clocks.write_json(str(batch_id), watermarks)

    def _clocks_after(self, batch_id: int) -> Clocks:
        for name in (f"{batch_id}-flush", str(batch_id)):
            if self._clocks.has(name):
                return self._clocks.read_json(name)
        return {}

    def _overdue(
        self, since: float, until: int, batch_id: int | None = None
    ) -> DataFrame:
        """Return unsettled orders with deadlines in `[since, until)`, optionally for one batch."""
        timeout_micros = self._patience_micros
        first_bucket = since / timeout_micros - 2
        last_bucket = until // timeout_micros - 1
        deadline = F.col("received_at") + hours_interval(self.patience_hours)
        orders = self._orders.read(first_bucket, last_bucket).filter(
            epoch_micros(deadline) < until
        )
        if since > -math.inf:
            orders = orders.filter(epoch_micros(deadline) >= since)
        if batch_id is not None:
            orders = orders.filter(F.col("batch") == batch_id)
        unsettled = self._unsettled(
            orders, self._settlements.read(first_bucket - 1, last_bucket + 1)
        )
        return unsettled.withColumn("deadline", deadline)

    def _span(self) -> Column:
        micros = epoch_micros(F.col("received_at"))
        timeout_micros = F.lit(self._patience_micros)
        return F.call_function(
            "div", micros - F.pmod(micros, timeout_micros), timeout_micros
        )

    def _unsettled(self, orders: DataFrame, settlements: DataFrame) -> DataFrame:
        """Return orders with no settlement within the timeout, using one lookup per order.

        Each time bucket is as wide as the timeout. A settlement covers its own bucket, the end
        of the previous one and the start of the next, so coverage can be pre-aggregated to two
        timestamps per order ID and bucket.
        """
        received_at = F.col("received_at")
        timeout = hours_interval(self.patience_hours)
        shift = F.col("shift")
        coverage = (
            settlements.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
            .groupBy("order_id", (F.col("span") + shift).alias("span"))
            .agg(
                F.max(F.when(shift >= 0, received_at + timeout)).alias("covered_until"),
                F.min(F.when(shift < 0, received_at - timeout)).alias("covered_from"),
            )
        )
        is_settled = (received_at <= F.col("covered_until")) | (
            received_at >= F.col("covered_from")
        )
        return (
            join_groups(orders, coverage, ["order_id", "span"])
            .filter(~is_settled.eqNullSafe(True))
            .select(*orders.columns)
        )
