"""Per-customer streaming jobs: running spend and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from tillbook.functions.timestamps import from_instant
from tillbook.operators.cleaning import clean_orders, filter_completed_orders
from tillbook.plans.ordered import OrderedGroups, RunningSum
from tillbook.schema import MONEY_TOTAL_TYPE, UNKNOWN_CUSTOMER, build_schema
from tillbook.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, StreamJob
from tillbook.streaming.lateness import with_event_time
from tillbook.streaming.stores import BatchLog


class RunningSpend(StreamJob):
    """Emits each sale with the customer's running total spend, in arrival order.

    Sales without a customer name are not emitted, but count towards later totals. A per-key state
    function would process all sales for a hot key, such as a reseller, in one task. Instead, state
    is one sum per customer, and each batch computes a chunked running sum from the opening balance.
    """

    settings = ROCKSDB_STATE_STORE_SETTINGS

    @property
    def _output(self) -> BatchLog:
        schema = build_schema(
            arrival_id=LongType(),
            customer_id=StringType(),
            customer_name=StringType(),
            order_id=StringType(),
            net_revenue=MONEY_TOTAL_TYPE,
            running_total_spend=MONEY_TOTAL_TYPE,
        )
        return BatchLog(self.spark, f"{self.folder}/sales", schema)

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        sales = filter_completed_orders(clean_orders(arrivals)).select(
            "received_at",
            "arrival_id",
            "customer_id",
            "customer_name",
            "order_id",
            "net_revenue",
        )
        balances = sales.groupBy("customer_id").agg(
            F.sum("net_revenue").alias("spend"), F.count("net_revenue").alias("amounts")
        )
        return {"sales": self.for_each_batch_with_totals(sales, balances, self._add_up)}

    def result(self) -> DataFrame:
        return self._output.read()

    def _add_up(
        self, sales: DataFrame, closing_balances: DataFrame, batch_id: int
    ) -> None:
        negated_sales = sales.selectExpr(
            "customer_id",
            "-net_revenue AS spend",
            "if(net_revenue IS NULL, 0, -1) AS amounts",
        )
        opening_balances = (
            closing_balances.unionByName(negated_sales)
            .groupBy("customer_id")
            .agg(F.when(F.sum("amounts") > 0, F.sum("spend")).alias("net_revenue"))
        )
        running_totals = (
            OrderedGroups.of(sales, ["customer_id"], ["received_at", "arrival_id"])
            .opened_by(opening_balances)
            .scan(running_total_spend=RunningSum(F.col("net_revenue")))
            .rows.filter(F.col("customer_name") != UNKNOWN_CUSTOMER)
        )
        self._output.append(running_totals, batch_id)


class OrderSessions(StreamJob):
    """Groups each customer's orders into sessions that end after more than `gap` of inactivity.

    A late order may still extend a session or merge two, so a session is written only after the
    watermark has passed it. Until then it is read from the query's state store.
    """

    # Merge sessions within each partition before the shuffle to limit skew from busy customers.
    settings = ROCKSDB_STATE_STORE_SETTINGS | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    gap = "30 minutes"

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        sessions = (
            with_event_time(
                clean_orders(arrivals).filter(F.col("customer_id").isNotNull())
            )
            .groupBy("customer_id", F.session_window("placed_at", self.gap))
            .agg(
                F.max("order_timestamp").alias("max"),
                F.count("*").alias("count"),
                F.sum("gross_amount").alias("sum"),
            )
        )
        writer = self._described(sessions).writeStream.format("parquet")
        return {"sessions": writer.option("path", f"{self.folder}/sessions")}

    def result(self) -> DataFrame:
        """Return both closed and open sessions. Read the result only while the job is stopped."""
        state = self.spark.read.format("statestore").load(self.checkpoint("sessions"))
        open_sessions = self._described(state.select("value.*"))
        closed_sessions = self.spark.read.schema(open_sessions.schema).parquet(
            f"{self.folder}/sessions"
        )
        return closed_sessions.unionByName(open_sessions)

    @staticmethod
    def _described(sessions: DataFrame) -> DataFrame:
        """Alias the output columns, since the state store names aggregates by their function."""
        return sessions.select(
            "customer_id",
            from_instant("session_window.start").alias("session_start"),
            F.col("max").alias("session_end"),
            F.col("count").alias("order_count"),
            F.col("sum").alias("gross_total"),
        )
