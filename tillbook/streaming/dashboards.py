"""Streaming dashboard metrics by category, hour and sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillbook.functions.money import mean_amount, total
from tillbook.functions.timestamps import from_instant
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import clean_orders, filter_completed_orders
from tillbook.operators.products import PRODUCT_KEY, top_n_per_group
from tillbook.schema import MONEY_TOTAL_TYPE, build_schema
from tillbook.streaming.job import ROCKSDB_STATE_STORE_SETTINGS, StreamJob
from tillbook.streaming.lateness import is_within_allowed_lateness, with_event_time
from tillbook.streaming.stores import VersionedTable, upsert_totals

# No-data batches emit nothing in update mode, so state eviction can wait for the next batch.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class CategoryKpis(StreamJob):
    """Incrementally maintains the `kpis.category_kpis` metrics, with an exact customer count.

    Structured Streaming does not support exact distinct counts. Instead, customers are deduplicated
    per category, and the resulting rows are counted in the same aggregation as the sales.
    """

    settings = ROCKSDB_STATE_STORE_SETTINGS
    lanes = 16

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        sales = filter_completed_orders(clean_orders(arrivals))
        # Deduplication has no map-side combine, so salt first to spread hot keys across tasks.
        salt = F.pmod(F.xxhash64("arrival_id"), F.lit(self.lanes)).alias("lane")
        distinct_customers = (
            sales.select("category", "customer_id", salt)
            .distinct()
            .drop("lane")
            .distinct()
        )
        kpis = (
            sales.select("category", "quantity", "net_revenue")
            .unionByName(distinct_customers, allowMissingColumns=True)
            .groupBy("category")
            .agg(
                F.sum("net_revenue").alias("total_net_revenue"),
                F.count("quantity").alias("completed_orders"),
                F.sum("quantity").alias("total_units_sold"),
                mean_amount("net_revenue").alias("avg_order_value"),
                F.count("customer_id").alias("unique_customers"),
            )
        )
        table = VersionedTable(self.spark, f"{self.folder}/kpis")
        return {
            "kpis": kpis.writeStream.foreachBatch(table.replace).outputMode("complete")
        }

    def result(self) -> DataFrame:
        return VersionedTable(self.spark, f"{self.folder}/kpis").read()


class HourlyRevenue(StreamJob):
    """Maintains sales counts and revenue by category and hourly event-time window.

    Sales that exceed the allowed lateness or have no timestamp go to a separate table instead.
    """

    settings = _NO_EMPTY_BATCHES

    @property
    def _totals(self) -> Lake:
        schema = build_schema(
            hour_start=TimestampNTZType(),
            category=StringType(),
            completed_orders=LongType(),
            total_revenue=MONEY_TOTAL_TYPE,
            day=DateType(),
        )
        return Lake(self.spark, f"{self.folder}/totals", ("day",), schema)

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        sales = filter_completed_orders(clean_orders(arrivals))
        window_start = from_instant("window.start")
        totals = (
            with_event_time(sales)
            .groupBy(F.window("placed_at", "1 hour"), "category")
            .agg(
                F.count("*").alias("completed_orders"),
                F.sum("net_revenue").alias("total_revenue"),
            )
            .withColumns({"hour_start": window_start, "day": window_start.cast("date")})
            .drop("window")
        )
        late_sales_writer = sales.filter(
            ~is_within_allowed_lateness()
        ).writeStream.format("parquet")
        return {
            "totals": self.for_each_batch(totals, self._store).outputMode("update"),
            "set_aside": late_sales_writer.option("path", f"{self.folder}/set_aside"),
        }

    def result(self) -> DataFrame:
        return self._totals.read().drop("day")

    def set_aside(self) -> DataFrame:
        """Return the cleaned sales that were excluded from the hourly totals."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        upsert_totals(self._totals, totals, ["hour_start", "category"])


class TrendingProducts(StreamJob):
    """Maintains each category's top products by revenue over sliding event-time windows."""

    settings = _NO_EMPTY_BATCHES
    window = "24 hours"
    slide = "6 hours"
    places = 2

    @property
    def _revenues(self) -> Lake:
        schema = build_schema(
            window_start=TimestampNTZType(),
            category=StringType(),
            product_name=StringType(),
            product_revenue=MONEY_TOTAL_TYPE,
            day=DateType(),
        )
        return Lake(self.spark, f"{self.folder}/revenues", ("day",), schema)

    @property
    def _ranking(self) -> Lake:
        schema = build_schema(self._revenues.schema, rank_in_category=IntegerType())
        return Lake(self.spark, f"{self.folder}/ranking", ("day",), schema)

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        window_start = from_instant("window.start")
        revenues = (
            with_event_time(filter_completed_orders(clean_orders(arrivals)))
            .groupBy(F.window("placed_at", self.window, self.slide), *PRODUCT_KEY)
            .agg(total("net_revenue").alias("product_revenue"))
            .withColumns(
                {"window_start": window_start, "day": window_start.cast("date")}
            )
            .drop("window")
        )
        return {
            "ranking": self.for_each_batch(revenues, self._rank).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self._ranking.read().drop("day")

    def _rank(self, revenues: DataFrame, batch_id: int) -> None:
        # Discounts above 100% can decrease revenue, so store all products, not just the top N.
        affected_partitions = upsert_totals(
            self._revenues, revenues, ["window_start", *PRODUCT_KEY]
        )
        candidates = self._revenues.read(affected_partitions)
        group_keys = ["window_start", "category"]
        top_products = top_n_per_group(
            candidates, group_keys, "product_revenue", "rank_in_category", self.places
        )
        self._ranking.overwrite_partitions(top_products)
