"""Streaming jobs that replay the stored feeds over `num_runs` runs, restarting between runs."""

from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double
from tillbook.lake.upkeep import run_maintenance
from tillbook.plans.scratch import create_scratch_path
from tillbook.queries.inputs import read_feeds
from tillbook.sources.tables import read_table
from tillbook.streaming import alerts, customers, dashboards, ingest
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay_exports, replay_feeds

Job = TypeVar("Job", bound=StreamJob)


def stream_csv_to_lake(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Stream all CSV exports from an input directory into a lake and return its rows."""
    job = _create_job(ingest.ExportsToLake, spark)
    lines = read_table(spark, data_dir, "export_lines")
    replay_exports(job, lines, create_scratch_path(spark, "inbox"), num_runs)
    return cast_decimals_to_double(job.result())


def stream_lake_upkeep(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Stream into a lake, with upserts, PII erasure and compaction between runs and at the end."""
    arrivals, updates = read_feeds(spark, data_dir)
    accounts = read_table(spark, data_dir, "customer_accounts")
    job = _create_job(ingest.ArrivalsToLake, spark)

    def run_maintenance_as_of(day: date) -> None:
        run_maintenance(
            job.lake, updates.filter(F.col("received_at").cast("date") <= day), accounts
        )

    replay_feeds(
        job,
        [arrivals],
        create_scratch_path(spark, "inbox"),
        num_runs,
        run_maintenance_as_of,
    )
    run_maintenance(job.lake, updates, accounts)
    columns = [
        "order_id",
        "arrival_id",
        "update_id",
        "customer_id",
        "customer_name",
        "city",
    ]
    columns += ["category", "order_status", "order_timestamp", "net_revenue"]
    return cast_decimals_to_double(job.result().select(*columns))


def stream_category_kpis(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Update category KPIs incrementally from the order stream."""
    return _run_on_arrivals(dashboards.CategoryKpis, spark, data_dir, num_runs)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Aggregate streaming revenue per hour and category, dropping sales more than a day late."""
    return _run_on_arrivals(dashboards.HourlyRevenue, spark, data_dir, num_runs)


def stream_trending_products(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Return each category's top two products per 24-hour window, sliding every six hours."""
    return _run_on_arrivals(dashboards.TrendingProducts, spark, data_dir, num_runs)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Deduplicate the order stream, including orders redelivered days later."""
    return _run_on_arrivals(ingest.OrderDeduplication, spark, data_dir, num_runs)


def stream_running_spend(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Emit each named customer's cumulative spend with every incoming sale."""
    return _run_on_arrivals(customers.RunningSpend, spark, data_dir, num_runs)


def stream_order_sessions(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Sessionize each customer's orders with a 30-minute inactivity gap."""
    return _run_on_arrivals(customers.OrderSessions, spark, data_dir, num_runs)


def stream_status_upsert(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Upsert the streamed change feed into the current orders table and return its rows."""
    arrivals, updates = read_feeds(spark, data_dir)
    job = _create_job(ingest.StatusUpsert, spark)
    job.seed(arrivals)
    return _run_replay(job, [updates], num_runs).select(
        "order_id",
        "update_id",
        "category",
        "order_status",
        "quantity",
        "order_date",
        "net_revenue",
    )


def stream_pending_timeouts(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Emit alerts for pending orders not resolved by an update within 24 hours."""
    job = _create_job(alerts.PendingTimeouts, spark)
    return _run_replay(job, list(read_feeds(spark, data_dir)), num_runs)


def _run_on_arrivals(
    kind: type[StreamJob], spark: SparkSession, data_dir: str, num_runs: int
) -> DataFrame:
    return _run_replay(
        _create_job(kind, spark),
        [read_table(spark, data_dir, "daily_orders")],
        num_runs,
    )


def _create_job(kind: type[Job], spark: SparkSession) -> Job:
    """Create a replay job. It only runs on this cluster, so partitions default to the core count."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    num_cores = spark.sparkContext.defaultParallelism
    return kind(
        spark,
        create_scratch_path(spark, "stream"),
        int(shuffle_partitions or num_cores),
    )


def _run_replay(job: StreamJob, tables: list[DataFrame], num_runs: int) -> DataFrame:
    replay_feeds(job, tables, create_scratch_path(job.spark, "inbox"), num_runs)
    return cast_decimals_to_double(job.result())
