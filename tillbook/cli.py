"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.batch import run_batch
from tillbook.lake import (
    inspection,
    landing,
    loading,
    maintenance,
    merging,
    retention,
    upkeep,
)
from tillbook.lake.kpi_table import KpiTable
from tillbook.lake.layers import LayeredLake
from tillbook.lake.partitions import BY_DATE_AND_CATEGORY
from tillbook.lake.snapshots import SnapshotLake
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import clean_orders
from tillbook.operators.csv_checks import check_headers
from tillbook.operators.views import run_sql
from tillbook.plans.explain import describe_plan
from tillbook.queries.catalog import discover_queries
from tillbook.releases import DailyReleases
from tillbook.schema import (
    ACCOUNT_SCHEMA,
    ARRIVAL_SCHEMA,
    ORDER_SCHEMA,
    UPDATE_SCHEMA,
    build_schema,
)
from tillbook.session import build_session
from tillbook.sources.csv_exports import read_exports, read_lines, stream_exports
from tillbook.sources.inboxes import create_stream_reader
from tillbook.streaming import alerts, customers, dashboards, ingest

log = logging.getLogger("tillbook")

# Maps each streaming job name to its class and the source types it reads.
STREAM_JOBS = {
    "exports-to-lake": (ingest.ExportsToLake, ["exports"]),
    "arrivals-to-lake": (ingest.ArrivalsToLake, ["arrivals"]),
    "deduplication": (ingest.OrderDeduplication, ["arrivals"]),
    "status-upsert": (ingest.StatusUpsert, ["updates"]),
    "category-kpis": (dashboards.CategoryKpis, ["arrivals"]),
    "hourly-revenue": (dashboards.HourlyRevenue, ["arrivals"]),
    "trending-products": (dashboards.TrendingProducts, ["arrivals"]),
    "running-spend": (customers.RunningSpend, ["arrivals"]),
    "sessions": (customers.OrderSessions, ["arrivals"]),
    "pending-timeouts": (alerts.PendingTimeouts, ["arrivals", "updates"]),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. A Spark session created here is always stopped, even on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    active_session = SparkSession.getActiveSession()
    spark = active_session or build_session()
    try:
        context = spark.sparkContext
        log.info(
            "Spark %s on %s as %s", spark.version, context.master, context.applicationId
        )
        args.job(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        if not active_session:
            spark.stop()
    log.info("%s took %.1f s", args.command, time.monotonic() - start_time)
    return 0


def _run(spark: SparkSession, args: Arguments) -> None:
    """Clean CSV exports, load them into a lake and write the five standard reports."""
    result = run_batch(spark, args.csv, args.output)
    raw_orders = read_exports(spark, args.csv)
    print(result.counts, raw_orders.schema.treeString(), sep="\n")
    _show_table("raw orders", raw_orders, args)
    _show_table("cleaned orders", result.lake.read(), args)
    for name, report in result.reports.items():
        _show_table(name, report, args)
    print(result.revenue_plan)
    print(f"{len(result.partitions)} partitions:")
    for (category,) in result.partitions:
        print(category)


def _check(spark: SparkSession, args: Arguments) -> None:
    """Validate CSV headers against the schema, land valid lines and quarantine the rest."""
    lines = read_lines(spark, args.csv)
    _show_table("headers", check_headers(lines), args)
    _show_table(
        "quarantine",
        landing.land_lines(lines, f"{args.output}/landing").quarantined,
        args,
    )


def _retry(spark: SparkSession, args: Arguments) -> None:
    """Repair the lines quarantined by the check command, and accept those that now pass."""
    print(landing.replay_quarantine(spark, f"{args.output}/landing"))


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Load a day's orders and updates, and publish a release of the lake and its reports."""
    job = DailyReleases(spark, args.folder)
    if args.history:
        job.seed(spark.read.schema(ORDER_SCHEMA).parquet(args.history))
    arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(args.arrivals)
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    release = job.run_day(date.fromisoformat(args.day), arrivals, updates)
    if args.compact:
        job.compact()
    _show_table("category_kpis", release.report("category_kpis"), args)


def _layer(spark: SparkSession, args: Arguments) -> None:
    """Merge a named batch of updates into a lake of immutable files."""
    lake = LayeredLake(spark, args.lake)
    if args.history:
        lake.add(spark.read.schema(ORDER_SCHEMA).parquet(args.history), "history")
    lake.merge(
        spark.read.schema(UPDATE_SCHEMA).parquet(args.updates),
        args.name,
        keep_stale=True,
    )
    if args.compact:
        lake.compact()
    _show_table("ledger", lake.ledger(), args)


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Roll back a batch merged by the layer command."""
    _show_table("orders", LayeredLake(spark, args.lake).withdraw(args.name), args)


def _upkeep(spark: SparkSession, args: Arguments) -> None:
    """Merge updates into a lake written by a streaming job, erase PII and compact it."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(args.accounts)
    result = upkeep.run_maintenance(
        Lake.open_for_writing(spark, args.lake), updates, accounts
    )
    _show_table("files", result.files, args)


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Describe a lake's columns, partitions and categories, and show its first rows."""
    lake = Lake.open(spark, args.lake)
    print("columns")
    inspection.profile_columns(lake).orderBy("column_position").show(
        len(lake.schema), False
    )
    _show_table("partitions", inspection.get_partition_sizes(lake), args)
    _show_table("categories", inspection.summarize_categories(lake), args)
    _show_table("first rows", inspection.get_first_rows(lake.read(), args.rows), args)
    if args.output:
        inspection.export_preview(lake, f"{args.output}/preview")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL against a lake, exposed as the view transactions_view."""
    if args.snapshot:
        snapshots = SnapshotLake(spark, args.lake)
        orders = snapshots.read(snapshots.named(args.snapshot))
    else:
        orders = Lake.open(spark, args.lake).read()
    _output_result(run_sql(orders, args.text), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against the shop's tables."""
    _output_result(discover_queries()[args.name](spark, args.data), args)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load deliveries not yet in the ledger into a lake partitioned by date and category."""
    lake = Lake(spark, args.lake, BY_DATE_AND_CATEGORY, loading.LOADED_ARRIVAL_SCHEMA)
    loader = loading.DailyLoader(lake, args.ledger)
    loader.catch_up(spark.read.schema(ARRIVAL_SCHEMA).parquet(args.arrivals), args.day)
    _show_table(
        "ledger", loader.ledger().orderBy("delivery_date", ascending=False), args
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving orders and status changes into a lake."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    merging.merge_updates(updates, Lake.open_for_writing(spark, args.lake))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Merge arrivals or updates into a snapshot lake, and publish a named snapshot."""
    lake = SnapshotLake(spark, args.lake)
    lake.merge(loading.lake_rows(_read_changes(spark, args.changes)), args.name)
    for snapshot in lake.snapshots()[-args.rows :]:
        print(snapshot.number, snapshot.name)


def _retain(spark: SparkSession, args: Arguments) -> None:
    """Expire old snapshots, erase PII from the retained ones, and list folders to delete."""
    accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(args.accounts)
    result = retention.apply_retention(
        SnapshotLake(spark, args.lake), args.keep, accounts
    )
    log.info("expired the snapshots %s", result.expired)
    if result.sweep.left:
        log.warning("erased details stay on disk until the listed folders are deleted")
        print(*result.sweep.left, sep="\n")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the daily category KPI table from arrivals or updates."""
    table = KpiTable(spark, args.folder)
    groups = table.refresh(clean_orders(_read_changes(spark, args.changes)))
    log.info("refreshed %d groups", len(groups))
    sorted_kpis = table.read().orderBy(
        ["order_date", "category"], ascending=[False, True]
    )
    _show_table("figures", sorted_kpis, args)


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the date and category partitions covered by a corrected export."""
    corrected_orders = spark.read.schema(ORDER_SCHEMA).parquet(args.orders)
    loading.restate_partitions(
        corrected_orders, Lake.open_for_writing(spark, args.lake)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a lake's small files."""
    _show_table(
        "files", maintenance.compact(Lake.open_for_writing(spark, args.lake)), args
    )


def _migrate(spark: SparkSession, args: Arguments) -> None:
    """Copy a lake into a new one partitioned by date and category, and verify the copy."""
    source = Lake.open(spark, args.lake)
    maintenance.migrate(
        source, Lake(spark, args.new_lake, BY_DATE_AND_CATEGORY, source.schema)
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Clear the revenue of a lake's non-completed orders."""
    _show_table(
        "repairs",
        maintenance.repair_revenue(Lake.open_for_writing(spark, args.lake)),
        args,
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the names and cities stored in a lake for customers who requested erasure."""
    accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(args.accounts)
    lake = Lake.open_for_writing(spark, args.lake)
    changed_partitions = maintenance.erase_pii(lake, accounts)
    log.info("replaced files in %d partitions", len(changed_partitions))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on input folders until it has caught up, or indefinitely with --every."""
    job_class, source_types = STREAM_JOBS[args.name]
    if len(args.inbox) != len(source_types):
        raise ValueError(
            f"{args.name} watches these folders: {', '.join(source_types)}"
        )
    readers = {
        "exports": lambda folder: stream_exports(spark, folder),
        "arrivals": create_stream_reader(spark).schema(ARRIVAL_SCHEMA).parquet,
        "updates": create_stream_reader(spark).schema(UPDATE_SCHEMA).parquet,
    }
    job = job_class(spark, args.folder, args.state_partitions)
    streams = [
        readers[source_type](path)
        for source_type, path in zip(source_types, args.inbox)
    ]
    if args.every:
        job.start(*streams, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        (job.finish if args.finish else job.catch_up)(*streams)
        _show_table(args.name, job.result(), args)


def _read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read raw arrivals, updates or both. Each has nulls in the other's version columns."""
    return spark.read.schema(
        build_schema(merging.VERSION_SCHEMA, ORDER_SCHEMA)
    ).parquet(path)


def _show_table(title: str, df: DataFrame, args: Arguments) -> None:
    print(title)
    df.show(args.rows, truncate=60)


def _output_result(df: DataFrame, args: Arguments) -> None:
    if args.explain:
        print(describe_plan(df, "formatted"))
    elif args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show of each table"
        )
        return subparser

    add_command("run", _run, "csv", "output")
    add_command("check", _check, "csv", "output")
    add_command("retry", _retry, "output")
    daily = add_command("daily", _daily, "day", "arrivals", "updates", "folder")
    for subparser in (daily, add_command("layer", _layer, "updates", "lake", "name")):
        subparser.add_argument(
            "--history", help="raw orders to store first, unless that is done"
        )
        subparser.add_argument(
            "--compact",
            action="store_true",
            help="then fold all deliveries together, for good",
        )
    add_command("withdraw", _withdraw, "lake", "name")
    add_command("upkeep", _upkeep, "updates", "accounts", "lake")
    add_command("inspect", _inspect, "lake").add_argument(
        "--output", help="save the first 50 rows as CSV in OUTPUT/preview"
    )

    sql = add_command("sql", _sql, "lake", "text")
    query = add_command("query", _query)
    sql.add_argument(
        "--snapshot", help="read the snapshot of this name from a lake of snapshots"
    )
    queries = discover_queries()
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data", help="the folder with the shop's tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    for subparser in (sql, query):
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the result's plan"
        )

    add_command("load", _load, "arrivals", "lake", "ledger").add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="load just this delivery",
    )
    add_command("merge", _merge, "updates", "lake")
    add_command("publish", _publish, "changes", "lake", "name")
    add_command("retain", _retain, "accounts", "lake").add_argument(
        "--keep",
        type=int,
        required=True,
        help="how many of the newest snapshots stay readable",
    )
    add_command("refresh", _refresh, "changes", "folder")
    add_command("restate", _restate, "orders", "lake")
    add_command("compact", _compact, "lake")
    add_command("migrate", _migrate, "lake", "new_lake")
    add_command("repair", _repair, "lake")
    add_command("erase", _erase, "accounts", "lake")

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("folder", help="where the job keeps its outputs and progress")
    stream.add_argument(
        "inbox", nargs="+", help="the folder to watch; arrivals before updates"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    run_mode = stream.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    run_mode.add_argument(
        "--finish", action="store_true", help="do not wait for a silent feed"
    )
    return parser
