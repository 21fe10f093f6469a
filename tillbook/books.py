"""Release reports, updated incrementally from the previous release using the changed rows.

Each release writes one immutable report store:

- `entries`: the report input columns of inserted (`sign` 1) and retracted (-1) rows. The first
  store contains all orders.
- `buyers`: the completed orders in `entries`, aggregated by category and customer.
- `reports` and `report_tallies`: the small reports in full, and the aggregates they are built from.
- `spend`: the running spend from the cutoffs in `cuts` onward, which supersedes the matching rows
  of earlier stores. Customers are hashed into a fixed number of buckets (`lot`) so that the cutoffs
  can be broadcast. A bucket's cutoff is the earliest order date among its changed sales.

A daily run therefore scans the earlier entries, but shuffles and writes only the affected data.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.batch import REPORTS
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.products import PRODUCT_KEY
from tillbook.operators.tallies import (
    sum_aggregates,
    order_count,
    drop_retracted_groups,
    to_signed_deltas,
)
from tillbook.plans.joins import join_groups, semi_join
from tillbook.plans.scratch import materialize, write_table
from tillbook.plans.together import run_concurrently
from tillbook.schema import MONEY_TYPE, UNKNOWN_CUSTOMER
from tillbook.session import default_settings
from tillbook.sources.storage import Folder

_LEDGER_ENTRY_COLUMNS = (
    """order_id customer_id customer_name city category product_name quantity
    payment_method order_status order_timestamp net_revenue is_successful_sale
    updated_at update_id""".split()
)
_SALE_COLUMNS = """customer_id customer_name order_id order_timestamp net_revenue
    order_status""".split()
_CATEGORY_CUSTOMER_KEYS = ("category", "customer_id")
_RUNNING_SPEND = "customer_running_spend"
_TALLIES = "report_tallies"
_REPORT_GROUP_KEYS = {
    "category_kpis": ("category",),
    "category_rows": ("category",),
    "payment_kpis": ("payment_method",),
    "top_products_per_category": PRODUCT_KEY,
    "top_cities": ("city", "is_successful_sale"),
}
_CUSTOMER_BUCKET_EXPR = f"pmod(xxhash64(customer_id), {2**20})"
# Sales with a null timestamp sort first.
_EPOCH_DAY_EXPR = f"coalesce(unix_date(date(order_timestamp)), {-(2**31)})"
# A lake partitioned by date and category has thousands of small files. By default Spark counts each
# as at least 4 MB, which would split the initial entries into tiny files that every later run opens.
_LAKE_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def _report_group_key(column: str) -> Column:
    """Return `column` for rows whose `report` groups by it, and null otherwise."""
    reports = [name for name, keys in _REPORT_GROUP_KEYS.items() if column in keys]
    return F.when(F.col("report").isin(reports), F.col(column))


def _count_rows_by_category(orders: DataFrame) -> DataFrame:
    return orders.groupBy("category").agg(
        F.expr(order_count(orders)).alias("lake_rows")
    )


RELEASE_REPORTS = {**REPORTS, "category_rows": _count_rows_by_category}


@dataclass(frozen=True)
class ReportStore:
    """The report store at `path`, which builds on the `earlier` stores, listed oldest first."""

    spark: SparkSession
    path: str
    earlier: tuple[str, ...] = ()

    def write(self, incoming: DataFrame) -> None:
        """Record cleaned orders and updates (at most one update per order) and write the reports.

        The first store takes the current orders as is. Later stores read `incoming` more than
        once, so pass a materialized table.
        """
        entries = incoming.select(*_LEDGER_ENTRY_COLUMNS, F.lit(1).alias("sign"))
        if self.earlier:
            entries = self._effects(entries)
        with default_settings(self.spark, {} if self.earlier else _LAKE_SCAN_SETTINGS):
            entries = write_table(entries, f"{self.path}/entries")
        deltas = to_signed_deltas(entries)
        buyers = write_table(
            sum_aggregates(filter_completed_orders(deltas), _CATEGORY_CUSTOMER_KEYS),
            f"{self.path}/buyers",
        )
        jobs = {
            _TALLIES: partial(self._write_tallied, deltas, buyers),
            _RUNNING_SPEND: partial(self._write_spend, entries, buyers),
        }
        run_concurrently(self.spark, jobs)

    def has_tallies(self) -> bool:
        """Return whether this store has the aggregates needed for the next incremental update."""
        return Folder(self.spark, self.path).has(_TALLIES)

    def report(self, name: str) -> DataFrame:
        """Read one of `RELEASE_REPORTS`, covering all orders up to and including this store."""
        if name != _RUNNING_SPEND or not self.earlier:
            return self.spark.read.parquet(f"{self.path}/reports/{name}")
        base_path, *delta_paths = *self.earlier, self.path
        spend = self._read(f"reports/{name}", base_path).withColumn("book_no", F.lit(0))
        spend = spend.unionByName(self._read("spend", *delta_paths))
        is_superseded = F.expr(
            f"{_CUSTOMER_BUCKET_EXPR} = lot AND {_EPOCH_DAY_EXPR} >= first_day AND book_no < cut_by"
        )
        return spend.join(
            self._read("cuts", *delta_paths), is_superseded, "left_anti"
        ).drop("book_no")

    def _effects(self, incoming: DataFrame) -> DataFrame:
        """Return incoming rows that no update supersedes, plus retractions of the replaced rows."""
        existing = self._read("entries", *self.earlier, schema=incoming.schema).filter(
            "sign > 0"
        )
        existing = semi_join(existing, incoming.select("order_id"))
        candidates = materialize(existing.withColumn("sign", F.lit(-1))).unionByName(
            incoming
        )
        version = "struct(updated_at, update_id)"
        latest_versions = (
            candidates.filter("update_id IS NOT NULL")
            .groupBy("order_id")
            .agg(
                F.expr(f"max({version}) FILTER (WHERE sign < 0) AS old"),
                F.expr(f"max({version}) AS new"),
            )
        )
        should_retract = f"NOT new <=> old AND (old IS NULL OR {version} = old)"
        should_insert = f"new IS NULL OR (NOT new <=> old AND {version} = new)"
        versioned = join_groups(candidates, latest_versions, ["order_id"])
        return versioned.filter(
            f"if(sign < 0, {should_retract}, {should_insert})"
        ).drop("old", "new")

    def _reach(self, buyers: DataFrame) -> DataFrame:
        """Add a `buyers` column with the change to the category's distinct customers: 1, 0 or -1."""
        if self.earlier:
            previous = self._read("buyers", *self.earlier, schema=buyers.schema)
            previous = semi_join(previous, buyers.select(*_CATEGORY_CUSTOMER_KEYS))
            previous = previous.groupBy(*_CATEGORY_CUSTOMER_KEYS).agg(
                F.sum("order_rows").alias("had")
            )
            buyers = join_groups(buyers, previous, _CATEGORY_CUSTOMER_KEYS).fillna(
                0, ["had"]
            )
        else:
            buyers = buyers.withColumn("had", F.lit(0))
        buyer_delta = (
            "if(customer_id IS NULL, 0, int(had + order_rows > 0) - int(had > 0))"
        )
        return buyers.withColumn("buyers", F.expr(buyer_delta))

    def _write_tallied(self, deltas: DataFrame, buyers: DataFrame) -> None:
        """Update all aggregates in one pass over `deltas`, then write the reports built on them."""
        order_reports = [name for name in _REPORT_GROUP_KEYS if name != "category_kpis"]
        df = deltas.withColumn("report", F.explode(F.lit(order_reports)))
        buyer_deltas = self._reach(buyers).withColumn("report", F.lit("category_kpis"))
        key_exprs = {
            column: _report_group_key(column)
            for keys in _REPORT_GROUP_KEYS.values()
            for column in keys
        }
        df = df.unionByName(buyer_deltas, allowMissingColumns=True).withColumns(
            key_exprs
        )
        group_keys = ["report", *key_exprs]
        if self.earlier:
            previous = self._read(
                _TALLIES, self.earlier[-1], schema=sum_aggregates(df, group_keys).schema
            )
            df = previous.union(df.select(*previous.columns))
        # The write sorts by report. Rebalancing keeps that sort out of the aggregation tasks.
        aggregates = drop_retracted_groups(sum_aggregates(df, group_keys)).hint(
            "rebalance", "report"
        )
        aggregates.write.parquet(
            f"{self.path}/{_TALLIES}", mode="overwrite", partitionBy="report"
        )
        stored = self._read(_TALLIES, self.path, schema=aggregates.schema)

        def write_report(name: str) -> None:
            report_aggregates = stored.filter(F.col("report") == name)
            write_table(
                RELEASE_REPORTS[name](report_aggregates), f"{self.path}/reports/{name}"
            )

        run_concurrently(
            self.spark,
            {name: partial(write_report, name) for name in _REPORT_GROUP_KEYS},
        )

    def _write_spend(self, entries: DataFrame, buyers: DataFrame) -> None:
        if not self.earlier:
            write_table(
                RELEASE_REPORTS[_RUNNING_SPEND](entries),
                f"{self.path}/reports/{_RUNNING_SPEND}",
            )
            return
        store_paths = (*self.earlier, self.path)
        store_index = F.lit(len(self.earlier))
        cutoffs = filter_completed_orders(entries).groupBy(
            F.expr(f"{_CUSTOMER_BUCKET_EXPR} AS lot")
        )
        cutoffs = cutoffs.agg(
            F.expr(f"min({_EPOCH_DAY_EXPR}) AS first_day"), store_index.alias("cut_by")
        )
        cutoffs = F.broadcast(write_table(cutoffs, f"{self.path}/cuts"))

        needs_recompute = F.expr(
            f"{_CUSTOMER_BUCKET_EXPR} = lot AND {_EPOCH_DAY_EXPR} >= first_day"
        )
        affected = filter_completed_orders(
            self._read("entries", *store_paths, schema=entries.schema)
        )
        affected = affected.join(cutoffs, needs_recompute, "left_semi").groupBy(
            *_SALE_COLUMNS, "quantity"
        )
        # Keep one copy of a sale for each insert that was not retracted.
        affected = affected.agg(F.sum("sign").cast("int").alias("copies"))
        affected = affected.withColumn(
            "sign", F.explode(F.array_repeat(F.lit(1), "copies"))
        )
        affected = materialize(affected.drop("copies"))

        # A customer's opening balance is their total minus their sales from the cutoff onward. It
        # becomes a synthetic sale with no name, order ID or timestamp, summed first but not output.
        totals = self._read("buyers", *store_paths, schema=buyers.schema)
        totals = totals.join(
            cutoffs, F.expr(f"{_CUSTOMER_BUCKET_EXPR} = lot"), "left_semi"
        )
        totals = totals.drop("category", "quantity")
        retractions = to_signed_deltas(
            affected.withColumn("sign", -F.col("sign"))
        ).select(*totals.columns)
        opening_balances = drop_retracted_groups(
            sum_aggregates(totals.union(retractions), ["customer_id"])
        )
        opening_balances = opening_balances.select(
            "customer_id", "net_revenue", "order_status"
        )
        opening_balances = materialize(
            opening_balances.withColumn("customer_name", F.lit(UNKNOWN_CUSTOMER))
        )

        sales = affected.select(*_SALE_COLUMNS).unionByName(
            opening_balances, allowMissingColumns=True
        )
        columns = {
            "net_revenue": F.col("net_revenue").cast(MONEY_TYPE),
            "book_no": store_index,
        }
        write_table(
            RELEASE_REPORTS[_RUNNING_SPEND](sales).withColumns(columns),
            f"{self.path}/spend",
        )

    def _read(
        self, table: str, *store_paths: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read `table` from the given stores. Without a `schema`, Spark runs a job to infer it."""
        return self.spark.read.load(
            [f"{path}/{table}" for path in store_paths], "parquet", schema
        )
