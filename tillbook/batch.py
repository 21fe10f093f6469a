"""Batch job that cleans CSV exports, loads the lake and writes the five standard reports."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.lake.loading import export_orders
from tillbook.lake.partitions import Partition
from tillbook.lake.table import Lake
from tillbook.operators import kpis, products, spend, views
from tillbook.operators.cleaning import RowCounts
from tillbook.plans.explain import describe_plan
from tillbook.plans.scratch import scratch_scope, write_table
from tillbook.plans.together import run_concurrently
from tillbook.sources.csv_exports import read_exports
from tillbook.sources.storage import Folder

log = logging.getLogger(__name__)

REPORTS = {
    "category_kpis": kpis.category_kpis,
    "payment_kpis": kpis.payment_kpis,
    "top_products_per_category": products.top_products_per_category,
    "customer_running_spend": spend.running_spend,
    "top_cities": views.top_cities,
}


@dataclass(frozen=True)
class BatchResult:
    """Outputs of a batch run. `revenue_plan` is the plan for a revenue query on the new lake."""

    counts: RowCounts
    lake: Lake
    partitions: list[Partition]
    reports: dict[str, DataFrame]
    revenue_plan: str


def run_batch(spark: SparkSession, csv_path: str, output_dir: str) -> BatchResult:
    """Clean the exports at `csv_path` and write `<output_dir>/lake` and `<output_dir>/reports`.

    The CSV files are read once to load the lake; reports read only the columns they need from
    the lake. The cleaned orders remain registered as the SQL view `transactions_view`. All outputs
    are overwritten, so reruns are idempotent. Missing input raises before anything is written.
    """
    raw_df = read_exports(spark, csv_path)
    lake = Lake(spark, f"{output_dir}/lake")
    reports_dir = f"{output_dir}/reports"
    for target in (lake.path, reports_dir):
        if Folder(spark, target).overlaps(Folder(spark, csv_path)):
            raise ValueError(
                f"the output {target} must lie apart from the input {csv_path}"
            )

    counts = export_orders(raw_df, lake)
    partitions = lake.partitions()
    log.info("wrote %d partitions: %s", len(partitions), partitions)

    orders = lake.read()
    views.register_view(orders)

    def write_report(name: str) -> DataFrame:
        return write_table(REPORTS[name](orders), f"{reports_dir}/{name}")

    with scratch_scope():
        reports = run_concurrently(
            spark, {name: partial(write_report, name) for name in REPORTS}
        )
    plan = describe_plan(kpis.revenue_by_category(orders))
    return BatchResult(counts, lake, partitions, reports, plan)
