"""Queries over the shop's CSV exports, stored in `export_lines` with one row per line."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.batch import run_batch
from tillbook.functions.money import cast_decimals_to_double
from tillbook.lake.landing import land_lines, replay_quarantine
from tillbook.operators.csv_checks import check_headers
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import create_scratch_path
from tillbook.sources.tables import read_table


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports with strict validation and return quarantined lines with rejection reasons."""
    lines_df = read_table(spark, data_dir, "export_lines")
    return land_lines(lines_df, create_scratch_path(spark, "landing")).quarantined


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines where possible and return all accepted lines."""
    landing_dir = create_scratch_path(spark, "landing")
    land_lines(read_table(spark, data_dir, "export_lines"), landing_dir)
    return cast_decimals_to_double(replay_quarantine(spark, landing_dir).accepted)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the expected columns to catch schema drift before a load."""
    return check_headers(read_table(spark, data_dir, "export_lines"))
