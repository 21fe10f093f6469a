"""Landing with strict validation: accept valid rows and quarantine the rest with a reason."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.lake.notes import LakeMetadata
from tillbook.lake.partitions import get_source_files
from tillbook.lake.table import Lake
from tillbook.operators.csv_checks import (
    extract_file_headers,
    validate_lines,
    reprocess_rejected_lines,
)
from tillbook.operators.quality import with_failed_rules
from tillbook.plans.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    write_table,
)
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources.storage import Folder

log = logging.getLogger(__name__)

_HEADERS_PATH = "_files/headers"


@dataclass(frozen=True)
class LandingResult:
    """The accepted and quarantined tables as written, with their row counts.

    `oversized_rows` counts accepted rows in which a number overflowed its column and became null.
    """

    accepted: DataFrame
    quarantined: DataFrame
    accepted_rows: int
    quarantined_rows: int
    oversized_rows: int

    def __str__(self) -> str:
        accepted = self.accepted_rows
        quarantined = self.quarantined_rows
        summary = f"{accepted + quarantined} checked, {accepted} accepted, {quarantined} quarantined"
        return (
            f"{summary}, {self.oversized_rows} oversized"
            if self.oversized_rows
            else summary
        )


@dataclass(frozen=True)
class ReplayResult:
    """All `accepted` lines after a replay, each with a `recovered` flag, and the replay counts."""

    accepted: DataFrame
    retried_lines: int
    recovered_lines: int

    def __str__(self) -> str:
        retried = self.retried_lines
        recovered = self.recovered_lines
        return (
            f"{retried} retried, {recovered} recovered, {retried - recovered} remaining"
        )


def land_lines(lines: DataFrame, folder: str) -> LandingResult:
    """Land CSV lines as typed orders, quarantining malformed lines and files with schema drift."""
    quarantine_columns = ("file_id", "line_no", "reason", "line_text")
    with scratch_scope():
        headers = materialize(extract_file_headers(lines))
        validated = validate_lines(lines, headers).withColumn("recovered", F.lit(False))
        result = _write_landing_tables(validated, "reason", quarantine_columns, folder)
        write_table(headers, f"{folder}/{_HEADERS_PATH}")
    return result


def replay_quarantine(spark: SparkSession, folder: str) -> ReplayResult:
    """Retry the lines that `land_lines` quarantined in `folder`, and accept those that now pass.

    Recovered lines are written to new files and removed from the quarantine in one journalled
    step, so a repeated or interrupted replay neither duplicates nor loses lines.
    """
    headers = spark.read.parquet(f"{folder}/{_HEADERS_PATH}")
    lake = Lake(
        spark, folder, ("outcome",), LakeMetadata(Folder(spark, folder)).schema()
    )
    lake.prepare()
    quarantined = lake.read_with_files().filter("outcome = 'quarantined'")
    with scratch_scope():
        retried, metrics = materialize_with_metrics(
            reprocess_rejected_lines(quarantined, headers).withColumn(
                "recovered", F.isnull("reason")
            ),
            retried_lines=F.count("*"),
            recovered_lines=F.count_if("recovered"),
        )
        if metrics["recovered_lines"]:
            lake.patch(
                get_source_files(quarantined),
                _with_outcome(retried, F.col("recovered")),
            )
    accepted = lake.read().filter("outcome = 'accepted'")
    result = ReplayResult(
        accepted.select("file_id", "line_no", *ORDER_COLUMNS, "recovered"), **metrics
    )
    log.info("replayed the quarantine in %s: %s", folder, result)
    return result


def land_orders(raw_orders: DataFrame, folder: str) -> LandingResult:
    """Land typed orders, quarantining those with missing required fields or out-of-range values."""
    validated = with_failed_rules(raw_orders).withColumn("is_oversized", F.lit(False))
    return _write_landing_tables(
        validated, "failed_rules", (*ORDER_COLUMNS, "failed_rules"), folder
    )


def _write_landing_tables(
    validated: DataFrame,
    reason_column: str,
    quarantine_columns: tuple[str, ...],
    folder: str,
) -> LandingResult:
    """Write the `outcome=accepted` and `outcome=quarantined` tables to `folder`.

    They are two partitions of one write, so the input is read once, without a shuffle, and every
    row ends up in exactly one of them.
    """
    is_valid = F.col(reason_column).isNull()
    observation = Observation()
    df = _with_outcome(validated, is_valid)
    df.observe(
        observation,
        F.count_if(is_valid).alias("accepted_rows"),
        F.count_if(~is_valid).alias("quarantined_rows"),
        F.count_if("is_oversized").alias("oversized_rows"),
    ).write.option("partitionOverwriteMode", "static").parquet(
        folder, mode="overwrite", partitionBy="outcome"
    )
    LakeMetadata(Folder(validated.sparkSession, folder)).add_schema(df.schema)
    written = validated.sparkSession.read.schema(df.schema).parquet(folder)
    result = LandingResult(
        written.filter(F.col("outcome") == "accepted").select(*ORDER_COLUMNS),
        written.filter(F.col("outcome") == "quarantined").select(*quarantine_columns),
        **observation.get,
    )
    log.info("landed in %s: %s", folder, result)
    return result


def _with_outcome(validated: DataFrame, is_valid: Column) -> DataFrame:
    return validated.withColumn(
        "outcome", F.when(is_valid, "accepted").otherwise("quarantined")
    )
