"""Inspect and profile a lake without collecting its data to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_cells import DIALECT
from tillbook.functions.money import sum_where
from tillbook.lake.table import Lake
from tillbook.operators.cleaning import is_completed
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize


def summarize_categories(lake: Lake) -> DataFrame:
    """Return row count, completed orders, revenue and date range per category, largest first.

    Rows with a null category are not listed, but count toward `lake_rows`, the total row count.
    """
    orders = lake.read()
    return (
        orders.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_completed()).alias("completed_orders"),
            sum_where(is_completed(), F.col("net_revenue")).alias("total_net_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("lake_rows", F.lit(orders.count()).cast("long"))
        .orderBy(F.desc("row_count"), "category")
    )


def get_partition_sizes(lake: Lake) -> DataFrame:
    """Return row, file and byte counts per partition, using only file listings and footers."""
    partition_columns = list(lake.partition_by)
    row_counts = (
        lake.read().groupBy(*partition_columns).agg(F.count("*").alias("row_count"))
    )
    files = lake.files().groupBy(*partition_columns)
    file_stats = files.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("stored_bytes")
    )
    return join_groups(row_counts, file_stats, partition_columns).orderBy(
        *partition_columns
    )


def profile_columns(lake: Lake) -> DataFrame:
    """Return each column's position, type, and exact row, null and distinct counts.

    Values are unpivoted into (column, string) pairs, so one scan and one shuffle of narrow rows
    cover all columns. Multiple `count_distinct` calls would shuffle a full-width row per value.
    """
    column_names = lake.schema.names
    data_types = [field.dataType.simpleString() for field in lake.schema]
    unpivoted = F.posexplode(
        F.array(*[F.col(name).cast("string") for name in column_names])
    )
    counts = (
        lake.read()
        .select(unpivoted.alias("id", "cell"))
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("cell").isNull()).alias("null_count"),
            F.count_distinct("cell").alias("distinct_count"),
        )
    )
    index = F.col("id").cast("int")
    return (
        lake.spark.range(len(column_names), numPartitions=1)
        .join(counts, "id", "left")
        .fillna(0)
        .select(
            F.get(F.lit(column_names), index).alias("column_name"),
            (index + 1).alias("column_position"),
            F.get(F.lit(data_types), index).alias("data_type"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows, sorted by all columns left to right for determinism."""
    return df.orderBy(*df.columns).limit(num_rows)


def export_preview(lake: Lake, folder: str, num_rows: int = 50) -> DataFrame:
    """Write the lake's first rows to `folder` as one CSV file with a header, and return them."""
    preview = get_first_rows(
        materialize(get_first_rows(lake.read(), num_rows)), num_rows
    )
    string_df = preview.select(
        *[F.col(name).cast("string") for name in preview.columns]
    )
    string_df.write.mode("overwrite").options(**DIALECT).csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return preview
