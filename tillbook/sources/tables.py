"""Parquet source tables, each stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schema

TABLE_SCHEMAS = {
    "raw_transactions": schema.ORDER_SCHEMA,
    "restated_orders": schema.ORDER_SCHEMA,
    "daily_orders": schema.ARRIVAL_SCHEMA,
    "order_updates": schema.UPDATE_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "customer_accounts": schema.ACCOUNT_SCHEMA,
    "product_catalog": schema.CATALOG_ENTRY_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
