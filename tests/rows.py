"""Helpers for building small test inputs. All test names, places and orders are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from tillbook.operators.cleaning import clean_orders
from tillbook.schema import ORDER_SCHEMA
from tillbook.sources.tables import TABLE_SCHEMAS

_PARSERS = {DecimalType: Decimal, TimestampNTZType: datetime.fromisoformat}


def make_order(order_id="o1", **overrides) -> dict:
    """Build a completed order worth 10.00, with overrides. Amounts and times may be strings."""
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "customer_name": "Ada",
        "city": "Northam",
        "category": "Books",
        "product_name": "Atlas",
        "unit_price": "10",
        "quantity": 1,
        "discount_percent": "0",
        "payment_method": "Card",
        "order_status": "COMPLETED",
        "order_timestamp": "2025-01-01 10:00",
        **overrides,
    }


def make_arrival(arrival_id: int, received_at: str, order_id="o1", **overrides) -> dict:
    """Build an order arrival record. `order_timestamp` defaults to `received_at`."""
    order = make_order(order_id, **{"order_timestamp": received_at, **overrides})
    return {"arrival_id": arrival_id, "received_at": received_at, **order}


def update(update_id: int, updated_at: str, order_id="o1", **overrides) -> dict:
    """Build an order update record. `received_at` defaults to `updated_at`."""
    metadata = {
        "update_id": update_id,
        "updated_at": updated_at,
        "received_at": updated_at,
    }
    return {**metadata, **make_order(order_id, **overrides)}


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_cleaned_df(
    spark: SparkSession, rows: list[dict], schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Create a DataFrame of cleaned orders from `rows`."""
    return clean_orders(create_df(spark, rows, schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` as Parquet. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(folder: str | Path) -> set[Path]:
    """Return all Parquet files under `folder`, recursively."""
    return set(Path(folder).rglob("*.parquet"))


def file_versions(folder: str | Path) -> set[tuple[Path, int]]:
    """Return each Parquet file with its modification time, to detect overwrites."""
    return {(file, file.stat().st_mtime_ns) for file in data_files(folder)}


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    def parse_value(value, data_type):
        parser = _PARSERS.get(type(data_type))
        return parser(value) if parser and isinstance(value, str) else value

    columns = {
        c.name: [parse_value(row.get(c.name), c.dataType) for row in rows]
        for c in schema
    }
    return pa.table(columns, to_arrow_schema(schema))
