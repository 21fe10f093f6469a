"""Test permissive and strict parsing of real CSV files. The malformed lines are synthetic."""

from datetime import datetime

import pytest

from tests.rows import values
from tillbook.lake.landing import land_lines, land_orders, replay_quarantine
from tillbook.schema import EXPORT_LINE_SCHEMA, ORDER_SCHEMA, ORDER_COLUMNS
from tillbook.sources.tables import read_table

VALID_LINE = (
    'o1,c1,"Bo ""B"", Jr", Oak ,Books,"",2.5,2,0,Card,COMPLETED,2025-01-02 03:04:05'
)
VALID_ORDER = (
    "o1",
    "c1",
    'Bo "B", Jr',
    " Oak ",
    "Books",
    None,
    2.5,
    2,
    0,
    "Card",
    "COMPLETED",
)
VALID_ORDER += (datetime(2025, 1, 2, 3, 4, 5),)


def test_union_of_accepted_and_quarantined_orders_equals_input(
    spark, awkward_data, tmp_path
):
    raw_df = read_table(spark, awkward_data, "raw_transactions")
    result = land_orders(raw_df, str(tmp_path))
    assert result.accepted_rows == result.accepted.count() > 0
    assert values(
        result.accepted.union(result.quarantined.select(*ORDER_COLUMNS))
    ) == values(raw_df)


def create_export_lines_df(spark, *files):
    rows = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)
