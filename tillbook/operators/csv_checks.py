"""Strict validation of CSV exports. `lines` has columns `file_id`, `line_no` and `line_text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_cells import (
    CELL_FORMATS,
    header_cells,
    is_blank_line,
    is_malformed,
    parse_cell,
    repaired,
    split_cells,
)
from tillbook.schema import ORDER_COLUMNS


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns, ignoring case.

    The `verdict` is `match`, `reordered` or `different`. Cells are read by position, so any
    mismatch would silently load values into the wrong columns.
    """
    cells = F.col("cells")
    expected = F.lit(list(ORDER_COLUMNS))
    header_status = (
        F.when(cells == expected, "match")
        .when(F.sort_array(cells) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    unexpected = F.filter(cells, lambda cell: ~cell.isin(*ORDER_COLUMNS))
    return extract_file_headers(lines).select(
        "file_id",
        header_status.alias("verdict"),
        F.size(cells).alias("header_columns"),
        F.array_join(F.array_except(expected, cells), ",").alias("missing_columns"),
        F.array_join(unexpected, ",").alias("unexpected_columns"),
        "data_lines",
    )


def validate_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each non-blank data line into an order, or reject it with a `reason`.

    `headers` is the output of `extract_file_headers(lines)`. The reason is the first failed check:
    `header` for a header mismatch, `cell_count`, or the name of a column with a malformed cell.
    Rejected lines keep `line_text` and have null order columns; accepted lines are the reverse.
    A price or discount that overflows its column is accepted as null and flagged `is_oversized`.
    """
    is_header_valid = F.col("cells") == F.lit(list(ORDER_COLUMNS))
    files = headers.select("file_id", "header_no", is_header_valid.alias("is_sound"))
    non_blank_lines = lines.filter(~is_blank_line("line_text")).join(files, "file_id")
    cell_exprs = {
        name: F.get("cells", index) for index, name in enumerate(ORDER_COLUMNS)
    }
    return _parse_and_validate(
        non_blank_lines.filter("line_no > header_no"),
        cell_exprs,
        F.lit(len(cell_exprs)),
    )


def reprocess_rejected_lines(rejected: DataFrame, headers: DataFrame) -> DataFrame:
    """Retry lines rejected by `validate_lines`, mapping cells by header name and repairing them.

    A header is valid if it contains each order column exactly once. Order and extras are ignored.
    """

    def find_column_index(name: str) -> Column:
        appears_once = F.size(F.filter("cells", lambda cell: cell == name)) == 1
        return F.when(appears_once, F.array_position("cells", name) - 1).cast("int")

    files = headers.select(
        "file_id",
        F.size("cells").alias("width"),
        F.array(*map(find_column_index, ORDER_COLUMNS)).alias("places"),
    ).withColumn("is_sound", F.forall("places", F.isnotnull))
    cell_exprs = {
        name: repaired(name, F.get("cells", F.col("places")[index]))
        for index, name in enumerate(ORDER_COLUMNS)
    }
    lines = rejected.select("file_id", "line_no", "line_text")
    return _parse_and_validate(lines.join(files, "file_id"), cell_exprs, F.col("width"))


def _parse_and_validate(
    lines: DataFrame, cell_exprs: dict[str, Column], expected_cell_count: Column
) -> DataFrame:
    """Extract columns with `cell_exprs` and validate them. `is_sound` marks a valid file header."""
    reason = F.when(~F.col("is_sound"), "header").when(
        F.size("cells") != expected_cell_count, "cell_count"
    )
    for name in CELL_FORMATS:
        reason = reason.when(is_malformed(name, F.col(name)), name)
    parsed = {name: parse_cell(name, F.col(name)) for name in ORDER_COLUMNS}
    overflow_flags = F.array(
        *[(F.col(name) != "") & parsed[name].isNull() for name in CELL_FORMATS]
    )
    is_accepted = F.col("reason").isNull()
    return (
        lines.withColumn("cells", split_cells(F.col("line_text")))
        .withColumns(cell_exprs)
        .withColumn("reason", reason)
        .select(
            "file_id",
            "line_no",
            "reason",
            (is_accepted & F.array_contains(overflow_flags, True))
            .eqNullSafe(True)
            .alias("is_oversized"),
            F.when(~is_accepted, F.col("line_text")).alias("line_text"),
            *[F.when(is_accepted, value).alias(name) for name, value in parsed.items()],
        )
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line number, header cells and count of non-blank data lines."""
    header = F.min_by("line_text", "line_no")
    non_blank_count = F.count_if(~is_blank_line("line_text"))
    return lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        header_cells(header).alias("cells"),
        (non_blank_count - (~is_blank_line(header)).cast("long")).alias("data_lines"),
    )
