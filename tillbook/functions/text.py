"""String column helpers. Whitespace, case and Unicode form are never normalized."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(column: str) -> Column:
    """Return whether the string is null or empty."""
    return F.expr(f"{column} IS NULL OR {column} = ''")


def fill_blank(column: str, replacement: str | None) -> Column:
    """Replace null or empty strings with `replacement`."""
    return F.when(F.expr(f"{column} != ''"), F.col(column)).otherwise(replacement)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
