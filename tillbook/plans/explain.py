"""Inspect a query's plan and estimated size without executing it."""

import re

from pyspark.sql import DataFrame

_EXPLAIN_COMMANDS = {
    "simple": "EXPLAIN",
    "formatted": "EXPLAIN FORMATTED",
    "extended": "EXPLAIN EXTENDED",
    "cost": "EXPLAIN COST",
}


def describe_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan for `df` as text, without executing it."""
    if mode not in _EXPLAIN_COMMANDS:
        raise ValueError(
            f"mode must be one of {', '.join(_EXPLAIN_COMMANDS)}, not {mode!r}"
        )
    command = _EXPLAIN_COMMANDS[mode] + " SELECT * FROM {rows}"
    return df.sparkSession.sql(command, rows=df).first().plan


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast `df` in a join, without executing the query."""
    size_estimate = describe_plan(df, "cost").partition("sizeInBytes=")[2]
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return _parse_byte_size(size_estimate) <= _parse_byte_size(threshold)


def _parse_byte_size(text: str) -> float:
    """Parse the leading size in `text`, such as `1.5 KiB`, `10m` or `-1`, into bytes."""
    number, unit = re.match(
        r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)", text.lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)
