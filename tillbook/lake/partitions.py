"""Partition layouts and helpers. A partition is represented as a tuple of its column values."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

Partition = tuple

BY_CATEGORY = ("category",)
BY_MONTH = ("order_month",)
BY_DATE = ("order_date",)
BY_DATE_AND_CATEGORY = ("order_date", "category")


def get_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in `df`."""
    return {tuple(row) for row in df.select(*columns).distinct().collect()}


def in_partitions(columns: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Build a null-safe predicate matching `partitions` that Spark can use for partition pruning.

    The predicate is a single SQL string, which is much faster to build than one Column per value
    for thousands of partitions. Values are hex-encoded so that they cannot be interpreted as SQL.
    """

    def to_string_array(exprs: Iterable[str]) -> str:
        return f"array({', '.join(f'string({expr})' for expr in exprs)})"

    def to_sql_literal(value: object) -> str:
        return "NULL" if value is None else f"X'{str(value).encode().hex()}'"

    in_list = ", ".join(
        to_string_array(map(to_sql_literal, partition)) for partition in partitions
    )
    return (
        F.expr(f"{to_string_array(columns)} IN ({in_list})")
        if in_list
        else F.lit(False)
    )


def filter_by_files(df: DataFrame, files: Iterable[str]) -> DataFrame:
    """Filter a DataFrame from `Lake.read_with_files` to `files`, without opening any others."""
    return df.filter(in_partitions(["file"], [(file,) for file in files])).drop("file")


def get_source_files(df: DataFrame) -> set[str]:
    """Return the distinct source files of a DataFrame from `Lake.read_with_files`."""
    return {file for (file,) in get_partitions(df, ["file"])}


@dataclass(frozen=True)
class PartitionKey:
    """Encodes partition values so that an `Observation` can collect them during a write.

    Observed dates are converted through the legacy Julian/Gregorian calendar, which skips ten days
    and would map them to the wrong partition. Dates are therefore encoded as days since the epoch.
    """

    schema: StructType

    @classmethod
    def of(cls, schema: StructType, columns: Sequence[str]) -> "PartitionKey":
        """Build a partition key from the given `columns` of `schema`."""
        return cls(StructType([schema[name] for name in columns]))

    def encoded(self) -> Column:
        """Return a struct of the encoded partition values for use in an `Observation`."""
        exprs = [
            f"unix_date({field.name})" if field.dataType == DateType() else field.name
            for field in self.schema
        ]
        return F.expr(f"struct({', '.join(exprs)})")

    def decoded(self, observed_keys: Iterable[Row]) -> set[Partition]:
        """Decode observed values of `encoded` into partition tuples."""
        return {tuple(self.schema.fromInternal(tuple(key))) for key in observed_keys}
