"""Limit partition sizes for operations that use far more memory than their input size suggests."""

import math

from pyspark.sql import DataFrame


def repartition_by_row_count(
    df: DataFrame, key: str, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition `df` by `key`, sized for processing up to `row_count` input or derived rows.

    The partition count scales with the row count to keep task size bounded. By default, Spark sizes
    tasks by shuffle bytes and never exceeds the session's shuffle partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / rows_per_task)), key)
