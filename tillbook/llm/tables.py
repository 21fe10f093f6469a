"""Access to corpus tables, stored as `<name>.parquet` in a data directory, and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))


def fold_index() -> Column:
    """Assign each row a fold from 0 to 4 by hashing its `doc_id`, for holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS
