"""Streaming file sources with a bounded micro-batch size."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

MAX_BATCH_BYTES_SETTING = "spark.tillbook.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = str(8 << 30)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that splits a backlog of files into micro-batches, oldest first.

    Each batch is limited by `spark.tillbook.maxBatchBytes` but always contains at least one file.
    """
    max_batch_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, _DEFAULT_MAX_BATCH_BYTES)
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
