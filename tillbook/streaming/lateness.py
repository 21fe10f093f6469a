"""Allowed lateness and watermarking for event-time windows over orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.timestamps import hours_interval, to_instant

ALLOWED_LATENESS_HOURS = 24


def is_within_allowed_lateness() -> Column:
    """Return whether an order has a timestamp and was received within the allowed lateness."""
    cutoff = F.col("received_at") - hours_interval(ALLOWED_LATENESS_HOURS)
    return F.col("order_timestamp").isNotNull() & (F.col("order_timestamp") >= cutoff)


def with_event_time(arrivals: DataFrame) -> DataFrame:
    """Filter to on-time arrivals and add the order timestamp as event-time column `placed_at`.

    The watermark is based on `received_at`. Order timestamps come from the producers' clocks, so
    one far-future value would advance the watermark past all subsequent orders. On-time orders
    never fall behind the `received_at` watermark, so windows close without dropping any rows.
    """
    delay = f"{ALLOWED_LATENESS_HOURS} hours 1 second"
    watermarked = (
        arrivals.filter(is_within_allowed_lateness())
        .withColumn("receipt", to_instant(F.col("received_at")))
        .withWatermark("receipt", delay)
    )
    # Spark identifies the event-time column by its metadata, so copying it transfers the watermark.
    watermark_metadata = watermarked.schema["receipt"].metadata
    placed_at = to_instant(F.col("order_timestamp")).alias(
        "placed_at", metadata=watermark_metadata
    )
    return watermarked.select(*arrivals.columns, placed_at)
