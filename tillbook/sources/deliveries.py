"""Split feeds into daily batches by `received_at`. A delivery is one day's rows."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.timestamps import hours_interval, start_of_day


def list_delivery_dates(*feeds: DataFrame) -> list[date]:
    """Return the distinct delivery dates across all feeds, oldest first."""
    date_dfs = [feed.select(F.col("received_at").cast("date")) for feed in feeds]
    return sorted(
        day for (day,) in reduce(DataFrame.union, date_dfs).distinct().collect()
    )


def filter_by_delivery_date(
    feed: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return the rows received on `start_date`, or from then through `end_date` inclusive."""
    received_at = F.col("received_at")
    end_exclusive = start_of_day(end_date or start_date) + hours_interval(24)
    return feed.filter(
        (received_at >= start_of_day(start_date)) & (received_at < end_exclusive)
    )


def split_delivery_dates(max_ranges: int, *feeds: DataFrame) -> list[tuple[date, date]]:
    """Split delivery dates into at most `max_ranges` consecutive, inclusive (start, end) ranges."""
    days = list_delivery_dates(*feeds)
    bounds = [len(days) * index // max_ranges for index in range(max_ranges + 1)]
    return [
        (days[start], days[end - 1])
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]
