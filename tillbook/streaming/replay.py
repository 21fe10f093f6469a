"""Replay historical data through a streaming job for backfills or testing.

The data is written to the job's input directory in chunks. The job restarts from its checkpoint
for each chunk, just as it would when run by a scheduler.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.csv_exports import stream_exports
from tillbook.sources.deliveries import filter_by_delivery_date, split_delivery_dates
from tillbook.sources.inboxes import create_stream_reader
from tillbook.sources.line_archive import unpack_exports
from tillbook.sources.storage import Folder
from tillbook.streaming.job import StreamJob


def replay_feeds(
    job: StreamJob,
    feeds: Sequence[DataFrame],
    input_dir: str,
    num_chunks: int = 2,
    between_chunks: Callable[[date], object] = lambda end_date: None,
) -> None:
    """Replay `feeds` through `job` in `received_at` order, split into chunks of whole days.

    `between_chunks` is called with the last date replayed so far, while the job is stopped.
    """

    def stage_chunk(chunk: Sequence[DataFrame]) -> Iterator[DataFrame]:
        for feed_index, df in enumerate(chunk):
            feed_dir = f"{input_dir}/feed-{feed_index}"
            _write_files_in_arrival_order(df, Folder(job.spark, feed_dir))
            yield create_stream_reader(job.spark).schema(df.schema).parquet(feed_dir)

    date_ranges = split_delivery_dates(num_chunks, *feeds)
    *earlier_chunks, last_chunk = [
        [filter_by_delivery_date(feed, *date_range) for feed in feeds]
        for date_range in date_ranges
    ] or [feeds]
    for chunk, (_, end_date) in zip(earlier_chunks, date_ranges):
        job.catch_up(*stage_chunk(chunk))
        between_chunks(end_date)
    job.finish(*stage_chunk(last_chunk))


def replay_exports(
    job: StreamJob, lines: DataFrame, input_dir: str, num_chunks: int = 2
) -> None:
    """Replay archived export lines through `job` in order, split into chunks of whole CSV files."""
    min_id, max_id = lines.agg(F.min("file_id"), F.max("file_id")).fillna(0).first()
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_chunks for i in range(num_chunks + 1)
    ]
    for start, end in pairwise(bounds):
        unpack_exports(
            lines.filter(f"file_id >= {start} AND file_id < {end}"), input_dir
        )
        job.catch_up(stream_exports(job.spark, input_dir))


def _write_files_in_arrival_order(df: DataFrame, input_dir: Folder) -> None:
    """Append files whose modification times follow `received_at` order, as in a live feed."""
    existing_files = set(input_dir.names())
    df.repartitionByRange("received_at").write.mode("append").parquet(input_dir.path)
    new_files = [name for name in input_dir.names() if name not in existing_files]
    for mtime_millis, name in enumerate(
        new_files, int(time.time() * 1000) - len(new_files)
    ):
        input_dir.set_modified(name, mtime_millis)
