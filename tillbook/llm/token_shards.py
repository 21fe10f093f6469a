"""Store token ids in compressed binary shards with random access to individual documents.

A token shard directory contains:

- `shards/*.zst`, in the Zstandard seekable format, with one frame of little-endian ids per
  document;
- `index/`, a Parquet table that maps each document to its shard and frame;
- `format.json`, which records the id width. It is written last and serves as the success marker.

Each task attempt writes its own files, and only those from the attempt that Spark commits are
indexed. A failed or duplicate task can therefore leave orphan files, but never incorrect data.
"""

import itertools
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.seekable import SeekableReader, SeekableWriter
from tillbook.llm.tokenizer import SharedTokenizer
from tillbook.llm.words import find_run_bounds, split_batches
from tillbook.llm.workers import resolve_file_system, ship_package
from tillbook.plans.joins import broadcast_if_small, join_groups
from tillbook.plans.scratch import materialize_with_metrics, shuffle_cleanup
from tillbook.sources.storage import Folder

_FORMAT_FILE = "format.json"
_MAX_TOKENS_PER_READ = 2 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
    level: int = 3,
) -> "TokenShards":
    """Tokenize `docs` and write them in ascending `doc_id` order to new token shards at `path`.

    Token ids match the `tokenizers` library for the file at `tokenizer_path`, without added special
    tokens, and are followed by `end_id`. They are stored as uint16 if all ids fit, otherwise as
    uint32. The writer rolls over to a new shard after the document that brings the uncompressed
    size to at least `shard_bytes`. `level` is the compression level.

    Null or empty text is stored as just the end id, and long text is stored in full in one frame.
    Every row is written: null ids sort first, and ties between duplicate ids are broken by a hash
    of the text. Other columns are ignored. Empty input produces a valid directory with no shards.
    Raises `FileExistsError` if the directory is not empty.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.child("shards").create()
    tokenizer = SharedTokenizer.read(spark, tokenizer_path)
    id_type = "<u2" if max(tokenizer.load().largest_id, end_id) < 1 << 16 else "<u4"
    writer = _ShardWriter(
        f"{folder.uri}/shards", tokenizer, end_id, id_type, shard_bytes, level
    )

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sorted_texts = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    schema = texts.select("doc_id").schema.toNullable()
    schema = schema.add("shard", "string").add("frame", "long").add("n_tokens", "long")
    with shuffle_cleanup(spark):
        sorted_texts.mapInArrow(writer.write, schema).write.parquet(f"{path}/index")
    folder.write_json(_FORMAT_FILE, {"id_type": id_type, "end_id": end_id})
    return TokenShards(spark, path)


class TokenShards:
    """Provides read access to a fully written token shard directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        if not self._folder.has(_FORMAT_FILE):
            raise FileNotFoundError(f"{path} holds no finished token shards")
        ship_package(spark)
        self._id_type = np.dtype(self._folder.read_json(_FORMAT_FILE)["id_type"])
        self._index = spark.read.parquet(f"{path}/index")

    def index(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens`, `file` and `frame` without opening any shard."""
        window = Window.partitionBy("shard").orderBy("frame")
        start = (
            F.col("tokens_before") + F.sum("n_tokens").over(window) - F.col("n_tokens")
        )
        file_uri = F.concat(F.lit(f"{self._folder.uri}/shards/"), "shard")
        return self._index.join(self.shards(), "shard").select(
            "doc_id", start.alias("start"), "n_tokens", file_uri.alias("file"), "frame"
        )

    def shards(self) -> DataFrame:
        """Return each `shard` with its ordinal `shard_no`, `tokens` and `tokens_before` offset."""
        window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
        return (
            self._index.groupBy("shard")
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("shard_no", F.row_number().over(window) - 1)
            .withColumn("tokens_before", F.sum("tokens").over(window) - F.col("tokens"))
        )

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Read the documents whose `doc_id` is in `wanted`, or all documents if it is None.

        Each row has the document's global token offset (`start`), `n_tokens`, and `ids` as
        little-endian unsigned 32-bit integers. Only the matching frames are read and decompressed.
        A checksum mismatch fails the job; unknown document ids produce no rows.
        """
        frames = self._index
        if wanted is not None:
            frames = join_groups(
                frames, wanted.select("doc_id"), ["doc_id"], "left_semi"
            )
        shards, metrics = materialize_with_metrics(self.shards(), count=F.count("*"))
        frames_by_shard = (
            frames.join(broadcast_if_small(shards, metrics["count"]), "shard")
            .repartitionById(max(metrics["count"], 1), "shard_no")
            .sortWithinPartitions("shard_no", "frame")
        )
        schema = frames.select("doc_id").schema
        schema = (
            schema.add("start", "long").add("n_tokens", "long").add("ids", "binary")
        )
        reader = _ShardReader(f"{self._folder.uri}/shards", self._id_type)
        return frames_by_shard.mapInArrow(reader.read, schema)


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    tokenizer: SharedTokenizer
    end_id: int
    id_type: str
    shard_bytes: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one partition's documents to shards and yield their index rows."""
        end_marker = np.array([self.end_id], self.id_type).tobytes()
        new_shards = self._new_shards()
        name = None
        shard = None
        for batch in split_batches(batches):
            ids, bounds = self.tokenizer.load().encode(batch["text"])
            shard_names, frames = [], []
            for document in np.split(ids.astype(self.id_type), bounds[1:-1]):
                if shard is None:
                    name, shard = next(new_shards)
                shard_names.append(name)
                frames.append(shard.frames)
                shard.add(document.tobytes() + end_marker)
                if shard.content_bytes >= self.shard_bytes:
                    shard.close()
                    shard = None
            columns = {
                "shard": shard_names,
                "frame": frames,
                "n_tokens": np.diff(bounds) + 1,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
        if shard is not None:
            shard.close()

    def _new_shards(self) -> Iterator[tuple[str, SeekableWriter]]:
        """Open new shard files on demand, with names that sort in document order."""
        fs, folder = resolve_file_system(self.uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_index in itertools.count():
            name = f"{partition_id:08}-{file_index:06}-{attempt_id}.zst"
            stream = fs.open_output_stream(
                f"{folder}/{name}", None, buffer_size=1 << 20
            )
            yield name, SeekableWriter(stream, self.level)


@dataclass(frozen=True)
class _ShardReader:
    uri: str
    id_type: np.dtype

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the frames referenced by the index rows, opening each shard once."""
        fs, folder = resolve_file_system(self.uri)
        by_shard = itertools.groupby(
            _split_index_batches(batches), lambda batch: batch["shard"][0].as_py()
        )
        for name, shard_batches in by_shard:
            with fs.open_input_file(f"{folder}/{name}") as file:
                shard = SeekableReader(file, name)
                yield from (self._documents(shard, batch) for batch in shard_batches)

    def _documents(
        self, shard: SeekableReader, index_batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        frames = index_batch["frame"].to_pylist()
        ids = [np.frombuffer(shard.read(frame), self.id_type) for frame in frames]
        starts = (
            np.array([shard.content_start(frame) for frame in frames])
            // self.id_type.itemsize
        )
        return pa.record_batch(
            {
                "doc_id": index_batch["doc_id"],
                "start": index_batch["tokens_before"].to_numpy() + starts,
                "n_tokens": [len(document) for document in ids],
                "ids": [document.astype("<u4").tobytes() for document in ids],
            }
        )


def _split_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split index batches at shard boundaries and roughly every `_MAX_TOKENS_PER_READ` tokens."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_tokens"].to_numpy()) // _MAX_TOKENS_PER_READ
        for start, end in itertools.pairwise(
            find_run_bounds(chunk_ids + batch["shard_no"].to_numpy())
        ):
            yield batch[start:end]
