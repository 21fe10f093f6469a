"""Exact deduplication that shuffles short fingerprints, and full text only for likely duplicates.

Implements the Golomb-coded fingerprint exchange of Sanders, Schlag and Müller (2013):

1. Each partition splits its documents into chunks. It sorts each chunk's distinct fingerprints and
   sends each range, Golomb-coded, to the task that owns that range.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
3. Each partition is read again, without a shuffle, and loads its bitmaps from the shared folder.
   A text is unique if its fingerprint occurs once in its chunk and its bit is unset. All other
   texts are duplicate candidates.
4. The candidates are shuffled and grouped by their full bytes to eliminate false positives.

Bitmaps are keyed by a digest of the chunk's fingerprints (the `run` column). If the second pass
chunks the rows differently, the lookup misses and every text in that chunk becomes a candidate.
This is slower but still exact.
"""

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import golomb
from tillbook.llm.words import find_run_bounds, split_batches, concat_text_bytes
from tillbook.llm.workers import resolve_file_system, ship_package
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, shuffle_cleanup, create_scratch_folder

_RUN_BYTES = 64 << 20
_FINGERPRINTS_PER_PARTITION = 2_000_000
_WHITESPACE_TO_SPACES = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return one row per document, identifying the document to keep from its duplicate group.

    Texts are compared byte for byte after collapsing consecutive ASCII whitespace to one space.
    The output columns are `doc_id`, `keep_id` (the smallest id in the group), `group_size`, `kept`
    and `text_sha256` (the hash of the normalised text). `false_positive_rate` is the approximate
    fraction of unique texts that are shuffled unnecessarily. It determines the fingerprint length
    and never affects the result.

    Null text is treated as empty, and long texts are compared in full. Exactly one row per group
    is kept, even if rows are identical; a null id is kept only if the group has no non-null id.
    Other columns are ignored, and empty input produces empty output. `docs` is read twice and must
    contain the same texts both times.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    num_docs = docs.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_owners = max(shuffle_partitions, num_docs // _FINGERPRINTS_PER_PARTITION)
    bitmap_dir = create_scratch_folder(spark, "bitmaps").child("answers")
    exchange = _FingerprintExchange(
        num_owners, int(num_docs / false_positive_rate / num_owners) + 1, bitmap_dir.uri
    )

    schema = texts.select("doc_id").schema.toNullable()
    schema = (
        schema.add("text_sha256", "string")
        .add("is_suspect", "boolean")
        .add("bytes", "binary")
    )
    with shuffle_cleanup(spark):
        (
            texts.mapInArrow(
                exchange.send, "owner long, sender long, run long, code binary"
            )
            .groupBy("owner")
            .applyInArrow(
                _build_duplicate_bitmaps,
                "owner long, sender long, run long, bitmap binary",
            )
            .repartition("sender")
            .write.partitionBy("sender")
            .parquet(bitmap_dir.path)
        )
        flagged_df = texts.mapInArrow(exchange.screen, schema)
        indexed_df = materialize(
            flagged_df.withColumn("row", F.monotonically_increasing_id())
        )
    return _verify(indexed_df.filter("is_suspect")).unionByName(
        indexed_df.filter("NOT is_suspect").selectExpr(
            "doc_id",
            "doc_id AS keep_id",
            "1L AS group_size",
            "true AS kept",
            "text_sha256",
        )
    )


def _verify(candidates: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping the candidates on their full bytes.

    Map-side aggregation means that a heavily duplicated text is shuffled only once per task.
    """
    groups = candidates.groupBy("text_sha256", "bytes").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return join_groups(
        candidates.drop("bytes"), groups.drop("bytes"), ["text_sha256"]
    ).selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row = first.row AS kept",
        "text_sha256",
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitioned fingerprint exchange. Owner `i` handles `[i * span, (i + 1) * span)`."""

    owners: int
    span: int
    answers_uri: str

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's Golomb-coded fingerprints, one message per chunk and owner."""
        sender = TaskContext.get().partitionId()
        for _, texts in _iter_normalised_chunks(batches):
            fingerprints = self._fingerprints(texts)
            owners, offsets = np.divmod(np.unique(fingerprints), self.span)
            bounds = find_run_bounds(owners)
            payloads = [
                golomb.encode(offsets[start:end]) for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    "owner": owners[bounds[:-1]],
                    "sender": [sender] * len(payloads),
                    "run": [_digest(fingerprints)] * len(payloads),
                    "code": payloads,
                }
            )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash a partition's documents and flag candidates, attaching text bytes only to those."""
        bitmaps_by_chunk = self._answers_to(TaskContext.get().partitionId())
        for ids, texts in _iter_normalised_chunks(batches):
            is_candidate = self._suspects(self._fingerprints(texts), bitmaps_by_chunk)
            candidates = [
                text if flagged else None for text, flagged in zip(texts, is_candidate)
            ]
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "is_suspect": is_candidate,
                    "bytes": pa.array(candidates, pa.binary()),
                }
            )

    def _fingerprints(self, texts: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts)
        )
        return (hashes % np.uint64(self.owners * self.span)).astype(np.int64)

    def _suspects(
        self, fingerprints: np.ndarray, bitmaps_by_chunk: dict[int, list[bytes]]
    ) -> np.ndarray:
        bitmaps = bitmaps_by_chunk.get(_digest(fingerprints))
        if not bitmaps:
            return np.ones(len(fingerprints), bool)
        distinct, inverse, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        counts_per_owner = np.diff(find_run_bounds(distinct // self.span))
        bits = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8), count=num_bits)
            for bitmap, num_bits in zip(bitmaps, counts_per_owner, strict=True)
        ]
        return (np.concatenate(bits) + counts > 1)[inverse]

    def _answers_to(self, sender: int) -> dict[int, list[bytes]]:
        """Load a partition's bitmaps, keyed by chunk digest and ordered by owner."""
        fs, folder = resolve_file_system(self.answers_uri)
        bitmaps = defaultdict(dict)
        for entry in fs.get_file_info(FileSelector(f"{folder}/sender={sender}", True)):
            if entry.extension == "parquet":
                with fs.open_input_file(entry.path) as file:
                    for row in pq.ParquetFile(file).read(use_threads=False).to_pylist():
                        bitmaps[row["run"]][row["owner"]] = row["bitmap"]
        return {
            digest: [by_owner[key] for key in sorted(by_owner)]
            for digest, by_owner in bitmaps.items()
        }


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build a bitmap per message, marking the fingerprints its owner received more than once."""
    decoded = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(offsets) for offsets in decoded])[:-1]
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    return messages.drop_columns("code").append_column("bitmap", bitmaps)


def _iter_normalised_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield document ids and normalised texts in chunks of about `_RUN_BYTES` to bound memory."""
    ids, texts, chunk_bytes = [], [], 0
    for batch in split_batches(batches):
        normalised = _normalise(batch["text"])
        ids.append(batch["doc_id"].take(np.arange(len(batch))))
        texts += normalised
        chunk_bytes += sum(len(text) + 64 for text in normalised)
        if chunk_bytes >= _RUN_BYTES:
            yield pa.concat_arrays(ids), texts
            ids, texts, chunk_bytes = [], [], 0
    if ids:
        yield pa.concat_arrays(ids), texts


def _normalise(texts: pa.Array) -> list[bytes]:
    raw, bounds = concat_text_bytes(texts)
    data = np.frombuffer(raw.translate(_WHITESPACE_TO_SPACES), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.setdiff1d(
        1 + np.flatnonzero(is_space[1:] & is_space[:-1]), bounds
    )
    normalised = np.delete(data, extra_spaces).tobytes()
    bounds = bounds - np.searchsorted(extra_spaces, bounds)
    return [normalised[start:end] for start, end in pairwise(bounds.tolist())]


def _digest(fingerprints: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(np.sort(fingerprints).tobytes()) >> 1
