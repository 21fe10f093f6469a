"""Shuffle billions of small records as packed arrays, with one Spark row per sender and receiver.

With one row per token, row overhead would dominate runtime and disk usage. Spark still partitions,
shuffles and stores the packets. Each step's output is written as Parquet to shared storage, so
losing an executor only requires rerunning its own tasks.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.words import to_binary_array, find_run_bounds, concat_text_bytes
from tillbook.plans.scratch import create_scratch_folder
from tillbook.sources.storage import OwnFolder

_STORED_PACKET_SCHEMA = "receiver long, sender long, body binary"
PACKET_SCHEMA = f"{_STORED_PACKET_SCHEMA}, kind string, amount double"


@dataclass(frozen=True)
class PacketType:
    """A named packet type whose payload is an array with dtype `record`."""

    name: str
    record: DTypeLike

    def records(self, *fields: np.ndarray) -> np.ndarray:
        """Build a record array of this type from one array per field."""
        return np.rec.fromarrays(fields, self.record)

    def send(
        self, sender: int, receivers: np.ndarray | int, records: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize `records` into one packet per receiver, preserving order within each."""
        records = np.asarray(records, self.record)
        if np.isscalar(receivers):
            return self.keep(receivers, np.full(len(records), sender), records)
        order = _argsort_by_receiver(receivers)
        receivers = receivers[order]
        bounds = find_run_bounds(receivers)
        payloads = _serialize_slices(take_records(records, order), bounds)
        return _build_packet_batch(self.name, sender, receivers[bounds[:-1]], payloads)

    def keep(
        self, receiver: int, senders: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Build one packet per sender for a single receiver. `senders` must be sorted ascending."""
        bounds = find_run_bounds(senders)
        payloads = _serialize_slices(np.ascontiguousarray(records, self.record), bounds)
        return _build_packet_batch(self.name, senders[bounds[:-1]], receiver, payloads)

    def read(self, packets: pa.Table) -> np.ndarray:
        """Deserialize the records of this type from a receiver's `packets`, ordered by sender."""
        data, _ = concat_text_bytes(
            packets["body"].take(self._rows(packets)).combine_chunks()
        )
        return np.frombuffer(data, self.record)

    def senders(self, packets: pa.Table) -> np.ndarray:
        """Return the sender of each record returned by `read`."""
        rows = self._rows(packets)
        counts = (
            pc.binary_length(packets["body"]).to_numpy()
            // np.dtype(self.record).itemsize
        )
        return np.repeat(packets["sender"].to_numpy()[rows], counts[rows])

    def answers(self, packets: pa.Table, request_receivers: np.ndarray) -> np.ndarray:
        """Return response records in request order, given the receiver of each request."""
        indices = np.empty(len(request_receivers), np.int64)
        indices[_argsort_by_receiver(request_receivers)] = np.arange(
            len(request_receivers)
        )
        return take_records(self.read(packets), indices)

    def _rows(self, packets: pa.Table) -> np.ndarray:
        rows = np.flatnonzero(pc.equal(packets["kind"], self.name))
        return rows[np.argsort(packets["sender"].to_numpy()[rows])]


def take_records(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `records[indices]`, copying whole records instead of field by field."""
    return records.view(f"V{records.itemsize}").take(indices).view(records.dtype)


def make_counter_packet(name: str, amount: float) -> pa.RecordBatch:
    """Build a packet that increments a named counter aggregated by `PacketStore.add`."""
    return _build_packet_batch(name, 0, 0, pa.nulls(1, pa.binary()), float(amount))


def shuffle_and_apply(
    packets: DataFrame,
    handler: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType | str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle `packets` by receiver and apply `handler` to each group."""

    def process_group(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(handler(group["receiver"][0].as_py(), group))

    return packets.groupBy("receiver").applyInArrow(process_group, schema)


def map_packets(
    packets: DataFrame, handler: Callable[[int, pa.Table], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Like `shuffle_and_apply`, but without the shuffle. Requires one packet per receiver."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, receiver in enumerate(batch["receiver"].to_pylist()):
                yield from handler(receiver, pa.table(batch[row : row + 1]))

    return packets.mapInArrow(process_batches, PACKET_SCHEMA)


class PacketStore:
    """Scratch storage for a job's intermediate packets, partitioned by packet type."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = create_scratch_folder(spark, "packets")
        self._folders: dict[str, list[OwnFolder]] = defaultdict(list)

    def add(self, packets: DataFrame, counters: Sequence[str] = ()) -> dict[str, float]:
        """Write `packets` to scratch storage and return the totals of the named `counters`."""
        observation = Observation()
        kind, amount = F.col("kind"), F.col("amount")
        sums = [F.sum(F.when(kind == name, amount)).alias(name) for name in counters]
        folder = self._root.new_child("step").child("packets")
        (
            (packets.observe(observation, *sums) if sums else packets)
            .filter("body IS NOT NULL")
            .drop("amount")
            .write.partitionBy("kind")
            # Rows can be large, so the writer must check its buffer size after every row.
            .option("parquet.page.size.row.check.min", 1)
            .option("parquet.enable.dictionary", False)
            .option("parquet.compression.codec.zstd.level", 1)
            .parquet(folder.path, compression="zstd")
        )
        for name in folder.names():
            self._folders[name.removeprefix("kind=")].append(folder.child(name))
        return {name: observation.get[name] or 0.0 for name in counters}

    def get(self, *packet_types: PacketType) -> DataFrame:
        """Read all stored packets of the given types."""
        tables = (
            self._spark.read.schema(_STORED_PACKET_SCHEMA)
            .parquet(*(folder.path for folder in self._folders[packet_type.name]))
            .withColumns(
                {"kind": F.lit(packet_type.name), "amount": F.lit(None).cast("double")}
            )
            for packet_type in packet_types
        )
        return functools.reduce(DataFrame.unionByName, tables)

    def discard(self, *packet_types: PacketType) -> None:
        """Delete stored packets of the given types to free disk space."""
        for packet_type in packet_types:
            for folder in self._folders.pop(packet_type.name, ()):
                folder.remove()


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Downcasting enables radix sort, which is several times faster."""
    downcast = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    return np.argsort(downcast, kind="stable")


def _serialize_slices(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(records.view(np.uint8), bounds * records.itemsize).cast(
        pa.binary()
    )


def _build_packet_batch(
    kind: str,
    senders: ArrayLike,
    receivers: ArrayLike,
    payloads: pa.Array,
    amount: float | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "receiver": np.full(len(payloads), receivers, np.int64),
            "sender": np.full(len(payloads), senders, np.int64),
            "body": payloads,
            "kind": pa.repeat(kind, len(payloads)),
            "amount": pa.repeat(pa.scalar(amount, pa.float64()), len(payloads)),
        }
    )
