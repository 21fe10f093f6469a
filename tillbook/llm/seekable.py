"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any zstd tool can still decompress the entire file.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER = struct.Struct("<II")
_TABLE_ENTRY = struct.Struct("<III")
_TABLE_FOOTER = struct.Struct("<IBI")


class CorruptShardError(OSError):
    """Raised when a shard has a corrupt frame or a missing or invalid seek table."""


class SeekableWriter:
    """Writes compressed frames to a stream and appends the seek table on close."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.frames = 0
        self.content_bytes = 0

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as the next frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))
        self.frames += 1
        self.content_bytes += len(content)

    def close(self) -> None:
        """Write the seek table and close the stream."""
        table = self._entries + _TABLE_FOOTER.pack(
            self.frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)
        self._stream.close()


class SeekableReader:
    """Provides random access to a file, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_table().astype(np.int64)
        self._starts = np.cumsum(self._entries[:, :2], axis=0) - self._entries[:, :2]

    def content_start(self, frame: int) -> int:
        """Return the frame's byte offset in the decompressed content."""
        return int(self._starts[frame, 1])

    def read(self, frame: int) -> bytes:
        """Return one frame's decompressed content after validating its size and checksum."""
        compressed_size, size, checksum = self._entries[frame].tolist()
        compressed = self._file.read_at(compressed_size, int(self._starts[frame, 0]))
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame} of {self._name} is unreadable"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptShardError(f"frame {frame} of {self._name} fails its checksum")
        return content

    def _read_table(self) -> np.ndarray:
        footer_start = self._file.size() - _TABLE_FOOTER.size
        if footer_start >= 0:
            footer = self._file.read_at(_TABLE_FOOTER.size, footer_start)
            n_frames, flags, magic = _TABLE_FOOTER.unpack(footer)
            size = n_frames * _TABLE_ENTRY.size
            if (flags, magic) == (
                _HAS_CHECKSUMS,
                _SEEKABLE_MAGIC,
            ) and size <= footer_start:
                entries = self._file.read_at(size, footer_start - size)
                return np.frombuffer(entries, "<u4").reshape(n_frames, 3)
        raise CorruptShardError(f"{self._name} does not end in a seek table")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
