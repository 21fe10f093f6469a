"""Word splitting, as Spark expressions and as vectorized functions for use inside a task.

Two definitions are supported. *Plain words* are runs of ASCII letters, digits and any non-ASCII
characters. *Whitespace-delimited words* are separated by ASCII whitespace and include punctuation.
In both cases only A-Z is lowercased, and a null text has no words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Java regex matches an enumerated character class by table lookup, several times faster than ranges.
PLAIN_WORD_PATTERN = (
    "[^" + "".join(rf"\x{ord(character):02x}" for character in SEPARATORS) + "]+"
)

_CHUNK_BYTES = 2 << 20
_ROW_BYTES = 100


def _build_translation_table(separators: str) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps `separators` to spaces."""
    from_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        from_chars.encode(), string.ascii_lowercase.ljust(len(from_chars)).encode()
    )


PLAIN_TRANSLATION = _build_translation_table(SEPARATORS)
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Null becomes an empty string."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def plain_words(lowered: Column) -> Column:
    """Extract an array of plain words from the output of `lower_ascii`."""
    return F.regexp_extract_all(lowered, F.lit(PLAIN_WORD_PATTERN), 0)


def whitespace_word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in a text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text `i` spans `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, indices = self.distinct()
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(vocabulary))[indices]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split `texts` into words using `PLAIN_TRANSLATION` or `WHITESPACE_TRANSLATION`."""
    raw, offsets = concat_text_bytes(texts)
    data = np.frombuffer(raw.translate(translation_table), np.uint8)
    word_mask = data != ord(" ")
    return gather_words(data, offsets, word_mask, begins=~np.roll(word_mask, 1))


def gather_words(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    begins: np.ndarray,
) -> Words:
    """Split the bytes selected by `word_mask` into words at `begins` flags and text boundaries."""
    begins[text_offsets[text_offsets < len(data)]] = True
    begins &= word_mask
    word_bytes = data[word_mask]
    offsets = np.append(np.flatnonzero(begins[word_mask]), len(word_bytes))
    return Words(
        to_binary_array(word_bytes, offsets),
        np.searchsorted(np.flatnonzero(begins), text_offsets),
    )


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap `data` in a zero-copy Arrow binary array, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about 2 MB each, to keep intermediate arrays small."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    offsets = find_run_bounds((np.cumsum(sizes) - sizes) // _CHUNK_BYTES)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `iter_chunk_slices` to its `text` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
