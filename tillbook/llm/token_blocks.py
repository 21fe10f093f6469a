"""Pack documents into blocks of dictionary-encoded tokens, a compact language model input."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillbook.llm.words import (
    WHITESPACE_TRANSLATION,
    find_run_bounds,
    split_batches,
    split_words,
)

_END_MARKER = np.uint64(0)


@dataclass(frozen=True)
class TokenBlock:
    """A block of complete documents, each as whitespace-delimited words followed by an end token.

    `documents` holds their `doc_id`, `is_training` and `n_tokens`. `words` holds the 64-bit hashes
    of the block's distinct tokens, and `tokens` holds each token's index into `words`.
    """

    documents: pa.Table
    words: np.ndarray
    tokens: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        """The token preceding each token, or the end token at the start of a document."""
        return np.roll(self.tokens, 1)

    @property
    def is_training(self) -> np.ndarray:
        """Boolean mask of the tokens that belong to training documents."""
        flags = self.documents["is_training"].to_numpy()
        return np.repeat(flags, self.documents["n_tokens"].to_numpy())

    def sum_per_document(self, per_token: np.ndarray) -> np.ndarray:
        """Sum per-token values within each document."""
        lengths = self.documents["n_tokens"].to_numpy()
        return np.add.reduceat(per_token, np.cumsum(lengths) - lengths)

    def to_bytes(self) -> np.ndarray:
        """Serialise and compress the block, byte-shuffling the tokens to improve compression."""
        byte_planes = self.tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy()
        payload = pickle.dumps((self.documents, self.words, byte_planes))
        return np.frombuffer(zstandard.compress(payload, 1), np.uint8)

    @classmethod
    def from_bytes(cls, data: np.ndarray) -> "TokenBlock":
        """Deserialise a block produced by `to_bytes`."""
        documents, words, byte_planes = pickle.loads(zstandard.decompress(data))
        return cls(documents, words, byte_planes.T.copy().view("<i4").ravel())


def iter_token_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[TokenBlock]:
    """Yield blocks of about `block_tokens` tokens from (`doc_id`, `is_training`, `text`) rows."""
    documents, hashes = [], []
    for batch in split_batches(batches):
        words = split_words(batch["text"], WHITESPACE_TRANSLATION)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_MARKER))
        metadata = batch.drop_columns("text").take(np.arange(len(batch)))
        documents.append(
            metadata.append_column("n_tokens", pa.array(words.per_text + 1))
        )
        if sum(map(len, hashes)) >= block_tokens:
            yield TokenBlock(
                pa.Table.from_batches(documents), *number(np.concatenate(hashes))
            )
            documents, hashes = [], []
    if documents:
        yield TokenBlock(
            pa.Table.from_batches(documents), *number(np.concatenate(hashes))
        )


def number(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode 64-bit hashes, returning the sorted distinct values and inverse indices.

    Sorting plain integers is several times faster than argsort, so each hash's position is packed
    into its low bits. This can leave a few hashes out of order, which a merge sort then corrects.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    packed_keys.sort()
    order = (packed_keys & position_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    bounds = find_run_bounds(sorted_hashes)
    indices = np.empty(len(hashes), np.int32)
    indices[order] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return sorted_hashes[bounds[:-1]], indices
