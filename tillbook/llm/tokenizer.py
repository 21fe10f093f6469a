"""A wrapper around a `tokenizers` tokenizer that encodes each distinct pre-token only once.

A tokenizer splits text into pre-tokens and then encodes each one independently. This module
applies the splits that can be determined from ASCII bytes alone, vectorized over megabytes of
text. Splits that depend on Unicode tables or special tokens are left to the library, so the token
IDs always match its output exactly. Unrecognized tokenizer types receive unsplit texts.
"""

import json
import os
import string
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillbook.llm.words import Words, gather_words, concat_text_bytes
from tillbook.llm.workers import ship_package

_OPAQUE, _SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE = _ALL_CLASSES = range(6)
_VISIBLE_CLASSES = (_LETTER, _DIGIT, _MARK, _APOSTROPHE)
_CHAR_TO_CLASS = (
    dict.fromkeys(string.whitespace, _SPACE)
    | dict.fromkeys(string.ascii_letters, _LETTER)
    | dict.fromkeys(string.digits, _DIGIT)
    | dict.fromkeys(string.punctuation, _MARK)
    | {"'": _APOSTROPHE}
)
_BYTE_CLASS_TABLE = bytes(_CHAR_TO_CLASS.get(chr(byte), _OPAQUE) for byte in range(256))

# Normalizer and pre-tokenizer configs that identify a lowercasing BPE with end-of-word suffixes.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}

_ENCODE_BATCH_SIZE = 200
_REMEMBERED_PRE_TOKENS = 300_000
_MAX_CACHED_LENGTH = 32


@dataclass(frozen=True)
class _SplitRules:
    """The pairs of adjacent byte classes that a tokenizer type is guaranteed to split between."""

    cuts: frozenset[tuple[int, int]] = frozenset()
    ignores_spaces_and_case: bool = False


_WORD_SPLIT_RULES = _SplitRules(
    frozenset(
        {(_SPACE, right) for right in _ALL_CLASSES}
        | {(_DIGIT, right) for right in _VISIBLE_CLASSES}
        | {(left, _DIGIT) for left in _VISIBLE_CLASSES}
        | {(_LETTER, _MARK), (_LETTER, _APOSTROPHE), (_MARK, _LETTER)}
    ),
    ignores_spaces_and_case=True,
)
_SPACE_SPLIT_RULES = _SplitRules(frozenset((left, _SPACE) for left in _VISIBLE_CLASSES))


class Tokenizer:
    """Encodes texts without adding special tokens, truncating or padding."""

    def __init__(self, description: str):
        # Each Spark task gets one core, so disable the library's thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(description)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(description)
        self._specials = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._cutting = _get_split_rules(config)
        self._cuts = bytes(divmod(pair, 8) in self._cutting.cuts for pair in range(256))
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._library.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._word_end = self._cutting is _WORD_SPLIT_RULES and config["model"].get(
            "end_of_word_suffix"
        )
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        for token, token_id in vocabulary.items() if self._word_end else ():
            self._ends_word[token_id] = token.endswith(self._word_end)

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split each text into separately encodable pre-tokens, independently of other texts."""
        texts = texts.cast(pa.string()).fill_null("")
        # Append a space to each text so the rules below never match across text boundaries.
        raw, offsets = concat_text_bytes(pc.binary_join_element_wise(texts, "", " "))
        lowered = raw.lower()
        masked = lowered
        for special_token in self._specials:
            masked = masked.replace(special_token, bytes(len(special_token)))
        classes = np.frombuffer(masked.translate(_BYTE_CLASS_TABLE), np.uint8)
        class_pairs = np.roll(classes, 1) * np.uint8(8) + classes
        start_mask = np.frombuffer(bytearray(class_pairs).translate(self._cuts), bool)

        data = np.frombuffer(raw, np.uint8)
        if not self._cutting.ignores_spaces_and_case:
            word_mask = np.ones(len(data), bool)
            word_mask[offsets[1:] - 1] = False
            return gather_words(data, offsets, word_mask, start_mask)
        # Preserve case before a combining accent, which may compose with only one of the cases.
        preserve_case = (classes == _OPAQUE) | (np.roll(classes, -1) == _OPAQUE)
        data = np.where(preserve_case, data, np.frombuffer(lowered, np.uint8))
        return gather_words(data, offsets, classes != _SPACE, start_mask)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        packed = self._encode_each(pre_tokens.to_numpy(zero_copy_only=False))
        return np.fromiter(map(len, packed), np.int64, len(pre_tokens)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `texts` and the per-text offsets."""
        pre_tokens = self.pre_tokens(texts)
        distinct, indices = pre_tokens.distinct()
        packed = self._packed_ids(distinct.to_numpy(zero_copy_only=False))
        ids, offsets = concat_text_bytes(
            pa.array(packed, pa.large_binary()).take(indices)
        )
        return np.frombuffer(ids, np.uint32), offsets[pre_tokens.bounds] // 4

    def _packed_ids(self, pre_tokens: np.ndarray) -> list[bytes]:
        """Return each pre-token's IDs as packed bytes, using a bounded cache."""
        if len(self._remembered) > _REMEMBERED_PRE_TOKENS:
            # Frequent pre-tokens tend to be cached first, so evict the newer half.
            for _ in range(len(self._remembered) - _REMEMBERED_PRE_TOKENS // 2):
                self._remembered.popitem()
        packed = list(map(self._remembered.get, pre_tokens))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, word, ids in zip(
            misses, pre_tokens[misses], self._encode_each(pre_tokens[misses])
        ):
            packed[i] = ids
            if len(word) <= _MAX_CACHED_LENGTH:
                self._remembered[word] = ids
        return packed

    def _encode_each(self, pre_tokens: np.ndarray) -> list[bytes]:
        """Encode each pre-token with the underlying tokenizer, returning IDs as packed bytes."""
        texts = [pre_token.decode() for pre_token in pre_tokens]
        words = [text for text in texts if text.isalpha()] if self._word_end else []
        packed = {}
        for start in range(0, len(words), _ENCODE_BATCH_SIZE):
            packed.update(
                self._encode_together(words[start : start + _ENCODE_BATCH_SIZE])
            )
        return [packed.get(text) or self._library_ids(text).tobytes() for text in texts]

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode words as one string to reduce overhead, then split at end-of-word tokens.

        Returns an empty dict in the rare case that the tokenizer finds more words than were passed.
        """
        ids = self._library_ids(" ".join(words))
        end_offsets = 4 * (1 + np.flatnonzero(self._ends_word[ids]))
        packed = ids.tobytes()
        parts = [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]
        return dict(zip(words, parts)) if len(parts) == len(words) else {}

    def _library_ids(self, text: str) -> np.ndarray:
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file broadcast to the executors and loaded once per Python worker."""

    _file: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str | Path) -> "SharedTokenizer":
        """Read and broadcast the file at `path`, which only needs to exist on the driver."""
        ship_package(spark)
        return cls(
            spark.sparkContext.broadcast(
                {"text": Path(path).read_text(encoding="utf-8")}
            )
        )

    def load(self) -> Tokenizer:
        """Return this process's tokenizer, cached until the worker releases the broadcast."""
        payload = self._file.value
        if "loaded" not in payload:
            payload["loaded"] = Tokenizer(payload["text"])
        return payload["loaded"]


def _get_split_rules(config: dict) -> _SplitRules:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not all(map(_is_standalone_token, config["added_tokens"])):
        return _SplitRules()
    if normalizer.get("normalizers") == _WORD_NORMALIZERS:
        if pre_tokenizer.get("pretokenizers") == _WORD_PRE_TOKENIZERS:
            return _WORD_SPLIT_RULES
    if not normalizer and _BYTE_PRE_TOKENIZER.items() <= pre_tokenizer.items():
        return _SPACE_SPLIT_RULES
    return _SplitRules()


def _is_standalone_token(added_token: dict) -> bool:
    """Return whether an added token has the non-overlapping form `<|name|>` and matches verbatim."""
    content = added_token["content"]
    return (
        content[:2] + content[-2:] == "<||>"
        and content[2:-2].isidentifier()
        and not any(
            added_token[flag]
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
