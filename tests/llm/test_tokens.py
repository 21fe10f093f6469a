"""Test token counts and token shards against full-text encoding by the `tokenizers` library."""

import io
import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import zstandard
from pyspark import TaskContext

from tests.llm.corpus import documents, sort_rows, generate_text
from tests.rows import values
from tillbook.llm import token_shards
from tillbook.llm.seekable import CorruptShardError, SeekableReader, SeekableWriter
from tillbook.llm.tables import resolve_tokenizer_path
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_shards import TokenShards, write_token_shards
from tillbook.llm.tokenizer import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
# Tokenizer rules interact at these fragments' boundaries: case, accents, special tokens, whitespace.
TEXT_FRAGMENTS = [
    *"aAbJWIsStT09 \t\n\x0b\x1c\x00'.,<|>=_-\x7f\x85\xa0 ̸́̊̌éÉßİΣ½本😀",
    *[
        "'ll",
        "'RE",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "endoftext",
    ],
]


def generate_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def get_reference_token_ids(name, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def rows():
    texts = [
        *generate_edge_case_texts(200),
        None,
        "",
        "q" * 3000,
        generate_text(random.Random(2), 30_000),
    ]
    return [
        *enumerate(texts, -5),
        (None, "no id"),
        (7, "same id"),
        (300, "twice"),
        (300, "twice"),
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_pre_token_encoding_matches_full_text_encoding(name):
    texts = generate_edge_case_texts(20_000)
    tokenizer = Tokenizer(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(name, texts)
    assert len(tokenizer.pre_tokens(pa.array(["One, two three"])).values) >= 3


@pytest.mark.parametrize("texts", [["HE", "é"], ["<|endof", "text|>"]])
def test_pre_tokenization_is_independent_of_next_row(texts):
    tokenizer = Tokenizer(
        Path(resolve_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
    )
    first, second = (
        tokenizer.pre_tokens(pa.array([text])).values.to_pylist() for text in texts
    )
    assert tokenizer.pre_tokens(pa.array(texts)).values.to_pylist() == first + second


def test_unknown_tokenizer_type_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert Tokenizer(json.dumps(config)).encode(pa.array(["a b"]))[0].tolist() == [66]


@pytest.mark.parametrize("common", [0, 30], ids=["all shuffled", "some broadcast"])
def test_token_counts_match_reference_tokenizer(spark, rows, common):
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(WORD_BPE), common
    )
    reference_ids = get_reference_token_ids(WORD_BPE, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    assert values(counts_df) == sort_rows(expected)


def test_shards_round_trip_all_documents_in_order(spark, rows, tmp_path):
    path = tmp_path / "100% odd name"
    docs = documents(spark, rows)
    write_token_shards(
        docs, str(path), resolve_tokenizer_path(WORD_BPE), end_id=1, shard_bytes=1000
    )
    shards = TokenShards(spark, str(path))

    stored = sorted(shards.read().collect(), key=lambda row: row.start)
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    reference_ids = get_reference_token_ids(WORD_BPE, [text for _, text in rows])
    expected = sort_rows(
        (doc_id, [*ids, 1]) for (doc_id, _), ids in zip(rows, reference_ids)
    )
    assert sort_rows(actual) == expected
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert values(shards.index(), "start", "n_tokens") == [row[1:3] for row in stored]

    files = sorted(path.glob("shards/*.zst"))
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 3
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, ids in actual for token in ids
    ]


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "first text"), (2, "second text")])
    shards = write_token_shards(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=70_000
    )
    first_shard = min(tmp_path.glob("shards/*.zst"))
    # Deliberately corrupt the first document's frame.
    first_shard.write_bytes(
        first_shard.read_bytes()[:10] + b"\xff" + first_shard.read_bytes()[11:]
    )

    (second_doc,) = shards.read(
        documents(spark, [(2, None), (2, None), (9, None)])
    ).collect()
    (expected,) = get_reference_token_ids(WORD_BPE, ["second text"])
    assert np.frombuffer(second_doc.ids, "<u4").tolist() == [*expected, 70_000]
    with pytest.raises(Exception, match="fails its checksum"):
        shards.read().collect()
    with pytest.raises(FileExistsError):
        write_token_shards(
            docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
        )


def test_index_excludes_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    class FlakyShardWriter(token_shards._ShardWriter):
        def write(self, batches):
            yield from super().write(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_shards, "_ShardWriter", FlakyShardWriter)
    docs = documents(spark, [(1, "a"), (2, "b")])
    shards = write_token_shards(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), end_id=1
    )
    assert values(shards.read(), "doc_id", "start") == [(1, 0), (2, 2)]


def test_reader_rejects_truncated_file(tmp_path):
    writer = SeekableWriter((tmp_path / "shard").open("wb"), level=1)
    writer.add(b"content")
    writer.close()
    data = (tmp_path / "shard").read_bytes()
    assert SeekableReader(pa.BufferReader(data), "shard").read(0) == b"content"
    for length in (0, len(data) - 1):
        with pytest.raises(CorruptShardError):
            SeekableReader(pa.BufferReader(data[:length]), "shard")


def test_empty_input_produces_no_counts_and_valid_empty_dataset(spark, tmp_path):
    docs = documents(spark, [])
    assert count_tokens(docs, resolve_tokenizer_path(WORD_BPE)).collect() == []
    with pytest.raises(FileNotFoundError):
        TokenShards(spark, str(tmp_path))
    assert (
        write_token_shards(docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1)
        .read()
        .isEmpty()
    )


def test_plain_words_are_batch_encoded_unless_any_word_splits():
    tokenizer = Tokenizer(
        Path(resolve_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
    )
    words = ["the", "unheardofword", "Größe", "本本", "ΣΑΣ"]
    packed_ids = tokenizer._encode_together(words)
    actual = [np.frombuffer(packed_ids[word], np.uint32).tolist() for word in words]
    assert actual == get_reference_token_ids(WORD_BPE, words)
    assert tokenizer._encode_together([*words, "İzmir"]) == {}


def test_pre_token_cache_is_bounded(monkeypatch):
    monkeypatch.setattr("tillbook.llm.tokenizer._REMEMBERED_PRE_TOKENS", 40)
    tokenizer = Tokenizer(
        Path(resolve_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8")
    )
    texts = generate_edge_case_texts(500)
    actual = [tokenizer.encode(pa.array([text]))[0].tolist() for text in texts]
    assert actual == get_reference_token_ids(WORD_BPE, texts)
    assert len(tokenizer._remembered) < 60
