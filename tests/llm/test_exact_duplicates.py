"""Test exact deduplication against brute force, and the fingerprint exchange's shuffle savings."""

import hashlib
import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, sort_rows, generate_text
from tests.rows import values
from tillbook.llm import exact_duplicates, golomb
from tillbook.llm.exact_duplicates import find_exact_duplicates


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), not rank, digest)
            for rank, member_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "false_alarms", [0.001, 100], ids=["long fingerprints", "colliding ones"]
)
def test_duplicate_groups_match_brute_force(spark, false_alarms):
    rng = random.Random(1)
    long_text = generate_text(rng, 500_000)
    texts = [
        "".join(rng.choices("aA \t\n\x0b\xa0", k=rng.randrange(5))) for _ in range(400)
    ]
    texts += [
        None,
        "",
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text + "!",
        *["hot"] * 300,
    ]
    rows = [
        *enumerate(texts, -9),
        (None, "hot"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]
    result = find_exact_duplicates(documents(spark, rows), false_alarms)
    assert values(result) == sort_rows(brute_force_duplicates(rows))


def test_only_duplicate_candidates_are_shuffled(spark, monkeypatch):
    candidate_counts = []
    original_verify = exact_duplicates._verify

    def verify_spy(df):
        candidate_counts.append(df.count())
        return original_verify(df)

    monkeypatch.setattr(exact_duplicates, "_verify", verify_spy)
    docs = spark.range(0, 20_000, 1, 5).selectExpr(
        "id AS doc_id", "string(id % 19900) AS text"
    )
    assert find_exact_duplicates(docs).filter("NOT kept").count() == 100
    assert 200 <= candidate_counts[0] < 260


def test_repeated_fingerprint_is_sent_once_per_chunk(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch({"doc_id": range(5000), "text": ["hot"] * 5000})
    (messages,) = exact_duplicates._FingerprintExchange(4, 1000, "unused").send(
        iter([batch])
    )
    assert [len(golomb.decode(code)) for code in messages["code"].to_pylist()] == [1]


def test_chunk_without_response_marks_all_texts_as_candidates(tmp_path):
    exchange = exact_duplicates._FingerprintExchange(
        owners=2, span=1000, answers_uri=tmp_path.as_uri()
    )
    assert exchange._suspects(np.array([3, 1500]), exchange._answers_to(0)).all()


def test_chunks_are_size_limited_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_RUN_BYTES", 100)
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["a  b ", " c"]})
    chunks = [
        texts
        for _, texts in exact_duplicates._iter_normalised_chunks(iter([batch, batch]))
    ]
    assert chunks == [[b"a b ", b" c"]] * 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("numbers", [[0], [0, 0, 0], [5, 5, 2**60], list(range(100))])
def test_golomb_codes_are_lossless(numbers):
    assert golomb.decode(golomb.encode(np.array(numbers))).tolist() == numbers


def test_golomb_code_size_is_near_entropy_of_random_gaps():
    numbers = np.sort(np.random.default_rng(1).integers(10_000 * 1000, size=10_000))
    assert 8 * len(golomb.encode(numbers)) / len(numbers) < np.log2(1000 * np.e) + 0.2
