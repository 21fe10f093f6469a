"""Helpers for building small corpora. All test texts, including the toxic ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "digest",
    "size",
    "score",
    "label",
    "found",
    "copies",
    "a.b",
    "whole",
)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (id, text[, source]) rows plus extra columns operators must tolerate."""
    ids, texts, sources = ([(*row, None)[index] for row in rows] for index in range(3))
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(pa.table([ids, texts, sources], schema)).repartition(
        partitions
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, word_count: int, vocab_size: int = 5000) -> str:
    """Generate a text of `word_count` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def replace_random_words(rng: random.Random, text: str, edit_count: int) -> str:
    """Replace `edit_count` randomly chosen words in `text` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def extract_words(text: str | None) -> list[str]:
    """Split text into normalized words. Serves as the reference tokenizer for tests."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of `tests.rows.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
