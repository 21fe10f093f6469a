"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Every word n-gram of a benchmark item is added to the automaton as a pattern. Each document is
normalised to space-separated plain words and scanned once, regardless of the number of patterns.
Matches are then mapped back to offsets in the original text. The documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import (
    PLAIN_TRANSLATION,
    PLAIN_WORD_PATTERN,
    lower_ascii,
    plain_words,
)
from tillbook.llm.workers import ship_package
from tillbook.plans.scratch import materialize, materialize_with_metrics

_CONTAMINATION_SCHEMA = """struct<
    n_words: long,
    n_hit: long,
    items: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""
_WORD = re.compile(PLAIN_WORD_PATTERN)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 10_000_000,
    output: str = "contamination",
) -> DataFrame:
    """Return `docs` with a struct column `output` describing each document's benchmark matches.

    `benchmark` must have an `item_id` and the text columns in `fields`, such as question and
    answer. Each field is split into n-grams of `window` plain words. A shorter text produces a
    single n-gram, and a text without words produces none. The struct contains:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `items`: the distinct ids of the matched items, as sorted strings;
    - `spans`: the matched spans, merged where overlapping or adjacent, as word offsets
      (`first_word`, `end_word`) and character offsets into the original text (`start`, `end`).
      Offsets are zero-based and end-exclusive.

    The automaton is broadcast, so it is limited to roughly `automaton_bytes` of n-grams. A larger
    benchmark is split into shards, each needing one pass over the documents. Sharding does not
    affect the result.

    Null or empty text has no words or matches, and an empty benchmark matches nothing. Items with
    a null id still match but are omitted from `items`. Each row, including duplicates, is checked
    on its text alone. Other columns are preserved; an existing `output` column is overwritten.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ngrams, metrics = materialize_with_metrics(
        _extract_benchmark_ngrams(benchmark, fields, window),
        size=F.sum(F.octet_length("window")),
    )
    num_shards = max(1, math.ceil((metrics["size"] or 0) / automaton_bytes))

    docs = docs.withColumn(output, F.lit(None).cast(_CONTAMINATION_SCHEMA))
    for shard in range(num_shards):
        shard_ngrams = ngrams.filter(
            F.pmod(F.xxhash64("window", "item"), F.lit(num_shards)) == shard
        )
        scan_udf = _make_scan_udf(
            spark.sparkContext.broadcast(_build_automaton(shard_ngrams.collect()))
        )
        docs = materialize(docs) if shard else docs
        docs = docs.withColumn(output, scan_udf(F.make_valid_utf8("text"), output))
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    output = _get_unused_column_name(docs)
    annotated_df = find_contamination(docs, benchmark, output=output, **options)
    return annotated_df.filter(F.col(output)["n_hit"] == 0).drop(output)


def strip_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove matched spans from each document's text, keeping all rows. Null text stays null."""
    output = _get_unused_column_name(docs)
    annotated_df = find_contamination(docs, benchmark, output=output, **options)
    spans = F.col(output)["spans"]
    text = F.col("text")
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, end: text.substr(start + 1, end - start),
    )
    return annotated_df.withColumn(
        "text", F.when(text.isNotNull(), F.concat_ws("", clean_segments))
    ).drop(output)


def _get_unused_column_name(docs: DataFrame) -> str:
    return "found".ljust(1 + max(map(len, docs.columns)), "_")


def _extract_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct (`item`, `window`) pairs, where `window` is a space-separated n-gram."""
    texts = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        F.explode(F.array(*fields)).alias("text"),
    )
    words = texts.select("item", plain_words(lower_ascii("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, window))
    )
    return (
        words.select("item", F.explode(ngrams).alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _build_automaton(ngrams: Iterable[tuple[str | None, str]]) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and the ids of its source items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, ngram in ngrams:
        item_ids_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        words = ngram.encode().split()
        automaton.add_word(_encode_words(words), (len(words), tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _encode_words(words: list[bytes]) -> str:
    """Encode words as one character per byte, padded with spaces so only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _make_scan_udf(automaton: Broadcast) -> Callable[..., Column]:
    """Create a UDF that scans a text and merges its matches with those from previous shards."""

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        rows = zip(texts, previous_results.to_pylist())
        results = [
            _scan_text(automaton.value, text.as_py() or "", previous)
            for text, previous in rows
        ]
        return pa.array(results, previous_results.type)

    return scan


def _scan_text(
    automaton: ahocorasick.Automaton, text: str, previous_result: dict | None
) -> dict:
    words = text.encode().translate(PLAIN_TRANSLATION).split()
    previous_result = previous_result or {"items": [], "spans": []}
    item_ids = set(previous_result["items"])
    ranges = [
        (span["first_word"], span["end_word"]) for span in previous_result["spans"]
    ]

    encoded = _encode_words(words)
    position = 0
    end_word = 0
    for last_space, (length, matched_ids) in (
        automaton.iter(encoded) if len(automaton) else ()
    ):
        end_word += encoded.count(" ", position, last_space)
        position = last_space
        ranges.append((end_word - length, end_word))
        item_ids.update(matched_ids)

    offsets = [word.span() for word in _WORD.finditer(text)] if ranges else []
    spans = [
        (start, end, offsets[start][0], offsets[end - 1][1])
        for start, end in _merge(ranges)
    ]
    num_matched = sum(end - start for start, end, _, _ in spans)
    return {
        "n_words": len(words),
        "n_hit": num_matched,
        "items": sorted(item_ids),
        "spans": spans,
    }


def _merge(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
