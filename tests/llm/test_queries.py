"""Test the built-in corpus queries and the pipeline on sample and edge-case tables."""

import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    extract_words,
)
from tests.rows import values
from tillbook.llm import queries
from tillbook.llm.license_templates import PHRASES
from tillbook.llm.tables import read_corpus_table
from tillbook.llm.token_shards import TokenShards
from tillbook.queries.definitions import load_sql_definition


def write_corpus(spark, data_dir, rows, toxic=(), items=()):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    ids = pa.array([row[0] for row in rows], pa.int64())
    labels = {
        "doc_id": ids,
        "toxic": pa.array([int(row[0] in toxic) for row in rows], pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    benchmark = {"item_id": np.arange(len(items)), "text": pa.array(items, pa.string())}
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.exact_duplicates]
)
def test_query_matches_sql_definition(spark, sample_data, query):
    data_dir = sample_data("sf0.001")
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").to_view(name)
    expected = (
        connection.sql(load_sql_definition(query)).to_arrow_table().sort_by("doc_id")
    )
    actual = query(spark, data_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_detects_toxicity_in_held_out_documents(spark, sample_data):
    data_dir = sample_data("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    predictions = labelled_df.toPandas()
    assert predictions.query("predicted == 1").toxic.mean() > 0.95
    assert predictions.query("toxic == 1 and quality == 1").predicted.mean() > 0.95
    # Some garbled texts are labelled toxic although no abusive word is left in them.
    assert predictions.query("toxic == 1").predicted.mean() > 0.9


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 15)
    texts = [generate_text(rng, 100) for _ in range(120)]
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    rows += [
        (200 + n, f"{generate_text(rng, 50)} stupid idiot, scum", "a")
        for n in range(20)
    ]
    rows += [
        (300, texts[0], "b"),
        (301, replace_random_words(rng, texts[1], 1), "a"),
        rows[2],
    ]
    rows += [(400, f"{generate_text(rng, 30_000)} {benchmark_item.upper()}", "a")]
    rows += [(None, generate_text(rng, 100), "a"), (500, None, "a"), (501, "", None)]
    data_dir = write_corpus(
        spark, tmp_path, rows, toxic=range(200, 220), items=[benchmark_item]
    )

    index_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens"))
    doc_counts = Counter(doc_id for (doc_id,) in values(index_df, "doc_id"))
    # Source a is upsampled 2x, leaving 5,950 of the 18,150-word budget for source b's 6,000 words.
    upsampled_ids = {doc_id for doc_id, count in doc_counts.items() if count == 2}
    assert upsampled_ids == {None, 500, *range(0, 120, 2)}
    assert (
        doc_counts.keys() - upsampled_ids < set(range(1, 120, 2))
        and doc_counts.total() == 2 * len(upsampled_ids) + 59
    )
    stored_df = TokenShards(spark, str(tmp_path / "tokens")).read()
    assert values(stored_df, "doc_id", "start") == values(index_df, "doc_id", "start")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_license_phrase_counts_match_naive_search(spark, sample_data):
    data_dir = sample_data("sf0.001")
    texts = dict(
        values(read_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    rows = queries.license_notices(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = extract_words(texts[row.doc_id])
        matches = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(extract_words(phrase))]
            == extract_words(phrase)
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
