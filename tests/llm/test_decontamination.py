"""Test benchmark decontamination against a brute-force sliding-window search."""

import random

import pytest

from tests.llm.corpus import documents, sort_rows, generate_text, extract_words
from tests.rows import values
from tillbook.llm.decontamination import (
    strip_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = "Which of the three rivers near Northam freezes first in winter?"


def brute_force_contamination(text, items, window):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) - width + 1) if width else ():
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.fixture
def benchmark(spark):
    schema = "item_id long, question string, answer string"
    return spark.createDataFrame([(7, QUESTION, "The Älm."), (8, None, "")], schema)


@pytest.mark.parametrize(
    "automaton_bytes", [10_000_000, 500], ids=["one block", "several"]
)
def test_hits_match_brute_force_search(spark, automaton_bytes):
    rng = random.Random(1)
    items = [(i, generate_text(rng, rng.randrange(2, 12), 6)) for i in range(20)]
    items += [(3, "É é"), (None, "Nameless"), (30, None), (31, "?!"), items[0]]
    rows = [(i, generate_text(rng, rng.randrange(40), 7).upper()) for i in range(40)]
    rows += [
        (None, None),
        (50, ""),
        (51, "é é, É-é nameless"),
        (52, generate_text(rng, 30_000, 9)),
    ]
    rows += rows[:2]

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    result = find_contamination(
        docs, benchmark, window=4, automaton_bytes=automaton_bytes
    )
    result = result.select("doc_id", "contamination.*")
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert values(result, "doc_id", "n_words", "n_hit", "items") == sort_rows(expected)


def test_span_offsets_refer_to_original_text(spark, benchmark):
    leaked_text = (
        "WHICH of the three rivers -- near Northam --\nfreezes first in winter"
    )
    text = f"😀 Ünë quiz: {leaked_text}? Not the Älmö, but the  Älm!"
    docs = documents(spark, [(1, text), (2, None), (3, "the älm")])
    fields = ["question", "answer"]

    (row,) = find_contamination(docs, benchmark, fields).filter("doc_id = 1").collect()
    assert [text[span.start : span.end] for span in row.contamination.spans] == [
        leaked_text,
        "the  Älm",
    ]
    assert values(
        strip_contaminated_spans(docs, benchmark, fields=fields), "doc_id", "text"
    ) == [
        (1, "😀 Ünë quiz: ? Not the Älmö, but !"),
        (2, None),
        (3, "the älm"),
    ]
    clean_docs = drop_contaminated(docs, benchmark, fields=fields)
    assert values(clean_docs) == values(docs.filter("doc_id > 1"))


def test_empty_inputs_produce_no_hits(spark, benchmark):
    docs = documents(spark, [(1, QUESTION)])
    assert drop_contaminated(docs, benchmark.limit(0), fields=["question"]).count() == 1
    assert (
        find_contamination(documents(spark, []), benchmark, ["question"]).collect()
        == []
    )
