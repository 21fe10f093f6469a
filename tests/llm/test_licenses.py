"""Test the filtered similarity join against brute force, and detection of realistic notices."""

import random

import pytest

from tests.llm.corpus import documents, generate_text
from tests.rows import values
from tillbook.llm.licenses import scan_licenses
from tillbook.plans.explain import describe_plan

WRAPPED_NOTICE = """/* A made-up source file.
 * Redistribution and use in source and binary forms, with or without
 * changes, are permitted provided that the following conditions
 * are met: */"""


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_filtered_join_returns_each_match_exactly_once(spark, threshold):
    rng = random.Random(1)
    templates = [
        (f"t{n}", generate_text(rng, rng.randrange(1, 16), 25)) for n in range(15)
    ]
    texts = [
        [generate_text(rng, rng.randrange(1, 40), 30) for _ in range(4)]
        for _ in range(60)
    ]
    expected = [
        (doc_id, block_no, label, containment)
        for doc_id, blocks in enumerate(texts)
        for block_no, block in enumerate(blocks)
        for label, words in sorted(
            (label, set(text.split())) for label, text in templates
        )
        if (containment := len(words & set(block.split())) / len(words)) >= threshold
    ]
    docs = documents(spark, [(n, ".\n".join(blocks)) for n, blocks in enumerate(texts)])
    result = scan_licenses(docs, templates, (), threshold)
    assert len(expected) > 100
    assert values(result.selectExpr("doc_id", "inline(matches)")) == expected
    plan = describe_plan(result)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_detects_phrases_and_notices_in_edge_case_rows(spark):
    long_text = "word " * 50_000 + "Apache\n\nLICENSE"
    rows = [(1, None), (2, ""), (3, WRAPPED_NOTICE)]
    rows += [(4, "permit license, MIT licenses, émit license")]
    rows += [
        (5, "MIT-License; GNU General_Public  License. mit license"),
        (6, long_text),
    ]
    rows += [(None, "Licensed under CC BY-NC 4.0.")] * 2
    result = scan_licenses(documents(spark, rows))
    assert values(result, "doc_id", "n_words", "phrases", "labels", "score") == [
        (None, 7, [], ["cc-by", "cc-by-nc"], 1),
        (None, 7, [], ["cc-by", "cc-by-nc"], 1),
        (1, 0, [], [], 0),
        (2, 0, [], [], 0),
        (3, 26, [], ["bsd"], 18 / 19),
        (4, 6, [], [], 0),
        (5, 8, [(0, "mit"), (3, "gpl"), (6, "mit")], ["gpl", "mit"], 1),
        (6, 50_002, [(50_000, "apache")], ["apache"], 1),
    ]


def test_empty_documents_or_templates_produce_no_matches(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result = scan_licenses(
        documents(spark, [(1, "MIT License")]), [("blank", "...")], ()
    )
    assert values(result, "labels", "score") == [([], 0)]
