"""Test the label model on simulated labelling functions and the classifier on held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text
from tests.rows import values
from tillbook.llm.label_model import fit_label_model
from tillbook.llm.toxicity import fit_toxicity

# Toxic words in a synthetic language that no seed lexicon covers.
SYNTHETIC_TOXIC_WORDS = [
    f"grumb{suffix}" for suffix in ("ak", "el", "ix", "oth", "un", "yr")
]
ENGLISH_TOXIC_WORDS = ["idiot", "Moron", "scum", "pathetic"]


def generate_toxic_text(rng, lexicon, length):
    words = generate_text(rng, length, 800).split() + rng.choices(
        lexicon, k=3 + length // 40
    )
    return " ".join(rng.sample(words, len(words)))


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.03], [0.7, 0.6, 0.5, 0.4, 0.8]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    correlated_votes = votes[:, [3, 3]] & (rng.random((len(y_true), 2)) < 0.97)
    votes = np.hstack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.parents[5:].tolist() == [3, 3]
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1, 1]])) < 0.1


def test_classifier_learns_new_language_from_labels_and_scores_edge_cases(spark):
    rng = random.Random(1)
    lexicons = [
        rng.choice([SYNTHETIC_TOXIC_WORDS, ENGLISH_TOXIC_WORDS, *[None] * 8])
        for _ in range(900)
    ]
    lengths = [rng.randrange(5, 300) for _ in lexicons]
    texts = [
        generate_toxic_text(rng, lexicon, n) if lexicon else generate_text(rng, n, 800)
        for lexicon, n in zip(lexicons, lengths)
    ]
    labels = [
        (doc_id, int(lexicon is not None))
        for doc_id, lexicon in enumerate(lexicons[:600])
    ]
    labels += [(None, 1), (5000, 1), (700, None), (701, 7), labels[0]]
    long_texts = [
        generate_text(rng, 50_000, 800) + " idiot",
        generate_toxic_text(rng, SYNTHETIC_TOXIC_WORDS, 50_000),
    ]
    edge_cases = [(None, None), (1000, ""), (1000, ""), *enumerate(long_texts, 1001)]
    docs = documents(spark, [*enumerate(texts), *edge_cases])

    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    non_toxic_ids = [
        doc_id for doc_id, lexicon in enumerate(lexicons) if lexicon is None
    ]
    assert [row[0] for row in values(filtered_df)] == [
        None,
        *non_toxic_ids,
        1000,
        1000,
        1001,
    ]


def test_classifier_trains_on_weak_supervision_alone(spark):
    rng = random.Random(2)
    texts = [generate_toxic_text(rng, ENGLISH_TOXIC_WORDS, 60) for _ in range(30)]
    texts += [generate_text(rng, 60) for _ in range(270)]
    docs = documents(spark, list(enumerate(texts)))
    scores = dict(docs.select("doc_id", fit_toxicity(docs).score()).collect())
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id < 30)
        for doc_id, score in scores.items()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "calm"), (2, None)]], ids=["no texts", "no votes"]
)
def test_model_without_training_signal_drops_nothing(spark, rows):
    model = fit_toxicity(documents(spark, rows))
    assert model.drop_toxic(documents(spark, [(1, "calm")])).count() == 1
