"""Test the table-count sampler against enumeration and the model against a sequential reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows
from tests.rows import values
from tillbook.llm import token_blocks
from tillbook.llm.language_model import score_documents
from tillbook.llm.seating import sample_table_counts, log_stirling_numbers

DISCOUNT, STRENGTH, END = 0.7, 2.0, None


def extract_bigrams(text):
    words = (text or "").encode().lower().split()
    return list(zip([END, *words], [*words, END]))


class ReferenceRestaurant:
    """Reference Pitman-Yor Chinese restaurant process, updated one customer at a time."""

    def __init__(self, parent, rng):
        self.parent, self.chance = parent, rng
        self.tables = defaultdict(list)
        self.customers = 0
        self.table_count = 0

    def weights(self, word):
        new_table_weight = (
            STRENGTH + DISCOUNT * self.table_count
        ) * self.parent.probability(word)
        return [*(size - DISCOUNT for size in self.tables[word]), new_table_weight]

    def probability(self, word):
        return sum(self.weights(word)) / (STRENGTH + self.customers)

    def seat(self, word):
        tables = self.tables[word]
        (table_index,) = self.chance.choices(range(len(tables) + 1), self.weights(word))
        if table_index == len(tables):
            tables.append(0)
            self.table_count += 1
            self.parent.seat(word)
        tables[table_index] += 1
        self.customers += 1

    def unseat(self, word):
        tables = self.tables[word]
        (table_index,) = self.chance.choices(range(len(tables)), tables)
        tables[table_index] -= 1
        self.customers -= 1
        if not tables[table_index]:
            del tables[table_index]
            self.table_count -= 1
            self.parent.unseat(word)


class UniformDistribution:
    def __init__(self, vocab_size):
        self.probability = lambda word: 1 / vocab_size
        self.seat = self.unseat = lambda word: None


def compute_reference_scores(train_bigrams, texts, sweeps=12):
    rng = random.Random(1)
    root = ReferenceRestaurant(
        UniformDistribution(len({word for _, word in train_bigrams}) + 1), rng
    )
    contexts = defaultdict(lambda: ReferenceRestaurant(root, rng))
    prob_sums = Counter()
    for sweep in range(2 * sweeps):
        for context, word in train_bigrams:
            if sweep:
                contexts[context].unseat(word)
            contexts[context].seat(word)
        for context, word in {
            bigram for text in texts for bigram in extract_bigrams(text)
        }:
            prob_sums[context, word] += (sweep >= sweeps) * contexts[
                context
            ].probability(word)
    return [
        sum(math.log10(prob_sums[bigram] / sweeps) for bigram in extract_bigrams(text))
        for text in texts
    ]


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word has a few likely successors."""
    words = [0]
    for _ in range(length):
        successor = (words[-1] * 7 + rng.randrange(3)) % 300
        words.append(successor if rng.random() < 0.5 else int(rng.paretovariate(0.7)))
    return " ".join(rng.choice("wW") + str(word) for word in words[1:])


def test_scores_match_sequential_sampler_and_beat_unigram_baseline(spark):
    rng = random.Random(1)
    rows = [(i, generate_markov_text(rng, rng.randrange(20, 80))) for i in range(100)]
    rows += [(101, None), (102, ""), (103, "hot " * 3000), (105, "É\xa0x unseen")]
    rows += [(None, "w1"), rows[1]]
    rows = sort_rows(rows)
    train_bigrams = [
        bigram
        for doc_id, text in rows
        if doc_id and doc_id % 5
        for bigram in extract_bigrams(text)
    ]
    counts = Counter(word for _, word in train_bigrams)

    docs = documents(spark, rows)
    is_training = F.col("doc_id") % 5 != 0
    scores = score_documents(docs, is_training, DISCOUNT, STRENGTH, task_tokens=400)
    actual = sorted(
        scores.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
    )
    expected = compute_reference_scores(train_bigrams, [text for _, text in rows])
    for row, (doc_id, text), score in zip(actual, rows, expected, strict=True):
        token_freqs = [counts[word] for _, word in extract_bigrams(text)]
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (
            doc_id,
            len(token_freqs),
            len(train_bigrams),
        )
        assert row.n_known == sum(count > 0 for count in token_freqs)
        total = len(train_bigrams) + (len(counts) + 1) / 2
        assert row.unigram_score == pytest.approx(
            sum(math.log10((c + 0.5) / total) for c in token_freqs)
        )
        assert row.score == pytest.approx(score, rel=0.03, abs=0.5)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert sum(row.score for row in actual) == pytest.approx(sum(expected), rel=0.005)
    held_out = [row for row in actual if not row.is_training]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.unigram_score for row in held_out
    )


def test_scores_are_independent_of_row_order_and_partitioning(spark):
    rows = [(i, generate_markov_text(random.Random(i), 30)) for i in range(20)]
    layouts = documents(spark, rows), documents(spark, rows[::-1], partitions=1)
    first, second = (score_documents(docs, burn_in=0, samples=1) for docs in layouts)
    assert values(first) == values(second)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["no texts", "none to learn from"]
)
def test_scores_are_zero_without_training_data(spark, rows):
    scores = score_documents(documents(spark, rows), F.lit(False), burn_in=0, samples=1)
    assert values(scores, "n_known", "train_tokens", "score") == [(0, 0, 0)] * len(rows)


def test_stirling_numbers_match_enumerated_seatings():
    seatings = [[]]
    for _ in range(6):
        joined = [
            s[:n] + [s[n] + 1] + s[n + 1 :] for s in seatings for n in range(len(s))
        ]
        seatings = joined + [[*seating, 1] for seating in seatings]
    expected = np.zeros(7)
    for sizes in seatings:
        expected[len(sizes)] += math.prod(
            k - DISCOUNT for size in sizes for k in range(1, size)
        )
    assert np.exp(log_stirling_numbers(DISCOUNT)[6, :7]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [1, 2, 9, 256, 257, 1500])
@pytest.mark.parametrize("weight", [1e-6, 0.5, 20, 300, 1e5])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    tables = np.arange(1, customers + 1)
    log_weights = log_stirling_numbers(DISCOUNT, 1500)[
        customers, tables
    ] + tables * math.log(weight)
    relative_probs = np.exp(log_weights - log_weights.max())
    mean = np.average(tables, weights=relative_probs)
    std = np.average((tables - mean) ** 2, weights=relative_probs) ** 0.5

    ones = np.ones(5000, np.int64)
    draws = sample_table_counts(
        ones * customers, ones * weight, DISCOUNT, np.random.default_rng(1)
    )
    assert 1 <= draws.min() and draws.max() <= customers
    assert draws.mean() == pytest.approx(mean, abs=0.15 * std + 0.01)
    assert draws.std() == pytest.approx(std, abs=0.05 * std + 0.02)


@pytest.mark.parametrize(
    "top", [1, 50, 2**64], ids=["equal", "alike in their high bits", "random"]
)
def test_hashes_are_indexed_in_sorted_order(top):
    hashes = (
        np.random.default_rng(1).integers(top, size=1000, dtype=np.uint64).repeat(2)
    )
    distinct, indices = token_blocks.number(hashes)
    assert (distinct == np.unique(hashes)).all() and (distinct[indices] == hashes).all()
