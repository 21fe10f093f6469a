"""Test near-duplicate detection against brute-force pairwise similarity and connected components."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.rows import values
from tillbook.llm.bag_links import SimilarityLinker
from tillbook.llm.components import connected_components
from tillbook.llm.minhash import WeightedSets, build_shingle_sets, compute_signatures
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def weighted_shingles(text):
    words = text.split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left, right):
    shingles = list(left.keys() | right.keys())
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in shingles])
        for weights in (left, right)
    )
    shared = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.fixture(scope="module")
def texts():
    """Variants above and below the similarity threshold, an edit chain, and partial overlaps."""
    rng = random.Random(1)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 70)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [
        replace_random_words(rng, original, rng.randrange(5)) for _ in range(70)
    ]
    variants += [replace_random_words(rng, text, 1) for text in variants[:30]]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randrange(3, 30))}" for _ in range(50)
    ]
    overlapping += [replace_random_words(rng, text, 1) for text in overlapping[:15]]
    repetitive = [
        f"{generate_text(rng, 40)} {'buy it now or never ' * 30}" for _ in range(3)
    ]
    corpus = [
        original,
        *variants,
        *chain,
        *overlapping,
        *repetitive,
        replace_random_words(rng, repetitive[0], 1),
    ]
    return rng.sample(corpus, len(corpus))


@pytest.fixture(scope="module")
def expected_roots(texts):
    shingle_sets = [weighted_shingles(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    candidates = [
        (a, b)
        for a, b in pairs
        if not shingle_sets[a].keys().isdisjoint(shingle_sets[b])
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if probability_jaccard(shingle_sets[a], shingle_sets[b]) > 0.8 - 1e-9
    ]
    return find_component_roots(len(texts), edges)


@pytest.mark.parametrize(
    "slice_shingles", [1_000_000, 700], ids=["whole groups", "sliced groups"]
)
def test_clusters_match_brute_force_components(
    spark, texts, expected_roots, slice_shingles
):
    docs = documents(spark, list(enumerate(texts)))
    clusters_df = find_near_duplicates(
        docs, SimilarityConfig(slice_shingles=slice_shingles)
    )
    sizes = Counter(expected_roots)
    assert 20 < len(sizes) < len(texts) - 50
    expected = [
        (n, root, sizes[root], n == root) for n, root in enumerate(expected_roots)
    ]
    assert values(clusters_df) == expected


def test_clustering_across_many_slices_matches_single_task(spark):
    rng = random.Random(5)
    variants = [generate_text(rng, 100)]
    for _ in range(900):
        variants.append(
            replace_random_words(rng, rng.choice(variants[:60]), rng.randrange(1, 4))
        )
    linker = SimilarityLinker(build_shingle_sets(pa.array(variants), 5), 0.8)
    linker.link_all()
    assert 50 < len(set(linker.roots)) < 700

    docs = documents(spark, list(enumerate(variants)))
    clusters_df = find_near_duplicates(docs, SimilarityConfig(slice_shingles=10_000))
    assert values(clusters_df, "doc_id", "class_id") == list(enumerate(linker.roots))


def test_linker_matches_brute_force_with_few_comparisons(
    texts, expected_roots, monkeypatch
):
    compared_pairs = []
    original_similarity = WeightedSets.similarity

    def similarity_spy(shingle_sets, first, second):
        compared_pairs.append((first, second))
        return original_similarity(shingle_sets, first, second)

    monkeypatch.setattr(WeightedSets, "similarity", similarity_spy)
    linker = SimilarityLinker(build_shingle_sets(pa.array(texts), 5), 0.8)
    linker.link_all()
    assert linker.roots.tolist() == expected_roots
    assert len(compared_pairs) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 40_000)
    long_text = f"{prefix} {generate_text(rng, 20_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two,  WORDS!"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "twice"),
        (None, "no id"),
        (7, "same id"),
    ]
    rows += [(8, long_text), (9, replace_random_words(rng, long_text, 99))]
    rows += [(10, f"{prefix} {generate_text(rng, 20_000)}")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in values(deduplicated_df)] == [
        None,
        1,
        3,
        4,
        5,
        7,
        7,
        8,
        10,
    ]


def test_similarity_and_minhash_estimate_match_probability_jaccard():
    rng = random.Random(3)
    texts = [generate_text(rng, length, 2) for length in (5, 9, 30, 60, 200, 2000)]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    signatures = compute_signatures(shingle_sets, 4096)
    for first, second in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            *(weighted_shingles(texts[n]) for n in (first, second))
        )
        assert shingle_sets.similarity(first, second) == pytest.approx(exact)
        assert (signatures[first] == signatures[second]).mean() == pytest.approx(
            exact, abs=0.03
        )
    assert (
        compute_signatures(build_shingle_sets(pa.array(texts[3:4]), 5), 4096)
        == signatures[3]
    ).all()


def test_graph_contraction_preserves_connected_components(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 60)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(70)]
    edges += zip(path, path[1:])
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long"), 20
    )
    roots = find_component_roots(200, edges)
    assert values(components_df) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
