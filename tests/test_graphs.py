"""Test graph traversal, PageRank and co-occurrence counts against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.types import IntegerType, StringType

from tests.rows import create_cleaned_df, create_df, make_order, values
from tillbook.operators.cooccurrence import TilingConfig, count_cooccurrences
from tillbook.operators.graphs import resolve_terminal_nodes
from tillbook.operators.journeys import product_page_rank
from tillbook.schema import build_schema


def test_resolves_terminal_nodes_for_chains_and_returns_null_for_cycles(spark):
    chain = {node: node + 1 for node in range(70)}
    cycles = {100: 101, 101: 100, 110: 111, 111: 112, 112: 110, 113: 110, 114: 113}
    edges = [
        {"node": node, "target": target} for node, target in {**chain, **cycles}.items()
    ]
    terminals_df = resolve_terminal_nodes(
        create_df(spark, edges, build_schema(node=IntegerType(), target=IntegerType()))
    )
    assert values(terminals_df) == [(n, 70, 70 - n) for n in chain] + [
        (n, None, None) for n in cycles
    ]


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(most_sparse_cells=0, chunks_per_shard=10),
        TilingConfig(products_per_tile=7, most_sparse_cells=4),
    ],
    ids=["default", "all dense", "many tiles"],
)
def test_cooccurrence_counts_match_brute_force(spark, tiling):
    rng = random.Random(2)
    products = ["", "Ünï", *(f"p{i}" for i in range(78))]
    sizes = [1, 2, 2, 3, 5] * 20 + [40, 45, 50, 70, 80]
    baskets = [rng.sample(products, size) for size in sizes]
    items = [
        {"basket": n, "product_name": p}
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    schema = build_schema(basket=IntegerType(), product_name=StringType())

    pairs_df = count_cooccurrences(
        create_df(spark, items, schema), len(products), tiling
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert values(pairs_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_page_rank_matches_random_walk_stationary_distribution(spark):
    rng = random.Random(3)
    journeys = {
        "reseller": rng.choices("abcde", k=80),
        "c1": "aab",
        "c2": "cx",
        "c3": "yy",
    }
    journeys["into a closed loop"] = "bpqp"
    rows = [
        make_order(f"{step:03d}", customer_id=customer, product_name=product)
        for customer, journey in journeys.items()
        for step, product in enumerate(journey)
    ]
    rows += [
        make_order(customer_id=None, product_name="z"),
        make_order(product_name=None),
        rows[0],
    ]

    nodes = sorted({product for journey in journeys.values() for product in journey})
    weights = np.zeros((len(nodes), len(nodes)))
    for journey in journeys.values():
        for source, target in pairwise(journey):
            weights[nodes.index(source), nodes.index(target)] += source != target
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = 0.85 * transition_weights / transition_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)

    products, incoming_weights, scores = zip(
        *values(product_page_rank(create_cleaned_df(spark, rows)))
    )
    assert list(products) == nodes
    assert list(incoming_weights) == list(weights.sum(axis=0))
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 500)[0], abs=1e-9
    )
