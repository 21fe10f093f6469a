"""Test that mixes meet targets, nest across budgets, and ignore row order and partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.rows import values
from tillbook.llm import mixing


def create_weights_df(spark, **weights):
    rows = [(source, float(weight)) for source, weight in weights.items()]
    return spark.createDataFrame(rows, "source string, weight double")


def test_targets_are_capped_redistributed_and_met_by_nested_mixes(spark):
    docs = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id",
        "if(id < 24000, 'hot', if(id < 29400, 'mid', 'small')) AS source",
    )
    sizes = mixing.measure_sizes(docs, F.expr("1 + 2 * (doc_id % 10)"))
    plan = mixing.plan_mix(
        sizes, create_weights_df(spark, hot=1, mid=1, small=2), [0.1, 1.0]
    )
    assert values(plan, "budget", "source", "source_size", "target") == [
        (0.1, "hot", 240_000, 9_000),
        (0.1, "mid", 54_000, 9_000),
        (0.1, "small", 6_000, 12_000),
        (1.0, "hot", 240_000, 180_000),
        (1.0, "mid", 54_000, 108_000),
        (1.0, "small", 6_000, 12_000),
    ]
    small_mix, large_mix = (
        mixing.count_copies(sizes, plan, budget)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for budget in (0.1, 1.0)
    )
    assert (small_mix.copies <= large_mix.copies).all() and large_mix.copies.max() == 2
    for mix in (small_mix, large_mix):
        sampled_sizes = (mix["size"] * mix.copies).groupby(mix.source).sum()
        assert (
            sampled_sizes - mix.groupby("source").target.first()
        ).abs().max() <= 19 / 2


def test_edge_case_mix_meets_targets_regardless_of_order_and_partitioning(spark):
    rng = random.Random(1)
    sources = [None, "b", "B", "é", "", "😀", "￿"]
    rows = [(n, "a\tb\xa0c " * rng.randrange(1, 9), sources[n % 7]) for n in range(140)]
    rows += [(None, "no id", "b"), (200, None, "empty"), (201, " \n", "empty"), rows[1]]
    rows += [(202, "long " * 50_000, "unweighted")]

    def build_mix(docs):
        sizes = mixing.measure_sizes(docs)
        weights = mixing.assign_cyclic_weights(
            sizes.where("NOT source <=> 'unweighted'"), [5, 2, 1]
        )
        assert dict(weights.collect()) == {
            "": 5,
            "B": 2,
            "b": 1,
            "empty": 5,
            "é": 2,
            "￿": 1,
            "😀": 5,
            None: 2,
        }
        plan = mixing.plan_mix(sizes, weights, [0.03])
        return mixing.apply_mix(docs, plan, 0.03), dict(
            values(plan, "source", "target")
        )

    docs = documents(spark, rows)
    mix, targets = build_mix(docs)
    assert mix.columns == docs.columns
    assert values(mix) == values(
        build_mix(documents(spark, rows[::-1], partitions=1))[0]
    )
    sampled_sizes = Counter()
    for source, text in values(mix, "source", "text"):
        sampled_sizes[source] += len(text.encode().split())
    assert targets["empty"] == targets["unweighted"] == 0
    assert {source: sampled_sizes[source] for source in targets} == pytest.approx(
        targets, abs=16
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    plan = mixing.plan_mix(
        mixing.measure_sizes(docs), create_weights_df(spark, a=1), [1.5]
    )
    assert mixing.apply_mix(docs, plan, 1.5).collect() == []
