"""Tests for query plan properties that matter at scale, and for scratch storage."""

import re
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.rows import values
from tillbook.plans.explain import describe_plan
from tillbook.plans.joins import _apply_bloom_filter, join_groups, semi_join, anti_join
from tillbook.plans.scratch import (
    create_scratch_path,
    scratch_scope,
    get_checkpoint_folder,
)
from tillbook.plans.together import run_concurrently
from tillbook.queries.catalog import discover_queries
from tillbook.session import default_settings


@pytest.fixture
def plan_of(spark, awkward_data):
    return lambda name: describe_plan(
        discover_queries()[name](spark, awkward_data), "formatted"
    )


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("revenue_by_category")
    (filters,), (schema,) = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert (
        "EqualTo(order_status,COMPLETED)" in filters
        and "GreaterThan(quantity,0)" in filters
    )
    assert "customer_name" not in schema and "order_timestamp" not in schema


def test_category_filter_prunes_partitions(plan_of):
    plan = plan_of("lake_pruned_read")
    assert re.search(r"PartitionFilters: .*category#\d+ = Books", plan)
    assert "customer_name" not in plan


def test_top_n_limits_apply_before_shuffle(plan_of):
    assert count_plan_nodes(plan_of("top_cities"), "TakeOrderedAndProject") == 1
    assert (
        count_plan_nodes(plan_of("top_products_per_category"), "WindowGroupLimit") == 2
    )
    assert count_plan_nodes(plan_of("top_customers_per_city"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_transactions", 0),
        ("revenue_by_category", 1),
        ("quality_audit", 1),
        ("deduplicate_orders", 1),
        ("customer_running_spend", 1),
        ("customer_lifetime_summary", 1),
        ("order_status_history", 1),
    ],
)
def test_plan_has_one_scan_and_no_extra_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert "Python" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("name", "other_shuffles"),
    [
        ("customer_running_spend", 1),
        ("customer_trailing_spend", 1),
        ("blank_field_backfill", 1),
        ("order_status_history", 4),
    ],
)
def test_sliced_windows_scan_and_shuffle_rows_once(
    spark, awkward_data, name, other_shuffles
):
    result = discover_queries()[name](spark, awkward_data)
    # Disable AQE so that exchange reuse is visible in the plan before execution.
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = describe_plan(result, "formatted")
    assert (
        len(
            [scan for scan in re.findall("ReadSchema: .*", plan) if "_cuts" not in scan]
        )
        == 1
    )
    assert plan.lower().count("shufflepartitionidpassthrough") == 1
    assert count_plan_nodes(plan, "Exchange") == 1 + other_shuffles


def test_cube_expand_input_excludes_customer_id(plan_of):
    (expand_node,) = re.findall(r"\(\d+\) Expand.*\nInput .*", plan_of("revenue_cube"))
    assert "category" in expand_node and "customer_id" not in expand_node


def test_describe_plan_does_not_execute_query(spark):
    assert "Range" in describe_plan(
        spark.range(1).select(F.raise_error("this was run"))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_join_optimization_applies_between_aggregations(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    aggregated_df = df.groupBy("key").agg(F.max("id").alias("top"))
    result = (
        join_groups(df, aggregated_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.expr("top - id")))
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, skew_settings):
        result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_bloom_filter_applies_before_shuffle_when_keys_cannot_be_broadcast(spark):
    df = spark.range(200_000).selectExpr("nullif(string(id), '0') AS key", "id")
    keys_df = df.filter("id % 10 = 0").select("key")
    assert 20_000 <= _apply_bloom_filter(df, keys_df).count() < 20_100

    matched_df = semi_join(df, keys_df)
    assert values(matched_df, "id") == [(row_id,) for row_id in range(0, 200_000, 10)]
    prefilter_pattern = r"Exchange hashpartitioning.*\n.*BroadcastHashJoin.*LeftSemi"
    assert re.search(prefilter_pattern, describe_plan(matched_df))
    assert values(anti_join(df, keys_df).groupBy(F.expr("id % 10 = 0")).count()) == [
        (False, 180_000)
    ]


def test_concurrent_jobs_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope():
        paths = run_concurrently(
            spark, {name: lambda: create_scratch_path(spark, "test") for name in "ab"}
        )
        assert all(Path(path).is_dir() for path in paths.values())
    assert not any(Path(path).exists() for path in paths.values())
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"sound": lambda: 1, "broken": lambda: 1 / 0})


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer = Path(create_scratch_path(spark, "test"))
    with scratch_scope():
        inner = Path(create_scratch_path(spark, "test"))
        assert inner.is_dir()
    assert outer.is_dir() and not inner.exists()
    assert outer.parent == Path(get_checkpoint_folder(spark).path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_explicit_config_and_reset_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "1", "spark.tillbook.example": "on"}
    with default_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["8", "on"]
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_default_settings_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"spark.tillbook.example": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.tillbook.example", None) == "on"
    assert spark.conf.get("spark.tillbook.example", None) is None
