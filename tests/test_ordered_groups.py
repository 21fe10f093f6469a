"""Sliced window scans must match a sequential reference implementation and split skewed groups."""

import random
import time
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tests.ahead import CLUSTER_SETTINGS, create_isolated_session
from tests.rows import create_df, values
from tillbook.plans.explain import describe_plan
from tillbook.plans.ordered import Lead, OrderedGroups, Lag, RunningMax, RunningSum
from tillbook.schema import build_schema
from tillbook.session import default_settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

COLUMNS = build_schema(key=StringType(), place=IntegerType(), amount=IntegerType())


def compute_expected_rows(rows: list[dict]):
    for key, group_rows in groupby(
        sorted(rows, key=lambda r: str(r["key"])), lambda r: r["key"]
    ):
        group_rows = sorted(group_rows, key=lambda row: row["place"])
        positions = [None, *(row["place"] for row in group_rows), None]
        for index, row in enumerate(group_rows):
            amounts = [
                r["amount"] for r in group_rows[: index + 1] if r["amount"] is not None
            ]
            aggregates = (sum(amounts), max(amounts)) if amounts else (None, None)
            yield (
                row["place"],
                key,
                *aggregates,
                positions[index],
                positions[index + 2],
            )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_scan_matches_sequential_reference(spark, hot_key):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([hot_key, f"k{rng.randrange(60)}"]),
            "place": position,
            "amount": rng.randrange(-9, position) if position // 100 % 2 else None,
        }
        for position in rng.sample(range(600), 600)
    ]
    scanned = OrderedGroups.of(
        create_df(spark, rows, COLUMNS), ["key"], ["place"]
    ).scan(
        total=RunningSum(F.col("amount")),
        greatest=RunningMax(F.col("amount")),
        before=Lag(F.col("place")),
        after=Lead(F.col("place")),
    )
    actual = values(
        scanned.rows, "place", "key", "total", "greatest", "before", "after"
    )
    assert actual == sorted(compute_expected_rows(rows))
    assert scanned.rows.columns == [
        *COLUMNS.names,
        "total",
        "greatest",
        "before",
        "after",
    ]


def test_opening_row_sorts_first_in_group(spark):
    rows = [{"key": "hot", "place": position, "amount": 1} for position in range(200)]
    opening_df = create_df(spark, [{"key": "hot", "amount": 1000}], COLUMNS).drop(
        "place"
    )
    groups = OrderedGroups.of(
        create_df(spark, rows, COLUMNS), ["key"], ["place"]
    ).opened_by(opening_df)
    totals = values(groups.scan(total=RunningSum(F.col("amount"))).rows, "total")
    assert totals == [(1000 + count,) for count in range(201)]


@pytest.mark.parametrize("place", ["id", "id % 2"], ids=["distinct rows", "copies"])
def test_skewed_group_is_distributed_across_tasks(spark, place):
    df = spark.range(20_000).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", f"{place} AS place"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = OrderedGroups.of(df, ["key"], ["place"]).scan(
            number=RunningSum(F.lit(1))
        )
        result = numbered.rows.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.number) == list(range(1, 20_001))
    assert result.sort_values("number").place.is_monotonic_increasing
    assert result.task.value_counts().max() < 0.3 * len(result)


def test_planning_is_fast_with_thousands_of_slices(spark):
    session = create_isolated_session(
        spark, {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": "20000"}
    )
    df = session.range(0, 200_000, 1, 2).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", "id"
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"]).scan(number=RunningSum(F.lit(1))).rows
    )
    start_time = time.monotonic()
    plan = describe_plan(numbered_df)
    assert time.monotonic() - start_time < 20
    assert len(plan) < 50_000


def test_row_numbers_stay_ordered_across_hundreds_of_slices(spark):
    session = create_isolated_session(
        spark, {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": "200"}
    )
    df = session.range(0, 20_000, 1, 2).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", "id"
    )
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"]).scan(number=RunningSum(F.lit(1))).rows
    )
    assert numbered_df.where("number = id + 1").count() == 20_000


def test_sampling_preserves_scan_parallelism(spark):
    task_count = spark.sparkContext.accumulator(0)

    def count_extra_tasks(batches):
        task_count.add(TaskContext.get().partitionId() >= 8)
        yield from batches

    df = spark.range(0, 2000, 1, 20).selectExpr("id % 2 AS key", "id")
    OrderedGroups.of(df.mapInArrow(count_extra_tasks, df.schema), ["key"], ["id"])
    assert task_count.value == 20 - 8
