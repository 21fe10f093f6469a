"""Test sketches and sampling against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import create_cleaned_df, create_df, make_order, values
from tillbook.operators import sketches
from tillbook.operators.cleaning import filter_completed_orders, filter_valid_orders
from tillbook.operators.sampling import stratified_sample
from tillbook.queries import estimates
from tillbook.queries.inputs import history, read_raw_history
from tillbook.schema import ORDER_COLUMNS


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data):
    return sample_data("sf0.01") if request.param == "sample" else awkward_data


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def approx_customer_count(rows):
    return pytest.approx(
        len({row.customer_id for row in rows} - {None}), rel=0.05, abs=2
    )


def test_approx_unique_customers_at_every_grouping_level(spark, data_dir):
    completed_orders = filter_completed_orders(history(spark, data_dir)).collect()
    groups = {
        **group_rows(completed_orders, lambda row: (0, row.category, row.order_month)),
        **group_rows(completed_orders, lambda row: (1, row.category, None)),
        **group_rows(completed_orders, lambda row: (2, None, row.order_month)),
        (3, None, None): completed_orders,
    }
    actual = {
        row[:3]: row[3:]
        for row in values(estimates.approx_unique_customers(spark, data_dir))
    }
    assert actual == {
        key: (len(rows), approx_customer_count(rows)) for key, rows in groups.items()
    }


def test_rolling_customers(spark, data_dir):
    completed_orders = filter_completed_orders(
        history(spark, data_dir), "customer_id", "order_timestamp"
    ).collect()
    orders_by_day = group_rows(completed_orders, lambda row: row.order_date.toordinal())
    actual = values(estimates.approx_rolling_customers(spark, data_dir))
    assert [row[0].toordinal() for row in actual] == sorted(orders_by_day)
    for day, order_count, *customer_counts in actual:
        assert order_count == len(orders_by_day[day.toordinal()])
        for window_days, estimate in zip((7, 30), customer_counts):
            rows = [
                row
                for lag in range(window_days)
                for row in orders_by_day[day.toordinal() - lag]
            ]
            assert estimate == approx_customer_count(rows)


def test_customer_estimates_are_independent_of_partitioning_and_duplicates(spark):
    orders_df = create_cleaned_df(
        spark, [make_order(customer_id=f"c{i}") for i in range(30_000)]
    )
    input_dfs = [orders_df.coalesce(1), orders_df.union(orders_df).repartition(7)]
    actual = {
        sketches.estimate_rolling_customers(df).first().customers_7d for df in input_dfs
    }
    assert list(actual) == [pytest.approx(30_000, rel=0.03)]


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    completed_orders = filter_completed_orders(
        history(spark, data_dir), "net_revenue"
    ).collect()
    groups = group_rows(
        completed_orders, lambda row: (row.order_month, row.payment_method)
    )
    actual = values(estimates.approx_order_value_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for month, method, count, *percentiles in actual:
        net_revenues = sorted(float(row.net_revenue) for row in groups[month, method])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            rank = net_revenues.index(estimate)
            assert rank <= (quantile + 0.002) * count + 1
            assert rank + net_revenues.count(estimate) >= (quantile - 0.002) * count - 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(
    spark, data_dir
):
    raw_df = read_raw_history(spark, data_dir)
    valid_orders = filter_valid_orders(raw_df).collect()
    sample_df = stratified_sample(raw_df)
    stratum_sizes = Counter((row.category, row.order_status) for row in valid_orders)

    sample_counts = Counter(
        values(sample_df, "category", "order_status", "stratum_rows")
    )
    assert sample_counts == {
        (*stratum, size): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(values(sample_df, *ORDER_COLUMNS)) <= Counter(
        map(tuple, valid_orders)
    )
    assert values(stratified_sample(raw_df.repartition(5, "city"))) == values(sample_df)


def test_sample_is_uniform_and_includes_duplicates_proportionally(spark):
    raw_df = create_df(
        spark,
        [make_order(f"{n:05d}") for n in range(2000)] + [make_order("copied")] * 1000,
    )
    sampled_ids = [
        order_id
        for (order_id,) in values(stratified_sample(raw_df, one_in=10), "order_id")
    ]
    assert sampled_ids.count("copied") == 100
    assert sum(order_id < "01000" for order_id in sampled_ids) == pytest.approx(
        100, abs=25
    )
    assert values(stratified_sample(raw_df, one_in=10, seed=1), "order_id") != [
        (order_id,) for order_id in sampled_ids
    ]


@pytest.mark.parametrize("size", [99_991, 100_000, 100_001])
def test_large_stratum_sample_has_exact_size_and_proportional_duplicates(spark, size):
    order_id = F.expr("if(id % 3 = 0, 'copied', string(id))")
    raw_df = create_df(spark, [make_order()]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    sample_df = stratified_sample(raw_df.withColumn("order_id", order_id), one_in=10)
    sample_counts = Counter(values(sample_df, "order_id"))
    assert sample_counts.total() == math.ceil(size / 10)
    assert sample_counts.pop(("copied",)) == pytest.approx(size / 30, abs=2)
    assert set(sample_counts.values()) == {1}
