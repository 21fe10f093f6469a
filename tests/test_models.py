"""Tests for model accuracy on held-out months, data leakage past the cutoff, and edge cases."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import connect_duckdb
from tests.rows import create_cleaned_df, make_order, values
from tillbook.models import recommendations
from tillbook.models.churn import churn_risk
from tillbook.models.demand import demand_forecast
from tillbook.models.recommendations import recommend
from tillbook.models.returns import return_risk
from tillbook.models.segments import customer_segments
from tillbook.operators.cleaning import clean_orders, filter_completed_orders
from tillbook.queries import predictions
from tillbook.queries.inputs import history, read_raw_history

CUTOFF = pd.Timestamp(predictions.CUTOFF)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(sample_data, scale):
    return sample_data(scale)


@pytest.fixture(scope="module")
def dated(data_dir) -> pd.DataFrame:
    valid_predicate = "order_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
    query = (
        f"FROM raw_transactions WHERE {valid_predicate} AND order_timestamp IS NOT NULL"
    )
    return connect_duckdb(data_dir).sql(query).df()


@pytest.fixture(scope="module")
def sold(dated) -> pd.DataFrame:
    return dated[dated.order_status == "COMPLETED"]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_return_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir, dated):
    scored = predictions.return_risk_model(spark, data_dir).toPandas()
    status_counts = dated[dated.order_timestamp >= CUTOFF].order_status.value_counts()
    assert Counter(scored.was_returned) == {
        True: status_counts.RETURNED,
        False: status_counts.COMPLETED,
    }
    assert scored.return_probability.between(0, 1).all()
    assert area_under_roc(scored.was_returned, scored.return_probability) >= 0.70
    assert scored.return_probability.mean() == pytest.approx(
        scored.was_returned.mean(), abs=0.03
    )


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir, sold):
    scored = (
        predictions.customer_churn_model(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    age_days = (CUTOFF - sold.order_timestamp.dt.normalize()).dt.days
    past_order_ages = age_days[age_days > 0].groupby(sold.customer_id)
    assert scored.past_orders.to_dict() == past_order_ages.size().to_dict()
    assert scored.recency_days.to_dict() == past_order_ages.min().to_dict()
    assert (
        scored.churned != scored.index.isin(sold.customer_id[age_days.between(-89, 0)])
    ).all()
    assert area_under_roc(scored.churned, scored.churn_probability) >= 0.80
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.10
    )


def test_forecast_beats_trailing_average_given_enough_sales(
    spark, scale, data_dir, sold
):
    forecast = predictions.category_demand_forecast(spark, data_dir).toPandas()
    day_offset = (sold.order_timestamp.dt.normalize() - CUTOFF).dt.days
    assert len(forecast) == 28 * sold.category[day_offset < 0].nunique()
    expected_units = (
        sold.quantity[day_offset.between(0, 27)].groupby(sold.category).sum()
    )
    reported_units = forecast.groupby("category").actual_units.sum()
    assert Counter(reported_units.to_dict()) == Counter(expected_units.to_dict())

    baseline = (
        sold.quantity[day_offset.between(-28, -1)].groupby(sold.category).sum() / 28
    )
    baseline_error = (
        (forecast.category.map(baseline).fillna(0) - forecast.actual_units).abs().sum()
    )
    forecast_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert forecast_error <= {"sf0.01": 1.1, "sf0.1": 0.8}[scale] * baseline_error


@pytest.mark.parametrize("young", ["the shop", "the largest category"])
def test_forecast_stays_accurate_with_short_history(
    spark, scale, data_dir, sold, young
):
    is_excluded = F.col("order_timestamp") < "2024-08-15"
    if young == "the largest category":
        is_excluded &= (
            F.col("category") == sold.groupby("category").quantity.sum().idxmax()
        )
    forecast = demand_forecast(
        history(spark, data_dir).where(~is_excluded), CUTOFF.date()
    ).toPandas()

    day_offset = (sold.order_timestamp.dt.normalize() - CUTOFF).dt.days
    baseline = (
        sold.quantity[day_offset.between(-28, -1)].groupby(sold.category).sum() / 28
    )
    baseline_error = (
        (forecast.category.map(baseline).fillna(0) - forecast.actual_units).abs().sum()
    )
    forecast_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert forecast_error <= {"sf0.01": 1.1, "sf0.1": 0.8}[scale] * baseline_error


def test_segments_are_non_empty_with_low_within_cluster_variance(spark, data_dir, sold):
    customers = predictions.customer_segments(spark, data_dir).toPandas()
    customer_sales = sold.dropna(subset="customer_id")
    order_dates = customer_sales.order_timestamp.dt.normalize()
    gross = (
        np.floor(customer_sales.unit_price * customer_sales.quantity * 100 + 0.50001)
        / 100
    )
    order_metrics = pd.DataFrame(
        {"age": (order_dates.max() - order_dates).dt.days, "gross": gross}
    )
    expected_rfm = order_metrics.groupby(customer_sales.customer_id).agg(
        {"age": ["min", "size"], "gross": "sum"}
    )
    actual_rfm = (
        customers.set_index("customer_id").sort_index().drop(columns="segment_no")
    )
    assert list(actual_rfm.index) == list(expected_rfm.index)
    assert np.allclose(actual_rfm, expected_rfm, rtol=0, atol=0.001)

    log_features = np.log1p(customers[["recency_days", "frequency", "gross_total"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment_no).mean() >= 0.95
    inertia = squared_distances[customers.index, customers.segment_no].sum()
    assert inertia <= 0.35 * (scaled_features**2).to_numpy().sum()


def test_recommendations_beat_popularity_baseline_given_enough_sales(
    spark, scale, data_dir, sold
):
    recs = predictions.product_recommendations(spark, data_dir).toPandas()
    purchases = sold.dropna(subset=["customer_id", "product_name"])
    is_before_cutoff = purchases.order_timestamp < CUTOFF
    purchased, held_out, recommended = (
        df.groupby("customer_id").product_name.agg(set).to_dict()
        for df in (purchases[is_before_cutoff], purchases[~is_before_cutoff], recs)
    )
    assert recommended.keys() == purchased.keys()
    assert all(
        len(products - purchased[customer]) == 10
        for customer, products in recommended.items()
    )

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in held_out.keys() & purchased.keys():
        baseline = [
            product for product in best_sellers if product not in purchased[customer]
        ][:10]
        hits += not held_out[customer].isdisjoint(recommended[customer])
        baseline_hits += not held_out[customer].isdisjoint(baseline)
    assert hits >= {"sf0.01": 0.8, "sf0.1": 1.2}[scale] * baseline_hits


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommend_ranks_all_unpurchased_products_in_small_catalog(spark, awkward_data):
    orders_df = history(spark, awkward_data)
    purchases_df = filter_completed_orders(
        orders_df, "customer_id", "product_name", "order_timestamp"
    )
    train_df = purchases_df.where(F.col("order_date") < predictions.CUTOFF)
    purchased_pairs = set(values(train_df, "customer_id", "product_name"))
    recs = values(recommend(orders_df, predictions.CUTOFF))

    all_pairs = {
        (customer, product)
        for customer, _ in purchased_pairs
        for _, product in purchased_pairs
    }
    assert sorted((row[0], row[2]) for row in recs) == sorted(
        all_pairs - purchased_pairs
    )
    for previous_row, (customer, rank, _, score) in zip([(None,), *recs], recs):
        assert rank == (previous_row[1] + 1 if previous_row[0] == customer else 1)
        assert rank == 1 or score <= previous_row[3]


def test_recommend_scales_partitions_with_candidates_without_changing_results(
    spark, monkeypatch
):
    num_customers = 10 * spark.sparkContext.defaultParallelism
    rows = [
        make_order(customer_id=f"c{n}", product_name=f"p{n % 7}")
        for n in range(num_customers)
    ]
    orders_df = create_cleaned_df(spark, rows)
    cutoff = date(2025, 2, 1)
    expected = values(recommend(orders_df, cutoff))

    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 100, raising=False)
    recs_df = recommend(orders_df, cutoff)
    assert recs_df.rdd.getNumPartitions() == num_customers // 5
    assert values(recs_df) == expected and len(expected) == 6 * num_customers


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (return_risk, ["order_id", "order_timestamp", "return_probability"]),
        (churn_risk, ["customer_id", "churn_probability"]),
        (recommend, ["customer_id", "product_name", "score"]),
        (demand_forecast, ["category", "forecast_date", "forecast_units"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward_data, model, columns
):
    cutoff = date(2024, 6, 1)
    raw_df = read_raw_history(spark, awkward_data)
    swapped_df = raw_df.replace(
        {"COMPLETED": "RETURNED", "RETURNED": "COMPLETED"}, subset="order_status"
    )
    is_before_cutoff = F.col("order_timestamp").cast("date") < cutoff
    perturbed_df = raw_df.where(is_before_cutoff).union(
        swapped_df.where(~is_before_cutoff)
    )

    expected, actual = (
        values(model(clean_orders(df), cutoff), *columns)
        for df in (raw_df, perturbed_df)
    )
    assert expected and all(row[-1] >= 0 for row in expected)
    assert [(*row[:-1], pytest.approx(row[-1])) for row in expected] == actual


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    cutoff = date(2025, 1, 6)
    days = [cutoff + timedelta(offset) for offset in range(-112, 7)]
    rows = [
        make_order(order_timestamp=day.isoformat(), quantity=day.isoweekday())
        for day in days
    ]
    rows.append(make_order(order_timestamp="2025-01-01", quantity=500))
    forecast_df = demand_forecast(
        create_cleaned_df(spark, rows), cutoff, horizon_days=7
    )
    assert values(forecast_df, "actual_units", "forecast_units") == [
        (n, n) for n in range(1, 8)
    ]


def test_forecast_handles_short_history_with_epoch_timestamp(spark):
    days = ["1970-01-01", "2025-01-03", "2025-01-04", "2025-01-05"]
    rows = [make_order(order_timestamp=day, quantity=4) for day in days]
    forecast_df = demand_forecast(
        create_cleaned_df(spark, rows), date(2025, 1, 6), horizon_days=7
    )
    assert values(forecast_df, "forecast_units") == [(4,)] * 7


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_customers_share_segment_with_few_distinct_profiles(spark, kinds):
    rows = [make_order(customer_id=f"c{n}", quantity=1 + n % kinds) for n in range(8)]
    assignments = set(
        values(
            customer_segments(create_cleaned_df(spark, rows)),
            "gross_total",
            "segment_no",
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds
