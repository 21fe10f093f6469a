"""Tests for the standard reports on handwritten rows, and for reconciling totals across reports."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import create_cleaned_df, create_df, make_order, values
from tillbook.operators import (
    kpis,
    products,
    quality,
    reconciliation,
    spend,
    trends,
    views,
)
from tillbook.queries.inputs import history


def test_sale_with_null_discount_is_counted_but_excluded_from_average(spark):
    rows = [
        make_order(unit_price="10"),
        make_order(unit_price="5", customer_id="c2"),
        make_order(discount_percent=None, quantity=4, customer_id=None),
        make_order(unit_price="99", order_status="RETURNED"),
    ]
    assert values(kpis.category_kpis(create_cleaned_df(spark, rows))) == [
        ("Books", 15, 3, 6, 7.5, 2)
    ]


def test_reports_sort_by_revenue_descending_with_nulls_last(spark):
    def make_sale(name, **overrides):
        return make_order(category=name, payment_method=name, city=name, **overrides)

    rows = [
        make_sale("a", discount_percent=None),
        make_sale("c"),
        make_sale("b"),
        make_sale("d", unit_price="11"),
    ]
    for report in (kpis.category_kpis, kpis.payment_kpis, views.top_cities):
        assert [row[0] for row in report(create_cleaned_df(spark, rows)).collect()] == [
            "d",
            "b",
            "c",
            "a",
        ]


def test_ties_share_rank_and_are_all_included_in_top_n(spark):
    prices = {"a": "5", "b": "5", "c": "4", "d": "3"}
    orders = create_cleaned_df(
        spark, [make_order(product_name=n, unit_price=p) for n, p in prices.items()]
    )

    top_products = products.top_products_per_category(orders).collect()
    top_ranks = [(row.product_name, row.rank_in_category) for row in top_products]
    assert top_ranks == [("a", 1), ("b", 1), ("c", 2)]
    ranks = values(
        products.product_revenue_ranks(orders), "rank_with_gaps", "rank_in_category"
    )
    assert ranks == [(1, 1), (1, 1), (3, 2), (4, 3)]


def test_sales_without_customer_name_are_omitted_but_count_in_running_total(spark):
    rows = [
        make_order("1", discount_percent=None),
        make_order("2"),
        make_order("3", customer_name=""),
        make_order("4"),
    ]
    totals = values(
        spend.running_spend(create_cleaned_df(spark, rows)),
        "order_id",
        "running_total_spend",
    )
    assert totals == [("1", None), ("2", 10), ("4", 30)]


def test_trailing_window_lower_bound_is_exclusive(spark):
    timestamps = [
        "2025-01-01",
        "2025-01-07 23:59:59.999999",
        "2025-01-08",
        "2025-01-08",
    ]
    rows = [
        make_order(str(index), order_timestamp=ts)
        for index, ts in enumerate(timestamps)
    ]
    counts = values(
        spend.trailing_spend(create_cleaned_df(spark, rows), days=7),
        "order_id",
        "orders_7d",
    )
    assert counts == [("0", 1), ("1", 2), ("2", 3), ("3", 3)]


def test_local_dates_respect_daylight_saving_time(spark):
    rows = [
        make_order(order_timestamp="2024-01-15 22:30"),
        make_order(order_timestamp="2024-07-15 22:30"),
    ]
    daily_df = trends.local_day_revenue(create_cleaned_df(spark, rows), "Europe/Paris")
    assert values(daily_df, "local_date", "shifted_orders", "peak_hour") == [
        (date(2024, 1, 15), 0, 23),
        (date(2024, 7, 16), 1, 0),
    ]


def test_revenue_audit_flags_revenue_on_non_completed_orders(spark):
    orders = create_cleaned_df(
        spark,
        [
            make_order(),
            make_order(order_status="CANCELLED"),
            make_order(order_status=None),
        ],
    )
    audit_df = reconciliation.audit_revenue_recognition(
        orders.withColumn("net_revenue", F.col("gross_amount"))
    )
    violations = values(audit_df, "order_status", "violations")
    assert violations == [(None, 1), ("CANCELLED", 1), ("COMPLETED", 0)]


def test_drift_flags_spike_in_missing_values_but_not_isolated_blank(spark):
    rows = [make_order(order_timestamp=f"2025-01-0{day}") for day in (1, 2, 3)] * 20
    rows += [
        make_order(city=""),
        *[make_order(order_timestamp="2025-01-02", discount_percent=None)] * 9,
    ]
    drift_df = quality.daily_quality_drift(create_df(spark, rows)).filter("is_drift")
    assert values(drift_df, "order_date", "column_name") == [
        (date(2025, 1, 2), "discount_percent")
    ]


def test_sql_parameters_prevent_injection(spark):
    orders = create_cleaned_df(
        spark, [make_order("1", city="x' OR 'a' = 'a"), make_order("2")]
    )
    sql = "SELECT order_id FROM transactions_view WHERE city = :city"
    assert values(views.run_sql(orders, sql, {"city": "x' OR 'a' = 'a"})) == [("1",)]


def test_global_temp_view_is_visible_to_other_sessions(spark):
    views.register_view(
        create_cleaned_df(spark, [make_order()]), "shared_orders", shared=True
    )
    assert spark.newSession().table("global_temp.shared_orders").count() == 1


def test_all_breakdowns_reconcile_to_total_revenue(spark, sample_data):
    orders = history(spark, sample_data("sf0.001"))
    breakdowns = {
        kpis.category_kpis: "total_net_revenue",
        kpis.payment_kpis: "total_revenue",
        products.product_revenue: "product_revenue",
        trends.hourly_revenue: "total_revenue",
        reconciliation.revenue_reconciliation: "net_revenue",
    }
    totals = {
        report(orders).agg(F.sum(column)).first()[0]
        for report, column in breakdowns.items()
    }
    assert totals == {orders.agg(F.sum("net_revenue")).first()[0]}


def test_sql_and_dataframe_city_metrics_match(spark, sample_data):
    orders = history(spark, sample_data("sf0.001")).filter("city <> 'Unknown City'")
    city_kpis_df = kpis.payment_kpis(orders.withColumn("payment_method", F.col("city")))
    assert values(views.top_cities(orders, places=10_000)) == values(city_kpis_df)


def test_approximate_distinct_customer_count_is_within_tolerance(spark, sample_data):
    orders = history(spark, sample_data("sf0.01"))
    exact, estimated = (
        dict(
            values(
                kpis.category_kpis(orders, relative_error),
                "category",
                "unique_customers",
            )
        )
        for relative_error in (None, 0.02)
    )
    assert estimated == pytest.approx(exact, rel=0.06, abs=1)
