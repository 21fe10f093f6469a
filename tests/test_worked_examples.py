"""Check queries against hand-computed results, independently of their SQL definitions."""

from datetime import date, datetime

import pytest
from pyspark.sql import Observation

from tests.rows import make_arrival, make_order, update, values, write_tables
from tillbook.queries import customers, quality, sales


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, raw_transactions=(), *args, **tables):
        data_dir = write_tables(tmp_path, raw_transactions=raw_transactions, **tables)
        return query(spark, data_dir, *args)

    return run_query


def make_order_on(month_day, order_id="o1", **overrides):
    return make_order(
        order_id, order_timestamp=month_day and f"2025-{month_day}", **overrides
    )


def test_spelling_variants_include_unicode_normalization_forms(answer):
    composed, decomposed = "Zürau", "Zürau"
    cities = [composed] * 3 + [decomposed] * 2 + [f" {decomposed.upper()}", "Zurau"]
    assert values(
        answer(quality.label_variants, [make_order(city=city) for city in cities])
    ) == [
        ("city", f" {decomposed.upper()}", composed, 1, 10),
        ("city", decomposed, composed, 2, 20),
    ]


def test_analyst_sql_allows_unaliased_dotted_and_duplicate_columns(answer):
    sql = """SELECT sum(net_revenue) * 1.2, min(unit_price) AS `a.b`, sum(gross_amount) AS x,
              min(gross_amount) AS x FROM transactions_view"""
    result = answer(sales.analyst_sql, [make_order(), make_order(quantity=4)], sql)
    assert result.columns == ["(sum(net_revenue) * 1.2)", "a.b", "x", "x"]
    assert {dtype for _, dtype in result.dtypes} == {"double"}
    assert result.collect() == [(60, 10, 50, 10)]


def test_cleaning_reports_row_counts_via_observation(answer):
    observation = Observation()
    assert (
        len(
            answer(
                sales.clean_transactions, [make_order(), make_order(None)], observation
            ).collect()
        )
        == 1
    )
    assert observation.get == {"raw_rows": 2, "valid_rows": 1}


def test_missing_values_are_reported_for_orders_with_null_timestamp(answer):
    drift_df = answer(
        quality.daily_quality_drift,
        [make_order_on("01-01"), make_order_on(None, city="")],
    )
    city_counts = values(
        drift_df.filter("column_name = 'city'"), "order_date", "order_rows", "gap_rows"
    )
    assert city_counts == [(None, 1, 1), (date(2025, 1, 1), 1, 0)]


def test_blanks_are_filled_with_latest_value_as_of_order_time(answer):
    rows = [
        make_order_on("01-01", "first", customer_name="", city="Oak"),
        make_order_on("01-02", "tie", customer_name="Unknown Customer", city=" "),
        make_order_on("01-02", "ada", city=None),
        make_order_on("01-02", "bo", customer_name="Bo", city="Elm"),
        make_order_on(None, "undated", customer_name=None, city="Ash"),
        make_order_on(None, "undated", city=None),
        make_order_on("01-03", "guest", customer_id=None, customer_name=None),
        make_order_on("01-03", "guest", customer_id=None),
    ]
    filled_df = answer(quality.blank_field_backfill, rows).drop(
        "customer_id", "order_timestamp"
    )
    assert values(filled_df) == [
        ("ada", "Ada", "Elm", False, True),
        ("bo", "Bo", "Elm", False, False),
        ("first", "Unknown Customer", "Oak", False, False),
        ("guest", "Ada", "Northam", False, False),
        ("guest", "Unknown Customer", "Northam", False, False),
        ("tie", "Bo", " ", True, False),
        ("undated", "Ada", "Unknown City", False, False),
        ("undated", "Unknown Customer", "Ash", False, False),
    ]


def test_restatement_diff_is_scoped_to_restated_dates_and_categories(answer):
    old = [
        make_order("same"),
        make_order("gone"),
        *[make_order("halved")] * 2,
        make_order("toy", category="Toys"),
    ]
    new = [
        make_order("same"),
        make_order("halved"),
        make_order("new", quantity=3, discount_percent="0.1"),
    ]
    assert values(answer(quality.restatement_diff, old, restated_orders=new)) == [
        ("gone", "removed", 1, 0, -10),
        ("halved", "changed", 2, 1, -10),
        ("new", "added", 0, 1, 27),
    ]


@pytest.fixture
def changes():
    statuses = {1: "PENDING", 2: "PENDING", 3: None, 4: "PENDING"}
    timestamps = {n: f"2025-01-0{min(n + 1, 4)} 10:00" for n in statuses}
    return [update(n, timestamps[n], order_status=statuses[n]) for n in (4, 2, 2, 3, 1)]


def test_returning_to_previous_status_starts_new_period(answer, changes):
    jan_2 = datetime(2025, 1, 2, 10)
    jan_4 = datetime(2025, 1, 4, 10)
    assert values(answer(quality.order_status_history, order_updates=changes)) == [
        ("o1", 1, "PENDING", jan_2, jan_4, 2, False),
        ("o1", 2, None, jan_4, jan_4, 1, False),
        ("o1", 3, "PENDING", jan_4, None, 1, True),
    ]


def test_transitions_start_from_first_arrival(answer, changes):
    arrivals = [
        make_arrival(2, "2025-01-01"),
        make_arrival(1, "2025-01-02", order_status="ON_HOLD"),
    ]
    result = answer(
        quality.status_transitions, order_updates=changes, daily_orders=arrivals
    )
    assert values(result) == [
        (None, "PENDING", 1, 1, 72, 72),
        ("ON_HOLD", "PENDING", 1, 1, 24, 24),
        ("PENDING", None, 1, 1, 72, 72),
    ]


def test_rfm_scores_use_count_of_strictly_lower_ranked_customers(answer):
    rows = [
        make_order_on("01-01"),
        make_order_on("01-09"),
        make_order_on("01-09", customer_id="c2", quantity=5),
    ]
    rows += [make_order_on("01-05", customer_id="c3", discount_percent=None)]
    rows += [make_order_on("02-01", customer_id=None)]
    assert values(answer(customers.customer_rfm_scores, rows)) == [
        ("c1", 0, 2, 20, 2, 4, 2),
        ("c2", 0, 1, 50, 2, 1, 4),
        ("c3", 4, 1, 0, 1, 1, 1),
    ]


def test_cohorts_use_calendar_months_since_first_sale(answer):
    rows = [
        make_order_on("01-31"),
        make_order_on("03-01"),
        make_order_on("03-02"),
        make_order_on("01-05", customer_id="c2"),
    ]
    rows += [make_order_on("01-05", customer_id="c3", order_status="RETURNED")]
    rows += [make_order_on("02-01", customer_id="c3")]
    assert values(answer(customers.cohort_retention, rows)) == [
        ("2025-01", 0, 2, 2, 1, 20),
        ("2025-01", 2, 1, 2, 0.5, 20),
        ("2025-02", 0, 1, 1, 1, 10),
    ]


def test_monthly_trend_does_not_compare_across_missing_months(answer):
    rows = [
        make_order_on("01-01"),
        make_order_on("02-01", unit_price="20.01"),
        make_order_on("04-01", quantity=4),
    ]
    assert values(
        answer(
            sales.monthly_trend, [*rows, make_order_on("05-01", discount_percent=None)]
        )
    ) == [
        ("2025-01", 1, 10, None, 10),
        ("2025-02", 1, 20.01, 10.01, 15.01),
        ("2025-04", 1, 40, None, 30.01),
        ("2025-05", 1, None, None, 40),
    ]


def test_price_outliers_differ_from_median_by_more_than_10x(answer):
    prices = ["0.99", "1", "9", "11", "100", "100.01"]
    rows = [make_order(price, unit_price=price) for price in prices] + [
        make_order(product_name="Alone")
    ]
    outliers = answer(quality.price_outliers, rows)
    assert values(outliers, "order_id", "median_price", "direction") == [
        ("0.99", 10, "low"),
        ("100.01", 10, "high"),
    ]
