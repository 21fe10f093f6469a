"""Test order validation rules and amount calculations against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.rows import create_cleaned_df, create_df, make_order, values
from tillbook.functions.money import divide_to_cents
from tillbook.functions.timestamps import from_instant, to_instant
from tillbook.operators import kpis
from tillbook.operators.cleaning import RowCounts, clean_orders
from tillbook.schema import CLEAN_ORDER_SCHEMA, MONEY_TOTAL_TYPE, build_schema
from tillbook.session import default_settings


def test_cleaned_orders_match_declared_schema(spark):
    assert (
        create_cleaned_df(spark, [make_order()]).schema.simpleString()
        == CLEAN_ORDER_SCHEMA.simpleString()
    )


def test_valid_order_requires_id_and_positive_quantity_and_price(spark):
    invalid = [
        make_order(None),
        make_order(quantity=0),
        make_order(quantity=-1),
        make_order(quantity=None),
    ]
    invalid += [
        make_order(unit_price="0"),
        make_order(unit_price="-1"),
        make_order(unit_price=None),
    ]
    valid = [
        make_order(""),
        make_order("bare", customer_id=None, category=None, order_timestamp=None),
    ]
    raw_df = create_df(spark, invalid + valid)

    assert values(clean_orders(raw_df), "order_id") == [("",), ("bare",)]
    assert str(RowCounts.of(raw_df)) == "9 raw rows, 2 valid, 7 dropped"


def test_fills_defaults_only_for_null_and_empty_strings(spark):
    rows = [
        make_order(str(n), customer_name=text, city=text)
        for n, text in enumerate([None, "", " "])
    ]
    assert values(
        create_cleaned_df(spark, rows), "order_id", "customer_name", "city"
    ) == [
        ("0", "Unknown Customer", "Unknown City"),
        ("1", "Unknown Customer", "Unknown City"),
        ("2", " ", " "),
    ]


@pytest.mark.parametrize(
    ("price", "quantity", "discount", "amounts"),
    [
        ("19.99", 3, "0.15", ("59.97", "9.00", "50.97")),
        ("1.005", 1, "0", ("1.01", "0", "1.01")),
        ("0.333", 3, "0.005", ("1.00", "0.01", "0.99")),
        ("0.10", 1, "-0.05", ("0.10", "-0.01", "0.11")),
        ("10", 1, "10", ("10", "100", "-90")),
        ("10", 2, None, ("20", None, None)),
    ],
)
def test_amounts_are_exact_and_round_half_away_from_zero(
    spark, price, quantity, discount, amounts
):
    orders_df = create_cleaned_df(
        spark,
        [make_order(unit_price=price, quantity=quantity, discount_percent=discount)],
    )
    expected = tuple(amount and Decimal(amount) for amount in amounts)
    assert values(orders_df, "gross_amount", "discount_amount", "net_revenue") == [
        expected
    ]


def test_only_completed_orders_have_revenue(spark):
    statuses = [
        None,
        "CANCELLED",
        "COMPLETED",
        "COMPLETED ",
        "PENDING",
        "RETURNED",
        "completed",
    ]
    orders_df = create_cleaned_df(
        spark, [make_order(order_status=status) for status in statuses]
    )
    assert values(orders_df, "order_status", "net_revenue", "is_successful_sale") == [
        (status, 10 if status == "COMPLETED" else 0, status and status == "COMPLETED")
        for status in statuses
    ]


def test_maximum_values_do_not_overflow(spark):
    max_order = make_order(
        unit_price="999999999999", quantity=2**31 - 1, discount_percent="-999"
    )
    (kpi_row,) = kpis.category_kpis(create_cleaned_df(spark, [max_order] * 3)).collect()
    assert kpi_row.avg_order_value == 999_999_999_999 * (2**31 - 1) * 1000


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_date_parts_ignore_session_time_zone(spark, zone):
    rows = [
        make_order(order_timestamp="2024-12-31 23:30"),
        make_order(order_timestamp="2024-03-10 02:30"),
    ]
    with default_settings(spark, {"spark.sql.session.timeZone": zone}):
        date_parts = values(
            create_cleaned_df(spark, rows), "order_date", "order_month", "order_hour"
        )
    assert date_parts == [
        (date(2024, 3, 10), "2024-03", 2),
        (date(2024, 12, 31), "2024-12", 23),
    ]


def test_timestamp_in_dst_gap_round_trips_through_instant(spark):
    df = create_df(spark, [make_order(order_timestamp="2024-03-10 02:30:00.000001")])
    instant = to_instant(F.col("order_timestamp"))
    with default_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = values(df.select(F.unix_micros(instant), from_instant(instant)))
    assert actual == [(1_710_037_800_000_001, datetime(2024, 3, 10, 2, 30, 0, 1))]


def test_means_round_correctly_near_half_cent_boundary(spark):
    cases = [
        {
            "amount": Decimal(sign * (divisor // 2 + offset + 7 * divisor)) / 100,
            "parts": divisor,
        }
        for divisor in (2, 7, 10**5, 10**12 + 1)
        for offset in (-1, 0, 1)
        for sign in (-1, 1)
    ]
    df = create_df(
        spark, cases, build_schema(amount=MONEY_TOTAL_TYPE, parts=LongType())
    )
    means_df = df.withColumn("mean", divide_to_cents(F.col("amount"), F.col("parts")))
    for amount, divisor, mean in means_df.collect():
        cents = int(abs(Fraction(amount)) * 100 / divisor + Fraction(1, 2))
        assert mean * 100 == (cents if amount > 0 else -cents)
