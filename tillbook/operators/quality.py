"""Data quality checks on raw orders: missing values, duplicates, inconsistencies and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import fill_blank, is_blank, concat_matching_names
from tillbook.operators.cleaning import (
    is_completed,
    is_valid,
    filter_valid_orders,
    with_amounts,
)
from tillbook.operators.distributions import exact_percentiles
from tillbook.operators.products import PRODUCT_KEY
from tillbook.plans.joins import join_groups, semi_join
from tillbook.plans.scratch import materialize
from tillbook.schema import ORDER_COLUMNS

REQUIRED_TEXT_COLUMNS = ("order_id", "customer_id", "category", "product_name")
CATEGORICAL_COLUMNS = (
    "category",
    "product_name",
    "city",
    "payment_method",
    "order_status",
)


def quality_audit(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of what cleaning drops, imputes and leaves missing.

    A dropped row counts once for each check it fails. Imputed and missing values are counted
    among valid rows only.
    """
    missing_checks = {
        "imputed_names": is_blank("customer_name"),
        "imputed_cities": is_blank("city"),
        "missing_category": is_blank("category"),
        "missing_status": F.col("order_status").isNull(),
        "missing_timestamp": F.col("order_timestamp").isNull(),
        "completed_without_revenue": is_completed()
        & F.col("discount_percent").isNull(),
    }
    valid = F.col("is_valid")
    return raw.withColumn("is_valid", is_valid()).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        (F.count("*") - F.count_if(valid)).alias("dropped_rows"),
        F.count_if(_is_not_positive("quantity")).alias("bad_quantity"),
        F.count_if(_is_not_positive("unit_price")).alias("bad_price"),
        F.count_if(F.col("order_id").isNull()).alias("missing_order_id"),
        *[
            F.count_if(valid & check).alias(name)
            for name, check in missing_checks.items()
        ],
    )


def daily_quality_drift(raw: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Count missing values per day and column, and compare them with the rate on all other days.

    Nulls, blank strings and non-positive prices or quantities count as missing. `is_drift` is set
    when the count is more than `z_threshold` standard deviations above the expected count.
    Overall totals would hide the few days on which a source was broken. Orders without a
    timestamp are reported as an extra day with a null date.
    """
    missing_checks = {
        **{name: is_blank(name) for name, dtype in raw.dtypes if dtype == "string"},
        "unit_price": _is_not_positive("unit_price"),
        "quantity": _is_not_positive("quantity"),
        "discount_percent": F.col("discount_percent").isNull(),
    }

    def sum_other_days(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("column_name")) - F.col(column)

    expected = F.col("order_rows") * F.col("usual_share")
    # Counts of rare events are roughly Poisson, so the standard deviation is sqrt(expected).
    # Adding 1 prevents a single missing value from being flagged as drift.
    is_drift = F.col("gap_rows") > expected + z_threshold * F.sqrt(expected + 1)
    baseline_rate = F.try_divide(
        sum_other_days("gap_rows"), sum_other_days("order_rows")
    )
    missing_counts = [
        F.count_if(check).alias(name) for name, check in missing_checks.items()
    ]
    return (
        raw.groupBy(F.col("order_timestamp").cast("date").alias("order_date"))
        .agg(F.count("*").alias("order_rows"), *missing_counts)
        .unpivot(
            ["order_date", "order_rows"],
            list(missing_checks),
            "column_name",
            "gap_rows",
        )
        .withColumn("usual_share", baseline_rate)
        .withColumn("is_drift", is_drift.eqNullSafe(True))
    )


def with_failed_rules(raw: DataFrame) -> DataFrame:
    """Add `failed_rules`, which lists the columns that fail validation, or is null if all pass.

    Spark's file readers ignore a schema's NOT NULL, so required fields need this check. It is
    stricter than cleaning, which tolerates a missing customer, category or product.
    """
    violations = {
        **{column: is_blank(column) for column in REQUIRED_TEXT_COLUMNS},
        "unit_price": _is_not_positive("unit_price"),
        "quantity": _is_not_positive("quantity"),
        "discount_percent": ~F.col("discount_percent").between(0, 1),
    }
    return raw.withColumn(
        "failed_rules", F.nullif(concat_matching_names(violations), F.lit(""))
    )


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Find duplicate order ids and the columns in which their rows conflict.

    Duplicates are first detected from the id column alone, so only those few rows are compared.
    """

    def has_conflict(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    conflicts = {
        column: has_conflict(column) for column in ORDER_COLUMNS if column != "order_id"
    }
    keyed = raw.filter(F.col("order_id").isNotNull())
    duplicate_ids = materialize(
        keyed.groupBy("order_id").count().filter("count > 1").drop("count")
    )
    return (
        semi_join(keyed, duplicate_ids)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_versions"),
            concat_matching_names(conflicts).alias("conflicting_columns"),
        )
    )


def customer_key_audit(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find customer ids with no account, a name mismatch or orders placed before signup."""
    order_counts = raw.groupBy(
        "customer_id",
        fill_blank("customer_name", None).alias("typed_name"),
        F.col("order_timestamp").cast("date").alias("order_date"),
    ).agg(F.count("*").alias("orders"))
    profiles = accounts.select(
        "customer_id",
        fill_blank("customer_name", None).alias("account_name"),
        "signup_date",
        F.lit(True).alias("found"),
    )

    def count_orders(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("orders")).otherwise(0))

    return (
        join_groups(order_counts, profiles, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            (F.count("found") > 0).alias("has_account"),
            F.sum("orders").alias("order_rows"),
            count_orders(F.col("typed_name") != F.col("account_name")).alias(
                "name_mismatches"
            ),
            count_orders(F.col("order_date") < F.col("signup_date")).alias(
                "orders_before_signup"
            ),
        )
        .filter("NOT has_account OR name_mismatches > 0 OR orders_before_signup > 0")
    )


def find_price_outliers(raw: DataFrame, factor: int = 10) -> DataFrame:
    """Find valid orders priced more than `factor` times above or below their product's median."""
    prices = filter_valid_orders(raw).select("order_id", *PRODUCT_KEY, "unit_price")
    medians = exact_percentiles(
        prices, PRODUCT_KEY, "unit_price", {"median_price": 0.5}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_groups(prices, materialize(medians.drop("group_rows")), PRODUCT_KEY)
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )


def find_spelling_variants(
    raw: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Find spellings that differ from a more frequent one only in case, spacing or Unicode form.

    Reports compare strings exactly, so a variant splits a total or, in a status, hides a sale.
    Each row includes the `usual_spelling` and the valid order count and gross value affected.
    """
    spellings = materialize(
        with_amounts(filter_valid_orders(raw))
        .unpivot("gross_amount", list(columns), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("gross_amount").alias("gross_total"),
        )
    )
    # The UNICODE collation treats precomposed and decomposed accented letters as equal.
    normalized = F.trim(F.regexp_replace(F.lower("spelling"), "[ _]+", " "))
    spellings = spellings.withColumn("label", F.collate(normalized, "UNICODE"))
    most_frequent = F.min_by("spelling", F.struct(-F.col("order_count"), "spelling"))
    labels = spellings.groupBy("column_name", "label").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        join_groups(spellings, labels, ["column_name", "label"])
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select(
            "column_name", "spelling", "usual_spelling", "order_count", "gross_total"
        )
    )


def _is_not_positive(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) <= 0)
