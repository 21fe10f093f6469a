"""Data quality audits and repairs for orders, and status history from the change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.lake.landing import land_orders
from tillbook.operators import lifecycle, quality, reconciliation, repair, sampling
from tillbook.operators.cleaning import clean_orders
from tillbook.plans.scratch import create_scratch_path
from tillbook.queries.inputs import read_feeds, history, read_raw_history
from tillbook.sources.tables import read_table


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops, the values it fills and those it leaves missing."""
    return quality.quality_audit(read_raw_history(spark, data_dir))


def daily_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per day and column, flagging days far above the baseline."""
    return quality.daily_quality_drift(read_raw_history(spark, data_dir))


def required_field_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders with strict validation and return quarantined rows with all rule violations."""
    landing = land_orders(
        read_raw_history(spark, data_dir), create_scratch_path(spark, "landing")
    )
    return cast_decimals_to_double(landing.quarantined)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that have exact duplicates or conflicting versions."""
    return quality.find_duplicate_orders(read_raw_history(spark, data_dir))


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order id, keeping the row intact."""
    return cast_decimals_to_double(
        repair.deduplicate_orders(read_raw_history(spark, data_dir))
    )


def customer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose orders have no matching account, a name mismatch or predate signup."""
    accounts = read_table(spark, data_dir, "customer_accounts")
    return quality.customer_key_audit(read_raw_history(spark, data_dir), accounts)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced far from their product's median, e.g. from a misplaced decimal point."""
    return cast_decimals_to_double(
        quality.find_price_outliers(read_raw_history(spark, data_dir))
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify spelling variants of category, product, city, payment method and status."""
    return cast_decimals_to_double(
        quality.find_spelling_variants(read_raw_history(spark, data_dir))
    )


def blank_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank names and cities from the customer's earlier orders."""
    return repair.backfill_blanks(read_raw_history(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% stratified sample that covers every category and status."""
    return cast_decimals_to_double(
        sampling.stratified_sample(read_raw_history(spark, data_dir))
    )


def revenue_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per status that only sales have revenue, and report the overstatement avoided."""
    return cast_decimals_to_double(
        reconciliation.audit_revenue_recognition(history(spark, data_dir))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly gross order value with recognised revenue, to the cent."""
    return cast_decimals_to_double(
        reconciliation.revenue_reconciliation(history(spark, data_dir))
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the corrected export would add, remove or change."""
    restated = read_table(spark, data_dir, "restated_orders")
    return cast_decimals_to_double(
        reconciliation.restatement_diff(read_raw_history(spark, data_dir), restated)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order arrival delays and the associated revenue."""
    arrivals = clean_orders(read_table(spark, data_dir, "daily_orders"))
    return cast_decimals_to_double(reconciliation.late_arrival_report(arrivals))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return lifecycle.status_history(read_table(spark, data_dir, "order_updates"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and report the order age at which they occur."""
    return lifecycle.status_transitions(*read_feeds(spark, data_dir))
