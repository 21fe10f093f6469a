"""Account merge resolution and customer spend aggregated across merged accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.graphs import resolve_terminal_nodes
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize


def resolve_account_merges(accounts: DataFrame) -> DataFrame:
    """Resolve each account's merge chain to its `surviving_id` and number of `hops`.

    Self-merges and merges into nonexistent accounts are ignored. Both columns are null if the
    chain runs into a cycle.
    """
    account_ids = accounts.select(F.col("customer_id").alias("target"))
    merges = (
        accounts.filter(F.col("merged_into") != F.col("customer_id"))
        .select(
            F.col("customer_id").alias("node"), F.col("merged_into").alias("target")
        )
        .join(account_ids, "target", "left_semi")
    )
    roots = resolve_terminal_nodes(merges)
    is_unmerged = F.col("node").isNull()
    return accounts.join(roots, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id",
        F.when(is_unmerged, F.col("customer_id"))
        .otherwise(F.col("root"))
        .alias("surviving_id"),
        F.when(is_unmerged, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
    )


def merged_account_spend(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's own spend and the combined spend for its `surviving_id`."""
    own_spend = (
        filter_completed_orders(orders)
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("own_spend"))
    )
    resolved_accounts = materialize(
        resolve_account_merges(accounts)
        .join(own_spend, "customer_id", "left")
        .withColumn("own_spend", F.coalesce("own_spend", F.lit(0)))
    )
    combined_spend = (
        resolved_accounts.filter(F.col("surviving_id").isNotNull())
        .groupBy("surviving_id")
        .agg(total("own_spend").alias("combined_spend"))
    )
    return join_groups(resolved_accounts, combined_spend, ["surviving_id"])
