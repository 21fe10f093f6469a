"""Recommendations of products that a customer has not yet purchased.

Products are clustered by shared buyers. A customer's next purchase is modeled as a mixture: it is
drawn from the cluster of an earlier purchase or, occasionally, from the full catalog, in both cases
in proportion to popularity.

The ranking within a cluster is therefore the same for every customer. The best recommendations
must be among the top unpurchased products of the customer's clusters or of the global ranking, so
the exact top-k can be found without scoring every customer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.baskets import Baskets, build_product_clusters
from tillbook.plans.joins import broadcast_if_small, join_groups
from tillbook.plans.ordered import OrderedGroups, RunningSum
from tillbook.plans.scratch import materialize, materialize_with_metrics
from tillbook.plans.tasks import repartition_by_row_count

# Global popularity has the same weight as this many of a customer's own purchases.
_GLOBAL_POPULARITY_WEIGHT = 3.0
# Each task holds its customers' candidates in memory, with up to `2 * count` per purchase.
_CANDIDATES_PER_TASK = 1_000_000


def recommend(orders: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top `count` unpurchased products per customer, based on sales before `cutoff`."""
    baskets = Baskets.of(orders.filter(F.col("order_date") < cutoff), ("customer_id",))
    rankings = broadcast_if_small(
        _rank_by_popularity(baskets), 2 * baskets.product_count
    )

    purchased_count = F.size("owned")
    unpurchased_ranks = F.array_except(
        F.sequence(F.lit(1).cast("long"), purchased_count + count), "owned"
    )
    # The remaining steps are per customer and bounded by catalog size, so one shuffle is enough.
    items = repartition_by_row_count(
        baskets.items,
        "customer_id",
        2 * count * baskets.item_count,
        _CANDIDATES_PER_TASK,
    )
    candidates = (
        items.join(rankings, "product_name")
        .groupBy("customer_id", "shelf")
        .agg(F.collect_list("place").alias("owned"))
        .select(
            "customer_id",
            "shelf",
            F.when(F.col("shelf").isNull(), 0)
            .otherwise(purchased_count)
            .alias("from_family"),
            F.explode(F.slice(unpurchased_ranks, 1, count)).alias("place"),
        )
    )
    score = F.col("from_family") * F.col(
        "family_share"
    ) + _GLOBAL_POPULARITY_WEIGHT * F.col("shop_share")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_name"
    )
    return (
        join_groups(candidates, rankings, ["shelf", "place"], "inner")
        .groupBy("customer_id", "product_name")
        .agg(F.max(score).alias("score"))
        .withColumn("rec_rank", F.row_number().over(rank_window))
        .filter(F.col("rec_rank") <= count)
        .select("customer_id", "rec_rank", "product_name", "score")
    )


def _rank_by_popularity(baskets: Baskets) -> DataFrame:
    """Rank each product by buyer count, once within its cluster and once globally.

    `place` holds the rank. `shelf` holds the cluster, or null for the global ranking.
    """
    products, metrics = materialize_with_metrics(
        _cluster_products(baskets).join(baskets.products, "product_name"),
        buyers=F.sum("baskets"),
    )
    cluster_totals = products.groupBy("group_name").agg(
        F.sum("baskets").alias("family_buyers")
    )
    popularity = join_groups(products, cluster_totals, ["group_name"]).select(
        F.explode(F.array("group_name", F.lit(None))).alias("shelf"),
        "product_name",
        (-F.col("baskets")).alias("rarity"),
        (F.col("baskets") / F.col("family_buyers")).alias("family_share"),
        (F.col("baskets") / (metrics["buyers"] or 1)).alias("shop_share"),
    )
    ordered_groups = OrderedGroups.stored(
        popularity, ["shelf"], ["rarity", "product_name"]
    )
    return materialize(ordered_groups.scan(place=RunningSum(F.lit(1))).rows)


def _cluster_products(baskets: Baskets) -> DataFrame:
    """Cluster products by their observed minus expected number of shared buyers.

    With raw counts, a product that everyone buys would be every other product's nearest neighbor.
    """
    pairs, metrics = materialize_with_metrics(
        baskets.pairs(), shared=F.sum("pair_baskets")
    )
    degrees = materialize(
        pairs.select(
            F.explode(F.array("product_a", "product_b")).alias("name"), "pair_baskets"
        )
        .groupBy("name")
        .agg(F.sum("pair_baskets").cast("double"))
    )
    expected_count = (
        F.col("links_a") * F.col("links_b") / (2 * (metrics["shared"] or 1))
    )
    return build_product_clusters(
        baskets.products,
        pairs.join(degrees.toDF("product_a", "links_a"), "product_a").join(
            degrees.toDF("product_b", "links_b"), "product_b"
        ),
        F.col("pair_baskets") - expected_count,
    )
