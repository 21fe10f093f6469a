"""Market basket analysis. Products are identified by name, regardless of category."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import filter_completed_orders
from tillbook.operators.cooccurrence import count_cooccurrences
from tillbook.operators.graphs import resolve_terminal_nodes
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, materialize_with_metrics

BASKET_KEY = ("customer_id", "order_date")


@dataclass(frozen=True)
class Baskets:
    """Sales grouped into sets of products, by default one per customer and day."""

    items: DataFrame
    products: DataFrame
    product_count: int
    item_count: int

    @classmethod
    def of(
        cls, orders: DataFrame, basket_key: tuple[str, ...] = BASKET_KEY
    ) -> "Baskets":
        """Materialize each basket's distinct `items`, and `products` with their basket counts."""
        purchases = filter_completed_orders(
            orders, "customer_id", "product_name", "order_timestamp"
        )
        items = materialize(purchases.select(*basket_key, "product_name").distinct())
        products, metrics = materialize_with_metrics(
            items.groupBy("product_name").agg(F.count("*").alias("baskets")),
            count=F.count("*"),
            items=F.sum("baskets"),
        )
        return cls(items, products, metrics["count"], metrics["items"] or 0)

    def pairs(self) -> DataFrame:
        """Count the baskets containing both `product_a` and `product_b`, as `pair_baskets`."""
        return count_cooccurrences(self.items, self.product_count)


def find_frequent_pairs(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    baskets = Baskets.of(orders)
    basket_count = baskets.items.select(*BASKET_KEY).distinct().count()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        baskets.pairs()
        .filter(F.col("pair_baskets") >= min_baskets)
        .join(baskets.products.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets.products.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
        .withColumn(
            "lift", F.col("pair_baskets") * float(basket_count) / lift_denominator
        )
    )


def affinity_groups(orders: DataFrame) -> DataFrame:
    """Run `build_product_clusters` with pairs weighted by their shared customer-day baskets."""
    baskets = Baskets.of(orders)
    return build_product_clusters(
        baskets.products, baskets.pairs(), F.col("pair_baskets")
    )


def build_product_clusters(
    products: DataFrame, pairs: DataFrame, weight: Column
) -> DataFrame:
    """Link each product to its highest-weight `best_partner` and label the connected components.

    Ties go to the partner whose name sorts first. Each cluster is named after its first product
    in sort order; a product absent from `pairs` forms a singleton cluster.
    """
    bidirectional_edges = F.array(
        F.struct(
            F.col("product_a").alias("product_name"),
            F.col("product_b").alias("partner"),
        ),
        F.struct(
            F.col("product_b").alias("product_name"),
            F.col("product_a").alias("partner"),
        ),
    )
    best_partners = materialize(
        pairs.select((-weight).alias("weakness"), F.inline(bidirectional_edges))
        .groupBy("product_name")
        .agg(F.min_by("partner", F.struct("weakness", "partner")).alias("best_partner"))
    )

    # Weights never decrease along best-partner edges and ties break consistently, so every
    # component ends in a two-node cycle. Removing one edge of that cycle leaves a tree.
    edges = best_partners.toDF("node", "target")
    reversed_edges = best_partners.filter(
        F.col("best_partner") < F.col("product_name")
    ).toDF("target", "node")
    roots = resolve_terminal_nodes(
        edges.join(reversed_edges, ["node", "target"], "left_anti")
    )
    cluster_members = (
        products.join(best_partners, "product_name", "left")
        .join(roots, F.col("product_name") == F.col("node"), "left")
        .select(
            "product_name",
            "best_partner",
            F.coalesce("root", "product_name").alias("root"),
        )
    )
    clusters = cluster_members.groupBy("root").agg(
        F.min("product_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return join_groups(cluster_members, clusters, ["root"]).drop("root")
