"""Product co-occurrence counts for an arbitrary basket key.

The counts are X^T X, where X is the basket-by-product matrix. A self-join on the basket key would
give the same result, but a reseller's basket would explode into millions of rows in one task. To
avoid that skew, the matrix is multiplied in tiles:

- Products are hashed into fixed-size tiles, and each basket is split into one chunk per tile. A
  row holds at most two chunks of a basket.
- Sparse chunks increment the few cells they cover, using Spark's map-side aggregation.
- Dense chunks are never exploded. They are stacked into matrices and multiplied with NumPy.

Baskets are never truncated or sampled, regardless of size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.scratch import materialize_with_metrics
from tillbook.session import default_settings

# Chunks are small but compute-heavy, so even a small input is worth writing as one file per core.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


@dataclass(frozen=True)
class TilingConfig:
    """Matrix tiling parameters. They affect performance only, not the result."""

    products_per_tile: int = 2048
    most_sparse_cells: int = 4096
    chunks_per_shard: int = 10_000


def count_cooccurrences(
    items: DataFrame, product_count: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Count `pair_baskets` for each co-occurring product pair, with `product_a` < `product_b`.

    `items` has one row per basket and `product_name`; its other columns form the basket key.
    """
    basket_key = [name for name in items.columns if name != "product_name"]
    num_tiles = max(1, math.ceil(product_count / tiling.products_per_tile))
    tile = F.pmod(F.xxhash64("product_name"), F.lit(num_tiles)).alias("tile")
    chunks = items.groupBy(*basket_key, tile).agg(
        F.collect_list("product_name").alias("products")
    )
    if num_tiles == 1:
        chunks = chunks.filter(F.size("products") > 1)
    is_large = F.size("products") ** 2 > tiling.most_sparse_cells
    with default_settings(items.sparkSession, _SMALL_PARTITION_SETTINGS):
        chunks, metrics = materialize_with_metrics(chunks, large=F.count_if(is_large))

    blocks = _build_blocks(chunks, basket_key, num_tiles)
    is_sparse = F.size("left") * F.size("right") <= tiling.most_sparse_cells
    cells = _compute_sparse_cells(blocks.filter(is_sparse))
    if metrics["large"]:
        # Each shard emits its own partial counts per tile pair, so use as few shards as possible.
        num_shards = math.ceil(metrics["large"] / num_tiles / tiling.chunks_per_shard)
        cells = cells.unionByName(
            _compute_dense_cells(blocks.filter(~is_sparse), basket_key, num_shards)
        )
    return cells.groupBy(
        F.least("left", "right").alias("product_a"),
        F.greatest("left", "right").alias("product_b"),
    ).agg(F.sum("baskets").alias("pair_baskets"))


def _build_blocks(
    chunks: DataFrame, basket_key: list[str], num_tiles: int
) -> DataFrame:
    """Return one row per basket and tile pair, holding the `left` and `right` chunks."""
    left = chunks.withColumnsRenamed({"tile": "left_tile", "products": "left"})
    blocks = left.withColumns(
        {"right_tile": F.col("left_tile"), "right": F.col("left")}
    )
    if num_tiles > 1:
        right = chunks.withColumnsRenamed({"tile": "right_tile", "products": "right"})
        off_diagonal = left.join(right, basket_key).filter(
            F.col("left_tile") < F.col("right_tile")
        )
        blocks = blocks.unionByName(off_diagonal)
    return blocks


def _compute_sparse_cells(blocks: DataFrame) -> DataFrame:
    """Explode sparse blocks into cells, keeping the upper triangle of symmetric diagonal blocks."""
    return (
        blocks.withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .filter(
            (F.col("left_tile") != F.col("right_tile"))
            | (F.col("left") < F.col("right"))
        )
        .select("left", "right", F.lit(1).cast("long").alias("baskets"))
    )


def _compute_dense_cells(
    blocks: DataFrame, basket_key: Sequence[str], num_shards: int
) -> DataFrame:
    """Multiply each tile pair's blocks across `num_shards` shards, one Arrow batch at a time."""

    # Nested so that Spark pickles them by value and executors don't need this package installed.
    def build_indicator_matrix(chunks: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        products = chunks.flatten().dictionary_encode()
        matrix = np.zeros((len(chunks), len(products.dictionary)), np.float32)
        matrix[
            chunks.value_parent_indices().to_numpy(), products.indices.to_numpy()
        ] = 1
        return products.dictionary, matrix

    def multiply_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_tile, right_tile, _ = key
        for batch in batches:
            left_names, left = build_indicator_matrix(batch["left"])
            right_names, right = build_indicator_matrix(batch["right"])
            counts = left.T @ right
            rows, columns = (
                np.triu(counts, 1) if left_tile == right_tile else counts
            ).nonzero()
            yield pa.record_batch(
                {
                    "left": left_names.take(rows),
                    "right": right_names.take(columns),
                    "baskets": counts[rows, columns].astype(np.int64),
                }
            )

    shard = F.pmod(F.xxhash64(*basket_key), F.lit(num_shards)).alias("shard")
    return (
        blocks.select("left_tile", "right_tile", shard, "left", "right")
        .groupBy("left_tile", "right_tile", "shard")
        .applyInArrow(multiply_blocks, "left string, right string, baskets long")
    )
