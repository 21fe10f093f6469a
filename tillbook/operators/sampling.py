"""Deterministic samples of orders for manual audit.

Uses circular systematic sampling: each stratum is sorted by a content hash, and every nth row is
selected from a random offset, wrapping around at the end. All rows have the same selection
probability, duplicates are sampled proportionally, and the sample depends only on the seed, not on
the stratum's size or on input order and partitioning.

Only the hashes are sorted. The sampled rows are then looked up in the input by hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import filter_valid_orders
from tillbook.plans.joins import join_groups, semi_join
from tillbook.plans.ordered import OrderedGroups, RunningSum
from tillbook.plans.scratch import materialize
from tillbook.schema import ORDER_COLUMNS

_SAMPLING_KEY_COLUMNS = ["lot", "second_lot"]


def stratified_sample(
    raw: DataFrame,
    strata: Sequence[str] = ("category", "order_status"),
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `ceil(stratum_rows / one_in)` valid orders from each stratum."""
    # xxhash64 skips nulls, so hash the null flags too. A pair of hashes identifies a row.
    hash_inputs = [*ORDER_COLUMNS, *map(F.isnull, ORDER_COLUMNS)]
    hashes = [
        F.xxhash64(F.lit(f"{name} {seed}"), *hash_inputs).alias(name)
        for name in _SAMPLING_KEY_COLUMNS
    ]
    hashed = filter_valid_orders(raw).select(*ORDER_COLUMNS, *hashes)
    key_counts = materialize(
        hashed.groupBy(*strata, *_SAMPLING_KEY_COLUMNS).agg(
            F.count("*").alias("copies")
        )
    )
    stratum_sizes = key_counts.groupBy(*strata).agg(
        F.sum("copies").alias("stratum_rows")
    )
    positions = (
        OrderedGroups.of(key_counts, strata, _SAMPLING_KEY_COLUMNS)
        .scan(end=RunningSum(F.col("copies")))
        .rows
    )

    end = F.col("end") + F.pmod(F.xxhash64(F.lit(seed), *strata), "stratum_rows")
    sample_count = _count_samples_before(end, one_in) - _count_samples_before(
        end - F.col("copies"), one_in
    )
    sampled_keys = materialize(
        join_groups(positions, stratum_sizes, strata)
        .select(
            *_SAMPLING_KEY_COLUMNS,
            "stratum_rows",
            sample_count.cast("int").alias("draws"),
        )
        .filter("draws > 0")
    )
    return (
        semi_join(hashed, sampled_keys.select(*_SAMPLING_KEY_COLUMNS))
        .distinct()
        .join(sampled_keys, _SAMPLING_KEY_COLUMNS)
        .withColumn("stratum_rows", F.explode(F.array_repeat("stratum_rows", "draws")))
        .select(*ORDER_COLUMNS, "stratum_rows")
    )


def _count_samples_before(position: Column, one_in: int) -> Column:
    """Count the sample points before `position`, which may wrap past the end of the stratum."""
    size = F.col("stratum_rows")
    full_cycles = F.call_function("div", position, size)
    return full_cycles * F.ceil(size / one_in) + F.ceil(position % size / one_in)
