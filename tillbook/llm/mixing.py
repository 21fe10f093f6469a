"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a sampling hash from its id. A source's target is met with full epochs plus one
extra copy of the documents whose hash is below a threshold. A histogram of sizes by source and
hash range locates the bucket containing the threshold, and only that bucket is refined further.
All budgets use the same hashes, so a smaller budget's mix is a subset of every larger one.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.words import whitespace_word_count
from tillbook.plans.joins import join_groups
from tillbook.plans.ordered import OrderedGroups, RunningSum
from tillbook.plans.scratch import materialize, materialize_with_metrics

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_MIX_KEYS = ["source", "budget"]


def measure_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` so that planning does not rescan the text.

    `size` defaults to the whitespace-delimited word count, but can be any other measure, such as
    a token count. A null size counts as 0.
    """
    size = (
        whitespace_word_count("text")
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    sources = sources.withColumns({"everyone": F.lit(0), "is_null": F.isnull("source")})
    ordered = OrderedGroups.stored(sources, ["everyone"], ["is_null", "source"])
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    weight = F.lit([float(value) for value in pattern])[pattern_index]
    return ordered.scan(place=RunningSum(F.lit(1))).rows.select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how much to sample from each source for each budget.

    `sizes` comes from `measure_sizes`, and `weights` has `source` and `weight` columns. A budget
    is a multiple of the total corpus size. It is allocated to sources by weight, capped at
    `max_epochs` times each source's size, and any excess is redistributed to the other sources.

    The plan has one row per `source` and `budget`, with `source_size`, `target` and the sampling
    parameters `epochs`, `threshold` and `seed`. Documents are never split, so a source may miss
    its target by up to half a document.

    Null is treated as a regular source. A source with zero size or no positive weight gets a
    target of 0, and multiple weights for a source are summed. Rows with the same id, including
    null, get the same hash and count as one document. Empty input produces an empty plan.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_with_metrics(
        join_groups(totals, weights, ["source"]).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "ceiling": F.col("source_size") * float(max_epochs),
            }
        ),
        size=F.sum("source_size"),
    )
    allocations = [
        _allocate_targets(sources, budget, metrics["size"] or 0)
        for budget in set(budgets)
    ]
    target_size = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    targets = functools.reduce(DataFrame.unionByName, allocations).withColumns(
        {
            "epochs": F.call_function("div", target_size, source_size),
            "wanted": target_size % source_size,
        }
    )
    hashed = sizes.filter("size > 0").select(
        "source", "size", _sample_hash(F.lit(seed)).alias("draw")
    )
    thresholds = _compute_sampling_thresholds(
        join_groups(hashed, targets.select(*_MIX_KEYS, "wanted"), ["source"])
    )
    return materialize(
        join_groups(targets.drop("wanted"), thresholds, _MIX_KEYS)
        .fillna({"threshold": 0})
        .withColumn("seed", F.lit(seed))
    )


def count_copies(sizes: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add `source_size`, `target` and the number of `copies` in the mix to each row of `sizes`."""
    with_plan = join_groups(
        sizes, plan.filter(F.col("budget") == budget), ["source"], "inner"
    )
    return with_plan.select(
        *sizes.columns, "source_size", "target", _copy_count().alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Sample and replicate rows of `docs` as planned for `budget`, preserving all columns."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    with_plan = join_groups(
        rows, plan.filter(F.col("budget") == budget), ["source"], "inner"
    )
    return with_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
    ).select("row.*")


def _sample_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )


def _copy_count() -> Column:
    has_extra_copy = _sample_hash(F.col("seed")) < F.col("threshold")
    return (F.col("epochs") + has_extra_copy.cast("int")).cast("int")


def _allocate_targets(sources: DataFrame, budget: float, corpus_size: int) -> DataFrame:
    """Allocate by weighted water-filling until the budget is spent or every source is capped."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("ceiling")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("ceiling"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * corpus_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return sources.select(
        "source",
        F.lit(float(budget)).alias("budget"),
        "source_size",
        F.least(F.col("weight") * level, "ceiling").alias("target"),
    )


def _compute_sampling_thresholds(candidates: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget whose sample size is closest to `wanted`."""
    cumulative_window = (
        Window.partitionBy(*_MIX_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = candidates.groupBy(
            *_MIX_KEYS, "wanted", F.shiftright("draw", shift).alias("bucket")
        )
        boundary_buckets, metrics = materialize_with_metrics(
            histogram.agg(
                F.sum("size").alias("held"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "wanted",
                F.col("wanted") - F.sum("held").over(cumulative_window) + F.col("held"),
            )
            .filter("0 <= wanted AND wanted < held"),
            divisible=F.count_if(F.col("low") < F.col("high")),
        )
        if not metrics["divisible"]:
            break
        candidates = materialize(
            join_groups(candidates.drop("wanted"), boundary_buckets, _MIX_KEYS, "inner")
            .filter("draw BETWEEN low AND high")
            .select(*_MIX_KEYS, "size", "draw", "wanted")
        )
    return boundary_buckets.select(
        *_MIX_KEYS, F.expr("low + int(2 * wanted > held) AS threshold")
    )
