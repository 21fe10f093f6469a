"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts are linked if their weighted shingle sets are similar enough, and each connected component
is a duplicate cluster. No step enumerates all pairs in a bucket or drops a candidate:

1. Deduplicate identical texts into one node, and split each node's signature into bands.
2. Bucket nodes by band key. Merge buckets with the same central node (the hub) into one candidate
   group, so that a set of duplicates is verified once rather than once per band.
3. Partition each group into slices that fit in a task, replicating the hub to every slice. Each
   task links the nodes in its slice by exact similarity.
4. A node that is not connected to its hub may still have matches in other slices. Probe only the
   slices containing one of its rarest shingles, since any match must share one (prefix filtering).
5. Compute the connected components of the verified links to get the clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bag_links import TOLERANCE, SimilarityLinker
from tillbook.llm.components import connected_components
from tillbook.llm.minhash import WeightedSets, compute_band_keys, build_shingle_sets
from tillbook.llm.words import iter_chunk_slices
from tillbook.llm.workers import ship_package
from tillbook.plans.joins import broadcast_if_small, join_groups
from tillbook.plans.scratch import (
    materialize,
    materialize_with_metrics,
    shuffle_cleanup,
)

# Each node counts as at least this many shingles, which also bounds the number of nodes per slice.
_MIN_NODE_SIZE = 50
_SLICE_ASSIGNMENT_SCHEMA = "hub long, slices long, slice long, node long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the `threshold` is missed with probability (1 - threshold ** rows) ** bands, which is
    0.00006 by default. `slice_shingles` bounds a task's memory and does not change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 6
    slice_shingles: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its cluster's `class_id` and `class_size`, and a `kept` flag.

    `class_id` is the smallest id in the cluster, and that row is kept. Texts are compared by their
    normalized words without truncation, and a text shorter than a shingle is a single shingle.
    Texts without words match only if identical, with null treated as empty. Exactly one row per
    cluster is kept, even with duplicate rows, and non-null ids take precedence over null ids.
    Other columns are ignored, and empty input produces empty output. `docs` is read twice.
    """
    rows, duplicates = _cluster_documents(docs, config)
    return rows.join(duplicates, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(row = keeper.row, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, preserving all columns regardless of name."""
    _, duplicates = _cluster_documents(docs, config)
    rows = docs.select(
        "doc_id", _digest().alias("digest"), F.struct("*").alias("whole")
    )
    rows = rows.join(duplicates, "digest", "left")
    canonical = rows.filter(
        "node = keeper.row AND doc_id <=> keeper.doc_id"
    ).dropDuplicates(["node"])
    return rows.filter("node IS NULL").unionByName(canonical).select("whole.*")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with row ids and digests, and a lookup by digest of multi-row clusters."""
    ship_package(docs.sparkSession)
    with shuffle_cleanup(docs.sparkSession):
        rows = materialize(
            docs.select(
                "doc_id", _digest().alias("digest"), _sketch(config).alias("sketch")
            ).withColumn("row", F.monotonically_increasing_id())
        )
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "row")
        )
        nodes = materialize(
            rows.groupBy("digest")
            .agg(
                first_row.alias("first"),
                F.count("*").alias("copies"),
                F.first("sketch").alias("own"),
            )
            .selectExpr("first.row AS node", "digest", "first", "copies", "own.*")
        )
        roots = connected_components(_find_verified_links(docs, nodes, config))

        clustered_nodes = roots.unionByName(
            roots.selectExpr("root AS node", "root").distinct()
        )
        members = materialize(
            nodes.join(clustered_nodes, "node", "left")
            .filter("root IS NOT NULL OR copies > 1")
            .selectExpr(
                "digest", "node", "first", "copies", "coalesce(root, node) AS root"
            )
        )
        clusters = members.groupBy("root").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        duplicates = join_groups(members, clusters, ["root"]).drop(
            "first", "copies", "root"
        )
        duplicates, metrics = materialize_with_metrics(duplicates, count=F.count("*"))
    return rows.drop("sketch"), broadcast_if_small(duplicates, metrics["count"])


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256).substr(1, 32))


def _sketch(config: SimilarityConfig) -> Column:
    """Compute a text's distinct shingle count (`size`) and, if it has words, LSH keys (`bands`)."""

    def sketch_chunk(texts: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        sizes = np.diff(shingle_sets.bounds)
        keys = compute_band_keys(shingle_sets, config.bands, config.rows)[sizes > 0]
        offsets = np.append(0, np.cumsum(sizes > 0)) * config.bands
        return pa.StructArray.from_arrays(
            [sizes, _to_list_array(offsets, keys.ravel())], ["size", "bands"]
        )

    @F.arrow_udf("struct<size: long, bands: array<long>>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return sketch_texts("text")


def _weighted_shingles(config: SimilarityConfig) -> Column:
    """Compute a text's distinct shingles and their weights as parallel arrays."""

    def shingle_chunk(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, config.shingle_words)
        arrays = [
            _to_list_array(sets.bounds, sets.shingles),
            _to_list_array(sets.bounds, sets.weights),
        ]
        return pa.StructArray.from_arrays(arrays, ["shingle", "weight"])

    @F.arrow_udf("struct<shingle: array<long>, weight: array<double>>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shingle_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return shingle_texts("text")


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return (`hub`, `node`) pairs such that nodes sharing a band key also share a hub.

    A node's centrality (`pull`) is the total size of its shared buckets, which is highest for the
    original among its copies. Each bucket's most central node is its leader, and its hub is the
    most central leader across all buckets containing that node.
    """
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared_buckets = banded.groupBy("band").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    collisions = materialize(
        join_groups(banded, shared_buckets, ["band"], "inner").withColumn(
            "pull", centrality
        )
    )

    leaders = collisions.groupBy("band").agg(
        F.max(F.struct("pull", "node")).alias("leader")
    )
    node_leaders = (
        join_groups(collisions, leaders, ["band"]).select("leader", "node").distinct()
    )
    hubs = node_leaders.groupBy(F.col("node").alias("leader")).agg(
        F.max("leader")["node"].alias("hub")
    )
    return (
        join_groups(
            node_leaders.withColumn("leader", F.col("leader.node")), hubs, ["leader"]
        )
        .select("hub", F.explode(F.array("hub", "node")).alias("node"))
        .distinct()
    )


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified links to connect all similar nodes that share a band key."""
    members, metrics = materialize_with_metrics(
        _find_candidate_groups(nodes).join(
            nodes.select("node", "digest", "size"), "node"
        ),
        count=F.count("*"),
    )
    candidates = broadcast_if_small(
        members.select("digest", "node").distinct(), metrics["count"]
    )
    shingle_sets = materialize(
        docs.select(_digest().alias("digest"), "text")
        .join(candidates, "digest")
        .select("node", "text")
        .distinct()
        .select("node", _weighted_shingles(config).alias("bag"))
        .select("node", "bag.*")
    )

    required_slices = (
        F.sum(F.greatest("size", F.lit(_MIN_NODE_SIZE))) / config.slice_shingles
    )
    groups = members.groupBy("hub").agg(F.ceil(required_slices).alias("slices"))
    slices = "if(node = hub, sequence(0L, slices - 1), array(pmod(xxhash64(digest), slices)))"
    assignments = join_groups(members, groups, ["hub"]).selectExpr(
        "hub", "slices", f"explode({slices}) AS slice", "node", "false AS is_visitor"
    )
    slice_roots, metrics = materialize_with_metrics(
        _link_within_slices(assignments, shingle_sets, config.threshold),
        open=F.count_if(F.expr("slices > 1 AND root != hub")),
    )
    if metrics["open"]:
        slice_roots = slice_roots.unionByName(
            _link_across_slices(slice_roots, shingle_sets, config.threshold)
        )
    return slice_roots.selectExpr("node", "root AS other")


def _link_across_slices(
    slice_roots: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """For each node not connected to its hub, probe the other slices that may contain a match."""
    unresolved_groups = (
        slice_roots.filter("slices > 1 AND root != hub").select("hub").distinct()
    )
    slice_roots = join_groups(
        slice_roots.filter("node != hub"), unresolved_groups, ["hub"], "left_semi"
    )
    node_shingles = slice_roots.join(shingle_sets, "node").select(
        *slice_roots.columns, F.inline(F.arrays_zip("shingle", "weight"))
    )
    inverted_index = materialize(
        node_shingles.selectExpr("hub", "shingle", "slice AS holder").distinct()
    )
    slice_counts = inverted_index.groupBy("hub", "shingle").agg(
        F.count("*").alias("spread")
    )

    rarest_first = Window.partitionBy("hub", "node").orderBy("spread", "shingle")
    preceding_weight = F.sum("weight").over(
        rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_weight = F.sum("weight").over(Window.partitionBy("hub", "node"))
    prefixes = (
        join_groups(
            node_shingles.filter("root != hub"), slice_counts, ["hub", "shingle"]
        )
        .withColumn(
            "share_before", F.coalesce(preceding_weight / total_weight, F.lit(0.0))
        )
        .filter(
            (F.col("share_before") <= 1 - threshold + TOLERANCE) & (F.col("spread") > 1)
        )
    )
    # A shingle found in every slice already routes its node to all slices, so skip the others.
    most_frequent = F.max(F.struct("spread", "shingle")).over(
        Window.partitionBy("hub", "node")
    )
    prefixes = prefixes.withColumn("widest", most_frequent)
    prefixes = prefixes.filter("widest.spread < slices OR shingle = widest.shingle")
    probes = materialize(
        join_groups(prefixes, inverted_index, ["hub", "shingle"], "inner")
        .filter("holder != slice")
        .selectExpr("hub", "slices", "holder AS slice", "node", "true AS is_visitor")
        .distinct()
    )
    probed_slices = probes.select("hub", "slice").distinct()
    members = join_groups(
        slice_roots.drop("root"), probed_slices, probed_slices.columns, "left_semi"
    )
    assignments = probes.unionByName(members.withColumn("is_visitor", F.lit(False)))
    return _link_within_slices(assignments, shingle_sets, threshold)


def _link_within_slices(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Find each node's component `root` within its slice, using the hub if connected to it."""

    def link_slice(members: pa.Table) -> pa.Table:
        members = members.sort_by([("is_hub", "descending"), ("node", "ascending")])
        shingles = members["shingle"].combine_chunks()
        weights = members["weight"].combine_chunks()
        arrays = shingles.values, weights.values, shingles.offsets
        linker = SimilarityLinker(
            WeightedSets(*(array.to_numpy() for array in arrays)), threshold
        )
        probes = np.flatnonzero(members["is_visitor"].to_numpy())
        for probe in probes:
            linker.link(probe)
        if not len(probes):
            linker.link_all()
        roots = members["node"].take(linker.roots)
        return members.select(["hub", "slices", "slice", "node"]).append_column(
            "root", roots
        )

    with_shingles = assignments.join(shingle_sets, "node").withColumn(
        "is_hub", F.col("node") == F.col("hub")
    )
    return with_shingles.groupBy("hub", "slice").applyInArrow(
        link_slice, _SLICE_ASSIGNMENT_SCHEMA
    )
