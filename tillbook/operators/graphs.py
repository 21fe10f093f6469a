"""Graph algorithms as iterative joins. Passes are materialized, so executor loss costs one pass."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, materialize_with_metrics

# Iterations within a pass reuse a single shuffle or broadcast of the edges.
_STEPS_PER_PASS = 6


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow each node's outgoing edge until reaching a terminal node, which has none.

    `edges` has at most one row per `node`, giving its `target`. The result has the same nodes,
    each with its terminal `root` and the `hops` to it. Both are null if the path enters a cycle.

    Uses pointer jumping: each pass points a node at its target's target, doubling the distance
    covered, so a million-edge chain takes twenty passes. Only unresolved nodes are joined again.
    """
    paths, metrics = materialize_with_metrics(
        edges.selectExpr("node", "target", "1L AS hops", "false AS done"),
        open=F.count("*"),
    )
    prev_unresolved_count = None
    # If a pass resolves no nodes, all remaining paths lead into cycles.
    while metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = metrics["open"]
        next_hops = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("onward"),
        )
        extended_paths = (
            paths.filter(~F.col("done"))
            .join(next_hops, "target", "left")
            .select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.done", F.lit(True)).alias("done"),
            )
        )
        paths, metrics = materialize_with_metrics(
            paths.filter("done").unionByName(extended_paths),
            open=F.count_if(~F.col("done")),
        )
    return paths.select(
        "node",
        F.when(F.col("done"), F.col("target")).alias("root"),
        F.when(F.col("done"), F.col("hops")).alias("hops"),
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` from edges `source`, `target`, `weight`.

    The random walk follows an edge with probability `damping` and otherwise teleports to a random
    node; from dangling nodes it always teleports. Scores sum to 1 and have converged once an
    iteration changes them by less than `tolerance` (L1 norm). `edges` should be materialized.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = join_groups(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("outflow") * damping).alias("share"),
    )
    self_loops = nodes.select("node", F.col("node").alias("target"))
    transitions, graph_metrics = materialize_with_metrics(
        edge_transitions.unionByName(self_loops, allowMissingColumns=True),
        nodes=F.count_if(F.col("share").isNull()),
        shares=F.coalesce(F.sum("share"), F.lit(0.0)),
    )
    node_count = max(graph_metrics["nodes"], 1)
    scores = transitions.filter("share IS NULL").select(
        "node", F.lit(1 / node_count).alias("score")
    )
    if not graph_metrics["shares"]:
        return scores

    # The teleport term only scales the converged scores, so it can stay fixed during a pass.
    # Matching it to the score mass not propagated along edges just speeds up convergence.
    score_sum = 1.0
    propagated_fraction = graph_metrics["shares"] / node_count
    slowest_decay = damping**_STEPS_PER_PASS
    prev_residual = math.inf
    can_extrapolate = True
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        prev_scores = scores
        teleport_score = score_sum * (1 - propagated_fraction) / node_count
        for _ in range(_STEPS_PER_PASS):
            scores = _run_page_rank_iteration(scores, transitions, teleport_score)
        scores, metrics = materialize_with_metrics(
            scores,
            score_sum=F.sum("score"),
            sum_before=F.sum("before"),
            moved=F.sum(F.abs(F.col("score") - F.col("before"))),
        )
        score_sum = metrics["score_sum"]
        propagated_fraction = (score_sum - teleport_score * node_count) / metrics[
            "sum_before"
        ]
        if metrics["moved"] < tolerance * score_sum:
            break
        if can_extrapolate and metrics["moved"] > prev_residual * slowest_decay / 2:
            scores = _extrapolate(prev_scores, scores, slowest_decay)
            can_extrapolate = False
        prev_residual = metrics["moved"]
    return scores.select("node", (F.col("score") / score_sum).alias("score"))


def _run_page_rank_iteration(
    scores: DataFrame, transitions: DataFrame, teleport_score: float
) -> DataFrame:
    """Return each node's updated `score`, with its previous score as `before`.

    A self-loop with a null `share` carries the previous score and keeps the node in the result.
    """
    return (
        join_groups(transitions, scores, ["node"], "inner")
        .groupBy("target")
        .agg(
            F.expr(f"coalesce(sum(score * share), 0) + {teleport_score!r}D AS score"),
            F.expr("max(score) FILTER (WHERE share IS NULL) AS before"),
        )
        .withColumnRenamed("target", "node")
    )


def _extrapolate(prev_scores: DataFrame, scores: DataFrame, decay: float) -> DataFrame:
    """Remove the error component that shrank by `decay` between `prev_scores` and `scores`.

    Closed subgraphs (rank sinks) slow convergence, but at a known rate, so the limit can be
    estimated directly (power extrapolation; Haveliwala et al., 2003).
    """
    limit = (F.col("score") - decay * F.col("earlier")) / (1 - decay)
    joined_scores = scores.join(
        prev_scores.select("node", F.col("score").alias("earlier")), "node"
    )
    return materialize(joined_scores.select("node", limit.alias("score")))
