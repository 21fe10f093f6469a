"""Connected components, computed by contracting the graph until it fits in a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.workers import ship_package
from tillbook.operators.graphs import resolve_terminal_nodes
from tillbook.plans.joins import join_groups
from tillbook.plans.scratch import materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, max_edges_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two long columns, `node` and `other`. Each iteration attaches every node to its
    smallest neighbour and contracts the resulting trees to their roots, which takes a logarithmic
    number of iterations. Once at most `max_edges_per_task` edges remain, one task processes them.
    """
    ship_package(edges.sparkSession)
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges, metrics = materialize_with_metrics(
        oriented_edges.filter("node != other").distinct(), count=F.count("*")
    )
    if metrics["count"] <= max_edges_per_task:
        return materialize(
            edges.groupBy().applyInArrow(
                _compute_local_components, "node long, root long"
            )
        )

    roots = resolve_terminal_nodes(
        edges.groupBy("node").agg(F.min("other").alias("target"))
    ).drop("hops")
    contracted_edges = _replace_with_roots(
        _replace_with_roots(edges, "node", roots), "other", roots
    )
    components = connected_components(contracted_edges, max_edges_per_task)
    return materialize(
        _replace_with_roots(roots, "root", components).unionByName(components)
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmatched nodes unchanged."""
    joined_df = join_groups(
        df, roots.selectExpr(f"node AS {column}", "root AS found"), [column]
    )
    return joined_df.withColumn(column, F.coalesce("found", column)).drop("found")


def _compute_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
