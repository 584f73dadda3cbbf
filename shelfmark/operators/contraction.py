"""Group the nodes of an undirected graph by iterative contraction.

At each level every node is assigned a label, and nodes with the same label merge into one node of
the next level. The graph shrinks by a constant factor per level, so the number of levels is
logarithmic and the total cost is dominated by the first level.

Edges are rows of ``low``, ``high`` and ``weight``, one per pair of nodes, with ``low <= high``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.operators.skew import (
    HotKeys,
    detect_hot_keys,
    rows_per_task,
    salted_join,
)
from shelfmark.sources.scratch import materialize, save


def find_hot_nodes(edges: DataFrame, edge_count: int | None = None) -> HotKeys:
    """Find the nodes with too many edges for a single task."""
    return detect_hot_keys(
        edges.selectExpr("explode(array(low, high)) AS node"),
        "node",
        at_most=edge_count,
    )


def join_edge_endpoints(
    edges: DataFrame, node_values: DataFrame, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Add ``of_low`` and ``of_high`` from ``node_values``, whose two columns are a node and its value."""
    for endpoint in ("low", "high"):
        edges = salted_join(
            edges, node_values.toDF(endpoint, f"of_{endpoint}"), endpoint, how, hot
        )
    return edges


def merge_nodes(edges: DataFrame, labels: DataFrame, hot: HotKeys) -> DataFrame:
    """Merge nodes with the same ``label`` and sum the edge weights. Edges within a label become one self-loop."""
    relabelled = join_edge_endpoints(
        edges, labels.select("node", "label"), hot
    ).selectExpr(
        "least(of_low, of_high) AS low", "greatest(of_low, of_high) AS high", "weight"
    )
    return relabelled.groupBy("low", "high").agg(*named(weight="sum(weight)"))


def resolve_final_labels(
    levels: Sequence[DataFrame], node_count: int | None = None
) -> DataFrame:
    """Map each first-level ``node`` to its ``label`` at the last level it reaches, joining small levels first."""
    resolved = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        hot = detect_hot_keys(level, "label", at_most=node_count)
        joined = salted_join(
            level.select("node", "label"),
            resolved.toDF("label", "later"),
            "label",
            "left",
            hot,
        )
        resolved = joined.selectExpr("node", "coalesce(later, label) AS label")
    return resolved


def canonicalize_labels(labelled: DataFrame) -> DataFrame:
    """Replace ``label`` with ``first_node`` (the smallest ``node`` with that label) and ``group_size``."""
    labelled = materialize(labelled)
    groups = labelled.groupBy("label").agg(
        *named(first_node="min(node)", group_size="count(*)")
    )
    return salted_join(labelled, groups, "label").drop("label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``first_node`` and ``group_size``. ``nodes`` must be distinct."""
    labelled = nodes.join(component_labels(edges), "node", "left")
    return canonicalize_labels(
        labelled.selectExpr("node", "coalesce(label, node) AS label")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a ``label``: the arbitrary representative node of its component.

    Each node selects the minimum-hash node among itself and its neighbours. The hash is reseeded at
    each level, so no ordering of IDs can slow convergence (Bögeholz et al., "In-database
    connected component analysis", 2020). A node's label is the node selected by its minimum-hash
    neighbour, which merges a hub and all its leaves in one level.
    """
    levels = []
    graph = save(
        edges.filter("low <> high").selectExpr("low", "high", "1L AS weight"),
        edges="count(*)",
    )
    max_nodes = 2 * graph.totals["edges"]
    while graph.totals["edges"]:
        hot = find_hot_nodes(graph.rows, graph.totals["edges"])
        # The last levels fit easily in one task, so coalesce them to avoid the overhead of empty partitions.
        should_coalesce = 10 * graph.totals["edges"] <= rows_per_task(
            edges.sparkSession
        )
        level_edges = graph.rows.coalesce(1) if should_coalesce else graph.rows
        labels = materialize(
            _pick_min_neighbour_labels(level_edges, seed=len(levels), hot=hot)
        )
        levels.append(labels)
        previous = graph
        graph = save(
            merge_nodes(level_edges, labels, hot).filter("low <> high"),
            edges="count(*)",
        )
        previous.discard()
    return (
        resolve_final_labels(levels, max_nodes)
        if levels
        else graph.rows.selectExpr("low AS node", "low AS label")
    )


def _pick_min_neighbour_labels(edges: DataFrame, seed: int, hot: HotKeys) -> DataFrame:
    def sort_key_sql(column: str) -> str:
        return f"struct(xxhash64('{seed}', {column}) AS hashed, {column} AS id)"

    nodes = (
        edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")
        .groupBy("node")
        .agg(*named(neighbour=f"min({sort_key_sql('neighbour')}).id"))
    )
    representatives = nodes.selectExpr(
        "node", f"least({sort_key_sql('node')}, {sort_key_sql('neighbour')}).id"
    )
    return salted_join(
        nodes, representatives.toDF("neighbour", "label"), "neighbour", hot=hot
    ).drop("neighbour")
