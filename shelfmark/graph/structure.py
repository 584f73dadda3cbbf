"""Connected components, communities and triangles in the undirected similar-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.graph.links import all_nodes, undirected_edges
from shelfmark.operators.contraction import (
    connected_components,
    resolve_final_labels,
    find_hot_nodes,
    join_edge_endpoints,
    merge_nodes,
    canonicalize_labels,
)
from shelfmark.operators.skew import HotKeys, salted_join
from shelfmark.sources.scratch import materialize, save


def similar_components(products: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components and label each with its smallest asin."""
    components = connected_components(
        all_nodes(products, links), undirected_edges(links)
    )
    return components.selectExpr(
        "node AS asin", "first_node AS component", "group_size AS component_size"
    )


def similar_communities(links: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Detect communities by greedily merging neighbours while modularity increases.

    Iteration stops at the first level that gains less than ``min_gain``, and that level is discarded
    if modularity decreased. Ties are broken by hash, so the result is deterministic.
    """
    edges = save(
        undirected_edges(links).selectExpr("*", "1L AS weight"), count="count(*)"
    )
    edge_count = edges.totals["count"]
    graph, levels, modularity = edges, [], -1.0
    while edge_count:
        hot_nodes = find_hot_nodes(graph.rows)
        assignments = save(
            _choose_merge_partners(graph.rows, edge_count, hot_nodes),
            modularity="sum(modularity)",
        )
        gain = assignments.totals["modularity"] - modularity
        modularity = assignments.totals["modularity"]
        if gain < min_gain:
            levels = levels[:-1] if gain < -1e-9 else levels
            break
        levels.append(assignments.rows)
        prev_graph = graph
        graph = save(merge_nodes(graph.rows, assignments.rows, hot_nodes))
        if prev_graph is not edges:
            prev_graph.discard()

    degrees = _degrees(edges.rows)
    labelled = (
        degrees.join(resolve_final_labels(levels), "node")
        if levels
        else degrees.selectExpr("*", "node AS label")
    )
    return canonicalize_labels(labelled).selectExpr(
        "node AS asin",
        "degree",
        "first_node AS community",
        "group_size AS community_size",
    )


def similar_triangles(links: DataFrame) -> DataFrame:
    """Compute the degree, triangle count and clustering coefficient of each linked asin.

    Edges are oriented towards the higher-degree endpoint. Hubs then have almost no outgoing edges,
    out-degree is bounded by ``sqrt(2 * edge count)``, and each triangle is found exactly once.
    """
    edges = materialize(undirected_edges(links).selectExpr("*", "1L AS weight"))
    hot_nodes = find_hot_nodes(edges)
    degrees = _degrees(edges)
    adjacency = (
        join_edge_endpoints(edges, degrees, hot_nodes)
        .selectExpr(
            "if(of_low <= of_high, low, high) AS node",
            "if(of_low <= of_high, high, low) AS neighbour",
        )
        .groupBy("node")
        .agg(*named(onward="sort_array(collect_list(neighbour))"))
    )
    triangle_nodes = (
        salted_join(
            adjacency.filter("size(onward) > 1").selectExpr(
                "*", "explode(onward) AS second"
            ),
            adjacency.toDF("second", "from_second"),
            "second",
            hot=hot_nodes,
        )
        .selectExpr(
            "node", "second", "explode(array_intersect(onward, from_second)) AS third"
        )
        .selectExpr("explode(array(node, second, third)) AS node", "true AS corner")
    )
    return (
        union_all([degrees, triangle_nodes])
        .groupBy(*named(asin="node"))
        .agg(*named(degree="max(degree)", triangle_count="count(corner)"))
        .selectExpr(
            "*",
            "if(degree > 1, 2D * triangle_count / (double(degree) * (degree - 1)), 0D) AS clustering",
        )
    )


def _degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's weighted degree. Self-loops count twice."""
    endpoints = edges.selectExpr("explode(array(low, high)) AS node", "weight")
    return endpoints.groupBy("node").agg(*named(degree="sum(weight)"))


def _choose_merge_partners(
    edges: DataFrame, edge_count: int, hot_nodes: HotKeys
) -> DataFrame:
    """Return each community's next-level ``label`` and its contribution to the current ``modularity``.

    Each community picks the merge with the highest gain, normalized by the degrees of both sides so
    that large communities do not absorb the rest. The label comes from the higher-degree side, so
    two communities that pick each other get the same label.
    """
    gain_expr = f"weight - double(of_low) * of_high / {2 * edge_count}"
    candidates = join_edge_endpoints(edges, _degrees(edges), hot_nodes).selectExpr(
        "stack(2, low, of_low, high, of_high) AS (node, degree)",
        "if(low = high, weight, 0) AS inner_weight",
        "if((of_low, xxhash64(low)) > (of_high, xxhash64(high)), low, high) AS larger",
        f"""if(low <> high AND {gain_expr} > 0,
               struct(({gain_expr}) / sqrt(double(of_low) * of_high), xxhash64(low, high)), NULL) AS appeal""",
    )
    return candidates.groupBy("node").agg(
        *named(
            label="coalesce(max_by(larger, appeal), node)",
            modularity=f"sum(inner_weight) / {2 * edge_count} - pow(max(degree) / {2 * edge_count}, 2)",
        )
    )
