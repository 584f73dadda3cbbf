"""Iterative algorithms on the similar-product graph.

Each iteration is checkpointed to the shared scratch folder, which truncates the lineage and limits
recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import create_literal_df, named
from shelfmark.graph.links import all_nodes, undirected_edges, drop_self_links
from shelfmark.graph.waves import spread_in_waves
from shelfmark.operators.skew import repeated_join, salted_join
from shelfmark.reports.products import find_better_selling_links
from shelfmark.sources.scratch import materialize, save


def similar_pagerank(
    products: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each asin's PageRank, redistributing the scores of dangling nodes uniformly.

    A score is a uniform base score plus the damped inflow from incoming links. Only the inflow is
    stored. All mass not propagated over links is redistributed, so the next base score can be derived
    from the total inflow, and each iteration needs only one join and one aggregation.
    """
    nodes = save(all_nodes(products, links), count="count(*)")
    node_count = max(nodes.totals["count"], 1)
    directed = drop_self_links(links)
    edges = materialize(
        salted_join(
            directed, directed.groupBy("asin").agg(*named(out_links="count(*)")), "asin"
        )
    )

    inflow = nodes.rows.selectExpr("node AS asin", "0D AS inflow").limit(0)
    previous = None
    score_expr = f"{1 / node_count!r}D"
    with repeated_join(edges, "asin") as join_edges:
        for _ in range(iterations):
            contribs = join_edges(inflow, "left").selectExpr(
                "similar_asin AS asin", f"{score_expr} / out_links AS flow"
            )
            current = save(
                contribs.groupBy("asin").agg(*named(inflow="sum(flow)")),
                total="coalesce(sum(inflow), 0D)",
            )
            if previous:
                previous.discard()
            inflow, previous = current.rows, current
            base_score = (1 - damping * current.totals["total"]) / node_count
            score_expr = f"({base_score!r}D + {damping!r}D * coalesce(inflow, 0D))"
    return (
        nodes.rows.toDF("asin")
        .join(inflow, "asin", "left")
        .selectExpr("asin", f"{score_expr} AS score")
    )


def similar_hops(links: DataFrame, target_asin: str) -> DataFrame:
    """Return the shortest-path length and next hop for each asin that can reach ``target_asin``."""
    seeds = create_literal_df(
        links.sparkSession,
        [{"node": target_asin, "value": target_asin}],
        "node string, value string",
    )
    reversed_edges = links.selectExpr("similar_asin AS sender", "asin AS node")
    reached = spread_in_waves(seeds, reversed_edges, "min(value)")
    return reached.selectExpr("node AS asin", "wave AS hops", "sender AS next_asin")


def infer_missing_groups(products: DataFrame, links: DataFrame) -> DataFrame:
    """Infer missing groups by label propagation, using the mode of a product's earliest labelled neighbours."""
    ungrouped = products.filter("group_name IS NULL").selectExpr("asin AS node")
    neighbours = undirected_edges(links).selectExpr(
        "stack(2, low, high, high, low) AS (sender, node)"
    )
    inferred = spread_in_waves(
        products.filter("group_name IS NOT NULL").selectExpr(
            "asin AS node", "group_name AS value"
        ),
        materialize(salted_join(neighbours, ungrouped, "node", "left_semi")),
        "mode() WITHIN GROUP (ORDER BY value)",
    )
    return ungrouped.join(inferred, "node", "left").selectExpr(
        "node AS asin", "value AS inferred_group", "wave AS round_no"
    )


def best_seller_chain(products: DataFrame, links: DataFrame) -> DataFrame:
    """Follow links to the best-selling similar product until the sales rank stops improving, and return the endpoint.

    Uses pointer jumping, so each iteration doubles the number of steps covered.
    """
    ranked_products = products.filter("sales_rank > 0")
    first_steps = (
        find_better_selling_links(ranked_products, links)
        .groupBy("asin")
        .agg(*named(best="min(struct(similar_rank, similar_asin))"))
        .selectExpr(
            "asin",
            "best.similar_asin AS next_asin",
            "best.similar_asin AS final_asin",
            "best.similar_rank AS final_rank",
            "1 AS step_count",
            "true AS moving",
        )
    )
    chains = save(first_steps, moving="count_if(moving)")
    while chains.totals["moving"]:
        successors = chains.rows.selectExpr("asin AS final_asin", "struct(*) AS onward")
        extended = salted_join(
            chains.rows.filter("moving"), successors, "final_asin", "left"
        ).selectExpr(
            "asin",
            "next_asin",
            "coalesce(onward.final_asin, final_asin) AS final_asin",
            "coalesce(onward.final_rank, final_rank) AS final_rank",
            "step_count + coalesce(onward.step_count, 0) AS step_count",
            "coalesce(onward.moving, false) AS moving",
        )
        previous = chains
        chains = save(
            chains.rows.filter("NOT moving").unionByName(extended),
            moving="count_if(moving)",
        )
        previous.discard()
    return ranked_products.join(chains.rows, "asin", "left").selectExpr(
        "asin",
        "next_asin",
        "coalesce(final_asin, asin) AS final_asin",
        "coalesce(final_rank, sales_rank) AS final_rank",
        "coalesce(step_count, 0) AS step_count",
    )
