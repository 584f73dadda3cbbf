"""Product recommendations from two-hop paths in the similar-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.graph.links import drop_self_links
from shelfmark.operators.ranking import top_k_per_group
from shelfmark.operators.routes import aggregate_top_routes
from shelfmark.operators.skew import salted_join
from shelfmark.sources.scratch import materialize


def similar_two_hop_suggestions(
    products: DataFrame, links: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` titled products per asin by two-hop path count, excluding those it already links to."""
    links = materialize(
        drop_self_links(links)
        .selectExpr("asin AS source", "similar_asin AS target")
        .distinct()
    )
    titled_products = products.filter("title IS NOT NULL").selectExpr("asin AS target")
    second_hops = salted_join(links, titled_products, "target", "left_semi")
    order_by = "route_count DESC, target"
    routes = aggregate_top_routes(
        links.toDF("source", "middle"),
        second_hops.selectExpr("source AS middle", "target", "1L AS route_count"),
        order_by,
        k,
        spare=links.groupBy("source").agg(*named(spare="count(*) + 1")),
    )
    candidates = routes.filter("source <> target").join(
        links, ["source", "target"], "left_anti"
    )
    suggestions = top_k_per_group(candidates, ["source"], order_by, k, "position")
    return suggestions.selectExpr(
        "source AS asin", "position", "target AS suggested_asin", "route_count"
    )
