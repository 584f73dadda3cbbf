"""Helpers for deriving graph nodes and edges from the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_self_links(links: DataFrame) -> DataFrame:
    return links.filter("asin <> similar_asin")


def undirected_edges(links: DataFrame) -> DataFrame:
    """Return one ``(low, high)`` edge per pair of distinct asins linked in either direction."""
    endpoints = (
        "least(asin, similar_asin) AS low",
        "greatest(asin, similar_asin) AS high",
    )
    return drop_self_links(links).selectExpr(*endpoints).distinct()


def all_nodes(products: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct asins of all products and link endpoints as ``node``."""
    endpoints = links.selectExpr("explode(array(asin, similar_asin)) AS node")
    return products.selectExpr("asin AS node").union(endpoints).distinct()
