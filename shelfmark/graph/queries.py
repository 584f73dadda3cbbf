"""Graph queries that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.graph import structure, suggestions, walks
from shelfmark.model import FEATURED_ASIN, PRODUCTS, SIMILAR_PRODUCTS
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables


@tidy
def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similar-product graph."""
    return structure.similar_components(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked communities within the connected components."""
    return structure.similar_communities(read_table(spark, data_dir, SIMILAR_PRODUCTS))


@tidy
def similar_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked product's triangle count and clustering coefficient."""
    return structure.similar_triangles(read_table(spark, data_dir, SIMILAR_PRODUCTS))


@tidy
def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the similar-product graph."""
    return walks.similar_pagerank(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def similar_hops(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Compute the hop distance from each product to the given asin."""
    return walks.similar_hops(read_table(spark, data_dir, SIMILAR_PRODUCTS), asin)


@tidy
def best_seller_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last product in each chain of better-selling alternatives."""
    return walks.best_seller_chain(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def infer_missing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing product groups from neighbouring products."""
    return walks.infer_missing_groups(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def similar_two_hop_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five more similar products for each product from its two-hop neighbours."""
    return suggestions.similar_two_hop_suggestions(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )
