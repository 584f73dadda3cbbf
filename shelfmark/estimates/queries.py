"""Approximate aggregations and near-duplicate queries that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.estimates import near_duplicates, sketches
from shelfmark.model import CATEGORY_PATH_NODES, PRODUCTS, REVIEWS, SIMILAR_PRODUCTS
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables


@tidy
def approx_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category."""
    return sketches.reviewers_by_category(
        *read_tables(spark, data_dir, CATEGORY_PATH_NODES, REVIEWS)
    )


@tidy
def approx_rolling_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per product group over a trailing twelve-month window."""
    return sketches.rolling_reviewers(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def approx_sales_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales rank quantiles per product group."""
    return sketches.sales_rank_quantiles(read_table(spark, data_dir, PRODUCTS))


@tidy
def approx_heavy_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who account for a disproportionate share of all reviews."""
    return sketches.heavy_hitter_reviewers(read_table(spark, data_dir, REVIEWS))


@tidy
def approx_shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with high reviewer overlap."""
    return near_duplicates.find_reviewer_overlap(read_table(spark, data_dir, REVIEWS))


@tidy
def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with near-duplicate titles."""
    return near_duplicates.find_similar_titles(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )
