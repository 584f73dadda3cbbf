"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import union_all
from shelfmark.learning import (
    allies,
    customers,
    products,
    recommendations,
    reviews,
    rings,
)
from shelfmark.model import (
    CATEGORY_PATH_NODES,
    PARTNER_REVIEWS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables


@tidy
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each review from 2023 onward, training on earlier reviews."""
    return reviews.predict_ratings(read_table(spark, data_dir, REVIEWS))


@tidy
def predict_review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the share of helpful votes for each review from 2023 onward."""
    return reviews.predict_review_helpfulness(read_table(spark, data_dir, REVIEWS))


@tidy
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not reviewed, as of the start of 2023."""
    return recommendations.recommend_products(
        *read_tables(spark, data_dir, REVIEWS, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def predict_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict similar-product links for products whose links are missing or held out."""
    tables = read_tables(
        spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS, CATEGORY_PATH_NODES, REVIEWS
    )
    return recommendations.predict_similar_links(*tables)


@tidy
def predict_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sales rank from its reviews, links and group."""
    return products.predict_sales_rank(
        *read_tables(spark, data_dir, PRODUCTS, REVIEWS, SIMILAR_PRODUCTS)
    )


@tidy
def classify_group_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's group from its title."""
    return products.classify_group_from_title(read_table(spark, data_dir, PRODUCTS))


@tidy
def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by activity, ratings and helpfulness."""
    return customers.reviewer_segments(read_table(spark, data_dir, REVIEWS))


@tidy
def suspicious_reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly give the same ratings within days, including in partner reviews."""
    reviews_df, partner_reviews_df, products_df = read_tables(
        spark, data_dir, REVIEWS, PARTNER_REVIEWS, PRODUCTS
    )
    return allies.ally_rings(union_all([reviews_df, partner_reviews_df]), products_df)


@tidy
def lockstep_reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts whose reviews co-occur too often to be explained by chance."""
    return rings.lockstep_rings(*read_tables(spark, data_dir, REVIEWS, PRODUCTS))
