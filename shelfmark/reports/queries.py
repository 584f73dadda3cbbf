"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import (
    CATEGORIES,
    CATEGORY_PATH_NODES,
    FEATURED_ASIN,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.reports import categories, core, customers, products, trends
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables


@tidy
def product_lookup(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Look up a product by ASIN."""
    return core.product_lookup(read_table(spark, data_dir, PRODUCTS), asin)


@tidy
def most_helpful_reviews(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return a product's most helpful reviews: five favouring high ratings and five favouring low ratings."""
    return core.most_helpful_reviews(
        *read_tables(spark, data_dir, PRODUCTS, REVIEWS), asin
    )


@tidy
def better_selling_similar(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return similar products that outsell the given product."""
    return core.better_selling_similar(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS), asin
    )


@tidy
def daily_rating(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return a product's daily average rating."""
    return core.daily_rating(read_table(spark, data_dir, REVIEWS), asin)


@tidy
def top_sellers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each group."""
    return core.top_sellers_by_group(read_table(spark, data_dir, PRODUCTS))


@tidy
def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products, based on helpful positive reviews."""
    return core.top_rated_products(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated category names, based on helpful positive reviews."""
    return core.top_rated_categories(
        *read_tables(spark, data_dir, CATEGORIES, CATEGORY_PATH_NODES, REVIEWS)
    )


@tidy
def top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active reviewers in each group."""
    return core.top_reviewers_by_group(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def most_helpful_reviews_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most helpful reviews for every product."""
    return products.most_helpful_reviews_all(
        *read_tables(spark, data_dir, PRODUCTS, REVIEWS)
    )


@tidy
def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the better-selling similar products for every product."""
    return products.better_selling_similar_all(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def top_weighted_products_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each group by weighted rating, which adjusts for low review counts."""
    return products.top_weighted_products_by_group(
        *read_tables(spark, data_dir, PRODUCTS, REVIEWS)
    )


@tidy
def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status, rank and activity metrics for every product."""
    tables = read_tables(
        spark, data_dir, PRODUCTS, REVIEWS, SIMILAR_PRODUCTS, CATEGORY_PATH_NODES
    )
    return products.product_scorecard(*tables)


@tidy
def sales_rank_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales rank with review count and rating in each group."""
    return products.sales_rank_review_correlation(
        *read_tables(spark, data_dir, PRODUCTS, REVIEWS)
    )


@tidy
def daily_rating_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and running average ratings for every product."""
    return trends.daily_product_ratings(read_table(spark, data_dir, REVIEWS))


@tidy
def group_rating_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's average rating for every calendar day, with a 30-day moving average."""
    return trends.daily_group_ratings(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def group_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review totals by group and year, with subtotals."""
    return trends.group_year_totals(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's review count spiked."""
    return trends.detect_review_bursts(read_table(spark, data_dir, REVIEWS))


@tidy
def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled and per-product average ratings for every category name."""
    return categories.category_ratings(
        *read_tables(spark, data_dir, CATEGORIES, CATEGORY_PATH_NODES, REVIEWS)
    )


@tidy
def top_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    tables = read_tables(spark, data_dir, PRODUCTS, CATEGORIES, CATEGORY_PATH_NODES)
    return categories.top_sellers_by_category(*tables)


@tidy
def top_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active reviewers in each category."""
    return categories.top_reviewers_by_category(
        *read_tables(spark, data_dir, CATEGORY_PATH_NODES, REVIEWS)
    )


@tidy
def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the category hierarchy from product category paths."""
    return categories.category_tree(
        *read_tables(spark, data_dir, CATEGORIES, CATEGORY_PATH_NODES)
    )


@tidy
def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between categories, which can indicate missing classifications."""
    return categories.category_association_rules(
        read_table(spark, data_dir, CATEGORY_PATH_NODES)
    )


@tidy
def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, helpfulness, rating bias and favourite group."""
    return customers.reviewer_profiles(*read_tables(spark, data_dir, PRODUCTS, REVIEWS))


@tidy
def also_reviewed(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return other products reviewed by customers who reviewed the given product."""
    return customers.also_reviewed(
        *read_tables(spark, data_dir, REVIEWS, PRODUCTS, SIMILAR_PRODUCTS), asin
    )


@tidy
def similar_link_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlap metrics for each linked pair of similar products."""
    tables = read_tables(
        spark, data_dir, SIMILAR_PRODUCTS, PRODUCTS, CATEGORY_PATH_NODES, REVIEWS
    )
    return customers.similar_link_overlap(*tables)
