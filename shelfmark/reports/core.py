"""Dashboard reports: four for a single product and four for the whole catalog.

Every ranking uses a unique key as its final tiebreaker, so results are deterministic. An unknown
asin returns an empty report rather than raising an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.terms import BEST_SELLERS_FIRST
from shelfmark.model import PRODUCTS
from shelfmark.operators.ranking import order_by_sql, top_k_per_group
from shelfmark.operators.skew import salted_join
from shelfmark.reports.common import (
    PANEL_ORDERS,
    helpful_positive_totals,
    review_panel,
    reviewer_leaderboard,
    reviews_per_customer_and_group,
)


def product_lookup(products: DataFrame, asin: str) -> DataFrame:
    """Return the product that exactly matches ``asin``, if any."""
    return products.filter(F.col("asin") == asin)


def most_helpful_reviews(
    products: DataFrame, reviews: DataFrame, asin: str, k: int = 5
) -> DataFrame:
    """Return two lists of a product's ``k`` most helpful reviews, with ties broken by highest and by lowest rating."""
    product_reviews = reviews.filter(F.col("asin") == asin)
    # The limit lets each task keep its top k rows in a heap instead of sorting all the product's reviews.
    panels = union_all(
        review_panel(order_by_sql(product_reviews, order).limit(k), label, k)
        for label, order in PANEL_ORDERS.items()
    )
    matched_panels = panels.filter(product_lookup(products, asin).exists())
    return matched_panels.orderBy("label", "position").limit(2 * k)


def better_selling_similar(
    products: DataFrame, links: DataFrame, asin: str
) -> DataFrame:
    """Return the products listed as similar to ``asin`` that have a strictly lower sales rank.

    Ranks are compared numerically, so 0 and -1 count as better than any positive rank.
    """
    targets = links.filter(F.col("asin") == asin).selectExpr("similar_asin AS asin")
    similar = products.join(targets, "asin", "left_semi")
    source_rank = product_lookup(products, asin).select("sales_rank").scalar()
    return (
        similar.filter(F.col("sales_rank") < source_rank)
        .selectExpr(*PRODUCTS.columns)
        .orderBy("sales_rank", "asin")
    )


def daily_rating(reviews: DataFrame, asin: str) -> DataFrame:
    """Compute a product's average rating per review date (not cumulative)."""
    by_date = reviews.filter(F.col("asin") == asin).groupBy("review_date")
    return by_date.agg(*named(avg_rating="avg(rating)")).orderBy("review_date")


def top_sellers_by_group(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best-selling products in each group, excluding those with a null sales rank."""
    ranked = products.filter("sales_rank IS NOT NULL").selectExpr(
        "asin", "title", "group_name", "sales_rank"
    )
    return top_k_per_group(ranked, ["group_name"], BEST_SELLERS_FIRST, k, "group_rank")


def top_rated_products(
    products: DataFrame,
    reviews: DataFrame,
    k: int = 10,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` products with the highest average rating over their helpful positive reviews.

    Pass ``totals`` to reuse precomputed ``helpful_positive_totals`` for the reviews.
    """
    rated = products.join(
        totals or helpful_positive_totals(reviews), "asin"
    ).selectExpr(
        "asin", "title", "group_name", "rating_sum / review_count AS avg_rating"
    )
    return rated.orderBy(F.desc("avg_rating"), "asin").limit(k)


def top_rated_categories(
    categories: DataFrame,
    nodes: DataFrame,
    reviews: DataFrame,
    k: int = 5,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` category names with the highest average rating over helpful positive reviews.

    Categories with the same name are combined, and a review counts once for every path node of its
    product. Reviews are pre-aggregated by product before joining to nodes, and nodes by category
    before joining to names, so neither join fans out or has a root category as a hot key.
    """
    per_category = (
        salted_join(
            nodes.select("asin", "path_no", "category_id"),
            totals or helpful_positive_totals(reviews),
            "asin",
        )
        .groupBy("category_id")
        .agg(*named(rating_sum="sum(rating_sum)", review_count="sum(review_count)"))
    )
    by_name = per_category.join(categories, "category_id").groupBy("category_name")
    rated = by_name.agg(*named(avg_rating="sum(rating_sum) / sum(review_count)"))
    return rated.orderBy(F.desc("avg_rating"), F.asc_nulls_last("category_name")).limit(
        k
    )


def top_reviewers_by_group(
    products: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by review count in each group, including repeat reviews."""
    return reviewer_leaderboard(reviews_per_customer_and_group(products, reviews), k)
