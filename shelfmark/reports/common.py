"""Transformations shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.terms import HELPFUL_POSITIVE
from shelfmark.model import REVIEWS
from shelfmark.operators.ranking import top_k_per_group
from shelfmark.operators.skew import salted_join

# Sort orders for the "highest" and "lowest" sections of a product's review panel. Both sort by
# helpfulness and use the rating only as a tiebreaker, so a review can appear in both sections.
PANEL_ORDERS = {
    "MAIOR": "helpful DESC, rating DESC, review_no, review_date, customer_id",
    "MENOR": "helpful DESC, rating ASC, review_no, review_date, customer_id",
}


def review_panel(reviews: DataFrame, label: str, k: int) -> DataFrame:
    """Return the top ``k`` reviews per asin for one panel section, with ``label`` and ``position`` columns."""
    top_reviews = top_k_per_group(reviews, ["asin"], PANEL_ORDERS[label], k, "position")
    return top_reviews.selectExpr(f"'{label}' AS label", "position", *REVIEWS.columns)


def review_panels(reviews: DataFrame, k: int) -> DataFrame:
    """Return both review panel sections for each asin."""
    return union_all(review_panel(reviews, label, k) for label in PANEL_ORDERS)


def reviews_with_groups(
    products: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join reviews to products and return ``group_name`` with the given review columns."""
    # Keep review_no so that a hot key's rows are distinct and salting can spread them across partitions.
    projected = reviews.selectExpr(*dict.fromkeys(["asin", "review_no", *columns]))
    return salted_join(
        projected, products.select("asin", "group_name"), "asin"
    ).selectExpr("group_name", *columns)


def reviews_per_customer_and_group(
    products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute ``review_count`` for each ``customer_id`` and ``group_name``."""
    grouped = reviews_with_groups(products, reviews, "customer_id").groupBy(
        "customer_id", "group_name"
    )
    return grouped.agg(*named(review_count="count(*)"))


def reviewer_leaderboard(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per group from ``reviews_per_customer_and_group``, with ``group_rank``."""
    return top_k_per_group(
        counts, ["group_name"], "review_count DESC, customer_id", k, "group_rank"
    )


def helpful_positive_totals(reviews: DataFrame) -> DataFrame:
    """Compute ``rating_sum`` and ``review_count`` over each asin's helpful positive reviews."""
    grouped = reviews.filter(HELPFUL_POSITIVE).groupBy("asin")
    return grouped.agg(*named(rating_sum="sum(rating)", review_count="count(*)"))


def collect_category_sets(nodes: DataFrame) -> DataFrame:
    """Collect each asin's distinct ``category_ids``. Set size is bounded by the fixed category lookup table."""
    return nodes.groupBy("asin").agg(*named(category_ids="collect_set(category_id)"))


def get_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Return the distinct ``(asin, customer_id)`` pairs."""
    return reviews.select("asin", "customer_id").distinct()
