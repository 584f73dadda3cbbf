"""Checks for data that satisfies the catalog's constraints but distorts reports or reveals crawl gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.functions.terms import IS_LISTED
from shelfmark.operators.overlap import group_equal_sets
from shelfmark.operators.ranking import number_rows
from shelfmark.operators.skew import salted_join


def duplicate_review_stats(reviews: DataFrame) -> DataFrame:
    """Return raw and deduplicated statistics for each asin with reviews that differ only in ``review_no``."""
    review_counts = reviews.groupBy(
        "asin", "review_date", "customer_id", "rating", "votes", "helpful"
    ).count()
    return (
        review_counts.groupBy("asin")
        .agg(
            *named(
                review_count="sum(count)",
                distinct_count="count(*)",
                max_copies="max(count)",
                avg_rating="sum(rating * count) / sum(count)",
                distinct_avg_rating="avg(rating)",
            )
        )
        .filter("max_copies > 1")
    )


def placeholder_backlog(products: DataFrame, links: DataFrame) -> DataFrame:
    """Rank products known only as link targets by crawl priority."""
    crawled = products.filter(f"product_id IS NOT NULL OR {IS_LISTED}")
    uncrawled = (
        salted_join(
            links,
            products.filter("sales_rank > 0").select("asin", "sales_rank"),
            "asin",
            "left",
        )
        .groupBy("similar_asin")
        .agg(*named(link_count="count(*)", best_source_rank="min(sales_rank)"))
        .withColumnRenamed("similar_asin", "asin")
        .join(crawled, "asin", "left_anti")
    )
    return number_rows(
        uncrawled, [], "link_count DESC, best_source_rank NULLS LAST, asin", "priority"
    )


def shared_review_editions(reviews: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Find editions of the same work: asins with identical sets of at least ``min_reviews`` reviews."""
    distinct_reviews = reviews.select(
        "asin", "review_date", "customer_id", "rating"
    ).distinct()
    members = distinct_reviews.selectExpr(
        "asin AS set_id", "struct(review_date, customer_id, rating) AS member"
    )
    editions = group_equal_sets(members).filter(f"copies > 1 AND size >= {min_reviews}")
    return editions.selectExpr(
        "set_id AS asin",
        "first_id AS work_asin",
        "copies AS edition_count",
        "size AS shared_reviews",
    )
