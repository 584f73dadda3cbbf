"""Reports across all products, used to precompute product page data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.functions.terms import (
    BEST_SELLERS_FIRST,
    HELPFUL_POSITIVE,
    IS_LISTED,
    zero_if_negligible,
)
from shelfmark.operators.ranking import number_rows, running_total, top_k_per_group
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.reports.common import review_panels
from shelfmark.sources.scratch import materialize


def most_helpful_reviews_all(
    products: DataFrame, reviews: DataFrame, k: int = 5
) -> DataFrame:
    """Return the most-helpful-reviews panel for every known product."""
    panels = review_panels(reviews, k)
    return panels.join(products, "asin", "left_semi").selectExpr(*panels.columns)


def find_better_selling_links(products: DataFrame, links: DataFrame) -> DataFrame:
    """Find links whose target has a strictly lower sales rank than their source, with details of both products."""
    ranked = products.filter("sales_rank IS NOT NULL")
    targets = ranked.selectExpr(
        "asin AS similar_asin",
        "title AS similar_title",
        "group_name AS similar_group",
        "sales_rank AS similar_rank",
    )
    with_source = salted_join(links, ranked.select("asin", "sales_rank"), "asin")
    enriched_links = salted_join(
        with_source, targets, "similar_asin", hot=detect_hot_keys(links, "similar_asin")
    )
    return enriched_links.filter("similar_rank < sales_rank").selectExpr(
        "asin", "sales_rank", *targets.columns
    )


def better_selling_similar_all(products: DataFrame, links: DataFrame) -> DataFrame:
    """Return each product's better-selling similar products, numbered by ascending sales rank."""
    better_selling = find_better_selling_links(products, links).distinct()
    return number_rows(
        better_selling,
        ["asin"],
        "similar_rank, similar_asin",
        "position",
        detect_hot_keys(links, "asin"),
    )


def top_weighted_products_by_group(
    products: DataFrame,
    reviews: DataFrame,
    k: int = 10,
    prior_count: int = 10,
    prior_rating: float = 4.0,
) -> DataFrame:
    """Return the top ``k`` products in each group by Bayesian average rating.

    Smoothing with ``prior_count`` pseudo-reviews rated ``prior_rating`` keeps a product with a single
    five-star review from ranking first.
    """
    totals = reviews.groupBy("asin").agg(
        *named(review_count="count(*)", rating_sum="sum(rating)")
    )
    rated = products.join(totals, "asin").selectExpr(
        "asin",
        "title",
        "group_name",
        "review_count",
        "rating_sum / review_count AS avg_rating",
        f"(rating_sum + {prior_count * prior_rating}D) / (review_count + {prior_count}) AS weighted_rating",
    )
    return top_k_per_group(
        rated, ["group_name"], "weighted_rating DESC, asin", k, "group_rank"
    )


def product_scorecard(
    products: DataFrame, reviews: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per product with its status, rank within its group, and review, link and category metrics.

    Each child table is first aggregated to one row per asin, so all joins share the same partitioning.
    """
    ranked = products.filter("sales_rank IS NOT NULL").select(
        "asin", "group_name", "sales_rank"
    )
    metric_dfs = [
        number_rows(ranked, ["group_name"], BEST_SELLERS_FIRST, "group_rank").select(
            "asin", "group_rank"
        ),
        reviews.groupBy("asin").agg(
            *named(
                review_count="count(*)",
                reviewer_count="count(DISTINCT customer_id)",
                avg_rating="avg(rating)",
                helpful_positive_avg=f"avg(if({HELPFUL_POSITIVE}, rating, NULL))",
                last_review_date="max(review_date)",
            )
        ),
        links.groupBy("asin").agg(*named(out_links="count(*)")),
        links.selectExpr("similar_asin AS asin")
        .groupBy("asin")
        .agg(*named(in_links="count(*)")),
        nodes.groupBy("asin").agg(*named(category_count="count(DISTINCT category_id)")),
    ]
    scorecards = products.selectExpr(
        "asin",
        f"""CASE WHEN {IS_LISTED} THEN 'active'
                 WHEN product_id IS NOT NULL THEN 'discontinued'
                 ELSE 'placeholder' END AS status""",
    )
    for metric_df in metric_dfs:
        scorecards = scorecards.join(metric_df, "asin", "left")
    return scorecards.fillna(
        0, ["review_count", "reviewer_count", "out_links", "in_links", "category_count"]
    )


def sales_rank_review_correlation(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of sales rank with review count and with average rating, per group.

    Ranks are computed over distinct values rather than products: tied products get their average
    rank, which is derived from the number of products with each value.
    """
    totals = reviews.groupBy("asin").agg(
        *named(review_count="count(*)", avg_rating="avg(rating)")
    )
    metrics = materialize(
        products.filter("sales_rank > 0")
        .join(totals, "asin")
        .selectExpr(
            "asin",
            # Wrap group_name in a struct to make the join null-safe.
            "struct(group_name) AS product_group",
            """stack(3, 'sales', double(sales_rank), 'count', double(review_count), 'rating', avg_rating)
               AS (measure, value)""",
        )
    )
    partition_cols = ["product_group", "measure"]
    join_keys = ["product_group", "measure", "value"]
    value_counts = metrics.groupBy(*join_keys).agg(*named(tied="count(*)"))
    ranks = running_total(
        value_counts, partition_cols, "value", "tied", "last_place"
    ).selectExpr(*join_keys, "last_place - (tied - 1) / 2 AS place")
    per_product = (
        salted_join(metrics, ranks, join_keys)
        .groupBy("product_group.group_name", "asin")
        .agg(
            *named(
                **{
                    f"{m}_place": f"max(if(measure = '{m}', place, NULL))"
                    for m in ("sales", "count", "rating")
                }
            )
        )
    )
    return per_product.groupBy("group_name").agg(
        *named(
            product_count="count(*)",
            count_correlation=_safe_correlation_sql("sales_place", "count_place"),
            rating_correlation=_safe_correlation_sql("sales_place", "rating_place"),
        )
    )


def _safe_correlation_sql(x: str, y: str) -> str:
    """Build Pearson correlation SQL that returns null for a constant column, where ``corr`` raises in ANSI mode."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {zero_if_negligible(pearson)}, NULL)"
