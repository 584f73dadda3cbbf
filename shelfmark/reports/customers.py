"""Reports on customers and on reviewer overlap between products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, named
from shelfmark.functions.terms import zero_if_negligible
from shelfmark.operators.contraction import find_hot_nodes, join_edge_endpoints
from shelfmark.operators.overlap import count_shared_members
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.reports.common import get_distinct_reviewers
from shelfmark.sources.scratch import materialize


def reviewer_profiles(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize each customer's activity, helpfulness, most-reviewed group and rating bias against other reviewers.

    Other reviewers' totals are derived by subtracting the customer's contribution from the product
    totals, which avoids a pairwise self-join of reviews.
    """
    customer_totals = reviews.groupBy("customer_id", "asin").agg(
        *named(
            own_count="count(*)",
            own_sum="sum(rating)",
            votes="sum(votes)",
            helpful="sum(helpful)",
            first_date="min(review_date)",
            last_date="max(review_date)",
        )
    )
    product_totals = (
        reviews.groupBy("asin")
        .agg(*named(all_count="count(*)", all_sum="sum(rating)"))
        .join(products.select("asin", "group_name"), "asin", "left")
    )
    per_group = (
        salted_join(
            customer_totals,
            product_totals,
            "asin",
            hot=detect_hot_keys(reviews, "asin"),
        )
        .groupBy("customer_id", "group_name")
        .agg(
            *named(
                review_count="sum(own_count)",
                product_count="count(*)",
                first_date="min(first_date)",
                last_date="max(last_date)",
                votes="sum(votes)",
                helpful="sum(helpful)",
                excess="sum(own_sum - own_count * try_divide(all_sum - own_sum, all_count - own_count))",
                compared="sum(if(all_count > own_count, own_count, 0))",
            )
        )
    )
    return per_group.groupBy("customer_id").agg(
        *named(
            review_count="sum(review_count)",
            product_count="sum(product_count)",
            first_date="min(first_date)",
            last_date="max(last_date)",
            helpful_share="try_divide(sum(helpful), sum(votes))",
            rating_bias=zero_if_negligible("try_divide(sum(excess), sum(compared))"),
            top_group="min_by(group_name, if(group_name IS NULL, NULL, struct(-review_count, group_name)))",
        )
    )


def also_reviewed(
    reviews: DataFrame, products: DataFrame, links: DataFrame, asin: str
) -> DataFrame:
    """Return other products reviewed by this product's reviewers, with the cosine similarity of the reviewer sets."""
    matches_asin = F.col("asin") == asin
    reviewers = reviews.filter(matches_asin).select("customer_id").distinct()
    flagged_reviews = salted_join(
        reviews.select("asin", "review_no", "customer_id"),
        reviewers.selectExpr("customer_id", "true AS in_audience"),
        "customer_id",
        "left",
    )
    overlap = (
        flagged_reviews.filter(~matches_asin)
        .drop("review_no")
        .distinct()
        .groupBy("asin")
        .agg(*named(shared_reviewers="count(in_audience)", reviewer_count="count(*)"))
        .filter("shared_reviewers > 0")
    )
    targets = (
        links.filter(matches_asin)
        .selectExpr("similar_asin AS asin", "true AS linked")
        .distinct()
    )
    return (
        overlap.join(products.select("asin", "title"), "asin", "left")
        .join(targets, "asin", "left")
        .withColumn("audience_size", reviewers.selectExpr("count(*)").scalar())
        .selectExpr(
            "asin",
            "title",
            "shared_reviewers",
            "reviewer_count",
            "shared_reviewers / sqrt(double(reviewer_count) * audience_size) AS cosine",
            "linked IS NOT NULL AS linked",
        )
    )


def similar_link_overlap(
    links: DataFrame, products: DataFrame, nodes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each link's mutual and same-group flags and its counts of shared categories and reviewers."""
    memberships = {
        "categories": materialize(
            nodes.selectExpr("asin AS set_id", "category_id AS member").distinct()
        ),
        "reviewers": materialize(
            get_distinct_reviewers(reviews).toDF("set_id", "member")
        ),
    }
    profiles = products.select("asin", "group_name")
    for name, members in memberships.items():
        profiles = profiles.join(
            members.groupBy("set_id").count().toDF("asin", name), "asin", "full"
        )
    profiles = profiles.selectExpr(
        "asin", f"struct(group_name, {listed(memberships)}) AS profile"
    )

    # The metrics are symmetric, so compute them once per unordered pair of endpoints.
    pairs = links.groupBy(
        *named(low="least(asin, similar_asin)", high="greatest(asin, similar_asin)")
    ).agg(
        *named(
            upward="bool_or(asin <= similar_asin)",
            downward="bool_or(asin > similar_asin)",
        )
    )
    pairs = materialize(
        join_edge_endpoints(
            pairs, profiles, find_hot_nodes(links.toDF("low", "high")), "left"
        )
    )
    pair_metrics = pairs
    for name, members in memberships.items():
        low_is_smaller = f"of_low.{name} <= of_high.{name}"
        pairs_by_size = pairs.filter(f"({low_is_smaller}) IS NOT NULL").selectExpr(
            f"if({low_is_smaller}, low, high) AS smaller",
            f"if({low_is_smaller}, high, low) AS larger",
        )
        shared_counts = count_shared_members(pairs_by_size, members).selectExpr(
            "least(smaller, larger) AS low",
            "greatest(smaller, larger) AS high",
            f"shared AS {name}",
        )
        pair_metrics = pair_metrics.join(shared_counts, ["low", "high"], "left")

    directions = "stack(2, low, high, upward, high, low, downward) AS (asin, similar_asin, is_link)"
    return (
        pair_metrics.selectExpr("*", directions)
        .filter("is_link")
        .selectExpr(
            "asin",
            "similar_asin",
            "low = high OR (upward AND downward) AS mutual",
            "of_low.group_name = of_high.group_name AS same_group",
            *(f"coalesce({name}, 0) AS shared_{name}" for name in memberships),
        )
    )
