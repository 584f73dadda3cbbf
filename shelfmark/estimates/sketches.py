"""Sketch-based estimates. Sketches are fixed-size and mergeable, so they scale to groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named
from shelfmark.operators.skew import salted_join
from shelfmark.reports.common import collect_category_sets, reviews_with_groups
from shelfmark.sources.scratch import materialize

# HyperLogLog with 2^14 registers: a standard error of about 0.8%. The ids are hashed first
# because the sketch would ignore an empty string.
CUSTOMER_SKETCH = "hll_sketch_agg(xxhash64(customer_id), 14)"
MERGED_ESTIMATE = "hll_sketch_estimate(hll_union_agg(customers))"

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Number of map tasks whose frequent-items sketches are merged in one reduce task.
TASKS_PER_MERGE = 256


def reviewers_by_category(nodes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the exact review count and approximate distinct reviewer count per category.

    Per-product sketches are merged by category, which avoids duplicating each review for every category.
    """
    product_sketches = reviews.groupBy("asin").agg(
        *named(review_count="count(*)", customers=CUSTOMER_SKETCH)
    )
    return (
        product_sketches.join(collect_category_sets(nodes), "asin")
        .selectExpr("explode(category_ids) AS category_id", "review_count", "customers")
        .groupBy("category_id")
        .agg(
            *named(review_count="sum(review_count)", reviewer_estimate=MERGED_ESTIMATE)
        )
    )


def rolling_reviewers(
    products: DataFrame, reviews: DataFrame, months: int = 12
) -> DataFrame:
    """For each group and active month, count its reviews and estimate reviewers over the trailing ``months``."""
    return (
        reviews_with_groups(products, reviews, "review_date", "customer_id")
        .groupBy("group_name", *named(month="trunc(review_date, 'MONTH')"))
        .agg(*named(review_count="count(*)", customers=CUSTOMER_SKETCH))
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS age")
        .groupBy("group_name", *named(month_start="add_months(month, age)"))
        .agg(
            *named(
                review_count="sum(if(age = 0, review_count, 0))",
                reviewer_estimate=MERGED_ESTIMATE,
            )
        )
        .filter("review_count > 0")
    )


def sales_rank_quantiles(
    products: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the positive sales ranks in each product group."""
    fractions = listed(f"{percentile / 100}D" for percentile in percentiles)
    ranks_expr = (
        f"percentile_approx(sales_rank, array({fractions}), {QUANTILE_ACCURACY})"
    )
    percentile_expr = f"array({listed(map(str, percentiles))})[place] AS percentile"
    return (
        products.filter("sales_rank > 0")
        .groupBy("group_name")
        .agg(*named(product_count="count(*)", ranks=ranks_expr))
        .selectExpr("*", "posexplode(ranks) AS (place, rank_estimate)")
        .selectExpr("group_name", percentile_expr, "product_count", "rank_estimate")
    )


def heavy_hitter_reviewers(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers who wrote more than ``min_share`` of all reviews.

    A customer above that share overall is also above it in at least one group of partitions, where
    a frequent-items sketch is guaranteed to find them. A second scan computes exact counts for
    those candidates only, so the long tail of customers is never shuffled.
    """
    # This many counters keep the sketch error below half of ``min_share``.
    top_k_expr = f"approx_top_k(customer_id, {math.ceil(2 / min_share)}, {math.ceil(6 / min_share)})"
    candidates = materialize(
        reviews.selectExpr(
            "customer_id", f"spark_partition_id() DIV {TASKS_PER_MERGE} AS part"
        )
        .groupBy("part")
        .agg(*named(part_size="count(*)", frequent=top_k_expr))
        .selectExpr("part_size", "inline(frequent)")
        .filter(f"count > {min_share / 2}D * part_size")
        .selectExpr("item AS customer_id")
    )
    total_reviews = reviews.count()
    return (
        salted_join(
            reviews.select("customer_id", "asin", "review_no"),
            candidates,
            "customer_id",
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(*named(review_estimate="count(*)", total_reviews=f"{total_reviews}L"))
        .filter(f"review_estimate > {min_share * total_reviews}D")
    )
