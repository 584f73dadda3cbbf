"""Reports by category.

The category lookup table does not grow with the catalog, but a root category contains a large share
of all products. To limit skew, rows are aggregated or pruned before they are shuffled by category.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.terms import BEST_SELLERS_FIRST
from shelfmark.operators.ranking import top_k_per_group
from shelfmark.operators.routes import aggregate_top_routes
from shelfmark.operators.skew import salted_join
from shelfmark.reports.common import collect_category_sets, helpful_positive_totals
from shelfmark.sources.scratch import materialize, save


def category_ratings(
    categories: DataFrame, nodes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute two averages of helpful positive review ratings for each category name.

    ``pooled_avg_rating`` is the metric used by ``top_rated_categories``, which gives more weight to
    products with many reviews or paths. ``product_avg_rating`` weights every product equally.
    """
    named_nodes = salted_join(
        nodes.select("asin", "path_no", "category_id"), categories, "category_id"
    )
    product_categories = named_nodes.groupBy("asin", "category_name").agg(
        *named(node_count="count(*)")
    )
    return (
        product_categories.join(helpful_positive_totals(reviews), "asin")
        .groupBy("category_name")
        .agg(
            *named(
                pair_count="sum(node_count * review_count)",
                pooled_avg_rating="sum(node_count * rating_sum) / sum(node_count * review_count)",
                product_count="count(*)",
                product_avg_rating="avg(rating_sum / review_count)",
            )
        )
    )


def top_sellers_by_category(
    products: DataFrame, categories: DataFrame, nodes: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` best sellers in each known category, at every level of the hierarchy."""
    ranked = products.filter("sales_rank IS NOT NULL").select(
        "asin", "title", "sales_rank"
    )
    product_categories = ranked.join(collect_category_sets(nodes), "asin").selectExpr(
        *ranked.columns, "explode(category_ids) AS category_id"
    )
    top_sellers = top_k_per_group(
        product_categories, ["category_id"], BEST_SELLERS_FIRST, k, "category_rank"
    )
    return top_sellers.join(categories, "category_id").selectExpr(
        "category_id", "category_rank", "category_name", "asin", "title", "sales_rank"
    )


def top_reviewers_by_category(
    nodes: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by review count in each category."""
    product_categories = nodes.selectExpr(
        "category_id AS source", "asin AS middle"
    ).distinct()
    per_product = reviews.groupBy(*named(middle="asin", target="customer_id")).agg(
        *named(review_count="count(*)", helpful_sum="sum(helpful)")
    )
    order_by = "review_count DESC, target"
    counts = aggregate_top_routes(product_categories, per_product, order_by, k)
    return top_k_per_group(counts, ["source"], order_by, k, "category_rank").selectExpr(
        "source AS category_id",
        "category_rank",
        "target AS customer_id",
        "review_count",
        "helpful_sum",
    )


def category_tree(categories: DataFrame, nodes: DataFrame) -> DataFrame:
    """Derive parent-child edges from category paths; ``is_main`` flags each child's most common parent."""
    parents = nodes.selectExpr(
        "asin", "path_no", "depth + 1L AS depth", "category_id AS parent_id"
    )
    children = nodes.selectExpr(
        "asin", "path_no", "bigint(depth) AS depth", "category_id AS child_id"
    )
    return (
        parents.join(children, ["asin", "path_no", "depth"])
        .groupBy("parent_id", "child_id")
        .agg(*named(product_count="count(DISTINCT asin)"))
        .join(
            categories.selectExpr(
                "category_id AS parent_id", "category_name AS parent_name"
            ),
            "parent_id",
            "left",
        )
        .join(
            categories.selectExpr(
                "category_id AS child_id", "category_name AS child_name"
            ),
            "child_id",
            "left",
        )
        .selectExpr(
            "parent_id",
            "child_id",
            "parent_name",
            "child_name",
            "product_count",
            "row_number() OVER (PARTITION BY child_id ORDER BY product_count DESC, parent_id) = 1 AS is_main",
        )
    )


def category_association_rules(
    nodes: DataFrame,
    depth: int = 3,
    min_baskets: int = 3,
    min_share: float = 0.001,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules with one or two antecedent categories and a single consequent.

    A product's *basket* is its set of categories at ``depth``. An itemset is frequent if it appears
    in at least ``min_baskets`` baskets and in at least ``min_share`` of all baskets.
    """
    # Deduplicate baskets before mining, using their count as the weight and one of their asins as the id.
    grouped = collect_category_sets(nodes.filter(f"depth = {depth}")).groupBy(
        *named(choices="sort_array(category_ids)")
    )
    baskets = save(
        grouped.agg(*named(basket="min(asin)", weight="count(*)")), total="sum(weight)"
    )
    total = baskets.totals["total"] or 0
    min_support = max(min_baskets, math.ceil(total * Fraction(str(min_share))))

    itemsets = _find_frequent_itemsets(baskets.rows, min_support)
    rules = (
        itemsets.filter("size(members) > 1")
        .selectExpr("support", "members", "explode(members) AS consequent")
        .selectExpr(
            "*",
            "array_remove(members, consequent) AS given",
            "array(consequent) AS implied",
        )
        .join(
            itemsets.selectExpr("members AS given", "support AS given_support"), "given"
        )
        .join(
            itemsets.selectExpr("members AS implied", "support AS implied_support"),
            "implied",
        )
    )
    return rules.selectExpr(
        "array_join(CAST(given AS array<string>), ',') AS antecedent",
        "consequent",
        "support",
        "support / given_support AS confidence",
        f"(support / given_support) / try_divide(implied_support, {total}) AS lift",
    ).filter(f"confidence >= {min_confidence}D")


def _find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return frequent itemsets of up to three categories, as sorted ``members`` with their ``support``.

    Uses an Apriori-style level-wise search: only frequent itemsets are extended, and only with
    categories from frequent itemsets of the same size in the same basket. Unlike FP-growth, this can
    stop at size three; otherwise a few identical baskets of 30 categories would yield a billion itemsets.
    """
    levels = []
    candidates = baskets.selectExpr("basket", "weight", "explode(choices) AS choice")
    candidates = candidates.selectExpr("basket", "weight", "array(choice) AS members")
    for size in (1, 2, 3):
        if size > 1:
            candidates = _extend_itemsets(
                salted_join(candidates, levels[-1], "members", "left_semi")
            )
        support_counts = candidates.groupBy("members").agg(
            *named(support="sum(weight)")
        )
        levels.append(materialize(support_counts.filter(f"support >= {min_support}")))
    return union_all(levels)


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Generate each basket's next-level candidates by merging itemset pairs that differ only in their last item."""
    prefix_groups = (
        basket_itemsets.groupBy(
            "basket", "weight", *named(stem="slice(members, 1, size(members) - 1)")
        )
        .agg(*named(endings="sort_array(collect_list(element_at(members, -1)))"))
        .filter("size(endings) > 1")
    )
    return (
        materialize(prefix_groups)
        .selectExpr("*", "posexplode(endings) AS (earlier, second)")
        .selectExpr("*", "explode(slice(endings, 1, earlier)) AS first")
        .selectExpr("basket", "weight", "concat(stem, array(first, second)) AS members")
    )
