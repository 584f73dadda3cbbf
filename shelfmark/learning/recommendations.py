"""Recommend products to customers and predict similar-product links for products without any.

Neither model scores all pairs. Both generate a small candidate set that is guaranteed to contain
the top-scoring results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.graph.links import drop_self_links
from shelfmark.learning.products import IS_HELD_OUT
from shelfmark.learning.reviews import DEFAULT_CUTOFF
from shelfmark.operators.ranking import UNBOUNDED_FRAME, number_rows, top_k_per_group
from shelfmark.operators.routes import aggregate_top_routes
from shelfmark.operators.skew import explode_range, detect_hot_keys, salted_join
from shelfmark.reports.common import get_distinct_reviewers
from shelfmark.sources.scratch import materialize, save

# Half-life of a review's contribution to product popularity.
HALF_LIFE_DAYS = 180
# Weight of one link from a reviewed product, relative to the popularity score.
LINK_WEIGHT = 3.0
# Fixed-point scale for popularity, equal to the weight of a new review. Integer sums are exact, so
# ties do not depend on how the rows are partitioned.
POPULARITY_UNIT = 1_000_000
# Number of most popular products to track, one per bit of the per-customer bitmask.
TOP_POPULAR_COUNT = 64
# Prior link rate for each kind of peer group, and the weight of that prior as a pseudo-count.
PRIOR_RATE = 0.1
PRIOR_WEIGHT = 10

_PEER_GROUP_KEY = ["kind", "circle"]
# Bloom filter mask (2 hashes, 64 bits). ORed over a product's targets, it rejects most non-targets without a join.
_TARGET_BLOOM_MASK = f"({' | '.join(f'shiftleft(1L, pmod(hash({seed}, similar_asin), 64))' for seed in (0, 1))})"


def recommend_products(
    reviews: DataFrame,
    products: DataFrame,
    links: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    k: int = 5,
) -> DataFrame:
    """Recommend ``k`` unreviewed products to each customer with a review before ``cutoff``.

    A product's score is its time-decayed popularity plus a bonus for each product the customer reviewed
    that lists it as similar. The top results are therefore either linked products or, for a customer
    with ``n`` reviewed products, among the ``n + k`` most popular. Nearly all customers have ``k``
    unreviewed products in the top ``TOP_POPULAR_COUNT`` and get only those as popularity candidates.
    """
    train_reviews = reviews.filter(f"review_date < DATE'{cutoff}'")
    seen = materialize(get_distinct_reviewers(train_reviews))
    recency_weight = f"bigint({POPULARITY_UNIT} * pow(0.5, datediff(DATE'{cutoff}', review_date) / {HALF_LIFE_DAYS}))"
    popularity = products.select("asin").join(
        train_reviews.groupBy("asin").agg(*named(buzz=f"sum({recency_weight})")),
        "asin",
        "left",
    )
    # Smooth by a tenth of a review so that links still count for products without reviews.
    popularity = popularity.selectExpr(
        "asin", f"coalesce(buzz, 0) + {POPULARITY_UNIT // 10} AS buzz"
    )
    ranking = save(
        number_rows(popularity, [], "buzz DESC, asin", "place"),
        top="coalesce(max(buzz), 1)",
    )
    ranked_items = ranking.rows.selectExpr(
        "place", "asin", "struct(asin, buzz) AS target"
    )
    popularity_expr = f"(target.buzz / {ranking.totals['top']})"
    score_expr = (
        f"{popularity_expr} + {LINK_WEIGHT}D * routes * sqrt({popularity_expr})"
    )

    top_items = ranked_items.filter(f"place <= {TOP_POPULAR_COUNT}").hint("broadcast")
    customer_aggs = named(
        spare="count(*)", taken="coalesce(bit_or(shiftleft(1L, int(place) - 1)), 0)"
    )
    customers = materialize(
        seen.join(top_items, "asin", "left").groupBy("customer_id").agg(*customer_aggs)
    )
    popular = _get_popular_unseen_items(
        customers, seen, ranked_items, top_items, k
    ).selectExpr("customer_id AS source", "target", "0L AS routes")

    link_edges = salted_join(
        links.toDF("middle", "asin"), ranked_items, "asin"
    ).selectExpr("middle", "target", "1L", "0L")
    # Add a self-loop per product to flag the targets that a customer has already reviewed.
    edges = link_edges.union(
        ranked_items.selectExpr("asin", "target", "0L", "1L")
    ).toDF("middle", "target", "routes", "reviewed")
    seen_counts = customers.selectExpr("customer_id AS source", "spare")
    linked = aggregate_top_routes(
        seen.toDF("middle", "source"),
        edges,
        f"{score_expr} DESC, target.asin",
        k,
        seen_counts,
        sparse=True,
    )
    candidates = union_all([linked.filter("reviewed = 0"), popular]).selectExpr(
        "source AS customer_id", "target.asin", f"{score_expr} AS score"
    )
    # A product can be both linked and popular, so keep 2 * k candidates before deduplicating.
    top_candidates = top_k_per_group(
        candidates, ["customer_id"], "score DESC, asin", 2 * k, "position"
    )
    deduplicated = top_candidates.groupBy("customer_id", "asin").agg(
        *named(score="max(score)")
    )
    top_k = top_k_per_group(
        deduplicated, ["customer_id"], "score DESC, asin", k, "position"
    )
    return top_k.selectExpr("customer_id", "int(position) AS position", "asin", "score")


def _get_popular_unseen_items(
    customers: DataFrame,
    seen: DataFrame,
    ranked_items: DataFrame,
    top_items: DataFrame,
    k: int,
) -> DataFrame:
    """Return at least the ``k`` most popular unreviewed items for each customer.

    The ``taken`` column is a bitmask of the ``top_items`` that the customer has reviewed.
    """
    has_enough_unseen = f"bit_count(taken) + {k} <= {TOP_POPULAR_COUNT}"
    unseen_ranks = f"filter(sequence(1L, bit_count(taken) + {k}), place -> (taken & shiftleft(1L, int(place) - 1)) = 0)"
    top_unseen = customers.filter(has_enough_unseen).selectExpr(
        "customer_id", f"explode(slice({unseen_ranks}, 1, {k})) AS place"
    )

    heavy_reviewers = materialize(
        customers.filter(f"NOT {has_enough_unseen}").selectExpr(
            "customer_id", f"spare + {k} AS depth"
        )
    )
    fallback_items = salted_join(
        explode_range(heavy_reviewers, "depth", "place"), ranked_items, "place"
    )
    exclusions = salted_join(
        seen, heavy_reviewers, "customer_id", "left_semi"
    ).unionByName(seen.filter("customer_id IS NULL"))
    # A struct join key makes the join null-safe on customer_id.
    join_key_expr = "struct(customer_id, asin) AS pair"
    fallback_items = fallback_items.selectExpr("*", join_key_expr).join(
        exclusions.selectExpr(join_key_expr).hint("merge"), "pair", "left_anti"
    )
    return union_all(
        df.select("customer_id", "target")
        for df in (top_unseen.join(top_items, "place"), fallback_items)
    )


def predict_similar_links(
    products: DataFrame,
    links: DataFrame,
    category_nodes: DataFrame,
    reviews: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Predict up to ``k`` link targets for each product with no links once held-out links are removed.

    Products belong to *peer groups* (the ``circle`` column): a main category, one customer's reviewed
    products, a similar-products list, and so on. The model assumes that a link's target is drawn from
    one of its source's peer groups in proportion to popularity, and estimates a link rate per group
    kind and size from the training links. A target's score is the maximum over peer groups, so only
    the ``k + 1`` most popular members of each group need to be considered.
    """
    train_links = materialize(
        salted_join(
            links, products.filter(IS_HELD_OUT).select("asin"), "asin", "left_anti"
        )
    )
    product_stats = (
        products.select("asin")
        .join(reviews.groupBy("asin").count(), "asin", "left")
        .join(
            train_links.groupBy("asin").agg(
                *named(list_bits=f"bit_or({_TARGET_BLOOM_MASK})")
            ),
            "asin",
            "left",
        )
        .selectExpr(
            "asin",
            f"bigint({POPULARITY_UNIT} * sqrt(coalesce(count, 0) + 3)) AS popularity",
            "list_bits",
        )
    )
    members = materialize(
        _build_peer_groups(
            products, train_links, category_nodes, reviews, materialize(product_stats)
        )
    )
    candidates = _top_candidates_by_peer_group(members, k + 1).filter(
        "asin <> similar_asin"
    )
    link_rates = _estimate_link_rates(
        candidates.filter("list_bits IS NOT NULL"), train_links
    )
    scores = (
        candidates.filter("list_bits IS NULL")
        # Safe to broadcast: one row per kind and power-of-two size class, regardless of data volume.
        .join(link_rates.hint("broadcast"), ["kind", "size_class"], "left").selectExpr(
            "asin", "similar_asin", f"coalesce(rate, {PRIOR_RATE}D) * share AS score"
        )
    )
    hot_keys = detect_hot_keys(members, "asin")
    max_scores = (
        hot_keys.grouped(scores, ["asin"], "similar_asin")
        .agg(*named(score="max(score)"))
        .drop(hot_keys.column)
    )
    top_k = top_k_per_group(
        max_scores, ["asin"], "score DESC, similar_asin", k, "position"
    )
    return top_k.selectExpr(
        "asin", "int(position) AS position", "similar_asin", "score"
    )


def _top_candidates_by_peer_group(members: DataFrame, num_candidates: int) -> DataFrame:
    """Pair each source with its peer group's ``num_candidates`` most popular targets and their popularity ``share``.

    Groups that fit in one task are ranked and paired with their sources in a single shuffle. Sources in
    larger groups are not shuffled: the number of hot keys is bounded, so their top targets can be broadcast.
    """
    members = members.filter("kind IS NOT NULL AND circle IS NOT NULL")
    hot_keys = detect_hot_keys(members, *_PEER_GROUP_KEY)
    window_spec = f"PARTITION BY {listed(_PEER_GROUP_KEY)} ORDER BY offered DESC, popularity DESC, asin"
    target_cols = "asin AS similar_asin", "popularity AS weight"
    group_aggs = {
        "total": "sum(if(offered, popularity, 0))",
        "size": "count(if(offered, 1, NULL))",
    }
    window_aggs = group_aggs | {
        "offers": f"collect_list(if(offered AND place <= {num_candidates}, struct({listed(target_cols)}), NULL))"
    }
    candidates = (
        members.filter(f"NOT {hot_keys.is_hot(_PEER_GROUP_KEY)}")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .selectExpr(
            "*",
            *(
                f"{expr} OVER ({window_spec} {UNBOUNDED_FRAME}) AS {name}"
                for name, expr in window_aggs.items()
            ),
        )
        .selectExpr("*", "inline(offers)")
    )
    if hot_keys.salts:
        hot_members = members.filter(hot_keys.is_hot(_PEER_GROUP_KEY))
        top_members = top_k_per_group(
            hot_members.filter("offered"),
            _PEER_GROUP_KEY,
            "popularity DESC, asin",
            num_candidates,
            "place",
        )
        targets = top_members.selectExpr(*_PEER_GROUP_KEY, *target_cols).join(
            hot_members.groupBy(*_PEER_GROUP_KEY).agg(*named(**group_aggs)),
            _PEER_GROUP_KEY,
        )
        candidates = union_all(
            [
                candidates,
                hot_members.join(
                    materialize(targets).hint("broadcast"), _PEER_GROUP_KEY
                ),
            ]
        )
    return candidates.filter("choosing").selectExpr(
        "asin",
        "list_bits",
        "kind",
        "int(log2(size)) AS size_class",
        "similar_asin",
        "weight / total AS share",
    )


def _estimate_link_rates(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Estimate ``rate``, the smoothed ratio of actual links to summed candidate shares, per peer group kind and size.

    Candidates rejected by the ``list_bits`` Bloom filter get null join keys, so they are aggregated before any shuffle.
    """
    join_keys = ["asin", "similar_asin"]
    masked_keys = {
        key: f"if((list_bits & {_TARGET_BLOOM_MASK}) = {_TARGET_BLOOM_MASK}, {key}, NULL)"
        for key in join_keys
    }
    smoothed_hits = f"sum(if(hit, proposals, 0)) + {PRIOR_RATE * PRIOR_WEIGHT}D"
    return (
        candidates.groupBy("kind", "size_class", *named(**masked_keys))
        .agg(*named(proposals="count(*)", shares="sum(CAST(share AS decimal(12, 7)))"))
        .join(links.selectExpr("*", "true AS hit").hint("merge"), join_keys, "left")
        .groupBy("kind", "size_class")
        .agg(*named(rate=f"({smoothed_hits}) / (double(sum(shares)) + {PRIOR_WEIGHT})"))
    )


def _build_peer_groups(
    products: DataFrame,
    links: DataFrame,
    category_nodes: DataFrame,
    reviews: DataFrame,
    product_stats: DataFrame,
) -> DataFrame:
    """Return each asin's peer group memberships, joined with its ``product_stats``.

    Each membership marks the product as a link source (``choosing``), a candidate target (``offered``), or both.
    """

    def select_members(
        df: DataFrame,
        kind: str,
        group_expr: str,
        asin_expr: str,
        *extra_cols: str,
        **roles: bool,
    ) -> DataFrame:
        flags = (
            f"{roles.get(role, True)} AS {role}" for role in ("choosing", "offered")
        )
        return df.selectExpr(
            f"'{kind}' AS kind",
            f"{group_expr} AS circle",
            f"{asin_expr} AS asin",
            *flags,
            *extra_cols,
        )

    # Repartition by the join key so that deduplication and the join share one shuffle.
    hot_keys = detect_hot_keys(reviews, "asin").salted_by("customer_id")
    join_keys = hot_keys.join_columns(["asin"])
    reviewed = (
        hot_keys.scatter(reviews.select("asin", "customer_id"), ["asin"])
        .repartition(*join_keys)
        .distinct()
    )
    reviewed = reviewed.join(hot_keys.replicate(product_stats, ["asin"]), join_keys)

    links = drop_self_links(links)
    # A product's main category is the deepest one on its first path.
    main_categories = category_nodes.groupBy("asin").agg(
        *named(main="min(struct(path_no, -bigint(depth), category_id)).category_id")
    )
    catalog_members = union_all(
        [
            select_members(products, "group", "coalesce(group_name, '')", "asin"),
            select_members(
                materialize(main_categories), "category", "string(main)", "asin"
            ),
            select_members(links, "listed_together", "asin", "similar_asin"),
            select_members(
                links, "linked_from", "similar_asin", "asin", choosing=False
            ),
            select_members(products, "linked_from", "asin", "asin", offered=False),
        ]
    )
    customer_members = select_members(
        reviewed, "customer", "customer_id", "asin", *product_stats.drop("asin").columns
    )
    return salted_join(catalog_members, product_stats, "asin").unionByName(
        customer_members
    )
