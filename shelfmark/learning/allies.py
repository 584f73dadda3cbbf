"""Detect reviewer rings with a deterministic rule that can be verified manually.

An *event* is an account's rating of a product on a given day. Its *co-occurrence group* is all events with
the same product and rating within a few days. Two accounts *agree* on a product if their events for it co-occur.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.operators.contraction import connected_components
from shelfmark.operators.overlap import group_equal_sets
from shelfmark.operators.skew import many_to_many_join, merge_join, join_rows_per_task
from shelfmark.sources.scratch import materialize, tidy

# Joining a group up to this size is cheaper than verifying the extra candidate pairs that skipping it would produce.
SMALL_GROUP_SIZE = 32

_EVENT_KEY = ["asin", "rating", "day"]


@tidy
def ally_rings(
    reviews: DataFrame,
    products: DataFrame,
    days_apart: int = 3,
    min_products: int = 5,
    min_share: float = 0.1,
) -> DataFrame:
    """Return the members of every ring, defined as a connected component of two or more allied accounts.

    Two accounts are allies if they agree on at least ``min_products``, and on at least ``min_share`` of
    the products that each has reviewed. Reviews with a null asin, date, customer or rating
    are ignored, and the rest are deduplicated.

    Each row has the ``ring_id`` (the ring's smallest customer id), the ``ring_size``, the account's ``ally_count``,
    the ``product_count`` (products on which any allied pair in the ring agrees) and their ``best_sales_rank``.

    The result is exact. Accounts with identical events share one representative, candidate generation skips
    each account's most common events (prefix filtering), and other large groups are joined in bounded tiles.
    Broadcast joins are avoided because events and pairs compress so well that Spark would mistake millions
    of rows for a small table.
    """
    events = _filter_cooccurring_events(
        reviews, days_apart, min_products, Fraction(str(min_share))
    )
    event_sets = events.selectExpr(
        "customer_id AS set_id", f"struct(need, {listed(_EVENT_KEY)}) AS member"
    )
    account_nodes = materialize(
        group_equal_sets(event_sets).selectExpr(
            "set_id AS customer_id", "first_id AS node", "copies"
        )
    )
    representatives = account_nodes.filter("customer_id = node").select(
        "customer_id", "copies"
    )
    events = materialize(merge_join(events, representatives, "customer_id"))

    candidates = _candidate_pairs(events, days_apart)
    agreements_by_pair = _find_pair_agreements(events, candidates, days_apart).groupBy(
        *candidates.columns
    )
    allies = materialize(
        agreements_by_pair.agg(*named(agreed="count(DISTINCT asin)")).filter(
            "agreed >= need"
        )
    )
    endpoints = allies.selectExpr(
        "stack(2, customer_id, partner_copies, partner, copies) AS (node, others)"
    )
    duplicate_counts = representatives.filter("copies > 1").selectExpr(
        "customer_id AS node", "copies - 1 AS others"
    )
    ally_counts = materialize(
        union_all([endpoints, duplicate_counts])
        .groupBy("node")
        .agg(*named(ally_count="sum(others)"))
    )

    rings = connected_components(
        ally_counts.select("node"),
        allies.selectExpr("customer_id AS low", "partner AS high"),
    )
    rings = materialize(
        rings.selectExpr("node", "first_node AS ring_id").join(
            ally_counts.hint("merge"), "node"
        )
    )
    members = materialize(merge_join(account_nodes, rings, "node"))
    ally_agreements = _find_pair_agreements(
        events, allies.select("customer_id", "partner"), days_apart
    )
    agreed_products = ally_agreements.select("partner", "asin").union(
        events.filter("copies > 1").select("customer_id", "asin")
    )
    ring_stats = (
        merge_join(
            materialize(agreed_products.toDF("node", "asin").distinct()), rings, "node"
        )
        .select("ring_id", "asin")
        .distinct()
        .join(products.filter("sales_rank > 0").hint("merge"), "asin", "left")
        .groupBy("ring_id")
        .agg(*named(product_count="count(*)", best_sales_rank="min(sales_rank)"))
        .join(members.groupBy("ring_id").agg(*named(ring_size="count(*)")), "ring_id")
    )
    return merge_join(members, ring_stats, "ring_id").select(
        "customer_id",
        "ring_id",
        "ring_size",
        "ally_count",
        "product_count",
        "best_sales_rank",
    )


def _filter_cooccurring_events(
    reviews: DataFrame, days_apart: int, min_products: int, min_share: Fraction
) -> DataFrame:
    """Return the events that co-occur with another account's, with the group size as ``crowd``.

    Keeps only accounts whose ``reach`` (distinct products among those events) meets the ally threshold ``need``.
    """
    events = reviews.selectExpr(
        "customer_id", "asin", "rating", "bigint(unix_date(review_date)) AS day"
    )
    events = materialize(events.dropna().distinct())
    day_window = f"(PARTITION BY asin, rating ORDER BY day RANGE BETWEEN {days_apart} PRECEDING AND {days_apart} FOLLOWING)"
    has_multiple_accounts = f"min(low) OVER {day_window} < max(high) OVER {day_window}"
    daily_stats = events.groupBy(*_EVENT_KEY).agg(
        *named(moves="count(*)", low="min(customer_id)", high="max(customer_id)")
    )
    group_sizes = daily_stats.selectExpr(
        *_EVENT_KEY,
        f"if({has_multiple_accounts}, sum(moves) OVER {day_window}, NULL) AS crowd",
    ).dropna()
    cooccurring_events = materialize(merge_join(events, group_sizes, _EVENT_KEY))

    numerator, denominator = min_share.as_integer_ratio()
    share_threshold = (
        f"({numerator} * count(DISTINCT asin) + {denominator - 1}) DIV {denominator}"
    )
    thresholds = events.groupBy("customer_id").agg(
        *named(need=f"greatest({min_products}, {share_threshold}, 1)")
    )
    accounts = cooccurring_events.groupBy("customer_id").agg(
        *named(reach="count(DISTINCT asin)")
    )
    accounts = accounts.join(thresholds.hint("merge"), "customer_id")
    return materialize(
        merge_join(cooccurring_events, accounts.filter("reach >= need"), "customer_id")
    )


def _candidate_pairs(events: DataFrame, days_apart: int) -> DataFrame:
    """Generate a superset of the allied pairs. ``partner`` is the account with the lower agreement threshold.

    Prefix filtering skips fewer events than an account's threshold, so every ally matches a remaining event.
    """
    # An account has far fewer distinct group sizes than events, so the window stays small even for very active ones.
    cumulative_count = "sum(count) OVER (PARTITION BY customer_id ORDER BY crowd DESC)"
    is_skipped = f"crowd > {SMALL_GROUP_SIZE} AND {cumulative_count} < need AS spared"
    prefix_limits = (
        events.groupBy("customer_id", "need", "crowd")
        .count()
        .selectExpr("*", is_skipped)
        .groupBy("customer_id")
        .agg(
            *named(
                widest="max(if(spared, 0, crowd))", left_out="sum(if(spared, count, 0))"
            )
        )
    )
    join_key_expr = f"struct({listed(_EVENT_KEY)}) AS cell"
    probes = merge_join(events, prefix_limits, "customer_id").filter("crowd <= widest")
    probes = materialize(
        probes.selectExpr(join_key_expr, "customer_id", "need", "copies", "left_out")
    )
    partner_events = _explode_day_window(events, days_apart).selectExpr(
        join_key_expr,
        "customer_id AS partner",
        "need AS partner_need",
        "copies AS partner_copies",
        "reach",
    )
    return materialize(
        many_to_many_join(
            probes, partner_events, "cell", join_rows_per_task(events.sparkSession)
        )
        .filter(
            "reach >= need AND (partner_need < need OR partner_need = need AND partner < customer_id)"
        )
        .groupBy(
            "customer_id", "partner", "need", "copies", "partner_copies", "left_out"
        )
        .count()
        .filter("count + left_out >= need")
        .drop("count", "left_out")
    )


def _find_pair_agreements(
    events: DataFrame, pairs: DataFrame, days_apart: int
) -> DataFrame:
    """Return at least one row per pair and agreed ``asin``. The cost per pair scales with the partner's event count."""
    partner_events = merge_join(
        events.selectExpr("customer_id AS partner", *_EVENT_KEY), pairs, "partner"
    )
    customer_events = merge_join(
        events.select("customer_id", *_EVENT_KEY),
        pairs.select("customer_id").distinct(),
        "customer_id",
    )
    return partner_events.join(
        _explode_day_window(customer_events, days_apart).hint("merge"),
        ["customer_id", *_EVENT_KEY],
        "left_semi",
    )


def _explode_day_window(events: DataFrame, days_apart: int) -> DataFrame:
    return events.selectExpr(
        "* EXCEPT (day)",
        f"explode(sequence(day - {days_apart}, day + {days_apart})) AS day",
    )
