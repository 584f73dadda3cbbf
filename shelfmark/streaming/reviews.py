"""Live tables built from the review feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.model import REVIEWS, Table
from shelfmark.operators.constraints import rejection_reason
from shelfmark.operators.merge import (
    latest_per_key,
    semi_join_null_safe,
    find_missing_rows,
    prefilter_by_keys,
)
from shelfmark.reports.common import (
    PANEL_ORDERS,
    review_panels,
    reviewer_leaderboard,
    reviews_per_customer_and_group,
)
from shelfmark.sources.scratch import materialize
from shelfmark.sources.store import Changes
from shelfmark.streaming.arrivals import build_dedup_stage
from shelfmark.streaming.live_table import LiveTable, TableReader
from shelfmark.streaming.relay import StreamStage, seed, get_or_create_snapshot

UNIQUE_REVIEWS = Table("reviews", f"{REVIEWS.schema}, seq bigint", REVIEWS.key)
DAILY_RATINGS = Table(
    "daily_ratings",
    "asin string, review_date date, review_count bigint, avg_rating double",
    ("asin", "review_date"),
)
RATING_CHANGES = Table(
    "rating_changes", "asin string, review_date date, reviews bigint, stars bigint"
)
PANELS = Table(
    "panels",
    f"label string, position bigint, {REVIEWS.schema}",
    ("asin", "label", "position"),
)
# ``standing`` is a zero-padded version, so that the latest sorts last, followed by the top reviews as JSON.
# Spark generates far less code for state with many string columns than with as many arrays of structs.
LEADERBOARD_STATE = Table("standings", "asin string, heat bigint, standing string")
REVIEW_COUNTS = Table(
    "review_counts",
    "customer_id string, group_name string, review_count bigint",
    ("customer_id", "group_name"),
)
LEADERBOARD = Table(
    "leaderboard",
    f"{REVIEW_COUNTS.schema}, group_rank bigint",
    ("group_name", "customer_id"),
)
FEED_HEALTH = Table(
    "feed_health",
    "window_start timestamp, row_count bigint, copy_count bigint, "
    "null_count bigint, late_count bigint, future_count bigint",
    ("window_start",),
)

IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in REVIEWS.required)

BUCKETS_PER_ROUND = 64
VERSION_DIGITS = 19


def deduplicate_reviews(review_feed: DataFrame) -> DataFrame:
    """Return the row with the lowest ``seq`` seen so far for each review key.

    ``dropDuplicates`` would keep whichever duplicate arrives first, which is nondeterministic.
    """
    deduplicated = review_feed.groupBy(*REVIEWS.key).agg(
        *named(
            **{
                column: f"min_by({column}, seq)"
                for column in ("rating", "votes", "helpful")
            },
            seq="min(seq)",
        )
    )
    return deduplicated.selectExpr(*UNIQUE_REVIEWS.columns)


def live_reviews(review_feed: DataFrame, folder: str) -> LiveTable:
    """Build a live table of the feed's valid, deduplicated reviews."""
    validated = review_feed.selectExpr("*", f"{rejection_reason(REVIEWS)} AS reason")
    deduplicated = deduplicate_reviews(validated.filter("reason IS NULL"))
    return LiveTable(
        folder,
        UNIQUE_REVIEWS,
        deduplicated,
        rejected=validated.filter("reason IS NOT NULL"),
    )


def live_daily_ratings(review_feed: DataFrame, folder: str) -> LiveTable:
    """Build a live table of review count and average rating per asin and day.

    A late review updates only its own day. Each review's state holds its distinct versions, each with
    the timestamp of the micro-batch in which it first appeared. This identifies the review's previous
    contribution, so only the delta is emitted downstream.
    """
    distinct_versions = (
        review_feed.filter(IS_COMPLETE)
        .select(*REVIEWS.key, "seq", "rating")
        .dropDuplicates()
    )
    by_review = distinct_versions.groupBy(*REVIEWS.key)
    rating_updates = by_review.agg(
        *named(seen="collect_set(struct(seq, rating, now() AS at))")
    ).selectExpr(
        *DAILY_RATINGS.key,
        "array_min(seen).rating AS rating",
        "array_min(filter(seen, version -> version.at <> now())).rating AS earlier",
    )
    delta_exprs = named(
        reviews="count(*) - count(earlier)",
        stars="sum(rating) - coalesce(sum(earlier), 0)",
    )
    delta_stage = StreamStage(
        f"{folder}/steps/changes",
        rating_updates,
        lambda reviews: {
            RATING_CHANGES: reviews.groupBy(*DAILY_RATINGS.key).agg(*delta_exprs)
        },
    )
    by_product_day = delta_stage.watch(RATING_CHANGES).groupBy(*DAILY_RATINGS.key)
    daily_ratings = by_product_day.agg(
        *named(review_count="sum(reviews)", avg_rating="sum(stars) / sum(reviews)")
    )
    return LiveTable(folder, DAILY_RATINGS, daily_ratings, relays=[delta_stage])


def live_review_panels(
    review_feed: DataFrame, folder: str, k: int = 5, rounds: int = 2
) -> LiveTable:
    """Build a live table of each asin's most-helpful-reviews panel.

    A duplicate with a lower ``seq`` can correct a review, after which any other review may outrank it. All
    reviews therefore stay in state, in a hierarchical top-k aggregation: each is hashed by key into a bucket
    (the ``heat`` column), which emits its top reviews to the next of the ``rounds``. A leaf bucket holds one in
    ``BUCKETS_PER_ROUND ** rounds`` of a product's reviews. A parent bucket has one slot (``seat``) per child,
    holding only that child's latest top-k list, so its size is bounded however many reviews arrive or are corrected.
    Most buckets have a single review or a single occupied slot, and pass it through without ranking.
    """
    reviews_agg = named(
        reviews=f"collect_set(struct({listed(UNIQUE_REVIEWS.columns)}))"
    )
    latest_per_slot = listed(
        f"max(if(seat = {slot}, standing, NULL))" for slot in range(BUCKETS_PER_ROUND)
    )
    version_prefix = f"lpad(version, {VERSION_DIGITS}, '0')"
    serialize_expr = f"{version_prefix} || to_json(reviews) AS standing"
    slots_agg = named(
        lists=f"transform(array_compact(array({latest_per_slot})), taken -> substr(taken, {VERSION_DIGITS + 1}))"
    )
    deserialize_expr = f"flatten(transform(lists, list -> from_json(list, 'array<struct<{UNIQUE_REVIEWS.schema}>>')))"
    version_agg = named(version="count(*)")

    def select_top_reviews(buckets: DataFrame) -> DataFrame:
        candidates = buckets.selectExpr(
            "heat", "version", "inline(reviews)"
        ).repartition("asin", "heat")
        reviews = latest_per_key(candidates, [*REVIEWS.key, "heat", "version"], "~seq")
        rank_exprs = (
            f"row_number() OVER (PARTITION BY asin, heat ORDER BY {order})"
            for order in PANEL_ORDERS.values()
        )
        ranked = reviews.selectExpr("*", f"least({listed(rank_exprs)}) AS place")
        top_reviews = (
            ranked.filter(f"place <= {k}")
            .groupBy("asin", "heat", "version")
            .agg(*reviews_agg)
        )
        return top_reviews.selectExpr("asin", "heat", serialize_expr)

    def reduce_leaf_buckets(buckets: DataFrame) -> dict[Table, DataFrame]:
        passthrough = buckets.filter("size(reviews) = 1").selectExpr(
            "asin", "heat", serialize_expr
        )
        return {
            LEADERBOARD_STATE: passthrough.union(
                select_top_reviews(buckets.filter("size(reviews) > 1"))
            )
        }

    def reduce_parent_buckets(buckets: DataFrame) -> dict[Table, DataFrame]:
        passthrough = buckets.filter("size(lists) = 1").selectExpr(
            "asin", "heat", f"{version_prefix} || lists[0] AS standing"
        )
        buckets_to_rank = buckets.filter("size(lists) > 1").selectExpr(
            "heat", "version", f"{deserialize_expr} AS reviews"
        )
        return {
            LEADERBOARD_STATE: passthrough.union(select_top_reviews(buckets_to_rank))
        }

    def build_changes(root_buckets: DataFrame, read_committed: TableReader) -> Changes:
        candidates = materialize(
            root_buckets.selectExpr(
                f"inline({deserialize_expr if rounds else 'reviews'})"
            )
        )
        return Changes(upsert={PANELS: review_panels(candidates, k)})

    leaf_bucket_expr = (
        f"pmod(xxhash64({listed(REVIEWS.key)}), {BUCKETS_PER_ROUND**rounds}) AS heat"
    )
    parent_bucket_exprs = (
        f"heat DIV {BUCKETS_PER_ROUND} AS heat",
        f"heat % {BUCKETS_PER_ROUND} AS seat",
    )
    buckets = (
        review_feed.filter(IS_COMPLETE)
        .selectExpr("*", leaf_bucket_expr)
        .groupBy("asin", "heat")
        .agg(*version_agg, *reviews_agg)
    )
    stages = []
    for remaining_rounds in range(rounds, 0, -1):
        stages.append(
            StreamStage(
                f"{folder}/steps/heats-{remaining_rounds}",
                buckets,
                reduce_parent_buckets if stages else reduce_leaf_buckets,
            )
        )
        child_results = (
            stages[-1]
            .watch(LEADERBOARD_STATE)
            .selectExpr("* EXCEPT (heat)", *parent_bucket_exprs)
        )
        buckets = child_results.groupBy("asin", "heat").agg(*version_agg, *slots_agg)
    return LiveTable(folder, PANELS, buckets, build_changes, stages)


def live_leaderboard(
    review_feed: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    folder: str,
    k: int = 10,
) -> LiveTable:
    """Build a live table of each group's ``k`` most active customers across the existing ``reviews`` and the feed.

    The existing tables are snapshotted when the folder is first used. Their review keys and counts are
    written as sorted files for per-batch lookups. The state holds only the feed's review keys and the
    products, each once, and never groups a product's reviews under a single key.
    Counts only increase, so the new top ``k`` come from the previous top ``k`` and the customers whose count changed.
    """
    spark = reviews.sparkSession
    seed_dir = f"{folder}/seeds"

    def count_existing_reviews() -> DataFrame:
        existing_products = (
            spark.read.parquet(f"{seed_dir}/products")
            .groupBy("asin")
            .agg(*named(group_name="max(group_name)"))
        )
        return reviews_per_customer_and_group(existing_products, existing_keys)

    def count_new_reviews(
        new_keys: DataFrame, updated_products: DataFrame
    ) -> dict[Table, DataFrame]:
        unseen_keys = materialize(
            find_missing_rows(
                new_keys,
                prefilter_by_keys(existing_keys, new_keys, REVIEWS.key),
                REVIEWS.key,
            )
        )
        return {
            REVIEW_COUNTS: reviews_per_customer_and_group(
                updated_products.filter("stored"), unseen_keys
            )
        }

    product_groups = seed(
        products.selectExpr("asin", "group_name", "true AS stored"),
        f"{seed_dir}/products",
    )
    existing_keys = get_or_create_snapshot(
        spark,
        reviews.select(*REVIEWS.key).distinct,
        f"{seed_dir}/review_keys",
        by="asin",
    )
    existing_counts = get_or_create_snapshot(
        spark, count_existing_reviews, f"{seed_dir}/review_counts", by="customer_id"
    )
    feed_keys = review_feed.filter(IS_COMPLETE).select(*REVIEWS.key)
    dedup_stage = build_dedup_stage(
        f"{folder}/steps/added",
        feed_keys,
        product_groups,
        count_new_reviews,
        group_name="max(group_name)",
        stored="max(stored)",
    )

    def merge_counts(agg_func: str, *counts: DataFrame) -> DataFrame:
        return (
            union_all(counts)
            .groupBy(*REVIEW_COUNTS.key)
            .agg(*named(review_count=f"{agg_func}(review_count)"))
        )

    def build_changes(
        updated_counts: DataFrame, read_committed: TableReader
    ) -> Changes:
        baseline_counts = semi_join_null_safe(
            prefilter_by_keys(existing_counts, updated_counts, REVIEW_COUNTS.key),
            updated_counts,
            REVIEW_COUNTS.key,
        )
        candidates = reviewer_leaderboard(
            merge_counts("sum", updated_counts, baseline_counts), k
        )
        return Changes(
            replace={
                LEADERBOARD: reviewer_leaderboard(
                    merge_counts("max", candidates, read_committed(LEADERBOARD)), k
                )
            }
        )

    feed_counts = merge_counts("sum", dedup_stage.watch(REVIEW_COUNTS))
    return LiveTable(
        folder,
        LEADERBOARD,
        feed_counts,
        build_changes,
        [dedup_stage],
        initial=reviewer_leaderboard(existing_counts, k),
    )


def live_feed_health(
    review_feed: DataFrame, folder: str, late_after_days: int = 7
) -> LiveTable:
    """Build a live table of total, duplicate, incomplete, late and future-dated row counts per UTC arrival hour.

    Duplicates are the rows after the first for each ``seq`` within an hour. The deduplication state is keyed
    by both hour and ``seq``, so a spike in one hour is spread across all tasks, and each hour keeps only five counts.
    """
    epoch_seconds = "unix_seconds(received_at)"
    events = review_feed.selectExpr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, 3600)) AS window_start",
        "seq",
        f"{IS_COMPLETE} AS is_complete",
        f"floor({epoch_seconds} / 86400) - unix_date(review_date) AS days_late",
    )
    distinct_seqs = events.selectExpr("window_start", "seq AS new_seq").dropDuplicates()
    count_exprs = named(
        row_count="count(is_complete)",
        copy_count="count(is_complete) - count(new_seq)",
        null_count="count_if(NOT is_complete)",
        late_count=f"count_if(days_late > {late_after_days})",
        future_count="count_if(days_late < 0)",
    )
    return LiveTable(
        folder,
        FEED_HEALTH,
        union_all([events, distinct_seqs]).groupBy(*FEED_HEALTH.key).agg(*count_exprs),
    )
