"""Detect groups of accounts whose reviews co-occur too often to be explained by chance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named
from shelfmark.operators.contraction import component_labels, connected_components
from shelfmark.operators.skew import (
    detect_hot_keys,
    many_to_many_join,
    merge_join,
    join_rows_per_task,
    salted_join,
)
from shelfmark.sources.scratch import materialize, save, tidy

# Pseudo-counts added to the event and account totals so that co-occurrences do not look common in a tiny table.
PRIOR_EVENTS = 100_000
PRIOR_ACCOUNTS = 10_000

# Up to this group size, comparing all members is cheaper than comparing against leaders first.
LEADERLESS_GROUP_SIZE = 32

_EVENT_KEY = ["work", "rating", "day"]
_TIME_BUCKET_KEY = ["work", "rating", "span"]
# Bounds and scores sum their terms in different orders, and floating-point error must not prune a valid pair.
_ROUNDING_TOLERANCE = 1e-6


@tidy
def lockstep_rings(
    reviews: DataFrame,
    products: DataFrame,
    days_apart: int = 3,
    min_products: int = 3,
    false_alarms: float = 1e-4,
) -> DataFrame:
    """Find rings of accounts that repeatedly give the same products the same rating within ``days_apart`` days.

    An *event* is a (product, rating, day) tuple. Its *co-occurrence group* contains all matching events
    within ``days_apart`` days, so the group's fraction of all events is the probability of a random match.
    Two accounts are in lockstep if they co-occur on at least ``min_products`` products and the overlap is
    significant given their activity levels. ``false_alarms`` is the false positive rate: the fraction of
    independent accounts expected to have such a partner. A ring is a connected component of lockstep pairs.
    Editions that share reviews count as one product, so duplicated reviews are not counted as extra evidence.

    Accounts are first compared with the leaders of large groups, which connects a large ring using few
    pairs. An exact search then covers accounts not yet connected, so the result matches an all-pairs comparison.

    Returns one row per ring member: ``ring`` (the smallest member id), ``ring_size``, ``move_count`` (the
    account's event count), and the product count, share and mean rating of its events shared with other members.
    """
    events = materialize(_moves(reviews, products, days_apart))
    accounts = save(
        events.groupBy("customer_id").agg(
            *named(move_count="count(*)", chances="count_if(NOT alone)")
        ),
        moves=f"coalesce(sum(move_count), 0) + {PRIOR_EVENTS}",
        accounts=f"count(*) + {PRIOR_ACCOUNTS}",
    )
    events = events.filter("NOT alone").drop("alone")
    groups = _compute_cooccurrence_groups(events, days_apart).filter("several")
    groups = groups.selectExpr(
        *_EVENT_KEY,
        "crowd",
        f"if(crowd > {LEADERLESS_GROUP_SIZE}, leaders, NULL) AS leaders",
    )
    hot_keys = detect_hot_keys(events, "customer_id")
    cooccurring_events = materialize(
        salted_join(
            merge_join(events, groups, _EVENT_KEY),
            accounts.rows,
            "customer_id",
            hot=hot_keys,
        )
    )

    eligible_events = cooccurring_events.filter(f"chances >= {min_products}").drop(
        "chances"
    )
    total_events = accounts.totals["moves"]
    min_evidence = math.log(accounts.totals["accounts"] / false_alarms)

    def filter_lockstep_pairs(pairs: DataFrame) -> DataFrame:
        scored = _score_pairs(eligible_events, pairs, days_apart, total_events)
        return materialize(
            scored.filter(f"shared >= {min_products} AND evidence >= {min_evidence}")
        )

    edges = filter_lockstep_pairs(_leader_pairs(eligible_events))
    remaining_pairs = _remaining_pairs(
        eligible_events,
        component_labels(edges),
        days_apart,
        total_events,
        min_products,
        min_evidence - _ROUNDING_TOLERANCE,
    )
    edges = edges.unionByName(filter_lockstep_pairs(remaining_pairs))
    members = connected_components(
        edges.selectExpr("explode(array(low, high)) AS node").distinct(), edges
    )

    account_events = cooccurring_events.select("customer_id", "move_count", *_EVENT_KEY)
    ring_events = materialize(
        salted_join(
            account_events,
            members.toDF("customer_id", "ring", "ring_size"),
            "customer_id",
        )
    )
    lockstep_events = salted_join(
        ring_events,
        _compute_cooccurrence_groups(ring_events, days_apart, "ring").filter("several"),
        ["ring", *_EVENT_KEY],
    )
    return lockstep_events.groupBy(
        "ring", "customer_id", "ring_size", "move_count"
    ).agg(
        *named(
            lockstep_products="count(DISTINCT work)",
            lockstep_share="count(*) / move_count",
            lockstep_avg_rating="avg(rating)",
        )
    )


def _moves(reviews: DataFrame, products: DataFrame, days_apart: int) -> DataFrame:
    """Return distinct events, flagging those that co-occur with no other event as ``alone``.

    Most events are isolated, and the flag reuses the shuffle that joins products to works. Events of
    multi-edition works and hot products can span several partitions, so they are never flagged.
    """
    hot_keys = detect_hot_keys(reviews, "asin")
    join_keys = hot_keys.join_columns(["asin"])
    events = reviews.selectExpr(
        "asin", "customer_id", "rating", "unix_date(review_date) AS day"
    )
    works = hot_keys.replicate(
        materialize(_map_products_to_works(reviews, products)), ["asin"]
    )
    events = (
        hot_keys.scatter(events, ["asin"])
        .repartition(*join_keys)
        .join(works, join_keys)
    )

    window_spec = f"OVER (PARTITION BY {listed(join_keys)}, rating ORDER BY day)"
    min_gap_expr = f"least(bigint(day) - lag(day) {window_spec}, lead(day) {window_spec} - bigint(day))"
    isolated_expr = f"({min_gap_expr} <= {days_apart} OR {hot_keys.is_hot(['asin'])}) IS NOT TRUE AS alone"
    edition_events = (
        events.filter("has_editions")
        .selectExpr("customer_id", *_EVENT_KEY, "false AS alone")
        .distinct()
    )
    return (
        events.filter("NOT has_editions")
        .distinct()
        .selectExpr("customer_id", *_EVENT_KEY, isolated_expr)
        .union(edition_events)
    )


def _compute_cooccurrence_groups(
    events: DataFrame, days_apart: int, *group_cols: str
) -> DataFrame:
    """Compute each event's group size (``crowd``), multi-account flag (``several``) and daily ``leaders``.

    A day's leader is the account with the lowest hash, so a ring tends to have the same leader across groups.
    """
    daily_aggs = named(
        moves="count(*)",
        low="min(customer_id)",
        high="max(customer_id)",
        leader="min_by(customer_id, xxhash64(customer_id))",
    )
    partition_cols = ", ".join([*group_cols, "work", "rating"])
    window_spec = f"(PARTITION BY {partition_cols} ORDER BY day RANGE BETWEEN {days_apart} PRECEDING AND {days_apart} FOLLOWING)"
    daily_stats = events.groupBy(*group_cols, *_EVENT_KEY).agg(*daily_aggs)
    return daily_stats.selectExpr(
        *group_cols,
        *_EVENT_KEY,
        f"sum(moves) OVER {window_spec} AS crowd",
        f"min(low) OVER {window_spec} < max(high) OVER {window_spec} AS several",
        f"collect_set(leader) OVER {window_spec} AS leaders",
    )


def _leader_pairs(crowded: DataFrame) -> DataFrame:
    """Pair each account with those that lead more than one of its groups. ``partner`` has at least as many events."""
    event_counts = crowded.selectExpr(
        "customer_id AS leader", "struct(move_count, customer_id) AS other"
    ).distinct()
    candidates = crowded.selectExpr(
        "struct(move_count, customer_id) AS one", "explode(leaders) AS leader"
    )
    repeated_pairs = (
        candidates.filter("leader <> one.customer_id")
        .groupBy("one", "leader")
        .count()
        .filter("count > 1")
    )
    return materialize(
        merge_join(materialize(repeated_pairs), event_counts, "leader")
        .selectExpr(
            "least(one, other).customer_id AS customer_id",
            "greatest(one, other).customer_id AS partner",
        )
        .distinct()
    )


@tidy
def _remaining_pairs(
    crowded: DataFrame,
    labels: DataFrame,
    days_apart: int,
    all_moves: int,
    min_products: int,
    needed: float,
) -> DataFrame:
    """Generate candidate pairs that include every lockstep pair not yet connected in ``labels``.

    Each account's rarest events are joined to their full co-occurrence groups in bounded blocks. A pair is
    kept if its evidence could reach the threshold ``needed``, assuming all the account's other events also
    match. The output has the same format as ``_leader_pairs``.
    """
    labelled = salted_join(
        crowded, materialize(labels.toDF("customer_id", "label")), "customer_id", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "* EXCEPT (leaders, label)", "coalesce(label, customer_id) AS label"
        )
    )
    rarest_events = materialize(
        _with_time_bucket(
            _select_rarest_events(labelled, all_moves, min_products, needed), days_apart
        )
    )
    time_buckets = (
        rarest_events.groupBy(*_TIME_BUCKET_KEY, "label")
        .count()
        .groupBy(*_TIME_BUCKET_KEY)
        .agg(*named(largest="max_by(label, count)"))
    )
    time_buckets = materialize(time_buckets)

    # Each time bucket's largest component gets a join key that only other components match, which skips its internal pairs.
    join_key_expr = f"struct({listed(_TIME_BUCKET_KEY)}, inside) AS token"
    account_events = (
        merge_join(rarest_events, time_buckets, _TIME_BUCKET_KEY)
        .selectExpr("*", "label = largest AS inside")
        .selectExpr(
            join_key_expr,
            "day",
            "customer_id",
            "move_count",
            "label",
            "crowd",
            "other_moves",
            "other_surprise",
        )
    )
    partner_events = (
        merge_join(
            _explode_time_buckets(labelled, days_apart, "label AS partner_label"),
            time_buckets,
            _TIME_BUCKET_KEY,
        )
        .selectExpr(
            "*",
            "explode(if(partner_label = largest, array(false), array(false, true))) AS inside",
        )
        .selectExpr(
            join_key_expr, "partner_day", "partner", "partner_moves", "partner_label"
        )
    )
    block_size = join_rows_per_task(crowded.sparkSession)
    surprisal = _surprisal_expr(all_moves, "partner_moves")
    # The excluded events are in larger groups than any matched event, so their surprisal cannot be higher.
    upper_bound = f"surprise + least(other_surprise, other_moves * lowest) - {_min_log_combinations(min_products, 'most')}"
    return materialize(
        many_to_many_join(
            materialize(account_events),
            materialize(partner_events),
            "token",
            block_size,
        )
        .filter(f"label <> partner_label AND abs(day - partner_day) <= {days_apart}")
        .filter(
            "move_count < partner_moves OR move_count = partner_moves AND customer_id < partner"
        )
        .groupBy(
            "customer_id", "partner", "move_count", "other_moves", "other_surprise"
        )
        .agg(
            *named(
                most="count(*) + other_moves",
                surprise=f"sum({surprisal})",
                lowest=f"min({surprisal})",
            )
        )
        .filter(f"most >= {min_products} AND {upper_bound} >= {needed}")
        .select("customer_id", "partner")
    )


def _select_rarest_events(
    crowded: DataFrame, all_moves: int, min_products: int, needed: float
) -> DataFrame:
    """Select each account's rarest events (prefix filtering).

    Any lockstep partner with at least as many events must share one of them. Events in the largest groups
    are excluded as long as, combined, they are too few or too probable to establish lockstep.
    ``other_moves`` counts the excluded events and ``other_surprise`` bounds their contribution to any pair.
    """
    # An account has far fewer distinct group sizes than events, so the window stays small even for very active accounts.
    window_spec = "(PARTITION BY customer_id ORDER BY crowd DESC)"
    meets_threshold = f"most >= {min_products} AND so_far - {_min_log_combinations(min_products, 'most')} >= {needed}"
    account_aggs = named(
        widest="max(if(enough, crowd, 0))",
        other_moves="sum(if(enough, 0, moves))",
        other_surprise="sum(if(enough, 0, surprise))",
    )
    limits = (
        crowded.groupBy("customer_id", "move_count", "crowd")
        .agg(
            *named(
                moves="count(*)",
                surprise=f"sum({_surprisal_expr(all_moves, 'move_count')})",
            )
        )
        .selectExpr(
            "*",
            f"sum(moves) OVER {window_spec} AS most",
            f"sum(surprise) OVER {window_spec} AS so_far",
        )
        .selectExpr("*", f"{meets_threshold} AS enough")
        .groupBy("customer_id")
        .agg(*account_aggs)
    )
    return merge_join(crowded, limits.filter("widest > 0"), "customer_id").filter(
        "crowd <= widest"
    )


def _time_bucket_expr(day_expr: str, days_apart: int) -> str:
    """Return SQL for a day's time bucket, sized so that a co-occurrence group overlaps at most two buckets."""
    return f"floor(({day_expr}) / {2 * days_apart + 1})"


def _with_time_bucket(events: DataFrame, days_apart: int) -> DataFrame:
    return events.selectExpr("*", f"{_time_bucket_expr('day', days_apart)} AS span")


def _explode_time_buckets(
    crowded: DataFrame, days_apart: int, *extra_cols: str
) -> DataFrame:
    """Explode each event into one ``partner`` row per time bucket (``span``) within ``days_apart`` days of it."""
    first_bucket, last_bucket = (
        _time_bucket_expr(f"day {sign} {days_apart}", days_apart) for sign in "-+"
    )
    partner_cols = (
        "customer_id AS partner",
        "move_count AS partner_moves",
        "day AS partner_day",
    )
    return crowded.selectExpr(
        *partner_cols,
        *extra_cols,
        "work",
        "rating",
        f"explode(sequence({first_bucket}, {last_bucket})) AS span",
    )


def _log_combinations_bound(shared_count: str) -> str:
    """Return SQL for an upper bound on the log of the binomial coefficient C(``move_count``, ``shared_count``)."""
    unshared_term = f"coalesce(({shared_count} - move_count) * ln(1 - {shared_count} / move_count), 0)"
    return f"({shared_count} * ln(move_count / {shared_count}) + {unshared_term})"


def _min_log_combinations(min_products: int, max_shared: str) -> str:
    """Return SQL for the minimum of ``_log_combinations_bound`` between ``min_products`` and ``max_shared``.

    The bound is concave, so the minimum is at one of the endpoints.
    """
    return f"least({_log_combinations_bound(str(max(min_products, 1)))}, {_log_combinations_bound(f'least({max_shared}, move_count)')})"


def _surprisal_expr(all_moves: int, event_count: str) -> str:
    """Return SQL for the negative log probability that one of ``event_count`` events is in a group of size ``crowd``."""
    return f"greatest(ln({all_moves} / crowd / {event_count}), 0)"


def _score_pairs(
    crowded: DataFrame, pairs: DataFrame, days_apart: int, all_moves: int
) -> DataFrame:
    """Return each pair (``low``, ``high``) with its ``shared`` product count and ``evidence`` score.

    The score is the negative log probability of the overlap occurring by chance. Events of the less
    active account are looked up among those of its partner.
    """
    paired_accounts = materialize(
        pairs.selectExpr(
            "explode(array(customer_id, partner)) AS customer_id"
        ).distinct()
    )
    crowded = materialize(
        salted_join(
            crowded.drop("leaders"), paired_accounts, "customer_id", "left_semi"
        )
    )
    return (
        merge_join(_with_time_bucket(crowded, days_apart), pairs, "customer_id")
        .join(
            _explode_time_buckets(crowded, days_apart).hint("merge"),
            ["partner", *_TIME_BUCKET_KEY],
        )
        .filter(f"abs(day - partner_day) <= {days_apart}")
        .groupBy("customer_id", "partner", "move_count", "work")
        .agg(*named(surprise=f"max({_surprisal_expr(all_moves, 'partner_moves')})"))
        .groupBy("customer_id", "partner", "move_count")
        .agg(*named(shared="count(*)", surprise="sum(surprise)"))
        .selectExpr(
            "least(customer_id, partner) AS low",
            "greatest(customer_id, partner) AS high",
            "shared",
            # Correct for multiple comparisons: any subset of the account's events could have been the shared one.
            f"surprise - {_log_combinations_bound('shared')} AS evidence",
        )
    )


def _map_products_to_works(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Map each product to its ``work``: the smallest asin with which it shares reviews from multiple customers.

    A review shared across editions has identical vote counts on each, while separately posted reviews
    are voted on independently. Only reviews with votes can distinguish the two cases.
    """
    voted_reviews = reviews.filter("votes > 0").drop("review_no")
    match_keys = [column for column in voted_reviews.columns if column != "asin"]
    voted_reviews, asin_aggs = voted_reviews.dropna(subset=match_keys), {
        "work": "min(asin)",
        "last": "max(asin)",
    }
    if (hot_keys := detect_hot_keys(voted_reviews, *match_keys)).salts:
        with_asin_bounds = salted_join(
            voted_reviews,
            voted_reviews.groupBy(*match_keys).agg(*named(**asin_aggs)),
            match_keys,
            hot=hot_keys,
        )
    else:
        window_spec = f"OVER (PARTITION BY {listed(match_keys)})"
        with_asin_bounds = voted_reviews.selectExpr(
            "*",
            *(f"{expr} {window_spec} AS {name}" for name, expr in asin_aggs.items()),
        )
    editions = (
        with_asin_bounds.filter("work < last")
        .groupBy("asin", "work")
        .agg(*named(several="min(customer_id) < max(customer_id)"))
        .filter("several")
        .groupBy("asin")
        .agg(*named(work="min(work)"))
    )
    editions = materialize(editions)
    merged = editions.filter("asin <> work").selectExpr(
        "explode(array(asin, work)) AS asin", "true AS merged"
    )
    works = products.join(editions, "asin", "left").join(
        merged.distinct(), "asin", "left"
    )
    return works.selectExpr(
        "asin", "coalesce(work, asin) AS work", "merged IS NOT NULL AS has_editions"
    )
