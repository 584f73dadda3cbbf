"""Test the models for complete and valid output, holdout accuracy and absence of data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, islice
from statistics import fmean, pstdev

import pytest

from shelfmark.learning.recommendations import predict_similar_links, recommend_products
from shelfmark.learning.rings import lockstep_rings
from shelfmark.model import (
    CATALOG_TABLES,
    CATEGORY_PATH_NODES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.registry import all_queries
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    parametrize_queries,
    sample_data_dir,
    measure_shuffle,
    write_data_folder,
)

CUTOFF = date(2023, 1, 1)


def split_reviews(result):
    reviews = result.input(REVIEWS)
    return [r for r in reviews if r.review_date < CUTOFF], [
        r for r in reviews if r.review_date >= CUTOFF
    ]


def review_key(review):
    return review.asin, review.review_date, review.customer_id, review.review_no


def helpful_share(review):
    return (
        review.helpful / review.votes
        if review.votes > 0 and 0 <= review.helpful <= review.votes
        else None
    )


def is_held_out(product):
    return product.product_id is not None and product.product_id % 5 == 0


def relative_rmse(pairs, baseline):
    """Return the RMSE of ``(actual, predicted)`` pairs relative to that of a constant baseline."""
    return math.sqrt(
        sum((a - p) ** 2 for a, p in pairs) / sum((a - baseline) ** 2 for a, _ in pairs)
    )


def ranked_lists(rows):
    """Validate positions and scores, then return the ranked items for each key."""
    rankings = defaultdict(list)
    for key, position, item, score in sorted(rows):
        assert position == len(rankings[key]) + 1 and math.isfinite(score)
        assert all(
            item != prev_item and score <= prev_score
            for prev_item, prev_score in rankings[key]
        )
        rankings[key].append((item, score))
    return {key: [item for item, _ in entries] for key, entries in rankings.items()}


@parametrize_queries("predict_ratings")
def test_predicts_rating_for_every_held_out_review(result):
    _, test = split_reviews(result)
    assert_same_rows(
        [row[:-1] for row in result.rows], [(*review_key(r), r.rating) for r in test]
    )
    assert all(1 <= row.predicted_rating <= 5 for row in result.rows)


@parametrize_queries("predict_ratings", on=["sample"])
def test_rating_predictions_beat_mean_baseline(result):
    train, _ = split_reviews(result)
    assert (
        relative_rmse([row[-2:] for row in result.rows], fmean(r.rating for r in train))
        < 0.93
    )


@parametrize_queries("predict_review_helpfulness")
def test_predicts_helpfulness_for_every_held_out_review(result):
    _, test = split_reviews(result)
    assert_same_rows(
        [row[:-1] for row in result.rows],
        [(*review_key(r), helpful_share(r)) for r in test],
    )
    assert all(0 <= row.predicted_share <= 1 for row in result.rows)


@parametrize_queries("predict_review_helpfulness", on=["sample"])
def test_helpfulness_predictions_beat_mean_baseline(result):
    train, _ = split_reviews(result)
    mean = fmean(share for share in map(helpful_share, train) if share is not None)
    assert (
        relative_rmse(
            [row[-2:] for row in result.rows if row.actual_share is not None], mean
        )
        < 0.95
    )


@parametrize_queries("recommend_products")
def test_recommends_five_unreviewed_products_per_customer(result):
    catalog = {product.asin for product in result.input(PRODUCTS)}
    seen = defaultdict(set)
    for review in split_reviews(result)[0]:
        seen[review.customer_id].add(review.asin)
    rankings = ranked_lists(result.rows)
    assert rankings.keys() == seen.keys()
    for customer, items in rankings.items():
        assert (
            len(items) == 5
            and catalog.issuperset(items)
            and seen[customer].isdisjoint(items)
        )


@parametrize_queries("recommend_products", on=["awkward", "strained"])
def test_recommendations_match_brute_force_ranking(result):
    popularity = {product.asin: 100_000 for product in result.input(PRODUCTS)}
    seen = defaultdict(set)
    for review in split_reviews(result)[0]:
        seen[review.customer_id].add(review.asin)
        if review.asin in popularity:
            popularity[review.asin] += int(
                1e6 * 0.5 ** ((CUTOFF - review.review_date).days / 180)
            )
    prior = {
        asin: value / max(popularity.values()) for asin, value in popularity.items()
    }
    links = result.input(SIMILAR_PRODUCTS)
    expected = []
    for customer, reviewed in seen.items():
        link_counts = Counter(
            link.similar_asin for link in links if link.asin in reviewed
        )
        scores = {
            a: prior[a] + 3.0 * link_counts[a] * math.sqrt(prior[a])
            for a in popularity.keys() - reviewed
        }
        top_items = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [
            (customer, position, *entry) for position, entry in enumerate(top_items, 1)
        ]
    assert_same_rows(result.rows, expected)


def test_recommends_remaining_products_when_fewer_than_five_are_unreviewed(spark):
    products = create_df(
        spark,
        PRODUCTS,
        [(f"P{number:02d}", None, None, None, None) for number in range(40)],
    )
    reviews = create_df(
        spark,
        REVIEWS,
        [(f"P{n:02d}", date(2022, 1, 1), "guest", 0, 5, 0, 0) for n in range(38)],
    )
    recommendations = recommend_products(
        reviews, products, create_df(spark, SIMILAR_PRODUCTS, [])
    )
    assert ranked_lists(recommendations.collect()) == {"guest": ["P38", "P39"]}


@parametrize_queries("recommend_products", on=["sample"])
def test_recommendations_beat_popularity_baseline(result):
    train, test = split_reviews(result)
    seen, relevant = (
        {(r.customer_id, r.asin) for r in reviews} for reviews in (train, test)
    )
    counts = Counter(review.asin for review in train)
    popular = sorted(
        (product.asin for product in result.input(PRODUCTS)),
        key=lambda asin: (-counts[asin], asin),
    )
    rankings = ranked_lists(result.rows)
    baseline = {
        customer: list(islice((a for a in popular if (customer, a) not in seen), 5))
        for customer in rankings
    }

    def count_hits(recommended):
        return sum(
            any((customer, asin) in relevant for asin in items)
            for customer, items in recommended.items()
        )

    assert count_hits(rankings) > 1.5 * count_hits(baseline)


@parametrize_queries("predict_similar_links")
def test_predicts_links_only_for_held_out_or_unlinked_products(result):
    products = result.input(PRODUCTS)
    catalog = {product.asin for product in products}
    sources = {link.asin for link in result.input(SIMILAR_PRODUCTS)}
    rankings = ranked_lists(result.rows)
    assert rankings.keys() <= {
        p.asin for p in products if is_held_out(p) or p.asin not in sources
    }
    assert all(
        len(items) <= 5 and asin not in items and catalog.issuperset(items)
        for asin, items in rankings.items()
    )


@parametrize_queries("predict_similar_links", on=["sample"])
def test_recall_on_held_out_links(result):
    held_out = {
        product.asin for product in result.input(PRODUCTS) if is_held_out(product)
    }
    links = {(link.asin, link.similar_asin) for link in result.input(SIMILAR_PRODUCTS)}
    test_links = {
        (source, target)
        for source, target in links
        if source in held_out and source != target
    }
    assert len(
        test_links & {(row.asin, row.similar_asin) for row in result.rows}
    ) > 0.25 * len(test_links)


@parametrize_queries("predict_sales_rank")
def test_predicts_sales_rank_for_every_product(result):
    expected = [
        (
            (p.asin, "test" if is_held_out(p) else "train", math.log(p.sales_rank))
            if (p.sales_rank or 0) > 0
            else (p.asin, "unranked", None)
        )
        for p in result.input(PRODUCTS)
    ]
    assert_same_rows([row[:-1] for row in result.rows], expected)
    assert all(math.isfinite(row.predicted_log_rank) for row in result.rows)


@parametrize_queries("predict_sales_rank", on=["sample"])
def test_sales_rank_predictions_beat_mean_baseline(result):
    mean = fmean(row.log_rank for row in result.rows if row.split == "train")
    assert (
        relative_rmse([row[-2:] for row in result.rows if row.split == "test"], mean)
        < 0.75
    )


@parametrize_queries("classify_group_from_title")
def test_predicts_one_known_group_per_title(result):
    titled_products = {
        product.asin: product
        for product in result.input(PRODUCTS)
        if product.title is not None
    }
    expected = [
        (
            p.asin,
            (
                "unlabelled"
                if p.group_name is None
                else "test" if is_held_out(p) else "train"
            ),
            p.group_name,
        )
        for p in titled_products.values()
    ]
    assert_same_rows([row[:-1] for row in result.rows], expected)
    train_groups = {row.group_name for row in result.rows if row.split == "train"}
    assert {row.predicted_group for row in result.rows} <= train_groups
    predictions = {
        (titled_products[row.asin].title.lower(), row.predicted_group)
        for row in result.rows
    }
    assert len(predictions) == len(dict(predictions))


@parametrize_queries("classify_group_from_title", on=["sample"])
def test_group_predictions_beat_majority_class_baseline(result):
    majority_class = Counter(
        row.group_name for row in result.rows if row.split == "train"
    ).most_common(1)[0][0]
    test = [row for row in result.rows if row.split == "test"]
    assert (
        fmean(
            (row.predicted_group == row.group_name) - (majority_class == row.group_name)
            for row in test
        )
        > 0.15
    )


@parametrize_queries("reviewer_segments")
def test_customers_with_identical_features_share_a_segment(result):
    reviews_by_customer = defaultdict(list)
    for review in result.input(REVIEWS):
        reviews_by_customer[review.customer_id].append(review)
    features = [
        (
            customer,
            math.log(len(reviews)),
            fmean(r.rating for r in reviews),
            fmean(r.helpful > 0 for r in reviews),
        )
        for customer, reviews in reviews_by_customer.items()
    ]
    assert_same_rows([row[:-1] for row in result.rows], features)
    assert len({row[1:] for row in result.rows}) == len(
        {row[1:-1] for row in result.rows}
    )


@parametrize_queries("reviewer_segments", on=["sample"])
def test_segments_explain_most_of_the_variance(result):
    assert {row.segment for row in result.rows} == set(range(5))
    unexplained_ratios = []
    for feature in (1, 2, 3):
        clusters = [
            [row[feature] for row in result.rows if row.segment == segment]
            for segment in range(5)
        ]
        within_variance = sum(
            len(cluster) * pstdev(cluster) ** 2 for cluster in clusters
        ) / len(result.rows)
        unexplained_ratios.append(
            within_variance / pstdev(row[feature] for row in result.rows) ** 2
        )
    assert fmean(unexplained_ratios) < 0.45


@parametrize_queries(
    "predict_ratings",
    "predict_review_helpfulness",
    "recommend_products",
    "predict_similar_links",
    "predict_sales_rank",
    "classify_group_from_title",
    on=["awkward"],
)
def test_held_out_labels_do_not_leak_into_predictions(result, spark, tmp_path):
    tables = {table: result.input(table) for table in CATALOG_TABLES}
    test_products = [product for product in tables[PRODUCTS] if is_held_out(product)]
    test_reviews = [
        review for review in tables[REVIEWS] if review.review_date >= CUTOFF
    ]
    test_links = [
        link
        for link in tables[SIMILAR_PRODUCTS]
        if link.asin in {product.asin for product in test_products}
    ]
    rows, new_labels, output_columns = {
        "predict_ratings": (
            test_reviews,
            {"rating": 1, "votes": 7, "helpful": 0},
            [*REVIEWS.key, "predicted_rating"],
        ),
        "predict_review_helpfulness": (
            test_reviews,
            {"votes": 7, "helpful": 0},
            [*REVIEWS.key, "predicted_share"],
        ),
        "recommend_products": (test_reviews, {"asin": "P007"}, ["*"]),
        "predict_similar_links": (test_links, {"similar_asin": "P007"}, ["*"]),
        "predict_sales_rank": (
            test_products,
            {"sales_rank": 2},
            ["asin", "predicted_log_rank"],
        ),
        "classify_group_from_title": (
            test_products,
            {"group_name": "Leak"},
            ["asin", "predicted_group"],
        ),
    }[result.name]
    assert rows
    for row in rows:
        vars(row).update(new_labels)
    modified_tables = {
        table: [vars(row).values() for row in table_rows]
        for table, table_rows in tables.items()
    }
    rerun_df = all_queries()[result.name](
        spark, write_data_folder(tmp_path, modified_tables)
    )
    assert_same_rows(
        rerun_df.select(*output_columns).collect(),
        result.frame.select(*output_columns).collect(),
    )


@parametrize_queries("lockstep_reviewer_rings")
def test_ring_members_have_matching_reviews(result):
    events = defaultdict(set)
    for review in result.input(REVIEWS):
        events[review.customer_id].add((review.asin, review.rating, review.review_date))
    assert len(result.rows) <= len(events) / 5
    for row in result.rows:
        peers = [
            other.customer_id
            for other in result.rows
            if other.ring == row.ring and other != row
        ]
        peer_events = set().union(*(events[peer] for peer in peers))
        nearby = {
            (asin, rating, day + timedelta(lag))
            for asin, rating, day in peer_events
            for lag in range(-3, 4)
        }
        assert 3 <= row.lockstep_products <= len(events[row.customer_id] & nearby)
        assert row.ring <= row.customer_id and row.ring_size == len(peers) + 1


def detect_rings(spark, review_rows):
    """Map each flagged account to its ring, given synthetic ``(asin, date, customer, rating)`` reviews."""
    reviews = [
        (*key, review_no, rating, 0, 0)
        for review_no, (*key, rating) in enumerate(review_rows)
    ]
    products = [
        (asin, None, None, None, None) for asin in {review[0] for review in reviews}
    ]
    rings = lockstep_rings(
        create_df(spark, REVIEWS, reviews), create_df(spark, PRODUCTS, products)
    )
    return dict(rings.select("customer_id", "ring").collect())


def test_detects_pairs_on_any_weekday_and_ignores_two_chance_matches(spark):
    review_rows = [
        (
            f"T{shift}{target}",
            CUTOFF + timedelta(14 * target + shift + lag),
            f"pair{shift}{lag}",
            5,
        )
        for shift in range(7)
        for target in range(6)
        for lag in (0, 1)
    ]
    for active_account in "ab":
        review_rows += [
            (f"{active_account * (n > 1)}{n}", CUTOFF + timedelta(n), active_account, 4)
            for n in range(200)
        ]
    assert detect_rings(spark, review_rows) == {
        f"pair{n}{lag}": f"pair{n}0" for n in range(7) for lag in (0, 1)
    }


def accounts_by_hash(spark, count):
    """Return synthetic account IDs in hash order, so those that would be chosen as a day's leaders come first."""
    ids = (
        spark.range(count)
        .selectExpr("'account' || id AS name")
        .selectExpr("xxhash64(name)", "name")
    )
    return [name for _, name in sorted(ids.collect())]


def brute_force_rings(review_rows):
    """Compute the expected output of ``detect_rings`` by scoring every pair of accounts."""
    events, counts = defaultdict(list), Counter()
    for asin, day, account, rating in set(review_rows):
        events[account].append((asin, rating, day))
        counts[asin, rating, day] += 1
    nearby = {
        event: {(*event[:2], event[2] + timedelta(lag)) for lag in range(-3, 4)}
        for event in counts
    }
    odds = {
        event: (counts.total() + 100_000)
        / sum(counts[other] for other in nearby[event])
        for event in counts
    }
    rings = {}
    for left, right in combinations(
        sorted(events, key=lambda account: (len(events[account]), account)), 2
    ):
        surprisals = defaultdict(float)
        for event in events[left]:
            if not nearby[event].isdisjoint(events[right]):
                surprisals[event[0]] = max(
                    surprisals[event[0]], math.log(odds[event] / len(events[right]))
                )
        count, shared = len(events[left]), len(surprisals)
        log_combinations = sum(
            part * math.log(count / part) for part in (shared, count - shared) if part
        )
        if shared >= 3 and sum(surprisals.values()) - log_combinations >= math.log(
            (len(events) + 10_000) / 1e-4
        ):
            ring = rings.get(left, {left}) | rings.get(right, {right})
            rings.update(dict.fromkeys(ring, ring))
    return {account: min(ring) for account, ring in rings.items()}


def test_detects_pair_when_other_accounts_lead_all_its_high_volume_days(spark):
    *unrelated_accounts, left, right = accounts_by_hash(spark, 802)
    review_rows = [
        (f"T{number % 8}", CUTOFF, account, 5)
        for number, account in enumerate(unrelated_accounts)
    ]
    review_rows += [
        (f"T{target}", CUTOFF, account, 5)
        for target in range(8)
        for account in (left, right)
    ]
    assert detect_rings(spark, review_rows) == dict.fromkeys(
        [left, right], min(left, right)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_rings_on_high_volume_days_match_brute_force(session, request):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)
    review_rows = [
        (
            f"T{target}",
            CUTOFF + timedelta(rng.randrange(7)),
            account,
            rng.choice([4, 5, 5]),
        )
        for account in accounts_by_hash(spark, 200)
        for target in rng.choices(
            range(20), [1 / (3 + n) for n in range(20)], k=rng.randint(1, 11)
        )
    ]
    expected = brute_force_rings(review_rows)
    assert len(set(expected.values())) >= 3 and len(expected) <= 150
    assert detect_rings(spark, review_rows) == expected


def test_precision_and_recall_on_rings_injected_into_sample_reviews(spark):
    rng = random.Random(9)
    reviews, products = (
        read_rows(sample_data_dir("sf0.01"), table) for table in (REVIEWS, PRODUCTS)
    )
    accounts = iter(rng.sample(sorted({review.customer_id for review in reviews}), 150))
    injected, members = [], set()
    for size in (2, 2, 2, 3, 3, 5, 8, 20, 80):
        ring = list(islice(accounts, size))
        members.update(ring)
        for target in rng.sample(products, 8):
            day, rating = CUTOFF - timedelta(rng.randrange(2000)), rng.choice([1, 5])
            participants = [member for member in ring if rng.random() < 0.85]
            injected += [
                (target.asin, day + timedelta(rng.randrange(4)), m, 9999, rating, 0, 0)
                for m in participants
            ]
    reviews_df = create_df(
        spark, REVIEWS, [*(vars(review).values() for review in reviews), *injected]
    )
    products_df = create_df(
        spark, PRODUCTS, [vars(product).values() for product in products]
    )
    flagged = {
        row.customer_id for row in lockstep_rings(reviews_df, products_df).collect()
    }
    assert len(flagged & members) >= 0.95 * len(flagged)
    assert len(flagged & members) >= 0.95 * len(members)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_detects_camouflaged_rings_and_ignores_reviews_duplicated_across_editions(
    session, request
):
    spark = request.getfixturevalue(session)
    monday, review_rows = date(2023, 5, 1), []
    for member in range(4):
        targets = [target for target in range(5) if target != member or member < 2]
        review_rows += [
            (f"T{t}", monday + timedelta(7 * t + member), f"ring{member}", 5)
            for t in targets
        ]
        review_rows += [
            (f"X{other}", monday - timedelta(50 * member + other), f"ring{member}", 3)
            for other in range(9)
        ]
    review_rows += [(f"T{t}", monday + timedelta(7 * t), "critic", 1) for t in range(5)]
    review_rows += [
        (f"T{t}", monday + timedelta(7 * t + 70), "latecomer", 5) for t in range(5)
    ]
    # A ring that targets three otherwise unreviewed products on a single day.
    review_rows += [
        (f"B{target}", monday, f"blitz{member}", 1)
        for target in range(3)
        for member in range(3)
    ]
    reviews = [
        (*key, review_no, rating, 0, 0)
        for review_no, (*key, rating) in enumerate(review_rows)
    ]
    # One chance match, duplicated with its votes across three editions of a work. One edition has an extra review.
    reviews += [
        (f"E{edition}", monday, f"reader{n}", n, 4, 7 + n, 5)
        for edition in range(3)
        for n in range(2)
    ]
    reviews.append(("E1", monday, "reader2", 2, 1, 0, 0))
    products = [
        (asin, None, None, None, None) for asin in {review[0] for review in reviews}
    ]

    actual = lockstep_rings(
        create_df(spark, REVIEWS, reviews), create_df(spark, PRODUCTS, products)
    )
    expected = [
        ("ring0", f"ring{member}", 4, 9 + n, n, n / (9 + n), 5.0)
        for member, n in enumerate([5, 5, 4, 4])
    ]
    expected += [("blitz0", f"blitz{member}", 3, 3, 3, 1.0, 1.0) for member in range(3)]
    assert_same_rows(actual.collect(), expected)


def test_ring_detection_shuffle_is_bounded_for_unmatched_reviews(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    review_rows = [
        (f"T{n % 100}", CUTOFF + timedelta(10 * (n // 100)), f"account{n % 97}", 5)
        for n in range(10_000)
    ]
    shuffled = measure_shuffle(session, lambda: detect_rings(session, review_rows))
    assert shuffled.result == {} and shuffled.rows < 3 * len(review_rows)


def create_small_catalog(spark):
    """Create synthetic reviews, products and links in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    asins = [f"P{number:03d}" for number in range(300)]
    reviews = [
        (asin, date(2022, 1, 1), f"C{n}", n, 5, 0, 0)
        for n in range(500)
        for asin in rng.sample(asins, 40)
    ]
    products = [
        (asin, product_id, None, None, "Book") for product_id, asin in enumerate(asins)
    ]
    links = [(asin, target) for asin in asins for target in rng.sample(asins, 3)]
    tables = {REVIEWS: reviews, PRODUCTS: products, SIMILAR_PRODUCTS: links}
    return [create_df(session, table, rows) for table, rows in tables.items()]


def test_ineligible_link_candidates_are_not_shuffled_for_training(spark):
    reviews, products, links = create_small_catalog(spark)
    nodes = create_df(reviews.sparkSession, CATEGORY_PATH_NODES, [])
    shuffled = measure_shuffle(
        spark, lambda: predict_similar_links(products, links, nodes, reviews).collect()
    )
    assert len(shuffled.result) == 60 * 5 and shuffled.rows < 5 * reviews.count()


def test_recommendation_candidates_are_shuffled_once(spark):
    reviews, products, links = create_small_catalog(spark)
    shuffled = measure_shuffle(
        spark, lambda: recommend_products(reviews, products, links).collect()
    )
    assert len(shuffled.result) == 500 * 5 and shuffled.rows < 8 * reviews.count()


def test_recommends_next_most_popular_when_top_products_are_already_reviewed(spark):
    counts = {"few": 1, "fits": 59, "spills": 60, "all": 64, None: 90}
    products = create_df(
        spark,
        PRODUCTS,
        [(f"P{number:02d}", None, None, None, None) for number in range(100)],
    )
    reviews = [
        (f"P{n:02d}", date(2022, 1, 1), name, 0, 5, 0, 0)
        for name in counts
        for n in range(counts[name])
    ]
    actual = recommend_products(
        create_df(spark, REVIEWS, reviews),
        products,
        create_df(spark, SIMILAR_PRODUCTS, []),
    )
    expected = [
        (name, index + 1, f"P{count + index:02d}")
        for name, count in counts.items()
        for index in range(5)
    ]
    assert_same_rows(actual.drop("score").collect(), expected)
