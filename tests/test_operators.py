"""Tests for the general-purpose operators on skewed inputs."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest

from shelfmark.model import PRODUCTS, REVIEWS, SIMILAR_PRODUCTS
from shelfmark.operators.constraints import find_catalog_violations
from shelfmark.operators.merge import add_placeholders, insert_missing, upsert
from shelfmark.operators.overlap import find_similar_sets
from shelfmark.operators.ranking import (
    number_rows,
    running_total,
    assign_range_slices,
    top_k_per_group,
)
from shelfmark.operators.routes import aggregate_top_routes
from shelfmark.operators.short_sets import (
    find_signature_collisions,
    find_similar_short_sets,
)
from shelfmark.operators.skew import (
    ROWS_PER_TASK_SETTING,
    explode_range,
    detect_hot_keys,
    many_to_many_join,
    repeated_join,
    salted_join,
)
from shelfmark.sources.tables import empty_catalog
from tests.support import assert_same_rows, create_df, physical_plan, measure_shuffle


def create_skewed_df(session, num_rows=3_000):
    """Return a DataFrame in which two thirds of the rows have key 0."""
    return session.range(num_rows).selectExpr(
        f"if(id < {num_rows * 2 // 3}, 0L, id) AS key", "id"
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    left_df = create_skewed_df(strained, 300).union(
        strained.range(50).selectExpr("bigint(NULL)", "id")
    )
    right_df = create_df(
        strained,
        "key bigint, tag string",
        [(0, "a"), (0, "b"), (250, "c"), (None, "d"), (999, "e")],
    )
    assert len(detect_hot_keys(left_df, "key").salts) == 2
    assert_same_rows(
        salted_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


def test_salted_join_reduces_skew_when_joining_to_own_aggregate(strained):
    df = create_skewed_df(strained)
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key")) > 0.66
    assert largest_task_share(salted_join(df, counts_df, "key")) < 0.45


def test_highly_compressed_table_is_salted_without_broadcasting_replicated_side(
    spark, tmp_path
):
    spark.range(3_000_000).selectExpr("0L AS key", "id DIV 1000 AS id").write.parquet(
        str(tmp_path / "rows")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "rows").iterdir()) < 100_000
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert max(detect_hot_keys(df, "key").salts.values()) >= 6
    joined_df = salted_join(df, spark.range(5).toDF("key"), "key").selectExpr("sum(id)")
    assert joined_df.collect() == df.selectExpr("sum(id)").collect()
    assert "Generate explode" in physical_plan(
        joined_df
    ) and "Broadcast" not in physical_plan(joined_df)


def test_salted_join_rejects_full_join_and_mismatched_key_types(strained):
    df = create_skewed_df(strained)
    with pytest.raises(ValueError, match="repeat unmatched rows"):
        salted_join(df, df, "key", "full")
    with pytest.raises(ValueError, match="same types"):
        salted_join(df, df.selectExpr("int(key) AS key"), "key")


def test_repeated_join_shuffles_only_the_changing_side(strained):
    left_df = create_skewed_df(strained)
    with repeated_join(left_df, "key") as join_cached:
        for num_rows in (1, 2_500):
            right_df = strained.range(num_rows).selectExpr("id * 1 AS key")
            joined_df = join_cached(right_df, "inner")
            assert_same_rows(
                joined_df.collect(), left_df.join(right_df, "key").collect()
            )
            plan_above_cache, cache_scan, _ = physical_plan(joined_df).partition(
                "InMemoryTableScan"
            )
            assert (
                cache_scan
                and "Exchange" not in plan_above_cache
                and "Sort " not in plan_above_cache
            )


def test_many_to_many_join_returns_all_pairs_in_balanced_partitions(strained):
    df = create_skewed_df(strained, 150)
    joined_df = many_to_many_join(df, df.toDF("key", "other"), "key", share=20)
    assert joined_df.distinct().count() == joined_df.count() == 100 * 100 + 50
    assert largest_task_share(joined_df) < 0.55


def test_explode_range_distributes_large_range_across_partitions(strained):
    exploded_df = explode_range(
        strained.range(100).selectExpr("id", "if(id = 7, 2000, int(id < 3)) AS n"),
        "n",
        "place",
    )
    expected = [(7, 2000, position) for position in range(1, 2001)] + [
        (row_id, 1, 1) for row_id in range(3)
    ]
    assert_same_rows(exploded_df.collect(), expected)
    assert largest_task_share(exploded_df) < 0.45


def test_range_slicing_splits_ties_and_preserves_running_total_order(strained):
    df = strained.range(900).selectExpr(
        "if(id < 800, NULL, 'rare') AS shelf", "5 AS price", "id"
    )
    slice_sizes = (
        assign_range_slices(df, ["shelf"], "price, id DESC")
        .groupBy("slice_no")
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 450
    totals_df = running_total(df, ["shelf"], "price, id DESC", "price", "total").select(
        "id", "total"
    )
    assert_same_rows(
        totals_df.collect(),
        [(n, 5 * ((800 if n < 800 else 900) - n)) for n in range(900)],
    )
    numbered_df = number_rows(df, [], "id DESC", "place").select("id", "place")
    assert_same_rows(numbered_df.collect(), [(n, 900 - n) for n in range(900)])


@pytest.mark.parametrize("k", [0, 2, 1_500])
def test_top_k_per_group_below_and_above_the_optimizer_limit(strained, k):
    top_k_df = top_k_per_group(
        create_skewed_df(strained).filter("id < 2003"), ["key"], "id DESC", k, "place"
    )
    singleton_rows = [(n, n, 1) for n in range(2000, 2003) if k]
    assert_same_rows(
        top_k_df.collect(),
        [(0, 2000 - rank, rank) for rank in range(1, k + 1)] + singleton_rows,
    )


def test_insert_keeps_and_upsert_overwrites_stored_rows(spark):
    target_df = create_df(
        spark, "item string, label string", [("a", "old"), ("b", None)]
    )
    source_df = create_df(
        spark,
        "item string, label string, seq int",
        [("a", None, 2), ("a", "x", 1), ("c", "new", 3)],
    )
    assert_same_rows(
        upsert(target_df, source_df, ["item"], "seq").collect(),
        [("a", None), ("b", None), ("c", "new")],
    )
    merged_df = insert_missing(target_df, source_df.filter("seq > 1"), ["item"])
    assert_same_rows(merged_df.collect(), [("a", "old"), ("b", None), ("c", "new")])


def test_placeholders_are_added_once_and_only_for_link_targets(spark):
    products_df = create_df(spark, PRODUCTS, [("a", 1, "title", 2, "Book")])
    links_df = create_df(
        spark, SIMILAR_PRODUCTS, [("a", "x"), ("source", "x"), ("x", "a"), ("a", None)]
    )
    expected = [("a", 1, "title", 2, "Book"), ("x", None, None, None, None)]
    assert_same_rows(add_placeholders(products_df, links_df).collect(), expected)


def test_catalog_constraints_allow_placeholders_and_out_of_range_ratings(spark):
    products = [("a", 1, "t" * 501, 1, None), ("b", 1, "t" * 500, 1, "Unknown")]
    placeholders = [(asin, None, None, None, None) for asin in "cd"]
    reviews = [
        ("a", date(2020, 1, 2), "C", 0, None, 0, 0),
        ("c", date(2020, 1, 2), "C", 0, 9, 0, 5),
    ]
    catalog = replace(
        empty_catalog(spark),
        products=create_df(spark, PRODUCTS, products + placeholders),
        reviews=create_df(spark, REVIEWS, reviews),
        similar_products=create_df(spark, SIMILAR_PRODUCTS, [("a", None), (None, "a")]),
    )
    expected = [
        ("products", "product_id", "repeated_key", "1"),
        ("products", "title", "too_long", "a"),
        ("products", "group_name", "missing_parent", "Unknown"),
        ("reviews", "rating", "null", "a|2020-01-02|C|0"),
        ("similar_products", "similar_asin", "null", "a|<null>"),
        ("similar_products", "asin", "null", "<null>|a"),
    ]
    assert_same_rows(find_catalog_violations(catalog).collect(), expected)


def test_routes_through_high_degree_node_are_counted_without_enumeration(spark):
    # Intermediate node 0 links 50,000 sources to 50,000 targets. Node 1 gives source 7 a second route to target 999.
    hop1_df = (
        spark.range(50_000)
        .selectExpr("id AS source", "0 AS middle")
        .union(spark.sql("SELECT 7L, 1"))
    )
    hop2_df = spark.range(50_000).selectExpr(
        "0 AS middle", "id AS target", "1L AS routes"
    )
    routes_df = aggregate_top_routes(
        hop1_df,
        hop2_df.union(spark.sql("SELECT 1, 999L, 1L")),
        "routes DESC, target",
        k=2,
    )
    expected = [(source, target, 1) for source in range(50_000) for target in (0, 1)]
    assert_same_rows(routes_df.collect(), [*expected, (7, 999, 2)])


@pytest.mark.parametrize(
    ("threshold", "task_rows"),
    [(0.35, 9999), (0.6, 9999), (0.6, 150), (0.7, 100), (1.0, 9999)],
)
def test_similar_sets_match_brute_force_across_set_sizes(spark, threshold, task_rows):
    spark = spark.newSession()
    spark.conf.set(ROWS_PER_TASK_SETTING, str(task_rows))
    rng, sets = random.Random(3), {}
    for cluster_id, size in enumerate([*range(2, 26), 40, 90]):
        base = rng.sample(range(1, 200), size)
        for variant in range(8):
            sampled_members = rng.sample(base, rng.randint((size + 1) // 2, size))
            extra_members = rng.sample(range(200), rng.randint(0, size // 5))
            frequent_members = [0] if variant % 2 else []
            sets[f"{cluster_id}-{variant}"] = {
                *sampled_members,
                *extra_members,
                *frequent_members,
            }
    expected = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        >= max(2, Fraction(str(threshold)) * len(sets[a] | sets[b]))
    ]
    members_df = create_df(
        spark,
        "set_id string, member int",
        [(name, member) for name in sets for member in sets[name]],
    )
    assert_same_rows(
        find_similar_sets(members_df, threshold, 2).spelled_out().collect(), expected
    )


def test_similar_short_sets_have_high_recall_and_no_false_positives(spark):
    rng, sets = random.Random(4), {}
    for cluster_id in range(150):
        base = rng.sample(range(300), 3 + cluster_id % 20)
        for variant in range(5):
            sampled_members = rng.sample(
                base, rng.randint(len(base) * 3 // 4, len(base))
            )
            sets[f"{cluster_id}-{variant}"] = {
                *sampled_members,
                *rng.sample(range(300), rng.randint(0, 1)),
            }
    expected = {
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if 10 * (overlap := len(sets[a] & sets[b])) >= 7 * len(sets[a] | sets[b])
    }
    sets_df = spark.createDataFrame(
        [(name, list(sets[name])) for name in sets], "set_id string, members array<int>"
    )
    actual = set(
        map(tuple, find_similar_short_sets(sets_df, 0.7).spelled_out().collect())
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_frequent_members_alone_cause_no_signature_collisions(spark):
    # All 200 million pairs of these sets share two of four members.
    sets_df = spark.range(20_000).selectExpr(
        "id AS set_id", "array(-2L, -1L, id DIV 150, 1000 + id % 150) AS members"
    )
    assert find_signature_collisions(sets_df, 0.7).isEmpty()


def test_finds_pairs_at_exact_threshold_when_shared_members_are_most_frequent(spark):
    # Each pair shares 3n members and each set has n unique members, so the Jaccard index is 0.6.
    members = [
        (f"{n}{side}", f"{n}-{side if i < n else ''}-{i}")
        for n in range(1, 40)
        for side in "ab"
        for i in range(4 * n)
    ]
    pairs_df = find_similar_sets(
        create_df(spark, "set_id string, member string", members), 0.6, 2
    ).spelled_out()
    assert_same_rows(
        pairs_df.collect(), [(f"{n}a", f"{n}b", 3 * n, 0.6) for n in range(1, 40)]
    )


@pytest.mark.parametrize(("common", "own"), [(4, 1), (10, 3)])
def test_overlap_just_below_threshold_yields_no_pairs(spark, common, own):
    # Five billion pairs of these sets have most of their members in common.
    members_df = spark.range(100_000).selectExpr(
        "id AS set_id", f"explode(sequence(1, {common + own})) AS place"
    )
    members_df = members_df.selectExpr(
        "set_id", f"if(place <= {common}, -place, set_id * 100 + place) AS member"
    )
    assert find_similar_sets(members_df, 0.7, 3).pairs.isEmpty()


def test_identical_sets_are_deduplicated_before_search(spark):
    members_df = spark.range(20_000).selectExpr(
        "id AS set_id", "explode(sequence(1, if(id = 0, 6, 5))) AS member"
    )
    matches = find_similar_sets(members_df, 0.7, 3)
    assert_same_rows(matches.pairs.collect(), [(1, 0, 5, 5 / 6)])
    assert matches.groups.filter("first_id = 1 AND copies = 19999").count() == 19_999


def test_small_groups_skip_range_slicing_when_one_group_is_skewed(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1000")
    df = session.range(30_000).selectExpr("id", "if(id < 3000, -1, id DIV 10) AS owner")
    shuffle = measure_shuffle(
        session,
        lambda: number_rows(df, ["owner"], "id", "place").drop("owner").collect(),
    )
    assert_same_rows(
        shuffle.result, [(n, 1 + (n if n < 3_000 else n % 10)) for n in range(30_000)]
    )
    assert shuffle.rows < 1.3 * 30_000
