"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from shelfmark.ingest import extract
from shelfmark.ingest.records import parse_records
from shelfmark.model import PRODUCTS
from shelfmark.registry import all_queries
from shelfmark.reports.core import better_selling_similar
from shelfmark.sources.dump_files import read_dump
from shelfmark.sources.scratch import get_input_paths
from tests.small_dump import SMALL_DUMP, write_text
from tests.support import create_df, physical_plan, parametrize_queries


@parametrize_queries(*all_queries(), on=["sample", "strained"])
def test_only_dump_splitting_uses_python_and_all_joins_are_equi_joins(result):
    for plan in [*result.written_plans, physical_plan(result.frame)]:
        assert not re.search(
            r"EvalPython|InPandas|InArrow (?!cut\()|Cartesian|NestedLoop", plan
        )


@parametrize_queries("dump_products", "load_dump", "stream_dump_ingest", on=["sample"])
def test_intermediate_table_plans_are_captured(result):
    assert any("MapInArrow cut(" in plan for plan in result.written_plans)


@parametrize_queries(*all_queries(), on=["sample", "strained"])
def test_unreferenced_scratch_tables_are_cleaned_up(result):
    assert set(result.scratch_folders) <= get_input_paths(result.frame)


@parametrize_queries(
    "top_sellers_by_group",
    "top_reviewers_by_group",
    "top_sellers_by_category",
    "top_reviewers_by_category",
    "top_weighted_products_by_group",
    "most_helpful_reviews_all",
    "similar_two_hop_suggestions",
    "recommend_products",
    on=["strained"],
)
def test_window_group_limit_is_applied_before_shuffle(result):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        physical_plan(result.frame),
    )


@parametrize_queries(
    "most_helpful_reviews",
    "top_rated_products",
    "top_rated_categories",
    on=["strained"],
)
def test_global_top_k_avoids_full_sort(result):
    plan = physical_plan(result.frame)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_single_product_report_is_built_lazily(spark):
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('read')) AS asin", "'B' AS similar_asin"
    )
    products_df = create_df(
        spark, PRODUCTS, [("A", 1, None, 2, None), ("B", 2, None, 1, None)]
    )
    assert "LeftSemi" in physical_plan(
        better_selling_similar(products_df, unreadable_df, "A")
    )


@pytest.mark.parametrize(
    "name", ["product_lookup", "most_helpful_reviews", "daily_rating"]
)
def test_single_product_reports_push_down_asin_filter_to_every_scan(
    spark, awkward_dir, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    pushed_filters = re.findall(
        r"PushedFilters: (.*?), ReadSchema",
        physical_plan(all_queries()[name](session, awkward_dir)),
    )
    assert pushed_filters and all(
        re.search(r"(EqualTo|In)\(asin,", filters) for filters in pushed_filters
    )


def test_dump_parsing_and_extraction_do_not_shuffle(strained, tmp_path):
    fragments_df = read_dump(strained, write_text(tmp_path / "dump.txt", SMALL_DUMP))
    assert "Exchange" not in physical_plan(fragments_df)
    parsed_df = parse_records(fragments_df)
    for table in ("products", "similar", "paths", "path_nodes", "reviews"):
        assert "Exchange" not in physical_plan(
            getattr(extract, f"extract_{table}")(parsed_df)
        )


def test_oversized_record_is_split_across_rows_and_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    reviews = "".join(
        f"  2020-1-1 customer: C{i} rating: 5 votes: 1 helpful: 1\n"
        for i in range(150_000)
    )
    text = f"Id:   1\nreviews: total: 1 downloaded: 150000\n{reviews}ASIN: LAST\n"
    fragments_df = read_dump(session, write_text(tmp_path / "dump.txt", text))
    fragment_sizes = fragments_df.selectExpr(
        "spark_partition_id()", "length(text)"
    ).collect()
    assert (
        len(dict(fragment_sizes)) == 3
        and max(size for _, size in fragment_sizes) < 2_000_000
    )

    parsed_df = parse_records(fragments_df)
    assert parsed_df.where("size(faults) > 0").isEmpty()
    assert (
        extract.extract_reviews(parsed_df)
        .where("asin = 'LAST' AND customer_id = 'C' || review_no")
        .count()
        == 150_000
    )


@parametrize_queries("suspicious_reviewer_rings", on=["sample"])
def test_reviewer_ring_activity_and_pairs_are_never_broadcast(result):
    plans = "\n".join([*result.written_plans, physical_plan(result.frame)])
    assert re.search(r"SortMergeJoin \[partner#", plans)
    assert not re.search(
        r"BroadcastHashJoin .*\b(customer_id|partner|cell|day)#", plans
    )
