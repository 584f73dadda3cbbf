"""Tests for merge jobs: merged tables, quarantined rows and idempotency."""

import pytest

from shelfmark.maintenance import queries
from shelfmark.model import (
    CATALOG_TABLES,
    CATEGORIES,
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    PRODUCT_GROUPS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    STAGED_PATH_NODES,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STAGED_SIMILAR,
)
from shelfmark.sources.tables import copy_tables
from tests.brute_force import read_catalog_tables
from tests.support import assert_same_rows, parametrize_queries, read_committed_rows

MERGED_TABLES = {
    "upsert_products": PRODUCTS,
    "insert_missing_groups": PRODUCT_GROUPS,
    "insert_missing_categories": CATEGORIES,
    "add_placeholders": PRODUCTS,
    "append_similar": SIMILAR_PRODUCTS,
    "append_category_paths": CATEGORY_PATH_NODES,
}


@parametrize_queries(*MERGED_TABLES)
def test_committed_table_matches_query_result(result):
    table = MERGED_TABLES[result.name]
    assert_same_rows(
        read_committed_rows(result.output_dir, table), [row[:-1] for row in result.rows]
    )


@parametrize_queries("append_reviews")
def test_every_staged_review_is_either_appended_or_quarantined(result):
    appended = [row[1:8] for row in result.rows if row.outcome == "appended"]
    assert_same_rows(
        read_committed_rows(result.output_dir, REVIEWS),
        read_catalog_tables(result.data_dir)[REVIEWS] + appended,
    )
    quarantined = [
        (row[0], row[-1])
        for row in read_committed_rows(result.output_dir, STAGED_REVIEWS.quarantine)
    ]
    assert_same_rows(
        quarantined,
        [(row.seq, row.outcome) for row in result.rows if row.outcome != "appended"],
    )


@parametrize_queries("append_category_paths")
def test_category_paths_and_nodes_stay_consistent(result):
    appended = [row for row in result.rows if row.batch_no is not None]
    expected_paths = read_catalog_tables(result.data_dir)[CATEGORY_PATHS] + list(
        {row[:2] for row in appended}
    )
    assert_same_rows(
        read_committed_rows(result.output_dir, CATEGORY_PATHS), expected_paths
    )
    quarantined = read_committed_rows(result.output_dir, STAGED_PATH_NODES.quarantine)
    assert len(appended) + len(quarantined) == len(result.input(STAGED_PATH_NODES))


@parametrize_queries(
    "upsert_products",
    "append_similar",
    "append_reviews",
    "append_category_paths",
    on=["awkward"],
)
def test_quarantine_includes_rejection_reasons(result):
    schema_violations = {"null_value", "too_long"}
    key_violations = {"unknown_product", "already_stored", "repeated"}
    staged_table, expected_reasons = {
        "upsert_products": (STAGED_PRODUCTS, schema_violations),
        "append_similar": (STAGED_SIMILAR, schema_violations | {"unknown_product"}),
        "append_reviews": (STAGED_REVIEWS, schema_violations | key_violations),
        "append_category_paths": (
            STAGED_PATH_NODES,
            schema_violations | key_violations | {"repeated_category"},
        ),
    }[result.name]
    assert {
        row[-1]
        for row in read_committed_rows(result.output_dir, staged_table.quarantine)
    } == expected_reasons


def test_in_place_merge_preserves_existing_files_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    catalog_dir = str(tmp_path)
    store = copy_tables(spark, awkward_dir, catalog_dir, *CATALOG_TABLES)
    (original_reviews_segment,) = store.current().segments[REVIEWS.name]

    def run_all_merges():
        for name in [*MERGED_TABLES, "append_reviews"]:
            getattr(queries, name)(
                spark, catalog_dir, output_dir=catalog_dir, staged_dir=awkward_dir
            )
        return {
            table: read_committed_rows(catalog_dir, table) for table in CATALOG_TABLES
        }

    first_run = run_all_merges()
    second_run = run_all_merges()
    for table, original_rows in read_catalog_tables(awkward_dir).items():
        assert len(first_run[table]) > len(original_rows)
        assert_same_rows(second_run[table], first_run[table])
    assert store.current().segments[REVIEWS.name][0] == original_reviews_segment


def test_writing_to_unversioned_data_dir_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="not a versioned catalog"):
        queries.append_reviews(spark, awkward_dir, output_dir=awkward_dir + "/")
