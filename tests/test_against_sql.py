"""Test that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from shelfmark.plans.batch import APPEND_ONLY_TABLES
from shelfmark.registry import all_queries, query_sql
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    plain,
    run_sql,
    parametrize_queries,
    write_data_folder,
)

STATEMENTS = {
    name: sql for name, query in all_queries().items() if (sql := query_sql(query))
}


@parametrize_queries(*STATEMENTS)
def test_rows_match_sql(result):
    assert_matches_sql(
        result.frame.columns, result.rows, STATEMENTS[result.name], result.data_dir
    )


@parametrize_queries(*STATEMENTS, on=["awkward"])
def test_every_query_returns_rows_on_edge_case_tables(result):
    assert result.rows


@pytest.mark.parametrize(
    "name",
    [
        "also_reviewed",
        "append_similar",
        "better_selling_similar_all",
        "key_violations",
        "repair_catalog",
        "similar_link_overlap",
        "similar_two_hop_suggestions",
    ],
)
def test_duplicate_input_rows_do_not_duplicate_output(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    for table in APPEND_ONLY_TABLES:
        tables[table] += tables[table][::3]
    data_dir = write_data_folder(tmp_path, tables)
    df = all_queries()[name](spark, data_dir)
    rows = df.collect()
    assert_matches_sql(df.columns, rows, STATEMENTS[name], data_dir)
    assert len(set(rows)) == len(rows)


@parametrize_queries(
    "most_helpful_reviews",
    "better_selling_similar",
    "daily_rating",
    "top_rated_products",
    "top_rated_categories",
)
def test_row_order_matches_sql(result):
    _, expected = run_sql(STATEMENTS[result.name], result.data_dir)
    assert [row[:-1] for row in plain(result.rows)] == [row[:-1] for row in expected]
