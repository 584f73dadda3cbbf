"""Check that the documented query columns and keys match the query results."""

from pathlib import Path

from shelfmark.registry import all_queries
from tests.support import parametrize_queries

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()


def get_documented_columns(name):
    (entry,) = [
        line for line in QUERY_DOCS.splitlines() if line.startswith(f"| `{name}` |")
    ]
    return entry.split("|")[-2].strip().split(", ")


def listed_key(name):
    return [
        column.strip("*")
        for column in get_documented_columns(name)
        if column.startswith("**")
    ]


@parametrize_queries(*all_queries(), on=["sample", "empty"])
def test_documented_columns_match_query_output(result):
    assert [
        column.strip("*") for column in get_documented_columns(result.name)
    ] == result.frame.columns


@parametrize_queries(*filter(listed_key, all_queries()), on=["sample", "strained"])
def test_documented_key_is_unique(result):
    key_columns = listed_key(result.name)
    assert len(
        {tuple(row[column] for column in key_columns) for row in result.rows}
    ) == len(result.rows)
