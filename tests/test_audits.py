"""Test the side outputs written by the audit queries."""

import json

import pyarrow.parquet as pq

from shelfmark.model import STAGED_TABLES
from tests.brute_force import MAX_LENGTHS
from tests.support import assert_same_rows, parametrize_queries


@parametrize_queries("column_violations", on=["sample", "awkward"])
def test_writes_full_row_for_each_rule_violation(result):
    def stringify_values(row):
        truncated_timestamp = str(row.get("received_at"))[:19].replace("T", " ")
        return map(str, (row | {"received_at": truncated_timestamp}).values())

    expected = [
        (
            table.name,
            column,
            "null" if value is None else "too_long",
            *stringify_values(vars(row)),
        )
        for table in STAGED_TABLES
        for row in result.input(table)
        for column, value in vars(row).items()
        if (
            column in table.required
            if value is None
            else column in MAX_LENGTHS and len(value) > MAX_LENGTHS[column]
        )
    ]
    violations = pq.read_table(f"{result.output_dir}/offending_rows").to_pylist()
    actual = [
        (
            v["table_name"],
            v["column_name"],
            v["rule"],
            *stringify_values(json.loads(v["staged_row"])),
        )
        for v in violations
    ]
    assert expected
    assert_same_rows(actual, expected)
