"""Pre-load checks for constraint violations and conflicts in staged rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfmark.functions.columns import format_key, listed, named, union_all
from shelfmark.model import Table
from shelfmark.operators.constraints import column_violations, key_violations
from shelfmark.operators.merge import upsert
from shelfmark.operators.skew import salted_join
from shelfmark.sources.scratch import materialize


def repeated_keys(table: Table, stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Find keys that would have duplicates in an append-only ``table``, with stored and staged counts.

    All stored keys are counted, so existing duplicates are reported even if no staged row has that key.
    """
    keys = staged.selectExpr(*table.key, "true AS staged").union(
        stored.selectExpr(*table.key, "false")
    )
    duplicates = key_violations(
        keys,
        table.key,
        stored_count="count_if(NOT staged)",
        staged_count="count_if(staged)",
    )
    key_rest = f"{format_key(table.key[1:])} AS key_rest"
    return duplicates.selectExpr(
        f"'{table.name}' AS table_name",
        "asin",
        key_rest,
        "stored_count",
        "staged_count",
    )


def product_id_conflicts(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Find products that would share a ``product_id`` after an upsert."""
    ids = upsert(
        products.selectExpr("asin", "product_id", "false AS staged"),
        staged.filter("asin IS NOT NULL").selectExpr(
            "asin", "product_id", "true AS staged", "seq"
        ),
        ["asin"],
        order="seq",
    )
    ids = materialize(ids.filter("product_id IS NOT NULL"))
    conflicts = salted_join(ids, key_violations(ids, ["product_id"]), "product_id")
    return conflicts.selectExpr(
        "asin", "product_id", "staged", "row_count AS asin_count"
    )


def offending_rows(staged: Mapping[Table, DataFrame]) -> DataFrame:
    """Return staged rows that violate a not-null or length constraint, as JSON, once per column and rule."""
    json_options = "map('ignoreNullFields', 'false', 'timeZone', 'UTC')"
    return union_all(
        column_violations(df, table).selectExpr(
            f"'{table.name}' AS table_name",
            "batch_no",
            "column_name",
            "rule",
            f"to_json(struct({listed(table.columns)}), {json_options}) AS staged_row",
        )
        for table, df in staged.items()
    )


def count_violations_by_rule(violations: DataFrame) -> DataFrame:
    """Count the output of ``offending_rows`` by table, batch, column and rule."""
    return violations.groupBy("table_name", "batch_no", "column_name", "rule").agg(
        *named(row_count="count(*)")
    )


def category_name_conflicts(
    categories: DataFrame, staged_nodes: DataFrame
) -> DataFrame:
    """List all names for each category id that has more than one. A load would silently keep only one."""
    occurrences = union_all(
        [categories, staged_nodes.select("category_id", "category_name", "batch_no")]
    )
    names = materialize(
        occurrences.filter("category_id IS NOT NULL")
        .groupBy("category_id", *named(category_name="nullif(category_name, '')"))
        .agg(
            *named(
                is_stored="bool_or(batch_no IS NULL)",
                staged_count="count(batch_no)",
                first_batch="min(batch_no)",
            )
        )
    )
    return salted_join(
        names, key_violations(names, ["category_id"]), "category_id", "left_semi"
    )
