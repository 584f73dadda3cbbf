"""Table constraint checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.columns import format_key, listed, named, union_all
from shelfmark.model import (
    CATALOG_TABLES,
    FOREIGN_KEYS,
    MAX_LENGTH,
    PRODUCTS,
    Catalog,
    ForeignKey,
    Table,
)


def column_rules(table: Table) -> list[tuple[str, str, str]]:
    """Return ``(column, rule, SQL violation predicate)`` for each not-null and length constraint."""
    not_null_rules = [
        (column, "null", f"{column} IS NULL") for column in table.required
    ]
    length_limited_columns = [
        column for column in table.columns if column in MAX_LENGTH
    ]
    return not_null_rules + [
        (column, "too_long", too_long(column)) for column in length_limited_columns
    ]


def too_long(column: str, value_sql: str | None = None) -> str:
    """Return a SQL predicate for whether ``value_sql`` (default: the column) exceeds the column's length limit."""
    return f"coalesce(length({value_sql or column}), 0) > {MAX_LENGTH[column]}"


def rejection_reason(table: Table) -> str:
    """Return SQL for a row's rejection reason: ``null_value``, ``too_long``, or null if the row is valid."""
    reasons = {"null": "null_value", "too_long": "too_long"}
    cases = " ".join(
        f"WHEN {predicate} THEN '{reasons[rule]}'"
        for _, rule, predicate in column_rules(table)
    )
    return f"CASE {cases} END"


def column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return each invalid row once per violated rule, with ``column_name`` and ``rule`` added."""
    rules = column_rules(table)
    violations_sql = listed(
        f"if({predicate}, named_struct('column_name', '{column}', 'rule', '{rule}'), NULL)"
        for column, rule, predicate in rules
    )
    invalid_rows = df.filter(" OR ".join(predicate for _, _, predicate in rules))
    return invalid_rows.selectExpr(
        "*", f"inline(array_compact(array({violations_sql})))"
    )


def key_violations(df: DataFrame, key: Sequence[str], **aggregates: str) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and the named SQL ``aggregates``.

    Keys containing a null are ignored, so multiple placeholder products can have a null product ID.
    """
    key_counts = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*named(row_count="count(*)", **aggregates))
    )
    return key_counts.filter("row_count > 1")


def find_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return each non-null foreign key value that has no parent row, with its ``row_count``."""
    columns = list(foreign_key.columns)
    child_keys = (
        child.dropna(subset=columns).groupBy(*columns).agg(*named(row_count="count(*)"))
    )
    return child_keys.join(
        parent.selectExpr(*foreign_key.parent.key).toDF(*columns), columns, "left_anti"
    )


def find_catalog_orphans(catalog: Catalog) -> DataFrame:
    """Return the missing parent keys for all seven foreign keys."""
    return union_all(
        find_orphans(
            catalog[foreign_key.child], catalog[foreign_key.parent], foreign_key
        ).selectExpr(
            f"'{foreign_key.child.name}' AS table_name",
            f"'{','.join(foreign_key.columns)}' AS column_name",
            f"{format_key(foreign_key.columns)} AS missing_key",
            "row_count",
        )
        for foreign_key in FOREIGN_KEYS
    )


def find_catalog_violations(catalog: Catalog) -> DataFrame:
    """Return all catalog constraint violations as ``table_name``, ``column_name``, ``rule`` and ``key``."""
    unique_keys = [(table, table.key) for table in CATALOG_TABLES] + [
        (PRODUCTS, ("product_id",))
    ]
    duplicates = [
        key_violations(catalog[table], key).selectExpr(
            *describe_violation(table, key, "repeated_key")
        )
        for table, key in unique_keys
    ]
    invalid_values = [
        column_violations(catalog[table], table).selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "rule",
            f"{format_key(table.key)} AS key",
        )
        for table in CATALOG_TABLES
    ]
    orphans = find_catalog_orphans(catalog).selectExpr(
        "table_name", "column_name", "'missing_parent' AS rule", "missing_key AS key"
    )
    return union_all([*duplicates, *invalid_values, orphans])


def describe_violation(table: Table, columns: Sequence[str], rule: str) -> list[str]:
    """Return SQL for the ``table_name``, ``column_name``, ``rule`` and ``key`` of a violation on ``columns``."""
    return [
        f"'{table.name}' AS table_name",
        f"'{','.join(columns)}' AS column_name",
        f"'{rule}' AS rule",
        f"{format_key(columns)} AS key",
    ]
