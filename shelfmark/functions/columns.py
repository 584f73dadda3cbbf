"""Small helpers for writing DataFrame code with SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def named(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions, e.g. ``agg(*named(review_count="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def listed(expressions: Iterable[str]) -> str:
    """Join column names or expressions into a comma-separated SQL list."""
    return ", ".join(expressions)


def format_key(columns: Iterable[str]) -> str:
    """Return SQL that formats key columns as a ``|``-delimited string, with ``<null>`` for nulls."""
    parts = (f"coalesce(string({column}), '<null>')" for column in columns)
    return f"concat_ws('|', {listed(parts)})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from metadata rows, such as file names, without needing a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))
