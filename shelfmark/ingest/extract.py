"""Extract catalog rows from a parsed dump without filtering out invalid or duplicate records.

Rows retain their record's ``batch_no`` and any passthrough columns listed in ``kept``. Rows that
can be superseded by a later one also have ``seq``, their position in the dump.
Numbering uses array positions, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.ingest.records import DUMP_ORDER
from shelfmark.model import PRODUCTS


def extract_products(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one product row per record. Discontinued products have no title, rank or group."""
    return parsed.filter("opens").selectExpr(
        *PRODUCTS.columns, "batch_no", f"{DUMP_ORDER} AS seq", *kept
    )


def extract_groups(products: DataFrame) -> DataFrame:
    """Return the distinct product group names, each with its ``record_count``."""
    return (
        products.filter("group_name IS NOT NULL")
        .groupBy("group_name")
        .agg(*named(record_count="count(*)"))
    )


def extract_similar(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one directed link per similar asin. Reverse links are not added."""
    return parsed.filter("opens").selectExpr(
        "asin", "explode(similar_asins) AS similar_asin", "batch_no", *kept
    )


def extract_paths(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one row per category path, numbered from 0 within its record, with its ``node_count``."""
    return _number_paths(parsed).selectExpr(
        "asin", "path_no", "size(nodes) AS node_count", "batch_no", *kept
    )


def extract_path_nodes(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one row per category path node, with its 1-based ``depth`` and its ``category_name``."""
    nodes = _number_paths(parsed).selectExpr("*", "posexplode(nodes) AS (level, node)")
    return nodes.selectExpr(
        "asin",
        "path_no",
        "node.category_id",
        "level + 1 AS depth",
        "node.category_name",
        "batch_no",
        f"struct({DUMP_ORDER} AS fragment, path_no, level) AS seq",
        *kept,
    )


def extract_categories(path_nodes: DataFrame) -> DataFrame:
    """Return the latest name by ``seq`` for each category id, even if that name is null."""
    by_category = path_nodes.filter("category_id IS NOT NULL").groupBy("category_id")
    return by_category.agg(
        *named(category_name="nullif(max_by(category_name, seq), '')")
    )


def extract_reviews(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one row per review line, numbered from 0 within its record so that duplicate lines are preserved."""
    return parsed.selectExpr("*", "posexplode(reviews) AS (place, review)").selectExpr(
        "asin",
        "review.review_date",
        "review.customer_id",
        "reviews_before + place AS review_no",
        "review.rating",
        "review.votes",
        "review.helpful",
        "batch_no",
        *kept,
    )


def _number_paths(parsed: DataFrame) -> DataFrame:
    paths = parsed.selectExpr("*", "posexplode(paths) AS (place, nodes)")
    return paths.selectExpr("*", "paths_before + place AS path_no")
