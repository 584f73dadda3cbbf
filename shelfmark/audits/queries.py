"""Audit queries that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.audits import staged, stored
from shelfmark.functions.columns import union_all
from shelfmark.model import (
    CATEGORIES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    STAGED_PATH_NODES,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STAGED_SIMILAR,
    STAGED_TABLES,
)
from shelfmark.operators import constraints
from shelfmark.plans.batch import APPEND_ONLY_TABLES, derive_staged_paths
from shelfmark.sources.scratch import create_scratch_folder, tidy
from shelfmark.sources.tables import read_catalog, read_table, read_tables


@tidy
def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would have duplicates after appending the staged rows."""
    stored_dfs = read_tables(spark, data_dir, *APPEND_ONLY_TABLES)
    links, reviews, nodes = read_tables(
        spark, data_dir, STAGED_SIMILAR, STAGED_REVIEWS, STAGED_PATH_NODES
    )
    return union_all(
        map(
            staged.repeated_keys,
            APPEND_ONLY_TABLES,
            stored_dfs,
            [links, reviews, derive_staged_paths(nodes), nodes],
        )
    )


@tidy
def product_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that would share an id after upserting the staged products."""
    return staged.product_id_conflicts(
        *read_tables(spark, data_dir, PRODUCTS, STAGED_PRODUCTS)
    )


@tidy
def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the stored catalog that have no parent row."""
    return constraints.find_catalog_orphans(read_catalog(spark, data_dir))


@tidy
def catalog_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all primary key, uniqueness, not-null, length and foreign key violations in the stored catalog."""
    return constraints.find_catalog_violations(read_catalog(spark, data_dir))


@tidy
def column_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staged rows that violate not-null or length constraints and return counts per rule."""
    violations = staged.offending_rows(
        dict(zip(STAGED_TABLES, read_tables(spark, data_dir, *STAGED_TABLES)))
    )
    output_path = (
        f"{output_dir}/offending_rows"
        if output_dir
        else create_scratch_folder(spark, "offending_rows")
    )
    violations.write.parquet(output_path)
    return staged.count_violations_by_rule(
        spark.read.schema(violations.schema).parquet(output_path)
    )


@tidy
def category_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category ids with conflicting names and list each name."""
    return staged.category_name_conflicts(
        *read_tables(spark, data_dir, CATEGORIES, STAGED_PATH_NODES)
    )


@tidy
def repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate reviews affect each product's review count and average rating."""
    return stored.duplicate_review_stats(read_table(spark, data_dir, REVIEWS))


@tidy
def placeholder_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank linked but uncrawled products by crawl priority."""
    return stored.placeholder_backlog(
        *read_tables(spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS)
    )


@tidy
def shared_review_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that have the same set of reviews as another product."""
    return stored.shared_review_editions(read_table(spark, data_dir, REVIEWS))
