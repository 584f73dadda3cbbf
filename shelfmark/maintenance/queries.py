"""Entry points that run each merge on the stored and staged tables in a data folder.

Merged tables and rejected rows are committed together to the store in ``output_dir`` (a new scratch
folder by default), leaving the input unchanged. If the data folder is itself a store, pass it as
``output_dir`` to merge in place: only the new rows are written, as the store's next version.
Set ``staged_dir`` if the staged tables are stored separately from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.maintenance import history, merges
from shelfmark.maintenance.run import MergeRun
from shelfmark.model import (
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
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_tables


@tidy
def upsert_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Upsert the staged products and return every resulting product with its merge action."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    return run.commit(merges.upsert_products(*run.read(PRODUCTS, STAGED_PRODUCTS)))


@tidy
def insert_missing_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Insert missing groups referenced by staged products and return all groups, with new ones flagged."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    return run.commit(
        merges.insert_missing_groups(*run.read(PRODUCT_GROUPS, STAGED_PRODUCTS))
    )


@tidy
def insert_missing_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Insert missing categories referenced by staged nodes and return all categories, with new ones flagged."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    return run.commit(
        merges.insert_missing_categories(*run.read(CATEGORIES, STAGED_PATH_NODES))
    )


@tidy
def add_placeholders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Insert ASIN-only placeholders for unknown link targets and return all products, with new ones flagged."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    return run.commit(
        merges.add_placeholders(*run.read(PRODUCTS, SIMILAR_PRODUCTS, STAGED_SIMILAR))
    )


@tidy
def append_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Append the staged reviews and return the outcome of each."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    known_asins = merges.get_known_asins(*run.read(PRODUCTS, STAGED_PRODUCTS))
    return run.commit(
        merges.append_reviews(*run.read(REVIEWS, STAGED_REVIEWS), known_asins)
    )


@tidy
def append_similar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Append the staged similar-product links and return all links, with new ones flagged."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    known_asins = merges.get_known_asins(*run.read(PRODUCTS, STAGED_PRODUCTS))
    return run.commit(
        merges.append_similar(*run.read(SIMILAR_PRODUCTS, STAGED_SIMILAR), known_asins)
    )


@tidy
def append_category_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_dir: str | None = None,
) -> DataFrame:
    """Append the staged paths and their nodes, and return all nodes, with ``batch_no`` set on new ones."""
    run = MergeRun(spark, data_dir, output_dir, staged_dir)
    known_asins = merges.get_known_asins(*run.read(PRODUCTS, STAGED_PRODUCTS))
    tables = run.read(CATEGORY_PATHS, CATEGORY_PATH_NODES, STAGED_PATH_NODES)
    return run.commit(merges.append_category_paths(*tables, known_asins))


@tidy
def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each product as the staged rows are applied."""
    return history.build_product_history(
        *read_tables(spark, data_dir, PRODUCTS, STAGED_PRODUCTS)
    )
