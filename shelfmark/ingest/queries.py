"""Parse and inspect the dump archived in a data folder's ``dump_lines`` table.

Queries on files and whole records restore the text files and read them as a load would.
The others parse the archived lines directly, filtered to the line kinds they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dump_syntax import LINE_PREFIX_PATTERNS, matches_line_kinds
from shelfmark.ingest import extract, inspection
from shelfmark.ingest.records import nest_records, parse_records
from shelfmark.ingest.restore import restore_dump
from shelfmark.model import CATEGORY_PATH_NODES, DUMP_LINES, PRODUCTS, REVIEWS
from shelfmark.sources.dump_files import (
    build_archived_fragments,
    list_dump_file_names,
    read_dump,
)
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables


@tidy
def dump_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dump file's record count with the count declared in its banner."""
    folder = restore_dump(spark, data_dir)
    return inspection.file_summary(
        read_dump(spark, folder), list_dump_file_names(spark, folder)
    )


@tidy
def dump_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per record, with nested links, paths and reviews."""
    return nest_records(_parse_files(spark, data_dir))


@tidy
def dump_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each malformed record."""
    return inspection.find_record_errors(_parse_files(spark, data_dir))


@tidy
def dump_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one product row per record."""
    parsed = _parse_lines(spark, data_dir, "ASIN", "title", "group", "salesrank")
    return extract.extract_products(parsed).selectExpr(*PRODUCTS.columns)


@tidy
def dump_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's product groups with their record counts."""
    return extract.extract_groups(
        extract.extract_products(_parse_lines(spark, data_dir, "group"))
    )


@tidy
def dump_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's similar-product links."""
    return extract.extract_similar(
        _parse_lines(spark, data_dir, "ASIN", "similar")
    ).drop("batch_no")


@tidy
def dump_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's category paths, numbered per record."""
    return extract.extract_paths(_parse_lines(spark, data_dir, "ASIN", "path")).drop(
        "batch_no"
    )


@tidy
def dump_path_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the dump's category paths."""
    nodes = extract.extract_path_nodes(_parse_lines(spark, data_dir, "ASIN", "path"))
    return nodes.selectExpr(*CATEGORY_PATH_NODES.columns)


@tidy
def dump_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's category lookup table, using the latest name for each id."""
    return extract.extract_categories(
        extract.extract_path_nodes(_parse_lines(spark, data_dir, "path"))
    )


@tidy
def dump_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's reviews as typed, numbered rows."""
    return extract.extract_reviews(
        _parse_lines(spark, data_dir, "ASIN", "review")
    ).drop("batch_no")


@tidy
def dump_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of declared reviews present in the dump, per group."""
    return inspection.review_coverage(
        _parse_lines(spark, data_dir, "group", "reviews", "review")
    )


@tidy
def dump_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-product changes that loading the dump would make to the stored catalog."""
    parsed = _parse_lines(spark, data_dir, *LINE_PREFIX_PATTERNS)
    return inspection.catalog_diff(
        parsed, *read_tables(spark, data_dir, PRODUCTS, REVIEWS)
    )


def _parse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_dump(spark, restore_dump(spark, data_dir)))


def _parse_lines(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    matching_lines = read_table(spark, data_dir, DUMP_LINES).filter(
        matches_line_kinds("line", kinds)
    )
    return parse_records(build_archived_fragments(matching_lines), kinds=kinds)
