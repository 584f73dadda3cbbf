"""The main reporting job: builds the product lookup and all seven reports from a single catalog version."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import union_all
from shelfmark.model import (
    CATEGORIES,
    CATEGORY_PATH_NODES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.operators.ranking import number_rows
from shelfmark.plans.load import LoadReport, load_dump
from shelfmark.reports import core
from shelfmark.reports.common import helpful_positive_totals
from shelfmark.session import run_concurrently
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import materialize, tidy
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_tables


@dataclass(frozen=True)
class Limits:
    """Top-N limits for the ranked reports, applied per label, per group or overall."""

    reviews: int = 5
    sellers: int = 10
    products: int = 10
    categories: int = 5
    customers: int = 10


def dashboard(
    spark: SparkSession, catalog_dir: str, asin: str, limits: Limits = Limits()
) -> dict[str, DataFrame]:
    """Return the eight reports, keyed by name. ``asin`` is used only as a literal, never interpolated into SQL."""
    products, links, reviews, categories, nodes = read_tables(
        spark,
        catalog_dir,
        PRODUCTS,
        SIMILAR_PRODUCTS,
        REVIEWS,
        CATEGORIES,
        CATEGORY_PATH_NODES,
        verify=True,
    )
    totals = materialize(helpful_positive_totals(reviews))
    return {
        "product_lookup": core.product_lookup(products, asin),
        "most_helpful_reviews": core.most_helpful_reviews(
            products, reviews, asin, limits.reviews
        ),
        "better_selling_similar": core.better_selling_similar(products, links, asin),
        "daily_rating": core.daily_rating(reviews, asin),
        "top_sellers_by_group": core.top_sellers_by_group(products, limits.sellers),
        "top_rated_products": core.top_rated_products(
            products, reviews, limits.products, totals
        ),
        "top_rated_categories": core.top_rated_categories(
            categories, nodes, reviews, limits.categories, totals
        ),
        "top_reviewers_by_group": core.top_reviewers_by_group(
            products, reviews, limits.customers
        ),
    }


@tidy
def write_dashboard(
    spark: SparkSession,
    catalog_dir: str,
    report_dir: str,
    asin: str,
    limits: Limits = Limits(),
) -> dict[str, DataFrame]:
    """Write each report to its own directory under ``report_dir`` and return the written reports.

    Each report is staged and published only once complete. Any previous output is archived under ``_earlier``.
    """
    reports = dashboard(spark, catalog_dir, asin, limits)
    output_dir = HadoopPath(spark, report_dir)
    run_id = uuid.uuid4().hex

    def write_report(name: str) -> DataFrame:
        staging_path = output_dir / f"_{name}-{run_id}"
        report_path = output_dir / name
        reports[name].write.parquet(str(staging_path))
        if report_path.exists():
            report_path.move_to(output_dir / "_earlier" / run_id / name)
        staging_path.move_to(report_path)
        return spark.read.schema(reports[name].schema).parquet(str(report_path))

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))


def report_on_dump(
    spark: SparkSession,
    dump_path: str,
    catalog_dir: str,
    report_dir: str,
    asin: str,
    limits: Limits = Limits(),
) -> tuple[LoadReport, dict[str, DataFrame]]:
    """Run the full pipeline: create the tables, load a text dump and write reports on the loaded data."""
    load_report = load_dump(dump_path, TableStore(spark, catalog_dir))
    return load_report, write_dashboard(spark, catalog_dir, report_dir, asin, limits)


def combine_dashboard_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame of ``report``, ``group_name``, ``position``, ``item`` and ``value``.

    The lookup is labeled ``product`` and the other reports ``a`` to ``g``, in ``dashboard`` order.
    The two halves of the review report are labeled ``a_maior`` and ``a_menor``.
    """

    def normalize(
        name: str,
        report_expr: str,
        item_column: str,
        value_column: str,
        *rank_exprs: str,
    ) -> DataFrame:
        return reports[name].selectExpr(
            f"{report_expr} AS report",
            f"string({item_column}) AS item",
            f"double({value_column}) AS value",
            *rank_exprs,
        )

    unranked_dfs = [
        normalize(
            "better_selling_similar",
            "'b'",
            "asin",
            "sales_rank",
            "double(sales_rank) AS sort_key",
        ),
        normalize(
            "daily_rating",
            "'c'",
            "review_date",
            "avg_rating",
            "double(unix_date(review_date)) AS sort_key",
        ),
        normalize(
            "top_rated_products", "'e'", "asin", "avg_rating", "-avg_rating AS sort_key"
        ),
        normalize(
            "top_rated_categories",
            "'f'",
            "category_name",
            "avg_rating",
            "-avg_rating AS sort_key",
        ),
    ]
    ranked_dfs = [
        normalize(
            "product_lookup", "'product'", "asin", "sales_rank", "1L AS position"
        ),
        normalize(
            "most_helpful_reviews",
            "'a_' || lower(label)",
            "customer_id",
            "helpful",
            "position",
        ),
        normalize(
            "top_sellers_by_group",
            "'d'",
            "asin",
            "sales_rank",
            "group_name",
            "group_rank AS position",
        ),
        normalize(
            "top_reviewers_by_group",
            "'g'",
            "customer_id",
            "review_count",
            "group_name",
            "group_rank AS position",
        ),
        number_rows(
            union_all(unranked_dfs), ["report"], "sort_key, item NULLS LAST", "position"
        ),
    ]
    return union_all(ranked_dfs).selectExpr(
        "report", "group_name", "position", "item", "value"
    )
