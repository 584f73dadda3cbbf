"""End-to-end jobs that run on the tables in a data directory without modifying them.

Jobs write under ``output_dir``: the catalog to ``catalog``, reports to ``reports`` and
documents to ``documents``. If ``output_dir`` is omitted, a new scratch directory is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import named
from shelfmark.ingest.restore import restore_dump
from shelfmark.model import (
    CATALOG_TABLES,
    CATEGORIES,
    CATEGORY_PATH_NODES,
    DUMP_LINES,
    FEATURED_ASIN,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.plans import drill, load, publish, repair, salvage
from shelfmark.plans.changes import build_product_inventory
from shelfmark.plans.dashboard import (
    combine_dashboard_reports,
    report_on_dump,
    write_dashboard,
)
from shelfmark.plans.validation import RECORD_VIOLATIONS
from shelfmark.sources.scratch import create_scratch_folder, tidy
from shelfmark.sources.store import TableStore
from shelfmark.sources.tables import read_catalog_version, copy_tables, read_tables

_TABLE_SIZE_COLUMNS = ("batch_no", "table_name", "accepted", "row_count")


@tidy
def load_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump into an empty catalog and return the table row counts after each batch."""
    store = TableStore(spark, _resolve_output_dir(spark, output_dir, "catalog"))
    load.load_dump(
        restore_dump(spark, data_dir), store, source=f"{data_dir}/{DUMP_LINES.name}"
    )
    return load.load_ledger(store).selectExpr(*_TABLE_SIZE_COLUMNS)


@tidy
def load_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump into an empty catalog and return the records and rule violations that caused batch rejections."""
    store = TableStore(spark, _resolve_output_dir(spark, output_dir, "catalog"))
    report = load.load_dump(
        restore_dump(spark, data_dir), store, source=f"{data_dir}/{DUMP_LINES.name}"
    )
    return load.read_rejection_reasons(report.refused, store, RECORD_VIOLATIONS)


@tidy
def load_dump_into_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump into a copy of the stored catalog and return each resulting product with its row counts."""
    store = copy_tables(
        spark,
        data_dir,
        _resolve_output_dir(spark, output_dir, "catalog"),
        *CATALOG_TABLES,
    )
    load.load_dump(
        restore_dump(spark, data_dir), store, source=f"{data_dir}/{DUMP_LINES.name}"
    )
    return build_product_inventory(read_catalog_version(store, store.current()))


@tidy
def load_dump_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt the load during its third batch, resume it, and report which run committed each batch."""
    store = drill.simulate_restart(
        spark,
        restore_dump(spark, data_dir),
        _resolve_output_dir(spark, output_dir, "catalog"),
    )
    ledger_by_batch = load.load_ledger(store).groupBy(
        "batch_no", "accepted", "run_no", "record_count"
    )
    return ledger_by_batch.agg(
        *named(
            product_count=f"max(if(table_name = '{PRODUCTS.name}', row_count, 0))",
            review_count=f"max(if(table_name = '{REVIEWS.name}', row_count, 0))",
        )
    )


@tidy
def load_dump_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dump's valid records, quarantine the rest, and return each record's outcome."""
    store = TableStore(spark, _resolve_output_dir(spark, output_dir, "catalog"))
    return salvage.salvage_dump(restore_dump(spark, data_dir), store)


@tidy
def load_staged_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged rows into a copy of the stored catalog and return the table row counts after each batch."""
    store = copy_tables(
        spark,
        data_dir,
        _resolve_output_dir(spark, output_dir, "catalog"),
        *CATALOG_TABLES,
    )
    load.load_staged(data_dir, store)
    return load.load_ledger(store).selectExpr(*_TABLE_SIZE_COLUMNS)


@tidy
def dashboard(
    spark: SparkSession,
    data_dir: str,
    asin: str = FEATURED_ASIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the eight reports for the stored catalog and return their combined rows."""
    return combine_dashboard_reports(
        write_dashboard(
            spark, data_dir, _resolve_output_dir(spark, output_dir, "reports"), asin
        )
    )


@tidy
def dump_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    asin: str = FEATURED_ASIN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the dump into an empty catalog, write the eight reports, and return their combined rows."""
    output_dirs = (
        _resolve_output_dir(spark, output_dir, "catalog"),
        _resolve_output_dir(spark, output_dir, "reports"),
    )
    _, reports = report_on_dump(
        spark, restore_dump(spark, data_dir), *output_dirs, asin
    )
    return combine_dashboard_reports(reports)


@tidy
def publish_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven tables as one catalog version and return a profile of every written column."""
    return publish.publish_catalog(
        spark, data_dir, _resolve_output_dir(spark, output_dir, "catalog")
    )


@tidy
def repair_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog with all seven foreign keys repaired and return every added or quarantined row."""
    return repair.repair_catalog(
        spark, data_dir, _resolve_output_dir(spark, output_dir, "catalog")
    )


@tidy
def export_product_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per product and return the documents read back from the output."""
    documents_dir = _resolve_output_dir(spark, output_dir, "documents")
    table_dfs = read_tables(
        spark, data_dir, PRODUCTS, SIMILAR_PRODUCTS, CATEGORIES, CATEGORY_PATH_NODES
    )
    publish.write_documents(publish.build_product_documents(*table_dfs), documents_dir)
    return publish.read_documents(spark, documents_dir)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir}/{name}" if output_dir else create_scratch_folder(spark, name)
