"""Restore referential integrity in a catalog whose tables were not exported from a consistent snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import format_key, union_all
from shelfmark.model import (
    CATALOG_TABLES,
    CATEGORIES,
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    PRODUCT_GROUPS,
    PRODUCTS,
    Catalog,
    Table,
)
from shelfmark.operators.constraints import find_catalog_orphans
from shelfmark.operators.skew import detect_hot_keys, rows_per_task, salted_join
from shelfmark.plans.batch import APPEND_ONLY_TABLES
from shelfmark.sources.scratch import materialize, save, tidy
from shelfmark.sources.store import Changes, TableStore
from shelfmark.sources.tables import read_catalog_version, read_catalog


@tidy
def repair_catalog(spark: SparkSession, data_dir: str, catalog_dir: str) -> DataFrame:
    """Publish the catalog in ``data_dir`` with its foreign keys repaired and return each added or quarantined row.

    Missing link targets become ASIN-only placeholder products. Rows whose parent product is still
    missing are quarantined, and any missing groups, paths and categories that the remaining rows
    reference are added. Exact duplicates are dropped. Both directories may point to the same store.
    """
    store = TableStore(spark, catalog_dir)
    base_version = store.current()
    catalog = read_catalog(spark, data_dir)
    retained_dfs = {table: catalog[table].distinct() for table in CATALOG_TABLES}

    link_targets_df = catalog.similar_products.selectExpr("similar_asin AS asin")
    added_dfs = {PRODUCTS: _find_missing_parents(link_targets_df, catalog, PRODUCTS)}
    parent_asins_df = union_all(
        catalog[table].select("asin") for table in APPEND_ONLY_TABLES
    )
    missing_products_df = _find_missing_parents(
        parent_asins_df, catalog, PRODUCTS
    ).join(added_dfs[PRODUCTS], "asin", "left_anti")
    saved_missing = save(missing_products_df, count="count(*)")
    orphan_asins_df = (
        saved_missing.rows.hint("broadcast")
        if saved_missing.totals["count"] <= rows_per_task(spark)
        else saved_missing.rows
    )
    orphan_dfs = {}
    for table in APPEND_ONLY_TABLES:
        hot_keys = detect_hot_keys(catalog[table], "asin")
        orphan_dfs[table] = materialize(
            salted_join(
                catalog[table], orphan_asins_df, "asin", "left_semi", hot_keys
            ).distinct()
        )
        retained_dfs[table] = salted_join(
            catalog[table], orphan_asins_df, "asin", "left_anti", hot_keys
        ).distinct()
    added_dfs[PRODUCT_GROUPS] = _find_missing_parents(
        catalog.products, catalog, PRODUCT_GROUPS
    )
    for parent_table in (CATEGORY_PATHS, CATEGORIES):
        added_dfs[parent_table] = _find_missing_parents(
            retained_dfs[CATEGORY_PATH_NODES], catalog, parent_table
        )

    repaired_dfs = retained_dfs | {
        table: union_all([retained_dfs[table], df]) for table, df in added_dfs.items()
    }
    quarantine_dfs = {
        table.quarantine: df.selectExpr("*", "'unknown_product' AS reason")
        for table, df in orphan_dfs.items()
    }
    version = store.commit(
        base_version, Changes(replace=repaired_dfs, append=quarantine_dfs)
    )
    if not find_catalog_orphans(read_catalog_version(store, version)).isEmpty():
        raise RuntimeError(
            f"the repaired catalog in {catalog_dir} still has broken references"
        )
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{format_key(table.key)} AS row_key",
            f"'{action}' AS action",
            f"{sum(segment.row_count for segment in version.segments[table.name])}L AS table_rows",
        )
        for action, changed_dfs in (("added", added_dfs), ("set_aside", orphan_dfs))
        for table, df in changed_dfs.items()
    )


def _find_missing_parents(
    child_df: DataFrame, catalog: Catalog, parent_table: Table
) -> DataFrame:
    """Return the keys referenced by ``child_df`` but missing from ``parent_table``. Key column names must match."""
    referenced_keys_df = child_df.select(*parent_table.key).dropna().distinct()
    return materialize(
        referenced_keys_df.join(
            catalog[parent_table], list(parent_table.key), "left_anti"
        )
    )
