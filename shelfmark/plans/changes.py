"""Detect product-level changes that a load made to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.model import (
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    Catalog,
)
from shelfmark.sources.scratch import materialize
from shelfmark.sources.store import TableStore, Version

_TABLES_BY_COUNT_COLUMN = {
    "link_count": SIMILAR_PRODUCTS,
    "review_count": REVIEWS,
    "path_count": CATEGORY_PATHS,
    "node_count": CATEGORY_PATH_NODES,
}


def build_product_inventory(
    catalog: Catalog, among: DataFrame | None = None
) -> DataFrame:
    """Return products with their link, review, path and node counts, optionally limited to the ASINs in ``among``."""
    child_df = union_all(
        catalog[table].selectExpr("asin", f"'{name}' AS kind")
        for name, table in _TABLES_BY_COUNT_COLUMN.items()
    )
    counts = child_df.groupBy("asin").agg(
        *named(
            **{name: f"count_if(kind = '{name}')" for name in _TABLES_BY_COUNT_COLUMN}
        )
    )
    products = catalog.products
    if among is not None:
        # Spark pushes the semi join below the aggregation if it can broadcast the ASINs.
        products, counts = (
            df.join(among, "asin", "left_semi") for df in (products, counts)
        )
    return products.join(counts, "asin", "left").fillna(
        0, list(_TABLES_BY_COUNT_COLUMN)
    )


def find_changed_products(
    before: Catalog, after: Catalog, among: DataFrame | None = None
) -> DataFrame:
    """Return the ``build_product_inventory`` rows that are new or changed in ``after``, using null-safe equality.

    For two versions of the same store, pass the result of ``find_affected_asins`` as ``among``
    to get the same rows more cheaply.
    """
    return build_product_inventory(after, among).subtract(
        build_product_inventory(before, among)
    )


def find_affected_asins(
    store: TableStore, before: Version, after: Version
) -> DataFrame | None:
    """Return the ASINs in segments unique to either version, or None (meaning all) if no segment is shared.

    Segments are immutable, so no other product can differ between the two versions.
    """
    asin_dfs, has_shared_segments = [], False
    for table in (PRODUCTS, *_TABLES_BY_COUNT_COLUMN.values()):
        old, new = before.filled_segments(table), after.filled_segments(table)
        shared = set(old) & set(new)
        has_shared_segments |= bool(shared)
        diff_version = Version(
            segments={
                table.name: [segment for segment in old + new if segment not in shared]
            }
        )
        asin_dfs.append(store.read_unpatched(table, diff_version).select("asin"))
    return materialize(union_all(asin_dfs).distinct()) if has_shared_segments else None
