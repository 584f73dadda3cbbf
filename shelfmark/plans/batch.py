"""Merge batches of incoming rows into the catalog.

Products are upserted using the last row per product in each batch, including its nulls. New groups
and categories are inserted and existing ones are left unchanged. Links, reviews, paths and nodes
are appended, and an unknown link target is inserted as a placeholder product with only an ASIN.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.ingest import extract
from shelfmark.ingest.records import RECORD_KEY
from shelfmark.model import (
    CATALOG_TABLES,
    CATEGORIES,
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    PRODUCT_GROUPS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    Catalog,
    Table,
)
from shelfmark.operators.merge import append, latest_per_key, find_missing_rows, upsert
from shelfmark.sources.scratch import materialize

APPEND_ONLY_TABLES = (SIMILAR_PRODUCTS, REVIEWS, CATEGORY_PATHS, CATEGORY_PATH_NODES)

PRODUCT_STRUCT = f"struct({listed(PRODUCTS.columns)})"


@dataclass(frozen=True)
class IncomingRows:
    """Unvalidated input rows for the catalog, each tagged with its ``batch_no``.

    Products and nodes also have a ``seq`` column that defines precedence. Nodes include a ``category_name``.
    """

    products: DataFrame
    similar_products: DataFrame
    reviews: DataFrame
    category_paths: DataFrame
    category_path_nodes: DataFrame

    @classmethod
    def from_dump(cls, parsed: DataFrame) -> IncomingRows:
        return cls(
            extract.extract_products(parsed, *RECORD_KEY),
            extract.extract_similar(parsed, *RECORD_KEY),
            extract.extract_reviews(parsed, *RECORD_KEY),
            extract.extract_paths(parsed, *RECORD_KEY),
            extract.extract_path_nodes(parsed, *RECORD_KEY),
        )

    @classmethod
    def from_staged(
        cls, products: DataFrame, links: DataFrame, reviews: DataFrame, nodes: DataFrame
    ) -> IncomingRows:
        return cls(products, links, reviews, derive_staged_paths(nodes), nodes)

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def only(self, batches: Collection[int]) -> IncomingRows:
        return IncomingRows(
            *(df.filter(df.batch_no.isin(list(batches))) for df in vars(self).values())
        )

    def as_one_batch(self) -> IncomingRows:
        return IncomingRows(
            *(
                df.selectExpr("* EXCEPT (batch_no)", "0 AS batch_no")
                for df in vars(self).values()
            )
        )


def derive_staged_paths(staged_nodes: DataFrame) -> DataFrame:
    """Derive category paths from staged nodes, with one row per batch, product and path number."""
    return staged_nodes.select("batch_no", *CATEGORY_PATHS.key).distinct()


def find_referenced_products(
    incoming: IncomingRows,
    stored_products: DataFrame,
    lookup_products: Callable[[DataFrame], DataFrame],
    *extra_ids: DataFrame,
    owners_listed: bool = False,
) -> DataFrame:
    """Return stored products that ``incoming`` references, or that may have an ID found in it or in ``extra_ids``.

    ``stored_products`` must contain at least the current row of every product. ``lookup_products``
    fetches the products for a DataFrame of ASINs. The keys are materialized first so that Spark knows
    their size and can broadcast them for a small batch, scanning the stored side without shuffling it.

    Set ``owners_listed`` if every incoming row belongs to an incoming product, as in a dump.
    This skips reading reviews and paths.
    """
    parent_asins = (
        []
        if owners_listed
        else [incoming[table].select("asin") for table in APPEND_ONLY_TABLES]
    )
    target_asins = incoming.similar_products.selectExpr("similar_asin AS asin")
    references = union_all(
        [
            incoming.products.select("asin", "product_id"),
            *parent_asins,
            target_asins,
            *extra_ids,
        ]
    )
    keys = materialize(references.distinct())
    id_matches = stored_products.join(
        keys.select("product_id").dropna(), "product_id", "left_semi"
    )
    return materialize(
        lookup_products(
            materialize(keys.select("asin").union(id_matches.select("asin")))
        )
    )


def compute_rows_to_write(
    catalog: Catalog, accepted: IncomingRows
) -> dict[Table, DataFrame]:
    """Return the rows to write to each table, tagged with ``batch_no``, applying batches in ascending order.

    Product rows also include an ``overwrites`` flag, set if the product exists before that batch, and
    the ``stored`` row. No other catalog data is rewritten. ``catalog.products`` only needs to contain
    the products that the batches reference.
    """
    groups = accepted.products.filter("group_name IS NOT NULL").groupBy("group_name")
    categories = accepted.category_path_nodes.filter("category_id IS NOT NULL").groupBy(
        "category_id"
    )
    first_batch = named(batch_no="min(batch_no)")
    category_name = named(
        category_name="nullif(max_by(category_name, struct(-bigint(batch_no), seq)), '')"
    )
    return {
        PRODUCT_GROUPS: groups.agg(*first_batch).join(
            catalog.product_groups, "group_name", "left_anti"
        ),
        PRODUCTS: _build_product_upserts(catalog.products, accepted),
        CATEGORIES: find_missing_rows(
            categories.agg(*first_batch, *category_name),
            catalog.categories,
            ["category_id"],
        ),
        **{table: accepted[table] for table in APPEND_ONLY_TABLES},
    }


def apply_batch(catalog: Catalog, incoming: IncomingRows) -> Catalog:
    """Return the catalog with ``incoming`` merged in as a single batch, without validating or writing anything."""
    rows_by_table = compute_rows_to_write(catalog, incoming.as_one_batch())
    appended = {
        table.name: append(catalog[table], rows_by_table[table])
        for table in CATALOG_TABLES
    }
    return Catalog(
        **appended
        | {
            PRODUCTS.name: upsert(
                catalog.products, rows_by_table[PRODUCTS], PRODUCTS.key
            )
        }
    )


def _build_product_upserts(
    stored_products: DataFrame, accepted: IncomingRows
) -> DataFrame:
    links = accepted.similar_products.filter("similar_asin IS NOT NULL")
    candidates = union_all(
        [
            accepted.products.selectExpr(
                *PRODUCTS.columns, "batch_no", "seq", "true AS listed"
            ),
            links.selectExpr("similar_asin AS asin", "batch_no", "false AS listed"),
        ]
    )
    return (
        latest_per_key(candidates, ["asin", "batch_no"], "struct(listed, seq)")
        .join(
            stored_products.selectExpr("asin", f"{PRODUCT_STRUCT} AS stored"),
            "asin",
            "left",
        )
        .selectExpr(
            "*",
            "stored IS NOT NULL OR batch_no > min(batch_no) OVER (PARTITION BY asin) AS overwrites",
        )
        .filter("listed OR NOT overwrites")
    )
