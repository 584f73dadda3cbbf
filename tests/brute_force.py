"""A row-by-row reference implementation of the loads in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from shelfmark.ingest.queries import dump_faults, dump_parsed_records
from shelfmark.model import (
    CATALOG_TABLES,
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
    Table,
)
from shelfmark.registry import query_sql
from tests.support import read_rows, run_sql

Tables = dict[Table, list[tuple]]

MAX_LENGTHS = {
    "asin": 10,
    "similar_asin": 10,
    "customer_id": 14,
    "group_name": 50,
    "category_name": 100,
    "title": 500,
}
NULLABLE_COLUMNS = {"product_id", "title", "sales_rank", "group_name", "category_name"}


@dataclass
class Batch:
    """Incoming rows by table, in order of precedence."""

    rows: Tables = field(default_factory=lambda: defaultdict(list))
    # Dump batches only: the same rows keyed by (file name, record number), and each record's parse errors.
    records: dict[tuple, Tables] = field(default_factory=dict)
    faults: list[tuple] = field(default_factory=list)


def read_catalog_tables(data_dir: str) -> Tables:
    return {
        table: [tuple(vars(row).values()) for row in read_rows(data_dir, table)]
        for table in CATALOG_TABLES
    }


def dump_batches(data_dir: str) -> dict[int, Batch]:
    """Parse the archived dump with DuckDB and group its rows by batch number."""
    batches: dict[int, Batch] = defaultdict(Batch)
    _, records = run_sql(query_sql(dump_parsed_records), data_dir)
    for (
        *key,
        batch_no,
        product_id,
        asin,
        title,
        group,
        rank,
        similar_asins,
        paths,
        reviews,
    ) in sorted(records):
        rows = batches[batch_no].records[*key] = defaultdict(list)
        rows[PRODUCTS].append((asin, product_id, title, rank, group))
        rows[SIMILAR_PRODUCTS] += [
            (asin, similar_asin) for similar_asin in similar_asins
        ]
        for review_no, review in enumerate(reviews):
            review_date, customer, *metrics = review.values()
            rows[REVIEWS].append((asin, review_date, customer, review_no, *metrics))
        for path_no, path in enumerate(paths):
            rows[CATEGORY_PATHS].append((asin, path_no))
            for depth, node in enumerate(path, 1):
                rows[CATEGORY_PATH_NODES].append(
                    (asin, path_no, node["category_id"], depth)
                )
                rows[CATEGORIES].append(tuple(node.values()))
        for table, table_rows in rows.items():
            batches[batch_no].rows[table] += table_rows
    for error in run_sql(query_sql(dump_faults), data_dir)[1]:
        batches[error[3]].faults.append(error[:3])
    return batches


def record_violations(batch: Batch, catalog: Tables) -> list[tuple]:
    """Return a dump batch's violations as (file name, record number, asin, rule, subject, occurrences)."""
    merged = _merge(catalog, batch.rows)
    append_only_tables = (
        SIMILAR_PRODUCTS,
        REVIEWS,
        CATEGORY_PATHS,
        CATEGORY_PATH_NODES,
    )
    key_counts = Counter(
        (table, row[: len(table.key)])
        for table in append_only_tables
        for row in merged[table]
    )
    id_counts = Counter(
        product_id
        for asin, product_id, *_ in merged[PRODUCTS]
        if None not in (asin, product_id)
    )
    latest_by_asin = {
        rows[PRODUCTS][0][0]: record_key for record_key, rows in batch.records.items()
    }
    violations = []
    for record_key, rows in batch.records.items():
        asin, product_id, *_ = rows[PRODUCTS][0]
        rule_counts = Counter(
            ("fault", error)
            for *error_key, error in batch.faults
            if tuple(error_key) == record_key
        )
        for table, row in (
            (table, row) for table, table_rows in rows.items() for row in table_rows
        ):
            for column, value in zip(table.columns, row):
                if column in MAX_LENGTHS and (column != "asin" or table == PRODUCTS):
                    rule_counts["too_long", column] += (
                        len(value or "") > MAX_LENGTHS[column]
                    )
            key = row[: len(table.key)]
            rule_counts["repeated_key", table.name] += (
                None not in key and key_counts[table, key] > 1
            )
        rule_counts["repeated_id", "product_id"] += (
            asin is not None
            and latest_by_asin[asin] == record_key
            and id_counts[product_id] > 1
        )
        violations += [
            (*record_key, asin, *rule, occurrences)
            for rule, occurrences in (+rule_counts).items()
        ]
    return violations


def staged_batches(data_dir: str) -> dict[int, Batch]:
    batches: dict[int, Batch] = defaultdict(Batch)
    staging_targets = {
        STAGED_PRODUCTS: [PRODUCTS],
        STAGED_SIMILAR: [SIMILAR_PRODUCTS],
        STAGED_REVIEWS: [REVIEWS],
        STAGED_PATH_NODES: [CATEGORY_PATHS, CATEGORY_PATH_NODES, CATEGORIES],
    }
    for staging_table, target_tables in staging_targets.items():
        for row in sorted(
            read_rows(data_dir, staging_table), key=lambda row: getattr(row, "seq", 0)
        ):
            for table in target_tables:
                batches[row.batch_no].rows[table].append(
                    tuple(getattr(row, column) for column in table.columns)
                )
    for batch in batches.values():
        batch.rows[CATEGORY_PATHS] = list(set(batch.rows[CATEGORY_PATHS]))
    return batches


def load(
    batches: dict[int, Batch], catalog: Tables | None = None
) -> tuple[list[tuple[int, bool, Tables]], Tables]:
    """Load the batches in order. Return (batch number, accepted, resulting catalog) for each, and the final catalog."""
    catalog = catalog or {table: [] for table in CATALOG_TABLES}
    history = []
    for batch_no, batch in sorted(batches.items()):
        merged = _merge(catalog, batch.rows)
        accepted = (
            not batch.faults
            and _satisfies_column_constraints(batch.rows)
            and _satisfies_key_constraints(merged, batch.rows)
        )
        catalog = merged if accepted else catalog
        history.append((batch_no, accepted, catalog))
    return history, catalog


def reload(
    batches: dict[int, Batch], catalog: Tables, loaded_rows: set[tuple]
) -> Tables:
    """Reload a full dump, skipping rows that were already loaded, and return the resulting catalog.

    ``loaded_rows`` holds the (file name, table, row) entries loaded so far and is updated in place.
    """
    already_loaded = set(loaded_rows)
    for batch_no, batch in sorted(batches.items()):
        delta = Batch(faults=batch.faults, records=batch.records)
        batch_rows = set()
        for (file_name, _), rows in batch.records.items():
            for table, table_rows in rows.items():
                delta.rows[table] += [
                    row
                    for row in table_rows
                    if (file_name, table, row) not in already_loaded
                ]
                batch_rows |= {
                    (file_name, table, row)
                    for row in table_rows
                    if table not in (PRODUCTS, CATEGORIES)
                }
        ((_, accepted, catalog),), _ = load({batch_no: delta}, catalog)
        loaded_rows |= batch_rows if accepted else set()
    return catalog


def inventory(catalog: Tables) -> list[tuple]:
    """Return each product with its link, review, path and node counts."""
    child_tables = (SIMILAR_PRODUCTS, REVIEWS, CATEGORY_PATHS, CATEGORY_PATH_NODES)
    counts = [Counter(row[0] for row in catalog[table]) for table in child_tables]
    return [
        (*product, *(count[product[0]] for count in counts))
        for product in catalog[PRODUCTS]
    ]


def _merge(catalog: Tables, rows: Tables) -> Tables:
    products = {
        similar_asin: (similar_asin, None, None, None, None)
        for _, similar_asin in rows[SIMILAR_PRODUCTS]
    }
    products |= {product[0]: product for product in catalog[PRODUCTS] + rows[PRODUCTS]}
    groups = {product[4:] for product in rows[PRODUCTS]} - {(None,)}
    categories = {
        category_id: name or None for category_id, name in rows[CATEGORIES]
    } | dict(catalog[CATEGORIES])
    return {
        **{table: catalog[table] + rows[table] for table in CATALOG_TABLES},
        PRODUCTS: list(products.values()),
        PRODUCT_GROUPS: list(groups | set(catalog[PRODUCT_GROUPS])),
        CATEGORIES: list(categories.items()),
    }


def _satisfies_column_constraints(rows: Tables) -> bool:
    cells = (
        cell
        for table, table_rows in rows.items()
        for row in table_rows
        for cell in zip(table.columns, row)
    )
    return all(
        (
            column in NULLABLE_COLUMNS
            if value is None
            else column not in MAX_LENGTHS or len(value) <= MAX_LENGTHS[column]
        )
        for column, value in cells
    )


def _satisfies_key_constraints(merged: Tables, rows: Tables) -> bool:
    key_lists = [
        [row[: len(table.key)] for row in merged[table]] for table in CATALOG_TABLES
    ]
    key_lists.append(
        [product[1] for product in merged[PRODUCTS] if product[1] is not None]
    )
    referenced_asins = {
        row[0]
        for table in (SIMILAR_PRODUCTS, REVIEWS, CATEGORY_PATHS)
        for row in rows[table]
    }
    known_asins = {product[0] for product in merged[PRODUCTS]}
    return referenced_asins <= known_asins and all(
        len(keys) == len(set(keys)) for keys in key_lists
    )
