"""Build a catalog from the valid records of a dirty dump instead of rejecting entire batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.ingest.records import (
    DUMP_ORDER,
    RECORD_KEY,
    REJECTED_RECORDS,
    parse_records,
)
from shelfmark.model import CATALOG_TABLES
from shelfmark.operators.constraints import find_catalog_violations
from shelfmark.operators.merge import latest_per_key
from shelfmark.plans.batch import IncomingRows, apply_batch
from shelfmark.sources.dump_files import read_dump
from shelfmark.sources.scratch import materialize, tidy
from shelfmark.sources.store import Changes, TableStore
from shelfmark.sources.tables import read_catalog_version, empty_catalog

_REJECTION_REASON_SQL = """CASE WHEN size(faults) > 0 THEN 'faulty'
                WHEN too_long THEN 'too_long'
                WHEN repeats_key THEN 'repeated_key' END"""


def classify_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, with the ``review_count`` it adds and its ``outcome``.

    The first matching outcome applies: ``faulty``, ``too_long``, ``repeated_key``, ``superseded``
    (a later valid record has the same ASIN), ``id_taken`` (after deduplicating by ASIN, an earlier
    record has the same product ID), or ``loaded``.
    """
    records_df = parsed_df.filter("opens").selectExpr(
        *RECORD_KEY,
        "asin",
        "product_id",
        "review_count",
        f"{_REJECTION_REASON_SQL} AS flaw",
        f"{DUMP_ORDER} AS seq",
    )
    records_df = materialize(records_df)
    latest_df = latest_per_key(records_df.filter("flaw IS NULL"), ["asin"], "seq")
    first_per_id_df = latest_df.groupBy("product_id").agg(
        *named(owner="min_by(struct(file_name, record_no), seq)")
    )
    return (
        records_df.join(
            latest_df.selectExpr(*RECORD_KEY, "true AS survives"), RECORD_KEY, "left"
        )
        .join(
            first_per_id_df.selectExpr("owner.*", "true AS owns_id"), RECORD_KEY, "left"
        )
        .selectExpr(
            *RECORD_KEY,
            "asin",
            "product_id",
            """CASE WHEN flaw IS NOT NULL THEN flaw
                    WHEN owns_id THEN 'loaded'
                    WHEN survives THEN 'id_taken'
                    ELSE 'superseded' END AS outcome""",
            "if(owns_id, review_count, 0) AS review_count",
        )
    )


@tidy
def salvage_dump(dump_path: str, store: TableStore) -> DataFrame:
    """Load the dump's valid records into a new catalog and return each record's outcome.

    The entire dump is treated as one batch. Rejected records are written to ``rejected_records``
    with their raw text in the same commit. The written catalog is then validated against every constraint.
    """
    base_version = store.current()
    if base_version.number:
        raise FileExistsError(f"{store.folder} already holds a catalog")
    parsed_df = parse_records(read_dump(store.spark, dump_path), keep_text=True)
    outcomes_df = materialize(classify_records(parsed_df))
    rejected_df = materialize(
        outcomes_df.filter("outcome <> 'loaded'").select(*RECORD_KEY, "outcome")
    )

    valid_rows = IncomingRows.from_dump(
        parsed_df.join(rejected_df, RECORD_KEY, "left_anti")
    )
    catalog = apply_batch(empty_catalog(store.spark), valid_rows)
    table_dfs = {table: catalog[table] for table in CATALOG_TABLES}
    table_dfs[REJECTED_RECORDS] = parsed_df.join(rejected_df, RECORD_KEY)
    version = store.commit(base_version, Changes(replace=table_dfs))

    violation_counts = (
        find_catalog_violations(read_catalog_version(store, version))
        .groupBy("table_name", "rule")
        .count()
        .collect()
    )
    if violation_counts:
        raise RuntimeError(
            f"the catalog in {store.folder} breaks its rules: {violation_counts}"
        )
    return outcomes_df
