"""Row-level merges of staged data. Each merge is idempotent with respect to the catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.terms import PRODUCT_DETAILS
from shelfmark.ingest.extract import extract_categories, extract_groups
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
    Table,
)
from shelfmark.operators.constraints import rejection_reason, too_long
from shelfmark.operators.merge import (
    latest_per_key,
    semi_join_null_safe,
    find_missing_rows,
    build_placeholder_products,
    upsert,
)
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.sources.scratch import materialize
from shelfmark.sources.store import Changes


@dataclass(frozen=True)
class MergeResult:
    """The ``changes`` to commit, including quarantined rows, and a ``report`` of the merge outcome."""

    changes: Changes
    report: DataFrame


def get_known_asins(products: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Return the distinct ASINs of stored and staged products."""
    return (
        products.select("asin")
        .union(staged_products.select("asin").dropna())
        .distinct()
    )


def upsert_products(products: DataFrame, staged: DataFrame) -> MergeResult:
    """Upsert the latest valid staged row for each product, ordered by ``seq``.

    The report lists every resulting product with its ``action``.
    """
    validated = staged.selectExpr("*", f"{rejection_reason(PRODUCTS)} AS reason")
    latest = materialize(
        latest_per_key(
            validated.filter("reason IS NULL").select("seq", *PRODUCTS.columns),
            PRODUCTS.key,
            "seq",
        )
        .join(
            products.selectExpr("asin", f"{PRODUCT_DETAILS} AS stored"), "asin", "left"
        )
        .selectExpr(
            *PRODUCTS.columns,
            f"""CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN stored = {PRODUCT_DETAILS} THEN 'unchanged'
                     ELSE 'updated' END AS action""",
        )
    )
    merged = upsert(products.selectExpr("*", "'kept' AS action"), latest, PRODUCTS.key)
    rejected = validated.filter("reason IS NOT NULL")
    return MergeResult(
        Changes(
            replace={PRODUCTS: merged}, append={STAGED_PRODUCTS.quarantine: rejected}
        ),
        merged,
    )


def insert_missing_groups(groups: DataFrame, staged_products: DataFrame) -> MergeResult:
    """Insert new valid group names from the staged products, including superseded rows."""
    valid_groups = extract_groups(staged_products).filter(
        f"{rejection_reason(PRODUCT_GROUPS)} IS NULL"
    )
    return _add(
        PRODUCT_GROUPS, groups, valid_groups.join(groups, "group_name", "left_anti")
    )


def insert_missing_categories(
    categories: DataFrame, staged_nodes: DataFrame
) -> MergeResult:
    """Insert new category ids. As in a load, each takes its latest name from the first batch that contains it."""
    valid = staged_nodes.filter(f"{rejection_reason(CATEGORIES)} IS NULL")
    candidates = extract_categories(
        valid.selectExpr(*CATEGORIES.columns, "struct(-bigint(batch_no), seq) AS seq")
    )
    return _add(
        CATEGORIES, categories, candidates.join(categories, "category_id", "left_anti")
    )


def add_placeholders(
    products: DataFrame, links: DataFrame, staged_links: DataFrame
) -> MergeResult:
    """Insert an ASIN-only placeholder for each valid stored or staged link target missing from ``products``."""
    targets = links.select("similar_asin").union(staged_links.select("similar_asin"))
    return _add(
        PRODUCTS,
        products,
        build_placeholder_products(
            products, targets.filter(f"NOT {too_long('similar_asin')}")
        ),
    )


def append_similar(
    links: DataFrame, staged: DataFrame, known_asins: DataFrame
) -> MergeResult:
    """Deduplicate and append new valid links. The source must be in ``known_asins``; the target need not be.

    The report lists every resulting link once, with an ``added`` flag.
    """
    reason_expr = f"coalesce({rejection_reason(SIMILAR_PRODUCTS)}, if(known, NULL, 'unknown_product')) AS reason"
    # The salt is derived from row values, so exact duplicates need a unique id to spread across partitions.
    with_row_ids = materialize(
        staged.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    validated = materialize(
        _mark_known(with_row_ids, known_asins, staged).selectExpr(
            *staged.columns, reason_expr
        )
    )
    valid = validated.filter("reason IS NULL").select(*SIMILAR_PRODUCTS.key).distinct()
    result = _add(
        SIMILAR_PRODUCTS, links, find_missing_rows(valid, links, SIMILAR_PRODUCTS.key)
    )
    rejected = {STAGED_SIMILAR.quarantine: validated.filter("reason IS NOT NULL")}
    return MergeResult(
        Changes(append={**result.changes.append, **rejected}), result.report.distinct()
    )


def append_reviews(
    reviews: DataFrame, staged: DataFrame, known_asins: DataFrame
) -> MergeResult:
    """Append new valid reviews for ``known_asins``, deduplicated by keeping the lowest ``seq`` per key.

    The report has one row per ``seq``, with its number of ``copies`` and its ``outcome``.
    """
    key = list(REVIEWS.key)
    validated = staged.selectExpr("*", f"{rejection_reason(REVIEWS)} AS flaw")
    valid = validated.filter("flaw IS NULL")
    stored_keys = semi_join_null_safe(reviews, valid, key).selectExpr(
        *key, "true AS stored"
    )
    key_stats = (
        union_all([valid.select(*key, "seq"), stored_keys])
        .groupBy(*key)
        .agg(*named(first_seq="min(seq)", stored="bool_or(stored)"))
    )
    deduped = validated.groupBy(*validated.columns).agg(*named(copies="count(*)"))
    outcomes = materialize(
        salted_join(
            deduped,
            _mark_known(key_stats, known_asins, staged),
            key,
            "left",
            detect_hot_keys(staged, *key),
        ).selectExpr(
            *staged.columns,
            "copies",
            """CASE WHEN flaw IS NOT NULL THEN flaw
                    WHEN known IS NULL THEN 'unknown_product'
                    WHEN stored THEN 'already_stored'
                    WHEN seq > first_seq THEN 'repeated'
                    ELSE 'appended' END AS outcome""",
        )
    )
    changes = Changes(
        append={
            REVIEWS: outcomes.filter("outcome = 'appended'"),
            STAGED_REVIEWS.quarantine: outcomes.filter(
                "outcome <> 'appended'"
            ).withColumnRenamed("outcome", "reason"),
        }
    )
    return MergeResult(
        changes, outcomes.selectExpr("seq", *REVIEWS.columns, "copies", "outcome")
    )


def append_category_paths(
    paths: DataFrame, nodes: DataFrame, staged: DataFrame, known_asins: DataFrame
) -> MergeResult:
    """Append each new path from the first batch in which it is valid. Paths are never partially appended.

    The report lists every resulting node with its source ``batch_no``, which is null for existing nodes.
    """
    key = list(CATEGORY_PATHS.key)
    candidates = staged.dropna(subset=key)
    stored_keys = semi_join_null_safe(
        paths.select(*key).union(nodes.select(*key)), candidates, key
    ).distinct()
    path_checks = (
        candidates.groupBy("batch_no", *key)
        .agg(
            *named(
                has_null="count_if(category_id IS NULL OR depth IS NULL) > 0",
                loops="count(DISTINCT category_id) < count(category_id)",
            )
        )
        .join(stored_keys.selectExpr("*", "true AS stored"), key, "left")
        .selectExpr(
            "batch_no",
            *key,
            f"""CASE WHEN has_null THEN 'null_value'
                     WHEN {too_long("asin")} THEN 'too_long'
                     WHEN loops THEN 'repeated_category'
                     WHEN stored THEN 'already_stored' END AS flaw""",
        )
        # Each window partition has at most one row per batch.
        .selectExpr(
            "*",
            "min(if(flaw IS NULL, batch_no, NULL)) OVER (PARTITION BY asin, path_no) AS first_sound",
        )
    )
    with_checks = salted_join(staged, path_checks, ["batch_no", *key], "left")
    validated = materialize(
        _mark_known(with_checks, known_asins, staged).selectExpr(
            *staged.columns,
            """CASE WHEN asin IS NULL OR path_no IS NULL THEN 'null_value'
                    WHEN flaw IS NOT NULL THEN flaw
                    WHEN known IS NULL THEN 'unknown_product'
                    WHEN batch_no > first_sound THEN 'repeated' END AS reason""",
        )
    )
    new_nodes = validated.filter("reason IS NULL").select(
        *CATEGORY_PATH_NODES.columns, "batch_no"
    )
    changes = Changes(
        append={
            CATEGORY_PATHS: new_nodes.select(*key).distinct(),
            CATEGORY_PATH_NODES: new_nodes,
            STAGED_PATH_NODES.quarantine: validated.filter("reason IS NOT NULL"),
        }
    )
    return MergeResult(changes, union_all([nodes, new_nodes]))


def _mark_known(df: DataFrame, known_asins: DataFrame, staged: DataFrame) -> DataFrame:
    """Add a ``known`` flag (true or null) to ``df``. Hot keys are detected on ``staged``, which ``df`` derives from."""
    return salted_join(
        df,
        known_asins.selectExpr("asin", "true AS known"),
        "asin",
        "left",
        detect_hot_keys(staged, "asin"),
    )


def _add(table: Table, stored_rows: DataFrame, new_rows: DataFrame) -> MergeResult:
    """Append ``new_rows`` and report the resulting table with an ``added`` flag."""
    added = materialize(new_rows.selectExpr(*table.columns))
    report = stored_rows.selectExpr("*", "false AS added").unionByName(
        added.selectExpr("*", "true AS added")
    )
    return MergeResult(Changes(append={table: added}), report)
