"""Validation rules that can reject a batch.

A batch's validity depends on which earlier batches were accepted, so batches are evaluated in order.
The expensive checks run for several batches at once: they scan the large stored tables once and produce
a small set of *violation candidates*. A candidate is a ``VIOLATIONS`` row whose ``doubt`` column names
the check that is still pending. A batch with no candidates needs no further validation.

Every check is driven by the incoming batches' keys. The ``catalog`` only needs to contain the products
related to those keys, and for a small batch its other tables are scanned but not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import format_key, listed, named, union_all
from shelfmark.ingest.records import RECORD_KEY
from shelfmark.model import (
    CATEGORY_PATH_NODES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    STAGED_PATH_NODES,
    Catalog,
    Table,
)
from shelfmark.operators.constraints import (
    column_violations,
    describe_violation,
    key_violations,
    too_long,
)
from shelfmark.operators.merge import (
    latest_per_key,
    semi_join_null_safe,
    find_missing_rows,
    prefilter_by_keys,
)
from shelfmark.operators.ranking import CUMULATIVE_FRAME
from shelfmark.plans.batch import APPEND_ONLY_TABLES, IncomingRows
from shelfmark.sources.scratch import materialize

# Rejection reasons for staged batches: one row per attempt, violated rule and offending key.
VIOLATIONS = Table(
    "violations",
    "batch_no int, table_name string, column_name string, rule string, key string, source string, run_no int",
)
# Rejection reasons for dump batches: one row per attempt, record, violated rule and offending part of the record.
RECORD_VIOLATIONS = Table(
    "record_violations",
    "batch_no int, file_name string, record_no bigint, asin string, rule string, subject string, occurrences bigint, "
    "source string, run_no int",
)

# Values of the ``doubt`` column. The second and third depend on whether any batch in ``also_in`` was accepted.
NONE = "none"
KEY_ALSO_IN_OTHER_BATCH = "key_also_in_other_batch"
PRODUCT_MAY_BE_UNKNOWN = "product_may_be_unknown"
ID_MAY_BE_SHARED = "id_may_be_shared"

# Length-limited values of a parsed fragment. Header values are counted once, in the record's first fragment.
_LENGTH_LIMITED_VALUES = {
    **{
        column: f"if(opens, array({column}), NULL)"
        for column in ("asin", "title", "group_name")
    },
    "similar_asin": "if(opens, similar_asins, NULL)",
    "customer_id": "reviews.customer_id",
    "category_name": "flatten(paths).category_name",
}

# Incoming nodes include category names, so they are validated against the wider staged schema.
_COLUMN_RULES = {
    PRODUCTS: PRODUCTS,
    SIMILAR_PRODUCTS: SIMILAR_PRODUCTS,
    REVIEWS: REVIEWS,
    CATEGORY_PATH_NODES: STAGED_PATH_NODES,
}


class ViolationCandidates:
    """Definite violations in the incoming batches, plus potential ones that depend on earlier batches."""

    def __init__(
        self, catalog: Catalog, incoming: IncomingRows, *found: DataFrame
    ) -> None:
        self.catalog, self.incoming = catalog, incoming
        self._claims = union_all([catalog.products, incoming.products]).drop(
            "title", "sales_rank", "group_name"
        )
        self._rows = materialize(union_all([*found, _find_id_conflicts(self._claims)]))
        # Collects at most one row per batch, ``doubt`` value and set of other batches.
        self._doubts = (
            self._rows.select("batch_no", "doubt", "also_in").distinct().collect()
        )

    def acceptable(self, batches: Iterable[int]) -> list[int]:
        """Return the batches that pass validation when evaluated in ascending order."""
        accepted: list[int] = []
        for batch_no in sorted(batches):
            if not self._is_refused(batch_no, accepted):
                accepted.append(batch_no)
        return accepted

    def violations(
        self, refused: Collection[int], accepted: Collection[int]
    ) -> DataFrame:
        """Return the ``VIOLATIONS`` rows for the ``refused`` batches."""
        id_violations = [
            self._shared_ids(batch_no, accepted).selectExpr(
                f"{batch_no} AS batch_no",
                *describe_violation(PRODUCTS, ["product_id"], "repeated_key"),
            )
            for batch_no in filter(self._may_share_ids, refused)
        ]
        confirmed = union_all(
            [self._rows.filter(_is_confirmed(accepted)), *id_violations]
        )
        return confirmed.select("batch_no", "table_name", "column_name", "rule", "key")

    def _is_refused(self, batch_no: int, accepted: list[int]) -> bool:
        for batch, check, also_in in self._doubts:
            other_accepted = not set(accepted).isdisjoint(also_in or ())
            failing_check = (
                KEY_ALSO_IN_OTHER_BATCH if other_accepted else PRODUCT_MAY_BE_UNKNOWN
            )
            if batch == batch_no and check in (NONE, failing_check):
                return True
        return (
            self._may_share_ids(batch_no)
            and not self._shared_ids(batch_no, accepted).isEmpty()
        )

    def _may_share_ids(self, batch_no: int) -> bool:
        return any(
            check == ID_MAY_BE_SHARED and batch in (batch_no, None)
            for batch, check, _ in self._doubts
        )

    def _shared_ids(self, batch_no: int, accepted: Collection[int]) -> DataFrame:
        """Return the ids that would be duplicated after this batch; ``writes`` flags those the batch writes."""
        products = self._ids_after(batch_no, accepted)
        return key_violations(
            products, ["product_id"], writes=f"bool_or(batch_no <=> {batch_no})"
        )

    def _ids_after(self, batch_no: int, accepted: Collection[int]) -> DataFrame:
        """Return the latest row, as of this batch, for each product involved in an id conflict."""
        applied = [batch_no, *(other for other in accepted if other < batch_no)]
        assignments = self._rival_claims.filter(
            f"batch_no IS NULL OR batch_no IN ({listed(map(str, applied))})"
        )
        return latest_per_key(assignments, ["asin"], "struct(batch_no, seq)")

    @cached_property
    def _rival_claims(self) -> DataFrame:
        conflicting_ids = self._rows.filter(f"doubt = '{ID_MAY_BE_SHARED}'").select(
            "product_id"
        )
        conflicting_asins = (
            self._claims.join(conflicting_ids, "product_id", "left_semi")
            .select("asin")
            .distinct()
        )
        return materialize(self._claims.join(conflicting_asins, "asin", "left_semi"))


class StagedViolationCandidates(ViolationCandidates):
    """Violation candidates in staged rows. A duplicate stored product id rejects every batch until one resolves it."""

    def __init__(self, catalog: Catalog, incoming: IncomingRows) -> None:
        candidates = (
            _find_column_violations(incoming),
            _find_key_conflicts(catalog, incoming),
            _find_unknown_products(catalog, incoming),
        )
        super().__init__(catalog, incoming, *candidates)

    def reasons(
        self, refused: Collection[int], accepted: Collection[int]
    ) -> tuple[Table, DataFrame]:
        return VIOLATIONS, self.violations(refused, accepted)


class DumpViolationCandidates(ViolationCandidates):
    """Violation candidates in a dump. Parsing validates each record, so only cross-record checks remain.

    ``to_rows`` converts a subset of the records to incoming rows. A duplicate id is a violation only
    if the batch writes it.
    """

    def __init__(
        self,
        catalog: Catalog,
        parsed: DataFrame,
        to_rows: Callable[[DataFrame], IncomingRows] = IncomingRows.from_dump,
    ) -> None:
        self._parsed = parsed
        stored, records = _select_conflict_candidates(catalog, parsed)
        self._rivals = to_rows(records)
        candidates = (
            _build_record_violations(parsed.filter("opens")),
            _find_key_conflicts(stored, self._rivals),
        )
        super().__init__(catalog, to_rows(parsed), *candidates)

    def reasons(
        self, refused: Collection[int], accepted: Collection[int]
    ) -> tuple[Table, DataFrame]:
        """Return the ``RECORD_VIOLATIONS`` table and its rows for the ``refused`` batches."""
        record_cols = ["batch_no", *RECORD_KEY, "asin"]
        keys = union_all(
            self._rivals[table].selectExpr(
                *record_cols, *describe_violation(table, table.key, "repeated_key")
            )
            for table in APPEND_ONLY_TABLES
        )
        confirmed = self._rows.filter(_is_confirmed(accepted))
        conflicts = keys.join(
            confirmed, ["batch_no", "asin", "table_name", "key"], "left_semi"
        )
        return RECORD_VIOLATIONS, union_all(
            [
                _find_record_errors(
                    self._parsed.filter(self._parsed.batch_no.isin(list(refused))),
                    record_cols,
                ),
                conflicts.groupBy(
                    *record_cols, "rule", *named(subject="table_name")
                ).agg(*named(occurrences="count(*)")),
                *(
                    self._id_sharers(batch_no, accepted)
                    for batch_no in filter(self._may_share_ids, refused)
                ),
            ]
        )

    def _may_share_ids(self, batch_no: int) -> bool:
        return any(
            check == ID_MAY_BE_SHARED and batch == batch_no
            for batch, check, _ in self._doubts
        )

    def _shared_ids(self, batch_no: int, accepted: Collection[int]) -> DataFrame:
        return super()._shared_ids(batch_no, accepted).filter("writes")

    def _id_sharers(self, batch_no: int, accepted: Collection[int]) -> DataFrame:
        """Return a violation for each record in the batch that would have a duplicate product id."""
        batch_rows = self._ids_after(batch_no, accepted).filter(
            f"batch_no = {batch_no}"
        )
        return batch_rows.join(
            self._shared_ids(batch_no, accepted), "product_id", "left_semi"
        ).selectExpr(
            "batch_no",
            *RECORD_KEY,
            "asin",
            "'repeated_id' AS rule",
            "'product_id' AS subject",
            "1L AS occurrences",
        )


def _is_confirmed(accepted: Collection[int]) -> Column:
    """Build a predicate matching candidates that are confirmed violations, excluding id conflicts."""
    other_accepted = F.exists("also_in", lambda batch_no: batch_no.isin(list(accepted)))
    failing_check = F.when(other_accepted, KEY_ALSO_IN_OTHER_BATCH).otherwise(
        PRODUCT_MAY_BE_UNKNOWN
    )
    return F.col("doubt").isin(F.lit(NONE), failing_check)


def _find_record_errors(parsed: DataFrame, record_cols: list[str]) -> DataFrame:
    """Count each record's parse errors by type and its length violations by column."""
    parse_errors = "transform(faults, fault -> struct('fault' AS rule, fault AS subject, int(opens) AS found))"
    length_errors = listed(
        f"struct('too_long' AS rule, '{column}' AS subject,"
        f" size(filter({values}, value -> {too_long(column, 'value')})) AS found)"
        for column, values in _LENGTH_LIMITED_VALUES.items()
    )
    invalid = parsed.filter("size(faults) > 0 OR too_long")
    errors = invalid.selectExpr(
        *record_cols, f"inline(concat({parse_errors}, array({length_errors})))"
    ).filter("found > 0")
    return errors.groupBy(*record_cols, "rule", "subject").agg(
        *named(occurrences="sum(found)")
    )


def _build_record_violations(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "batch_no",
        "'dump' AS table_name",
        "explode(if(too_long, array_append(faults, 'too_long'), faults)) AS rule",
        f"{format_key(RECORD_KEY)} AS key",
        f"'{NONE}' AS doubt",
    )


def _select_conflict_candidates(
    catalog: Catalog, parsed: DataFrame
) -> tuple[Catalog, DataFrame]:
    """Return the catalog prefiltered to roughly the keys that may conflict, and the records that may conflict.

    A record may conflict if it contains a duplicate key, or if its asin (the prefix of every key) has other rows.
    Both sides are filtered during the scan, so neither is fully shuffled when there are too many conflicts
    to broadcast.
    """
    with_children = parsed.filter(
        "path_count > 0 OR review_count > 0 OR size(similar_asins) > 0"
    )
    parents = (
        with_children.filter("opens")
        .groupBy("asin")
        .agg(*named(clash="count(*) > 1 OR bool_or(repeats_key)"))
    )
    parents = materialize(parents)
    keys = union_all(
        catalog[table].selectExpr(*table.key, f"'{table.name}' AS kind")
        for table in APPEND_ONLY_TABLES
    )
    # Spark pushes the join below the aggregate if it can broadcast ``parents``; otherwise it shuffles one row per asin.
    stored = (
        keys.select("asin")
        .distinct()
        .join(parents, "asin", "left_semi")
        .selectExpr("asin", "true AS stored")
    )
    candidate_asins = materialize(
        union_all([parents.filter("clash").select("asin"), stored])
    )

    candidate_keys = prefilter_by_keys(keys, candidate_asins.filter("stored"), ["asin"])
    filtered_catalog = replace(
        catalog,
        **{
            table.name: candidate_keys.filter(f"kind = '{table.name}'")
            for table in APPEND_ONLY_TABLES
        },
    )
    records = prefilter_by_keys(with_children, candidate_asins, ["asin"]).join(
        candidate_asins, "asin", "left_semi"
    )
    return filtered_catalog, materialize(records.hint("rebalance"))


def _find_column_violations(incoming: IncomingRows) -> DataFrame:
    """Find violations of not-null and maximum-length constraints."""
    return union_all(
        column_violations(incoming[table], rules).selectExpr(
            "batch_no",
            f"'{table.name}' AS table_name",
            "column_name",
            "rule",
            f"{format_key(table.key)} AS key",
            f"'{NONE}' AS doubt",
        )
        for table, rules in _COLUMN_RULES.items()
    )


def _find_key_conflicts(catalog: Catalog, incoming: IncomingRows) -> DataFrame:
    """Find keys that are duplicated within a batch, already stored, or present in earlier batches (``also_in``)."""

    def select_keys(table: Table) -> DataFrame:
        incoming_keys = incoming[table].selectExpr("batch_no", *table.key).dropna()
        stored_keys = semi_join_null_safe(
            catalog[table].selectExpr(*table.key), incoming_keys, table.key
        )
        violation_exprs = describe_violation(table, table.key, "repeated_key")
        return union_all([incoming_keys, stored_keys]).selectExpr(
            "batch_no", "asin", *violation_exprs
        )

    # The keys of all four tables share the same two shuffles. Stored keys have a null batch_no.
    # The asin stays a separate column because it may contain the separator used in the formatted key.
    key_cols = ["asin", "key", "table_name", "column_name", "rule"]
    key_window = f"(PARTITION BY {listed(key_cols)})"
    return (
        union_all(map(select_keys, APPEND_ONLY_TABLES))
        .groupBy(*key_cols, "batch_no")
        .agg(*named(copies="count(*)"))
        .selectExpr("*", f"sum(copies) OVER {key_window} AS all_copies")
        .filter("all_copies > 1")
        .selectExpr(
            "*",
            f"copies > 1 OR bool_or(batch_no IS NULL) OVER {key_window} AS certain",
            f"collect_list(batch_no) OVER {key_window} AS batches",
        )
        .filter("batch_no IS NOT NULL")
        .selectExpr(
            "batch_no",
            *key_cols,
            f"if(certain, '{NONE}', '{KEY_ALSO_IN_OTHER_BATCH}') AS doubt",
            "if(certain, NULL, sort_array(filter(batches, other -> other < batch_no))) AS also_in",
        )
    )


def _find_unknown_products(catalog: Catalog, incoming: IncomingRows) -> DataFrame:
    """Find parent products that are neither stored nor present in the same batch as a product or link target."""
    parent_refs = union_all(
        incoming[table]
        .filter("asin IS NOT NULL")
        .selectExpr("batch_no", "asin", f"'{table.name}' AS table_name")
        for table in (SIMILAR_PRODUCTS, REVIEWS, CATEGORY_PATH_NODES)
    )
    targets = incoming.similar_products.select("batch_no", "similar_asin")
    incoming_asins = incoming.products.select("batch_no", "asin").union(targets)
    return (
        find_missing_rows(parent_refs.distinct(), catalog.products, ["asin"])
        .join(
            incoming_asins.groupBy("asin").agg(*named(batches="collect_set(batch_no)")),
            "asin",
            "left",
        )
        .filter("batches IS NULL OR NOT array_contains(batches, batch_no)")
        .selectExpr(
            "batch_no",
            "table_name",
            "'asin' AS column_name",
            "'missing_parent' AS rule",
            "asin AS key",
            f"'{PRODUCT_MAY_BE_UNKNOWN}' AS doubt",
            "sort_array(filter(batches, other -> other < batch_no)) AS also_in",
        )
    )


def _find_id_conflicts(assignments: DataFrame) -> DataFrame:
    """Find product ids that a batch assigns and that have also been assigned to another asin as of that batch.

    A row with a null ``batch_no`` applies to every batch: it means that two stored products share the id.
    """
    window = (
        f"(PARTITION BY product_id ORDER BY batch_no NULLS FIRST {CUMULATIVE_FRAME})"
    )
    return (
        assignments.filter("product_id IS NOT NULL")
        .groupBy("product_id", "batch_no")
        .agg(*named(lowest="min(asin)", highest="max(asin)"))
        .selectExpr(
            "*", f"min(lowest) OVER {window} < max(highest) OVER {window} AS contested"
        )
        .filter("contested")
        .selectExpr("batch_no", "product_id", f"'{ID_MAY_BE_SHARED}' AS doubt")
    )
