"""Detect changes to a dump since it was loaded and compute the minimal incremental update.

A *listing* summarizes one product's records within one file and batch: the values and position of
the last record, plus a ``hash`` of all the records. A null hash means that the product was removed
from the file. Inserting a record therefore changes one listing and only shifts the positions of the
others, while swapping two records of the same product changes that product's listing.

Each listing also has a ``text_hash`` of its records' raw text. Reruns skip parsing those records
while this hash is unchanged. It is null if any of the records was read as multiple fragments.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.ingest.records import RECORD_KEY, assign_record_keys, parse_records
from shelfmark.model import PRODUCTS, Table
from shelfmark.operators.merge import append, latest_per_key, semi_join_null_safe
from shelfmark.plans.batch import APPEND_ONLY_TABLES, PRODUCT_STRUCT, IncomingRows
from shelfmark.plans.ledger import (
    FILE_KEY,
    LISTINGS,
    LOADED_RECORDS,
    LOADED_ROWS,
    Ledger,
)
from shelfmark.sources.scratch import materialize

LISTING_KEY = [*FILE_KEY, "asin"]

_ROW_KEY = ["file_name", "asin", "row_hash"]


def _sum_entry_hashes(entries: str) -> str:
    hashes = f"transform({entries}, (entry, place) -> shiftright(xxhash64({entries}_before + place, entry), 20))"
    return f"aggregate({hashes}, 0L, (total, next) -> total + next)"


# The sum of this hash over a record's fragments is independent of the fragment boundaries.
_FRAGMENT_HASH = f"""{_sum_entry_hashes("paths")} + {_sum_entry_hashes("reviews")}
    + if(opens, shiftright(xxhash64(to_json(struct({listed(PRODUCTS.columns)}, similar_asins, faults))), 2), 0)"""

# The ``_row_hash`` of every row extracted from a fragment.
_ROW_HASHES = """concat(
    transform(if(opens, similar_asins, array()), target -> xxhash64('similar_products', asin, target)),
    transform(reviews, (r, place) ->
        xxhash64('reviews', asin, r.review_date, r.customer_id, reviews_before + place, r.rating, r.votes, r.helpful)),
    transform(paths, (nodes, place) -> xxhash64('category_paths', asin, paths_before + place)),
    flatten(transform(paths, (nodes, place) -> transform(nodes, (node, level) ->
        xxhash64('category_path_nodes', asin, paths_before + place, node.category_id, level + 1)))))"""

_TEXT_HASH = """if(bool_and(whole),
    xxhash64(sum(CAST(text_hash AS decimal(20))), count(*), max_by(text_hash, record_no)), NULL)"""


def parse_changes(
    fragments: DataFrame, files: DataFrame, rewritten: Collection[int], ledger: Ledger
) -> tuple[DataFrame, DataFrame]:
    """Parse the changed ``files`` and return the parsed records along with their ``differences``.

    The records cover at least every changed listing. ``rewritten`` identifies the batches in which
    any of these files were previously loaded.
    """
    fragments = fragments.selectExpr("*", "xxhash64(text) AS text_hash")
    intact = None
    if rewritten:
        fragments, intact = _split_by_known_text(fragments, files, rewritten, ledger)
    parsed = parse_records(fragments, by_batch=True)
    return parsed, materialize(
        differences(parsed, files, ledger, intact, not rewritten)
    )


def differences(
    parsed: DataFrame,
    files: DataFrame,
    ledger: Ledger,
    intact: DataFrame | None = None,
    all_new: bool = False,
) -> DataFrame:
    """Return the listings of the changed ``files`` that differ from the ledger.

    Each row has a ``records`` count, a ``changed`` flag (false if it only moved) and a ``was_loaded``
    flag for its file. The ledger is scanned, but only the entries for these files are shuffled.
    ``intact`` holds the listings that still exist but whose records are not in ``parsed``.
    Set ``all_new`` to skip the comparison when none of the files has been loaded before.
    """
    files = files.selectExpr(*FILE_KEY, "loaded_in IS NOT NULL AS was_loaded")
    agg_exprs = named(
        records="count_if(opens)",
        record_no="max(record_no)",
        last=f"max_by({PRODUCT_STRUCT}, record_no)",
        content="sum(CAST(content AS decimal(20)))",
        text_hash=_TEXT_HASH,
    )
    hash_exprs = ["xxhash64(content, records, to_json(last)) AS hash", "text_hash"]
    current_df = (
        # The aggregation sorts its input, so reduce paths and reviews to a hash first.
        parsed.selectExpr("*", f"{_FRAGMENT_HASH} AS content")
        .groupBy(*LISTING_KEY)
        .agg(*agg_exprs)
        .selectExpr(*FILE_KEY, "last.*", "records", "record_no", *hash_exprs)
    )
    if intact is not None:
        current_df = append(current_df, intact)
    if not ledger.loaded:
        return current_df.selectExpr("*", "true AS changed", "false AS was_loaded")
    if all_new:
        return current_df.join(files, FILE_KEY).selectExpr("*", "true AS changed")

    previous_df = (
        ledger.read(LISTINGS)
        .select(*LISTING_KEY, "run_no", "record_no", "hash")
        .join(files, FILE_KEY)
    )
    is_current = "run_no IS NULL"
    before_expr = "max_by(struct(hash, record_no), run_no)"
    value_columns = [name for name in current_df.columns if name not in LISTING_KEY]
    return (
        union_all([current_df.join(files, FILE_KEY), previous_df])
        .groupBy(*LISTING_KEY, "was_loaded")
        .agg(
            *named(
                before=before_expr,
                **{
                    name: f"max(if({is_current}, {name}, NULL))"
                    for name in value_columns
                },
            )
        )
        .selectExpr("*", "NOT hash <=> before.hash AS changed")
        .filter("changed OR record_no <> before.record_no")
        .drop("before")
    )


def flag_id_changes(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``renumbers`` flag marking listings whose product has a different ID in ``stored`` or ``entries``."""
    joined_df = entries.join(
        stored.selectExpr("asin", "product_id AS stored_id"), "asin", "left"
    )
    has_multiple_ids = "min(product_id) OVER (PARTITION BY asin) < max(product_id) OVER (PARTITION BY asin)"
    return joined_df.selectExpr(
        "*", f"(product_id <> stored_id OR {has_multiple_ids}) IS TRUE AS renumbers"
    )


def row_hashes(incoming: IncomingRows) -> DataFrame:
    """Hash the links, reviews, paths and nodes of a dump into ``LOADED_ROWS`` entries."""
    return union_all(
        incoming[table].selectExpr(*LISTING_KEY, _row_hash(table))
        for table in APPEND_ONLY_TABLES
    )


def compute_record_hashes(parsed: DataFrame) -> DataFrame:
    """Return ``LOADED_RECORDS`` entries with the ``row_hashes`` of each parsed record fragment."""
    return parsed.selectExpr(*LISTING_KEY, f"{_ROW_HASHES} AS row_hashes")


class Replay:
    """The incremental rows that are equivalent to fully reloading the previously loaded ``batches``.

    These are the ``records`` of changed listings, excluding rows already loaded from the same file,
    plus each batch's version of the affected products. Products whose ID has ever changed are always
    included, because only they can cause an unchanged batch to be rejected.
    """

    def __init__(
        self,
        parsed: DataFrame,
        diff_df: DataFrame,
        batches: Collection[int],
        ledger: Ledger,
    ) -> None:
        diff_df = diff_df.filter(diff_df.batch_no.isin(list(batches)))
        self._changed = diff_df.filter("changed")
        self._listings = union_all(
            [
                ledger.read(LISTINGS),
                diff_df.withColumn("run_no", F.lit(ledger.next_run_no)),
            ]
        )
        self.records = materialize(
            semi_join_null_safe(parsed, self._changed, LISTING_KEY)
        )
        row_entries = ledger.read(LOADED_ROWS).selectExpr(
            "*", "array(row_hash) AS row_hashes"
        )
        loaded_df = semi_join_null_safe(
            append(ledger.read(LOADED_RECORDS), row_entries),
            self._changed,
            ["file_name", "asin"],
        )
        self._given = materialize(
            loaded_df.selectExpr("file_name", "asin", "explode(row_hashes) AS row_hash")
        )

    def product_rows(self, full_batches: Collection[int]) -> DataFrame:
        """Return the current listings of the affected products and of every product in ``full_batches``."""
        affected_df = self._listings.filter(
            F.expr("changed OR renumbers") | F.col("batch_no").isin(list(full_batches))
        )
        asins = materialize(affected_df.select("asin").distinct())
        latest_df = latest_per_key(
            self._listings.join(asins, "asin", "left_semi"), LISTING_KEY, "run_no"
        )
        unchanged_df = latest_df.filter("hash IS NOT NULL AND changed IS NOT TRUE")
        columns = [
            *PRODUCTS.columns,
            "batch_no",
            *RECORD_KEY,
            f"struct({listed(RECORD_KEY)}) AS seq",
        ]
        return materialize(
            union_all(
                df.selectExpr(*columns)
                for df in (unchanged_df, self.records.filter("opens"))
            )
        )

    def incoming(self, records: DataFrame, products: DataFrame) -> IncomingRows:
        """Combine ``products`` with the rows of ``records`` that have not already been loaded from the same file."""
        extracted = IncomingRows.from_dump(records)
        new_rows = {
            table.name: extracted[table]
            .selectExpr("*", _row_hash(table))
            .join(self._given, _ROW_KEY, "left_anti")
            for table in APPEND_ONLY_TABLES
        }
        return replace(extracted, products=products, **new_rows)


def drop_noop_writes(product_rows: DataFrame) -> DataFrame:
    """Keep only the replayed rows that insert a product, change its ID or set a changed product's final state.

    This prevents readers from seeing a product temporarily revert to an older batch's values during a replay.
    """
    batch_window = "OVER (PARTITION BY asin ORDER BY batch_no)"
    previous_id = f"coalesce(lag(product_id) {batch_window}, stored.product_id)"
    return (
        product_rows.selectExpr(
            "*",
            f"NOT overwrites OR NOT product_id <=> {previous_id} AS needed",
            f"lead(asin) {batch_window} IS NULL AS last",
        )
        .selectExpr(
            "*",
            f"bool_or(needed) OVER (PARTITION BY asin) OR NOT {PRODUCT_STRUCT} <=> stored AS differs",
        )
        .filter("needed OR last AND differs")
    )


def _split_by_known_text(
    fragments: DataFrame, files: DataFrame, rewritten: Collection[int], ledger: Ledger
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments to parse, and the listings whose text matches the ledger with their positions updated."""
    keyed_df = assign_record_keys(fragments)
    is_rewritten = F.col("batch_no").isin(list(rewritten))
    agg_exprs = named(
        records="count(*)", record_no="max(record_no)", text_hash=_TEXT_HASH
    )
    current_df = (
        keyed_df.filter(is_rewritten)
        .filter("record_no >= 0")
        .groupBy(*LISTING_KEY)
        .agg(*agg_exprs)
    )
    entries = (
        ledger.read(LISTINGS)
        .drop("record_no", "renumbers")
        .join(files, FILE_KEY, "left_semi")
    )
    previous_df = latest_per_key(entries, LISTING_KEY, "run_no").withColumnRenamed(
        "text_hash", "known_text"
    )
    joined_df = materialize(current_df.join(previous_df, LISTING_KEY, "left"))
    changed_keys = materialize(
        joined_df.filter("(text_hash = known_text) IS NOT TRUE").select(*LISTING_KEY)
    )

    # Record numbering depends on the partial fragments, so always keep them.
    can_skip = is_rewritten & F.col("whole")
    to_parse_df = union_all(
        [
            keyed_df.filter(~can_skip),
            semi_join_null_safe(keyed_df.filter(can_skip), changed_keys, LISTING_KEY),
        ]
    )
    return to_parse_df.select(*fragments.columns), joined_df.filter(
        "text_hash = known_text"
    )


def _row_hash(table: Table) -> str:
    return f"xxhash64('{table.name}', {listed(table.columns)}) AS row_hash"
