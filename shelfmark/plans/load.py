"""Incrementally load batches into a versioned catalog, committing each batch atomically.

Every batch attempt ends in exactly one commit: either its rows in all seven tables and in the
ledger, or its rejection reasons. A rerun therefore relies only on persisted state:

- If the input is unchanged, the run is a no-op and reports the batches that remain rejected.
- Files that were never loaded, including late and corrected ones, are applied to the current catalog.
- If a loaded dump file has grown, shrunk or been edited, the run is a *replay*: it is equivalent to
  reloading the whole dump in order, but skips the rows already loaded from each file.
  Nothing is deleted, so an edited review or node is rejected as a duplicate key.

Batch numbers are scoped to a *source*, which defaults to the input path. Only a few
statistics per batch are collected to the Spark driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, create_literal_df, named, union_all
from shelfmark.model import CATALOG_TABLES, PRODUCTS, STAGED_TABLES, Catalog, Table
from shelfmark.operators.constraints import key_violations
from shelfmark.plans import listings
from shelfmark.plans.batch import (
    IncomingRows,
    find_referenced_products,
    compute_rows_to_write,
    apply_batch,
)
from shelfmark.plans.ledger import (
    FILE_KEY,
    LISTINGS,
    LOADED_FILES,
    LOADED_RECORDS,
    LOADED_ROWS,
    ChangedFiles,
    Ledger,
    get_processed_batch_versions,
)
from shelfmark.plans.validation import (
    DumpViolationCandidates,
    StagedViolationCandidates,
)
from shelfmark.sources.dump_files import (
    list_dump_files,
    create_parsing_session,
    read_dump,
)
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import materialize, save, tidy
from shelfmark.sources.store import Segment, TableStore, Version
from shelfmark.sources.tables import read_catalog_version, create_catalog, read_tables

log = logging.getLogger(__name__)

# Each pass validates and writes its batches together, then commits them individually.
BATCHES_PER_PASS = 16

COMMIT_METADATA_COLUMNS = {
    "source": "string",
    "batch_no": "int",
    "accepted": "boolean",
    "run_no": "int",
    "record_count": "bigint",
}


@dataclass(frozen=True)
class LoadReport:
    """Commits of batches attempted in this run (``tried``) and of those still rejected from any run (``refused``)."""

    tried: list[Version] = field(default_factory=list)
    refused: list[Version] = field(default_factory=list)


@tidy
def load_dump(
    dump_path: str,
    store: TableStore,
    source: str | None = None,
    retry: bool = False,
    batches_per_pass: int = BATCHES_PER_PASS,
    reread: bool = False,
) -> LoadReport:
    """Incrementally load a text dump. With ``retry``, rejected batches are retried even if unchanged.

    With ``reread``, every file is compared by content, which also detects edits that preserve size and mtime.
    """
    run = _DumpLoadRun(store, source or str(HadoopPath(store.spark, dump_path)), retry)
    return run.load(dump_path, batches_per_pass, reread)


@tidy
def load_staged(
    staged_dir: str,
    store: TableStore,
    source: str | None = None,
    retry: bool = False,
    batches_per_pass: int = BATCHES_PER_PASS,
) -> LoadReport:
    """Load new rows from the four staged tables in ``staged_dir``, regardless of which files they arrive in or move to."""
    return _StagedLoadRun(
        store, source or str(HadoopPath(store.spark, staged_dir)), retry
    ).load(staged_dir, batches_per_pass)


def load_batch(catalog: Catalog, parsed_df: DataFrame) -> tuple[Catalog, DataFrame]:
    """Dry-run ``parsed_df`` as a single batch and return the resulting catalog and any violations."""
    batch_df = parsed_df.selectExpr("* EXCEPT (batch_no)", "0 AS batch_no")
    lookup_products = partial(catalog.products.join, on="asin", how="left_semi")
    pruned_catalog = replace(
        catalog,
        products=find_referenced_products(
            IncomingRows.from_dump(batch_df), catalog.products, lookup_products
        ),
    )
    violations_df = DumpViolationCandidates(pruned_catalog, batch_df).violations(
        refused=[0], accepted=[]
    )
    return apply_batch(catalog, IncomingRows.from_dump(parsed_df)), violations_df.drop(
        "batch_no"
    )


def get_table_row_counts(version: Version) -> dict[str, int]:
    """Return each catalog table's row count from segment metadata. Patches written by a load add no rows."""
    return {
        table.name: sum(
            segment.row_count
            for segment in version.segments[table.name]
            if not segment.is_patch
        )
        for table in CATALOG_TABLES
    }


def load_ledger(store: TableStore) -> DataFrame:
    """Return one row per batch attempt and catalog table, with the commit metadata and resulting ``row_count``."""
    entries = [
        {
            **{name: version.note[name] for name in COMMIT_METADATA_COLUMNS},
            "table_name": name,
            "row_count": row_count,
        }
        for version in get_processed_batch_versions(store)
        for name, row_count in get_table_row_counts(version).items()
    ]
    metadata_schema = listed(
        f"{name} {sql_type}" for name, sql_type in COMMIT_METADATA_COLUMNS.items()
    )
    return create_literal_df(
        store.spark, entries, f"{metadata_schema}, table_name string, row_count bigint"
    )


def read_rejection_reasons(
    rejected_versions: Iterable[Version], store: TableStore, violations_table: Table
) -> DataFrame:
    """Return the rows that the given commits appended to ``violations_table``."""
    attempt_keys = [
        "{source}/{run_no}/{batch_no}".format(**version.note)
        for version in rejected_versions
    ]
    attempt_filter = F.concat_ws("/", "source", "run_no", "batch_no").isin(attempt_keys)
    return store.read(violations_table).filter(attempt_filter).drop("source", "run_no")


def _filter_by_batches(rows: DataFrame, batches: Iterable[int]) -> DataFrame:
    return rows.filter(F.col("batch_no").isin(list(batches)))


class _LoadRun:
    """Base class for a single incremental load of a source."""

    _owners_listed = False

    def __init__(self, store: TableStore, source: str, retry: bool) -> None:
        self._store, self._retry = store, retry
        self._version = create_catalog(store)
        self._ledger = Ledger(store, self._version, source)
        # Loads never introduce duplicate product IDs, so an earlier check stays valid until another writer commits.
        self._ids_unique = self._version.note.get(
            "ids_unique", not self._version.filled_segments(PRODUCTS)
        )
        self._figures: dict[int, dict[str, Any]] = defaultdict(
            lambda: {"record_count": 0}
        )
        self._report = LoadReport()

    def _standing(self, metadata_key: str, values_by_batch: dict[int, int]) -> set[int]:
        """Record each batch's ``stamp`` or ``fingerprint`` and return the unchanged rejected batches to skip."""
        for batch_no, value in values_by_batch.items():
            self._figures[batch_no][metadata_key] = value
        return (
            set()
            if self._retry
            else self._ledger.refused_with(metadata_key, values_by_batch)
        )

    def _finish(self, still_rejected: Iterable[int]) -> LoadReport:
        self._report.refused.extend(
            self._ledger.refusals[batch_no] for batch_no in sorted(still_rejected)
        )
        return self._report

    def _catalog_around(
        self, incoming: IncomingRows, *extra_id_dfs: DataFrame
    ) -> Catalog:
        """Return the catalog with products pruned to those ``incoming`` can affect or with an ID in ``extra_id_dfs``."""
        self._version = version = self._store.fold_patches(self._version, PRODUCTS)
        catalog = read_catalog_version(self._store, version)
        if not version.filled_segments(PRODUCTS):
            return catalog
        unpatched_df = self._store.read_unpatched(PRODUCTS, version)
        lookup_products = partial(self._store.read, PRODUCTS, version)
        products_df = find_referenced_products(
            incoming,
            unpatched_df,
            lookup_products,
            *extra_id_dfs,
            owners_listed=self._owners_listed,
        )
        return replace(catalog, products=products_df)

    def _outcome(
        self,
        candidates: DumpViolationCandidates | StagedViolationCandidates,
        batches: Collection[int],
        accepted: Sequence[int],
    ) -> dict[Table, DataFrame]:
        """Return the catalog rows for accepted batches and the rejection reasons for the rest."""
        table_dfs = (
            compute_rows_to_write(
                candidates.catalog, candidates.incoming.only(accepted)
            )
            if accepted
            else {}
        )
        if rejected := sorted(set(batches) - set(accepted)):
            table, reasons_df = candidates.reasons(rejected, accepted)
            table_dfs[table] = reasons_df
        return table_dfs

    def _write(
        self, rows: Mapping[Table, DataFrame], batches: Iterable[int]
    ) -> dict[int, dict[Table, list[Segment]]]:
        """Write and return each batch's uncommitted segments. Product updates go to a separate patch segment."""
        segments: dict[int, dict[Table, list[Segment]]] = {
            batch_no: defaultdict(list) for batch_no in sorted(batches)
        }
        partitions = {
            f"{batch_no}-{kind}": (batch_no, kind == "patch")
            for batch_no in segments
            for kind in ("new", "patch")
        }
        kind_exprs = defaultdict(
            lambda: "'new'", {PRODUCTS: "if(overwrites, 'patch', 'new')"}
        )
        run_columns = {
            "source": F.lit(self._ledger.source),
            "run_no": F.lit(self._ledger.next_run_no),
        }
        partitioned_dfs = {
            table: df.withColumns(
                {
                    **run_columns,
                    "part": F.expr(f"batch_no || '-' || {kind_exprs[table]}"),
                }
            )
            for table, df in rows.items()
        }
        for table, written_segments in self._store.write_parts(
            partitioned_dfs, list(partitions)
        ).items():
            for partition, segment in written_segments.items():
                batch_no, is_patch = partitions[partition]
                segments[batch_no][table].append(
                    Segment(segment.path, segment.row_count, is_patch)
                )
        return segments

    def _publish(
        self,
        batch_no: int,
        accepted: bool,
        segments: Mapping[Table, list[Segment]],
        **metadata: Any,
    ) -> None:
        self._version = self._store.publish(
            self._version,
            segments,
            source=self._ledger.source,
            run_no=self._ledger.next_run_no,
            batch_no=batch_no,
            accepted=accepted,
            ids_unique=self._ids_unique,
            **self._figures[batch_no],
            **metadata,
        )
        self._report.tried.append(self._version)
        if not accepted:
            self._report.refused.append(self._version)
        log.info("batch %d %s", batch_no, "accepted" if accepted else "refused")


class _DumpLoadRun(_LoadRun):
    """Load a dump's changed listings. By default, only files with a new size or mtime are read."""

    _owners_listed = True
    _files: ChangedFiles
    _parsed: DataFrame
    _differing: DataFrame

    def load(self, dump_path: str, batches_per_pass: int, reread: bool) -> LoadReport:
        spark, ledger = self._store.spark, self._ledger
        # If only a reread detected a rejected edit, file stamps cannot show whether it has since been corrected.
        reread = reread or any(
            ledger.refusals[batch_no].note.get("reread")
            for batch_no in ledger.suspended
        )
        self._files = files = ledger.changed_files(
            list_dump_files(spark, dump_path), trust_stamps=not reread
        )
        still_rejected = set() if reread else self._standing("stamp", files.stamps)
        for batch_no in files.stamps if reread else ():
            self._figures[batch_no]["reread"] = True
        # A replay also retries rejected batches, so read their files whenever a replay is possible.
        may_replay = ledger.unfinished or bool(
            (files.rewritten | ledger.suspended) - still_rejected
        )
        files_to_read_df = files.of(
            list(files.stamps if may_replay else files.stamps.keys() - still_rejected)
        )
        if not may_replay and files.stamps.keys() <= still_rejected:
            return self._finish(still_rejected)

        # Parse new text once. Each pass then reads only its own partitions of the parsed rows.
        is_rerun = ledger.loaded or still_rejected
        fragments = read_dump(
            create_parsing_session(files_to_read_df),
            dump_path,
            files=files_to_read_df if is_rerun else None,
        )
        self._parsed, self._differing = listings.parse_changes(
            fragments, files_to_read_df, files.rewritten, ledger
        )
        agg_exprs = named(
            records="coalesce(sum(records), 0)",
            fingerprint="bit_xor(xxhash64(file_name, asin, hash, record_no))",
            edited="bool_or(was_loaded)",
        )
        change_stats = (
            self._differing.filter("changed")
            .groupBy("batch_no")
            .agg(*agg_exprs)
            .collect()
        )
        for batch in change_stats:
            self._figures[batch.batch_no]["record_count"] = batch.records
        still_rejected |= self._standing(
            "fingerprint", {batch.batch_no: batch.fingerprint for batch in change_stats}
        )

        pending = {batch.batch_no for batch in change_stats}
        if (
            ledger.unfinished
            or (
                {batch.batch_no for batch in change_stats if batch.edited}
                | ledger.suspended
            )
            - still_rejected
        ):
            replay_batches = ledger.loaded | {
                batch_no for batch_no in pending if batch_no < max(ledger.loaded)
            }
            self._replay(replay_batches, pending & replay_batches)
            pending, still_rejected = pending - replay_batches, set()
        for batches in batched(sorted(pending - still_rejected), batches_per_pass):
            self._add(batches)
        return self._finish(still_rejected)

    @tidy
    def _add(self, batches: Sequence[int]) -> None:
        """Accept or reject each batch's new files, validating against the catalog state after the preceding batches."""
        records_df = _filter_by_batches(self._parsed, batches)
        if not self._ledger.loaded.isdisjoint(batches):
            records_df = records_df.join(
                self._files.rows.filter("loaded_in IS NULL"), FILE_KEY, "left_semi"
            )
        candidates = DumpViolationCandidates(
            self._catalog_around(IncomingRows.from_dump(records_df)), records_df
        )
        accepted = candidates.acceptable(batches)
        table_dfs = self._outcome(candidates, batches, accepted) | self._entries(
            candidates, accepted
        )
        if accepted:
            table_dfs[LOADED_RECORDS] = listings.compute_record_hashes(
                _filter_by_batches(records_df, accepted)
            )
        for batch_no, segments in self._write(table_dfs, batches).items():
            self._publish(batch_no, batch_no in accepted, segments)

    @tidy
    def _replay(self, batches: set[int], changed_batches: set[int]) -> None:
        """Reconcile the catalog with all files in ``batches``, writing only the changes caused by ``changed_batches``."""
        ledger = self._ledger
        replay = listings.Replay(self._parsed, self._differing, batches, self._ledger)

        def validate_replay(
            full_batches: set[int],
        ) -> tuple[DumpViolationCandidates, set[int], list[int]]:
            products_df = replay.product_rows(full_batches)
            build_incoming = partial(replay.incoming, products=products_df)
            replay_candidates = DumpViolationCandidates(
                self._catalog_around(build_incoming(replay.records)),
                replay.records,
                build_incoming,
            )
            affected_batches = (
                changed_batches
                | ledger.suspended
                | {n for (n,) in products_df.select("batch_no").distinct().collect()}
            )
            return (
                replay_candidates,
                affected_batches,
                replay_candidates.acceptable(affected_batches),
            )

        candidates, attempted, accepted = validate_replay(
            ledger.loaded if ledger.unfinished else set()
        )
        # Rejecting or re-accepting a loaded batch changes which record is the latest for any product it lists.
        status_changed = {
            n
            for n in attempted & ledger.loaded
            if (n in accepted) == (n in ledger.suspended)
        }
        if status_changed and not ledger.unfinished:
            candidates, attempted, accepted = validate_replay(status_changed)

        table_dfs = self._outcome(candidates, attempted, accepted) | self._entries(
            candidates, accepted
        )
        if accepted:
            table_dfs[PRODUCTS] = listings.drop_noop_writes(table_dfs[PRODUCTS])
            table_dfs[LOADED_ROWS] = listings.row_hashes(
                candidates.incoming.only(accepted)
            )
        written_batches = [
            (n, segments)
            for n, segments in self._write(table_dfs, attempted).items()
            if segments or n in status_changed
        ]
        # If an unfinished replay has nothing left to write, an empty commit marks it complete.
        commits = written_batches or [(batch_no, {}) for batch_no in accepted[-1:]]
        for commit_no, (batch_no, segments) in enumerate(commits, 1):
            self._publish(
                batch_no,
                batch_no in accepted,
                segments,
                to_replay=len(commits) - commit_no,
            )

    def _entries(
        self, candidates: DumpViolationCandidates, accepted: Sequence[int]
    ) -> dict[Table, DataFrame]:
        """Return the ledger entries for the accepted batches, excluding row hashes."""
        if not accepted:
            return {}
        return {
            LOADED_FILES: self._files.of(accepted),
            LISTINGS: listings.flag_id_changes(
                _filter_by_batches(self._differing, accepted),
                candidates.catalog.products,
            ),
        }


class _StagedLoadRun(_LoadRun):
    """Load staged tables, using a hash of each file's rows as its stamp.

    A row in a changed file is new unless it was previously loaded from one of the changed files.
    """

    def load(self, staged_dir: str, batches_per_pass: int) -> LoadReport:
        staged_dfs = list(
            map(
                self._hashed,
                read_tables(self._store.spark, staged_dir, *STAGED_TABLES, verify=True),
            )
        )
        hashes_df = union_all(
            df.select(*FILE_KEY, "asin", "row_hash") for df in staged_dfs
        )
        content_hash_sql = "xxhash64(sum(CAST(row_hash AS decimal(20))))"
        files = self._ledger.changed_files(
            hashes_df.groupBy(*FILE_KEY).agg(*named(stamp=content_hash_sql))
        )
        still_rejected = self._standing("stamp", files.stamps)
        if files.stamps.keys() <= still_rejected:
            return self._finish(still_rejected)

        if self._ledger.loaded:
            files_to_read_df = files.of(list(files.stamps.keys() - still_rejected))
            previous_loads_df = files_to_read_df.selectExpr(
                *FILE_KEY, "loaded_in AS run_no"
            )
            loaded_hashes_df = materialize(
                self._ledger.read(LOADED_ROWS).join(
                    previous_loads_df, previous_loads_df.columns, "left_semi"
                )
            )
            hashes_df, *staged_dfs = (
                df.join(files_to_read_df, FILE_KEY, "left_semi")
                for df in (hashes_df, *staged_dfs)
            )
            staged_dfs = [
                materialize(
                    df.join(
                        loaded_hashes_df, ["batch_no", "asin", "row_hash"], "left_anti"
                    )
                )
                for df in staged_dfs
            ]
        new_rows_by_batch = union_all(
            df.select("batch_no", "row_hash") for df in staged_dfs
        ).groupBy("batch_no")
        change_stats = new_rows_by_batch.agg(
            *named(records="count(*)", fingerprint=content_hash_sql)
        ).collect()
        for batch in change_stats:
            self._figures[batch.batch_no]["record_count"] = batch.records
        still_rejected |= self._standing(
            "fingerprint", {batch.batch_no: batch.fingerprint for batch in change_stats}
        )

        for batches in batched(
            sorted({batch.batch_no for batch in change_stats} - still_rejected),
            batches_per_pass,
        ):
            self._add(
                batches,
                IncomingRows.from_staged(*staged_dfs).only(batches),
                files,
                hashes_df,
            )
        return self._finish(still_rejected)

    @tidy
    def _add(
        self,
        batches: Sequence[int],
        incoming: IncomingRows,
        files: ChangedFiles,
        hashes_df: DataFrame,
    ) -> None:
        """Accept or reject each batch's new rows, validating against the catalog state after the preceding batches."""
        candidates = StagedViolationCandidates(
            self._catalog_around(incoming, *self._shared_ids()), incoming
        )
        accepted = candidates.acceptable(batches)
        table_dfs = self._outcome(candidates, batches, accepted)
        if accepted:
            table_dfs |= {
                LOADED_FILES: files.of(accepted),
                LOADED_ROWS: _filter_by_batches(hashes_df, accepted),
            }
        for batch_no, segments in self._write(table_dfs, batches).items():
            self._publish(batch_no, batch_no in accepted, segments)

    def _shared_ids(self) -> list[DataFrame]:
        """Return any duplicate IDs among stored products. Skip the full aggregation once IDs are known to be unique."""
        if self._ids_unique:
            return []
        duplicates = save(
            key_violations(self._store.read(PRODUCTS, self._version), ["product_id"]),
            count="count(*)",
        )
        self._ids_unique = not duplicates.totals["count"]
        return [duplicates.rows.select("product_id")]

    @staticmethod
    def _hashed(rows: DataFrame) -> DataFrame:
        hash_inputs = listed(f"{column}, {column} IS NULL" for column in rows.columns)
        return rows.selectExpr(
            "*",
            "_metadata.file_path AS file_name",
            f"xxhash64({hash_inputs}) AS row_hash",
        )
