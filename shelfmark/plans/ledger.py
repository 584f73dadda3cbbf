"""Load history for each source, stored in the catalog alongside the data.

The ledger consists of four append-only Parquet tables. A batch's entries are committed atomically
with its data, so a crash cannot leave the two inconsistent. Reruns join against the ledger to detect
changes. If a file or listing has multiple entries, the highest ``run_no`` takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.model import PRODUCTS, Table
from shelfmark.operators.merge import latest_per_key
from shelfmark.sources.scratch import materialize
from shelfmark.sources.store import TableStore, Version

FILE_KEY = ["batch_no", "file_name"]
_ENTRY_SCHEMA = "source string, run_no int, batch_no int, file_name string"

# One entry per file, with a stamp that changes when the file is modified. A null stamp marks a deleted file.
LOADED_FILES = Table("loaded_files", f"{_ENTRY_SCHEMA}, stamp bigint")
# One entry per record fragment in a new dump file, with a hash for each link, review, path and node.
LOADED_RECORDS = Table(
    "loaded_records", f"{_ENTRY_SCHEMA}, asin string, row_hashes array<bigint>"
)
# Individual row hashes, for staged rows and for rows added by editing a dump file.
LOADED_ROWS = Table("loaded_rows", f"{_ENTRY_SCHEMA}, asin string, row_hash bigint")
# The state of each product in each dump file; see ``shelfmark.plans.listings``.
LISTINGS = Table(
    "listings",
    f"{_ENTRY_SCHEMA}, {PRODUCTS.schema}, record_no bigint, hash bigint, text_hash bigint, renumbers boolean",
)


def get_processed_batch_versions(store: TableStore) -> list[Version]:
    """Return the versions that accepted or rejected a batch, oldest first."""
    return [version for version in store.history() if "batch_no" in version.note]


@dataclass(frozen=True)
class ChangedFiles:
    """Files that are new, or were deleted or modified since the run that last loaded them (``loaded_in``).

    ``stamps`` maps each batch to a combined hash of its changed files. ``rewritten`` holds the
    batches in which at least one of these files was previously loaded.
    """

    rows: DataFrame
    stamps: dict[int, int]
    rewritten: set[int]

    def of(self, batches: Sequence[int]) -> DataFrame:
        return self.rows.filter(F.col("batch_no").isin(list(batches)))


class Ledger:
    """The load history of one source as of ``version``.

    A batch is ``loaded`` once any attempt has been accepted. It is ``suspended`` while its latest attempt is
    a replay that rejected the entire batch. A replay is ``unfinished`` if it was interrupted between commits.
    """

    def __init__(self, store: TableStore, version: Version, source: str) -> None:
        self._store = store
        self._version = version
        self.source = source
        attempts = [
            attempt
            for attempt in get_processed_batch_versions(store)
            if attempt.note["source"] == source
        ]
        self.next_run_no = 1 + max(
            (attempt.note["run_no"] for attempt in attempts), default=0
        )
        self.loaded = {
            attempt.note["batch_no"] for attempt in attempts if attempt.note["accepted"]
        }
        last_attempts = {attempt.note["batch_no"]: attempt for attempt in attempts}
        self.refusals = {
            batch_no: attempt
            for batch_no, attempt in last_attempts.items()
            if not attempt.note["accepted"]
        }
        self.suspended = {
            batch_no
            for batch_no, attempt in self.refusals.items()
            if "to_replay" in attempt.note
        } & self.loaded
        self.unfinished = bool(attempts and attempts[-1].note.get("to_replay"))

    def read(self, table: Table) -> DataFrame:
        """Read all entries for this source from one of the four ledger tables."""
        return (
            self._store.read(table, self._version)
            .filter(F.col("source") == self.source)
            .drop("source")
        )

    def changed_files(
        self, current_files: DataFrame, trust_stamps: bool = True
    ) -> ChangedFiles:
        """Compare ``current_files`` (``batch_no``, ``file_name``, ``stamp``) with the previously loaded files.

        If ``trust_stamps`` is false, every file is treated as changed.
        """
        loaded_files = latest_per_key(self.read(LOADED_FILES), FILE_KEY, "run_no")
        loaded_files = loaded_files.selectExpr(
            *FILE_KEY, "run_no AS loaded_in", "stamp AS loaded_stamp"
        )
        is_changed = (
            "NOT stamp <=> loaded_stamp"
            if trust_stamps
            else "coalesce(stamp, loaded_stamp) IS NOT NULL"
        )
        changed_df = materialize(
            current_files.join(loaded_files, FILE_KEY, "full").filter(is_changed)
        )
        agg_exprs = named(
            stamp="bit_xor(xxhash64(file_name, stamp))",
            rewritten="count(loaded_in) > 0",
        )
        batches = changed_df.groupBy("batch_no").agg(*agg_exprs).collect()
        stamps = {batch.batch_no: batch.stamp for batch in batches}
        return ChangedFiles(
            changed_df, stamps, {batch.batch_no for batch in batches if batch.rewritten}
        )

    def refused_with(self, hash_field: str, current_hashes: dict[int, int]) -> set[int]:
        """Return the batches whose ``stamp`` or ``fingerprint`` is unchanged since they were last rejected."""
        rejected = self.refusals.keys() & (current_hashes.keys() | self.suspended)
        return {
            batch_no
            for batch_no in rejected
            if self.refusals[batch_no].note.get(hash_field)
            == current_hashes.get(batch_no)
        }
