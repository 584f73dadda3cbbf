"""Crash recovery check: inject a failure partway through a batch, then resume the load from disk.

Run this against a new storage backend before using it for a catalog.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import Table
from shelfmark.plans.ledger import get_processed_batch_versions
from shelfmark.plans.load import load_dump
from shelfmark.sources.store import TableStore


class LoadInterrupted(RuntimeError):
    """Raised by ``InterruptedStore`` to simulate a crash."""


class InterruptedStore(TableStore):
    """A store that processes ``survived_batches`` batches, then fails halfway through writing the next."""

    def __init__(self, spark: SparkSession, folder: str, survived_batches: int) -> None:
        super().__init__(spark, folder)
        self._survived_batches = survived_batches

    def write_parts(
        self, rows_by_table: Mapping[Table, DataFrame], parts: Sequence[str]
    ) -> dict[Table, dict]:
        if len(get_processed_batch_versions(self)) >= self._survived_batches:
            writes = list(rows_by_table.items())
            super().write_parts(dict(writes[: (len(writes) + 1) // 2]), parts)
            raise LoadInterrupted(f"stopped after {self._survived_batches} batches")
        return super().write_parts(rows_by_table, parts)


def simulate_restart(
    spark: SparkSession, dump_path: str, catalog_dir: str, survived_batches: int = 2
) -> TableStore:
    """Load a dump in three runs: an interrupted run, a resumed run and a no-op rerun that verifies idempotency."""
    with suppress(LoadInterrupted):
        failing_store = InterruptedStore(spark, catalog_dir, survived_batches)
        load_dump(dump_path, failing_store, batches_per_pass=max(survived_batches, 1))
    store = TableStore(spark, catalog_dir)
    load_dump(dump_path, store)
    recovered_version = store.current()
    load_dump(dump_path, store)
    if store.current() != recovered_version:
        raise RuntimeError(f"a run with nothing left to load changed {catalog_dir}")
    return store
