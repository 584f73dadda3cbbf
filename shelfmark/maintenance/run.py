"""Read the input tables of a merge and commit its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.maintenance.merges import MergeResult
from shelfmark.model import CATALOG_TABLES, Table
from shelfmark.operators.merge import append
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import create_scratch_folder
from shelfmark.sources.store import Changes, TableStore
from shelfmark.sources.tables import read_table


class MergeRun:
    """A single merge, either in place within a store or from a data folder into a separate store."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        staged_dir: str | None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._staged_dir = staged_dir or data_dir
        self._store = TableStore(
            spark, output_dir or create_scratch_folder(spark, "merge")
        )
        # Capture the base version before any reads, so a concurrent write makes the commit fail.
        self._base = self._store.current()
        self._in_place = str(HadoopPath(spark, data_dir)) == str(
            HadoopPath(spark, self._store.folder)
        )
        if self._in_place and not self._base.number:
            raise ValueError(
                f"{data_dir} is not a versioned catalog; publish it as one first"
            )
        self._inputs: dict[Table, DataFrame] = {}

    def read(self, *tables: Table) -> list[DataFrame]:
        for table in tables:
            folder = self._data_dir if table in CATALOG_TABLES else self._staged_dir
            self._inputs.setdefault(table, read_table(self._spark, folder, table))
        return [self._inputs[table] for table in tables]

    def commit(self, result: MergeResult) -> DataFrame:
        """Atomically commit the merged tables and rejected rows, and return the merge report."""
        changes = result.changes
        if not self._in_place:
            full_tables = {
                table: (
                    append(self._inputs[table], new_rows)
                    if table in CATALOG_TABLES
                    else new_rows
                )
                for table, new_rows in changes.append.items()
            }
            changes = Changes(replace={**changes.replace, **full_tables})
        self._store.commit(self._base, changes)
        return result.report
