"""Atomic commits across multiple Parquet tables.

Parquet has no transactions, so the store treats files as immutable. Each write goes to a new folder
(a *segment*), and a small JSON manifest lists the segments that make up each version::

    versions/00000003.json
    tables/reviews/<segment>/part-*.parquet

The manifest is written last. A job that fails before then leaves only orphaned folders that readers
ignore, and each reader keeps a consistent snapshot while newer versions are committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import listed, union_all
from shelfmark.model import Table
from shelfmark.operators.merge import upsert
from shelfmark.session import run_concurrently
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import write_parquet

# An upsert writes only the changed rows, as a patch. At this many patches, the newer ones are compacted into one.
MAX_PATCHES = 16


@dataclass(frozen=True)
class Segment:
    """An immutable folder of Parquet files. Rows in a patch segment replace earlier rows with the same key."""

    path: str
    row_count: int
    is_patch: bool = False


@dataclass(frozen=True)
class Version:
    """A snapshot of every table's segments, with the writer's commit metadata in ``note``."""

    number: int = 0
    segments: Mapping[str, list[Segment]] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)

    def filled_segments(self, table: Table) -> list[Segment]:
        return [
            segment
            for segment in self.segments.get(table.name, [])
            if segment.row_count
        ]


@dataclass(frozen=True)
class Changes:
    """The per-table changes in a single commit.

    ``append`` holds rows with new keys, ``upsert`` holds one row per new or changed key, and
    ``replace`` holds rows that overwrite the entire table.
    """

    append: Mapping[Table, DataFrame] = field(default_factory=dict)
    upsert: Mapping[Table, DataFrame] = field(default_factory=dict)
    replace: Mapping[Table, DataFrame] = field(default_factory=dict)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    nulls = listed(f"CAST(NULL AS {sql_type})" for sql_type in table.types.values())
    return spark.sql(
        f"SELECT * FROM VALUES ({nulls}) AS empty({listed(table.columns)}) WHERE false"
    )


def require_columns(rows: DataFrame, table: Table) -> None:
    """Raise ``ValueError`` unless ``rows`` has every column of ``table`` with its declared type."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in table.types.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise ValueError(f"table {table.name}: {'; '.join(mismatches)}")


class TableStore:
    """A folder of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._manifests = HadoopPath(spark, f"{folder}/versions")
        self._newest = Version()

    def current(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        # A long-running stream creates many versions, so list them only when the cached version may be stale.
        if not self._newest.number or self._manifest(self._newest.number + 1).exists():
            manifest_names = self._manifests.names()
            self._newest = (
                self._read_manifest(manifest_names[-1]) if manifest_names else Version()
            )
        return self._newest

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._read_manifest(name) for name in self._manifests.names()]

    def path_of(self, segment: Segment) -> str:
        return f"{self.folder}/{segment.path}"

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List segment folders not referenced by the latest ``kept_versions``, including those from failed commits.

        The store never deletes anything. These folders are safe to delete when no writer is running
        and no reader is using an older version.
        """
        if kept_versions < 1:
            raise ValueError("the newest version must be kept")
        retained = map(self._read_manifest, self._manifests.names()[-kept_versions:])
        paths = (
            segment.path
            for version in retained
            for segments in version.segments.values()
            for segment in segments
        )
        referenced_paths = {path.partition("/part=")[0] for path in paths}
        tables_dir = HadoopPath(self.spark, f"{self.folder}/tables")
        all_paths = (
            f"tables/{table}/{name}"
            for table in tables_dir.names()
            for name in (tables_dir / table).names()
        )
        return [
            f"{self.folder}/{path}"
            for path in all_paths
            if path not in referenced_paths
        ]

    def read(
        self,
        table: Table,
        version: Version | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read ``table`` as of ``version``, which defaults to the latest.

        If ``keys`` is given, filter to the matching rows before applying patches.
        """
        return self._combine(
            table, (version or self.current()).filled_segments(table), keys
        )

    def read_unpatched(self, table: Table, version: Version) -> DataFrame:
        """Scan all segments of ``table`` without merging patches, so superseded rows are included."""
        return self._scan(table, version.filled_segments(table))

    def create(self, initial_rows: Mapping[Table, DataFrame]) -> Version:
        """Create the given tables if they do not exist. Existing tables are unchanged."""
        version = self.current()
        missing_tables = {
            table: rows
            for table, rows in initial_rows.items()
            if table.name not in version.segments
        }
        return (
            self.commit(version, Changes(replace=missing_tables))
            if missing_tables
            else version
        )

    def commit(self, base: Version, changes: Changes, **metadata: Any) -> Version:
        """Apply ``changes`` to ``base`` and publish the result as the next version.

        Raises ``FileExistsError`` without publishing anything if another writer has committed since ``base``.
        """
        for table in changes.upsert:
            base = self.fold_patches(base, table)
        staged = self.write_segments(
            {**changes.replace, **changes.upsert, **changes.append}
        )
        truncated_base = replace(
            base,
            segments={**base.segments, **{table.name: [] for table in changes.replace}},
        )
        added = {
            table: [replace(segment, is_patch=table in changes.upsert)]
            for table, segment in staged.items()
        }
        return self.publish(truncated_base, added, **metadata)

    def publish(
        self, base: Version, added: Mapping[Table, Sequence[Segment]], **metadata: Any
    ) -> Version:
        """Publish staged segments as the next version after ``base``."""
        segments = dict(base.segments)
        for table, staged in added.items():
            first, *rest = [
                s for s in [*base.filled_segments(table), *staged] if s.row_count
            ] or staged[:1]
            segments[table.name] = [replace(first, is_patch=False), *rest]
        version = Version(base.number + 1, segments, metadata)
        self._manifest(version.number).write_once(json.dumps(asdict(version), indent=1))
        self._newest = version
        return version

    def write_segments(
        self, rows_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, Segment]:
        """Stage one new segment per table without publishing it."""
        staged = self._write(rows_by_table, [], row_count="count(*)")
        return {
            table: Segment(path, **counts) for table, (path, counts) in staged.items()
        }

    def write_parts(
        self, rows_by_table: Mapping[Table, DataFrame], parts: Sequence[str]
    ) -> dict[Table, dict]:
        """Stage a segment for each value of ``parts`` present in the ``part`` column, using one job per table."""
        staged = self._write(
            rows_by_table,
            ["part"],
            **{part: f"count_if(part = '{part}')" for part in parts},
        )
        return {
            table: {
                part: Segment(f"{path}/part={part}", count)
                for part, count in counts.items()
                if count
            }
            for table, (path, counts) in staged.items()
        }

    def fold_patches(self, base: Version, table: Table) -> Version:
        """Return ``base`` with ``table`` compacted to fewer than ``MAX_PATCHES`` patches, without publishing.

        Older segments are compacted only together with at least as many newer rows. Each row is therefore
        rewritten a logarithmic number of times, and a few changes do not trigger a rewrite of a large table.
        """
        segments = base.filled_segments(table)
        patches, data_segments = (
            [s for s in segments if s.is_patch == is_patch]
            for is_patch in (True, False)
        )
        if len(patches) < MAX_PATCHES:
            return base
        older = patches[: len(patches) // 2 - 1]
        to_compact = patches[len(patches) // 2 - 1 :]
        while older and (
            len(older) >= MAX_PATCHES // 2
            or older[-1].row_count <= _row_count(to_compact)
        ):
            to_compact.insert(0, older.pop())
        if not older and _row_count(data_segments) <= _row_count(to_compact):
            data_segments, to_compact = [], segments
        compacted = replace(
            self.write_segments({table: self._combine(table, to_compact)})[table],
            is_patch=bool(data_segments),
        )
        return replace(
            base,
            segments={**base.segments, table.name: [*data_segments, *older, compacted]},
        )

    def _write(
        self,
        rows_by_table: Mapping[Table, DataFrame],
        partition_by: list[str],
        **agg_exprs: str,
    ) -> dict:
        def write_table(table: Table) -> tuple[str, dict[str, Any]]:
            rows = rows_by_table[table].selectExpr(*table.columns, *partition_by)
            if table.key:
                # Sorting lets lookups by ASIN skip almost all Parquet pages.
                rows = rows.sortWithinPartitions(*partition_by, table.key[0])
            path = f"tables/{table.name}/{uuid.uuid4().hex}"
            return path, write_parquet(
                rows, f"{self.folder}/{path}", partition_by, **agg_exprs
            )

        for table, rows in rows_by_table.items():
            require_columns(rows, table)
        return dict(
            zip(rows_by_table, run_concurrently(self.spark, write_table, rows_by_table))
        )

    def _combine(
        self, table: Table, segments: list[Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        def scan(selected_segments: list[Segment]) -> DataFrame:
            df = self._scan(table, selected_segments)
            return (
                df
                if keys is None
                else df.join(keys, list(table.key), "left_semi").select(*table.columns)
            )

        rows = scan([s for s in segments if not s.is_patch])
        patches = [
            scan([segment]).selectExpr("*", f"{patch_no} AS patch_no")
            for patch_no, segment in enumerate(segments)
            if segment.is_patch
        ]
        if not patches:
            return rows
        return upsert(
            rows,
            union_all(patches),
            table.key,
            order="patch_no" if len(patches) > 1 else None,
        )

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(
            *map(self.path_of, segments)
        )

    def _manifest(self, version_number: int) -> HadoopPath:
        return self._manifests / f"{version_number:08d}.json"

    def _read_manifest(self, name: str) -> Version:
        manifest = json.loads((self._manifests / name).read_text())
        segments = {
            table: [Segment(**s) for s in entries]
            for table, entries in manifest["segments"].items()
        }
        return Version(manifest["number"], segments, manifest["note"])


def _row_count(segments: Sequence[Segment]) -> int:
    return sum(segment.row_count for segment in segments)
