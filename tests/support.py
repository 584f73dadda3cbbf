"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from shelfmark.model import (
    CATALOG_TABLES,
    DUMP_LINES,
    PARTNER_REVIEWS,
    STAGED_TABLES,
    Table,
)
from shelfmark.sources.scratch import CHECKPOINT_SETTING

ALL_TABLES = (*CATALOG_TABLES, *STAGED_TABLES, DUMP_LINES, PARTNER_REVIEWS)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

ALL_SCENARIOS = ("sample", "awkward", "strained", "empty")


@dataclass(frozen=True)
class Result:
    """A query's collected rows, its input and output directories, and the plan of each table it wrote."""

    name: str
    frame: DataFrame
    rows: list[Row]
    data_dir: str
    output_dir: str
    scratch_folders: list[str]
    written_plans: list[str]

    def input(self, table: Table) -> list[SimpleNamespace]:
        return read_rows(self.data_dir, table)


def parametrize_queries(*names: str, on: Sequence[str] = ALL_SCENARIOS):
    """Parametrize a test by query and scenario, passing each query result as the ``result`` fixture."""
    cases = [(name, scenario) for name in names for scenario in on]
    return pytest.mark.parametrize("result", cases, indirect=True, ids="-".join)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After ``collect()``, this is the final executed plan."""
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def with_scratch_folder(spark: SparkSession, scratch_dir: Path) -> SparkSession:
    """Return a cloned session that writes intermediate tables to ``scratch_dir``."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(CHECKPOINT_SETTING, str(scratch_dir))
    return session


def count_input_rows(spark: SparkSession, job_groups: Iterable[str]) -> int:
    """Return the number of rows read from files by the given job groups."""
    return sum(stage.inputRecords() for stage in _stages(spark, job_groups))


def count_shuffled_rows(spark: SparkSession, job_groups: Iterable[str]) -> int:
    """Return the number of shuffle records written by the given job groups."""
    return sum(stage.shuffleWriteRecords() for stage in _stages(spark, job_groups))


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> SimpleNamespace:
    """Run ``action`` and return its ``result`` with its shuffle write metrics, ``rows`` and ``bytes``."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in _stages(spark, [job_group])
    ]
    return SimpleNamespace(
        result=result,
        rows=sum(rows for rows, _ in metrics),
        bytes=sum(size for _, size in metrics),
    )


def _stages(spark: SparkSession, job_groups: Iterable[str]) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id)
        for group in job_groups
        for job_id in tracker.getJobIdsForGroup(group)
    ]
    stages = {}
    for job in jobs:
        # In a long session the status store evicts skipped stages first, regardless of age. They ran no tasks.
        # A stage skipped by several concurrent jobs counts as skipped only for the first job to finish.
        num_skipped = (
            len(job.stageIds) - status_store.job(job.jobId).numCompletedStages()
        )
        for stage_id in job.stageIds:
            try:
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
            except Py4JJavaError as error:
                num_skipped -= 1
                if num_skipped < 0 or "No stage with id" not in str(error):
                    raise
    return list(stages.values())


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of ``table`` from tuples in column order."""
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, table: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, using a table definition or a DDL string as the schema."""
    return spark.createDataFrame(
        arrow_table(Table("rows", table) if isinstance(table, str) else table, rows)
    )


def write_rows(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write all tables to ``data_dir`` and return its path. Tables not in ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[SimpleNamespace]:
    """Read a table from ``data_dir`` as plain Python objects."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()
    ]


def read_committed_rows(store_dir: str, table: Table) -> list[tuple]:
    """Read ``table`` from the files in the store's latest manifest and apply its patches, without using Spark."""
    manifest = json.loads(
        max(Path(store_dir, "versions").glob("[0-9]*.json")).read_text()
    )
    base_rows, patches_by_key = [], {}
    for segment in manifest["segments"].get(table.name, []):
        files = Path(store_dir, segment["path"]).glob("part-*")
        for row in (
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ):
            key = tuple(row[column] for column in table.key)
            if segment["is_patch"]:
                patches_by_key[key] = tuple(row.values())
            else:
                base_rows.append((key, tuple(row.values())))
    return [row for key, row in base_rows if key not in patches_by_key] + list(
        patches_by_key.values()
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    columns: Sequence[str], rows: Iterable[Sequence], sql: str, data_dir: str
) -> None:
    expected_columns, expected = run_sql(sql, data_dir)
    assert list(columns) == expected_columns
    assert_same_rows(rows, expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = Counter(map(plain, actual)), Counter(map(plain, expected))
    extra, missing = (
        sorted(rows.elements(), key=_approximate_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    if len(extra) == len(missing):
        mismatches = [pair for pair in zip(extra, missing) if not _close(*pair)]
        assert (
            not mismatches
        ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:3]}"
    else:
        raise AssertionError(
            f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
        )


def plain(value):
    """Normalize a Spark, DuckDB or Python value to a common hashable form."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _approximate_sort_key(row: tuple) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        non_floats + [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
