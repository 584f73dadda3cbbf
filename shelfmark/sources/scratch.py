"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and tells
the optimizer its true size, so that later joins broadcast it only when it really is small.
A job that is marked ``tidy`` frees the tables it wrote, apart from those its result still reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfmark.functions.columns import named
from shelfmark.sources.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Temporary folders created by the innermost active ``tidy`` job.
_job_temp_folders: ContextVar[list[HadoopPath] | None] = ContextVar(
    "made_by_job", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path that is accessible to all executors.

    If no checkpoint directory is configured, only local mode may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch folder path, registered for cleanup with the active ``tidy`` job, if any."""
    path = create_scratch_folder(spark, prefix)
    if (temp_folders := _job_temp_folders.get()) is not None:
        temp_folders.append(HadoopPath(spark, path))
    return path


def tidy[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate ``job`` to delete its temporary folders when it returns or raises.

    If it returns a DataFrame, the folders that DataFrame reads are retained and registered with the calling job.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        temp_folders: list[HadoopPath] = []
        token = _job_temp_folders.set(temp_folders)
        result = None
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_temp_folders.reset(token)
            input_paths = (
                get_input_paths(result)
                if temp_folders and isinstance(result, DataFrame)
                else set()
            )
            for folder in temp_folders:
                if not any(f"{path}/".startswith(f"{folder}/") for path in input_paths):
                    folder.remove()
                elif (caller_folders := _job_temp_folders.get()) is not None:
                    caller_folders.append(folder)

    return wrapper


def get_input_paths(rows: DataFrame) -> set[str]:
    """Return the root paths of all file scans in the logical plan of ``rows``, including subqueries."""

    def to_list(scala_seq: Any) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = rows._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return {
        path.toString()
        for relation in file_relations
        for path in to_list(relation.location().rootPaths())
    }


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **agg_exprs: str
) -> dict[str, Any]:
    """Write ``rows`` to a new folder and return the named SQL aggregates observed during the write."""
    observation = Observation()
    if agg_exprs:
        rows = rows.observe(observation, *named(**agg_exprs))
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get if agg_exprs else {}


@dataclass(frozen=True)
class SavedTable:
    """An intermediate table written by ``save`` during this run."""

    rows: DataFrame
    totals: dict[str, Any]
    path: str

    def extended(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append ``rows`` and return the full table. ``self.rows`` does not include the appended rows."""
        if dict(rows.dtypes) != dict(self.rows.dtypes):
            raise ValueError(
                f"cannot add rows of {rows.dtypes} to a table of {self.rows.dtypes}"
            )
        rows.write.parquet(self.path, "append", list(partition_by) or None)
        return rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the table's files. Call this only when ``rows`` is no longer needed."""
        HadoopPath(self.rows.sparkSession, self.path).remove()


def save(
    rows: DataFrame, partition_by: Sequence[str] = (), **agg_exprs: str
) -> SavedTable:
    """Materialize ``rows`` as a temporary table, computing the named SQL aggregates in the same pass."""
    spark = rows.sparkSession
    path = create_temp_folder(spark, "table")
    metrics = write_parquet(rows, path, partition_by, **agg_exprs)
    return SavedTable(spark.read.schema(rows.schema).parquet(path), metrics, path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary table so it can be reused without recomputation."""
    return save(rows, partition_by).rows


def read_saved_tables(tables: Sequence[SavedTable]) -> DataFrame:
    """Read multiple saved tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.path for table in tables)
    )
