"""Fixtures for Spark sessions, test data directories, and a thread pool that precomputes query results."""

from __future__ import annotations

import inspect
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from shelfmark.operators.skew import ROWS_PER_TASK_SETTING
from shelfmark.registry import all_queries
from shelfmark.session import build_session
from shelfmark.sources.fragments import FRAGMENT_BYTES_SETTING
from shelfmark.sources.scratch import CHECKPOINT_SETTING
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Result,
    physical_plan,
    sample_data_dir,
    with_scratch_folder,
    write_data_folder,
)

CONCURRENT_QUERIES = 4


def pytest_collection_modifyitems(items):
    """Schedule tests that run their own jobs first, while the pool precomputes results for the others."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "5000",
            "spark.ui.retainedStages": "10000",
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            # On a local disk, Hadoop spawns several subprocesses for each streaming checkpoint file.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with very low per-task limits, so small inputs exercise every large-data code path."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "9")
    session.conf.set(FRAGMENT_BYTES_SETTING, "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def scenarios(spark, strained, awkward_dir, tmp_path_factory):
    return {
        "sample": (spark, sample_data_dir("sf0.01")),
        "awkward": (spark, awkward_dir),
        "strained": (strained, awkward_dir),
        "empty": (spark, write_data_folder(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="session")
def written_plans():
    """Record the physical plan of every Parquet write, keyed by the writing session's scratch directory."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans[writer._spark.conf.get(CHECKPOINT_SETTING)].append(
            physical_plan(writer._df)
        )
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, scenarios, written_plans, tmp_path_factory):
    """Run the queries that the selected tests need concurrently, since small Spark jobs spend most time waiting."""
    output_root = tmp_path_factory.mktemp("outputs")
    scratch_root = tmp_path_factory.mktemp("scratch")
    queries = all_queries()

    def run_query(name: str, scenario: str) -> Result:
        base_session, data_dir = scenarios[scenario]
        output_dir = str(output_root / f"{name}-{scenario}")
        scratch_dir = scratch_root / f"{name}-{scenario}"
        session = with_scratch_folder(base_session, scratch_dir)
        writes_output = "output_dir" in inspect.signature(queries[name]).parameters
        df = queries[name](
            session, data_dir, **({"output_dir": output_dir} if writes_output else {})
        )
        leftover_paths = [f"file:{path}" for path in scratch_dir.glob("*")]
        return Result(
            name,
            df,
            df.collect(),
            data_dir,
            output_dir,
            leftover_paths,
            written_plans[str(scratch_dir)],
        )

    cases = (
        item.callspec.params.get("result")
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases) if case}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, pending_results) -> Result:
    """Return the result for the query and scenario selected by ``tests.support.parametrize_queries``."""
    return pending_results[request.param].result()
