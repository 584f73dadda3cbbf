"""Chain streaming queries through intermediate files, and seed streaming state from existing rows.

A query in update mode can have only one aggregation. A job that needs more, such as one per review
and one per day, writes each stage's output to a folder that the next stage reads as a stream. Every
stage then keeps what it needs in Spark's state store and never has to rescan historical data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.model import Table
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import save, tidy
from shelfmark.sources.tables import file_stream_options, read_table_stream


@dataclass(frozen=True)
class StreamStage:
    """A stage that applies ``convert`` to each micro-batch of ``source`` and writes the resulting tables.

    Micro-batches from a stateful source are materialized once before ``convert`` runs. Each table's output
    is published atomically under the batch ID, so a micro-batch that Spark replays is not emitted twice.
    """

    folder: str
    source: DataFrame
    convert: Callable[[DataFrame], Mapping[Table, DataFrame]]
    output_mode: str = "update"
    stateful: bool = True
    watched: set[Table] = field(default_factory=set)

    def writer(self) -> DataStreamWriter:
        writer = self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            self.take_batch
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    @tidy
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = self.convert(
            materialize_micro_batch(batch_df, self.source.sparkSession)
            if self.stateful
            else batch_df
        )
        for table, output_df in outputs.items():
            _write_if_absent(
                output_df.select(*table.columns),
                self._outbox(table) / f"{batch_id:010d}",
            )

    def watch(self, table: Table) -> DataFrame:
        """Return an output table as a stream for the next stage."""
        self.watched.add(table)
        return read_table_stream(
            self.source.sparkSession, str(self._outbox(table)), table
        )

    def read(self, table: Table) -> DataFrame:
        """Read all rows written to an output table so far."""
        reader = self.source.sparkSession.read.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(str(self._outbox(table)))

    def passed_on(self) -> list[str]:
        """List the batch folders written for the next stage. Unwatched tables are final outputs and are excluded."""
        output_dirs = map(self._outbox, self.watched)
        return sorted(
            str(output_dir / name)
            for output_dir in output_dirs
            for name in output_dir.names()
        )

    def _outbox(self, table: Table) -> HadoopPath:
        output_dir = HadoopPath(self.source.sparkSession, f"{self.folder}/{table.name}")
        output_dir.make_folder()
        return output_dir


def seed(df: DataFrame, folder: str) -> DataFrame:
    """Return a stream that emits the rows of ``df`` once, from a snapshot written to ``folder`` on the first call."""
    _write_if_absent(df, HadoopPath(df.sparkSession, folder))
    return (
        df.sparkSession.readStream.schema(df.schema)
        .options(**file_stream_options(None))
        .parquet(folder)
    )


def get_or_create_snapshot(
    spark: SparkSession, build_df: Callable[[], DataFrame], folder: str, by: str
) -> DataFrame:
    """Read the snapshot in ``folder``. If missing, create it from ``build_df``, with files sorted on lookup key ``by``."""
    if not (snapshot_path := HadoopPath(spark, folder)).exists():
        _write_if_absent(build_df().sortWithinPartitions(by), snapshot_path)
    return spark.read.parquet(folder)


def get_or_persist_number(spark: SparkSession, initial_value: int, path: str) -> int:
    """Return the number persisted at ``path`` by the first call. It determines a state layout, so it must not change."""
    value_path = HadoopPath(spark, path)
    if not value_path.exists():
        value_path.write_once(str(initial_value))
    return int(value_path.read_text())


def materialize_micro_batch(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Write a micro-batch and read it back with ``spark``, since the stream's own session may have AQE disabled."""
    return spark.read.schema(batch_df.schema).parquet(save(batch_df).path)


def _write_if_absent(df: DataFrame, target: HadoopPath) -> None:
    if not target.exists():
        temp_path = target.parent / f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(str(temp_path))
        temp_path.move_to(target)
