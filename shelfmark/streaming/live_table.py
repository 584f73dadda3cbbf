"""Write a stream to a versioned table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmark.model import Table
from shelfmark.sources.scratch import tidy
from shelfmark.sources.store import Changes, TableStore, empty_table
from shelfmark.streaming.relay import StreamStage, materialize_micro_batch

# Reads a table as of the previous micro-batch's commit.
TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A ``table`` in ``folder`` that is incrementally maintained from the ``updates`` stream.

    ``apply`` converts each micro-batch into the changes to commit; by default the batch is upserted as is.
    ``relays`` are the stages upstream of ``updates``, in order. ``initial`` is the table's
    content before the first micro-batch, and ``rejected`` is a stream of rows to quarantine.

    The folder holds the table versions, stream checkpoints and quarantine. Each commit
    records its batch ID, so a micro-batch that Spark replays after a crash is not applied twice.
    """

    folder: str
    table: Table
    updates: DataFrame
    apply: Callable[[DataFrame, TableReader], Changes] | None = None
    relays: Sequence[StreamStage] = ()
    initial: DataFrame | None = None
    rejected: DataFrame | None = None

    def start(self, **trigger_options: Any) -> list[StreamingQuery]:
        """Start or resume the streaming queries, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        return [
            writer.trigger(
                **(trigger_options or {"processingTime": "0 seconds"})
            ).start()
            for writer in self._writers()
        ]

    def catch_up(self) -> list[StreamingQuery]:
        """Process all available data, one stage at a time, and return the stopped queries."""
        queries = []
        for writer in self._writers():
            queries.append(writer.trigger(availableNow=True).start())
            try:
                queries[-1].awaitTermination()
            finally:
                queries[-1].stop()
        return queries

    def unused_folders(self) -> list[str]:
        """Process all available data, then list the obsolete folders: consumed micro-batches and old versions.

        A live table never deletes them. Deleting them periodically, while no reader is using an older
        version, frees storage and speeds up the file listing that each stage runs on every trigger.
        """
        self.catch_up()
        return [
            *(folder for stage in self.relays for folder in stage.passed_on()),
            *self._store.unused_folders(),
        ]

    @tidy
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it has already been committed."""
        version = self._store.current()
        last_batch_id = version.note.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {self.folder} is behind its table; rebuild it in a new folder"
            )
        if batch_id == last_batch_id:
            # Force evaluation: the stream's state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        updates = materialize_micro_batch(batch_df, self._store.spark)
        read_committed = partial(self._store.read, version=version)
        changes = (
            self.apply(updates, read_committed)
            if self.apply
            else Changes(upsert={self.table: updates})
        )
        self._store.commit(version, changes, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._store.read(self.table)

    def read_quarantine(self) -> DataFrame:
        """Read all ``rejected`` rows quarantined so far."""
        if self.rejected is None:
            raise ValueError(f"{self.table.name} has no quarantine stream")
        return self.updates.sparkSession.read.schema(self.rejected.schema).parquet(
            f"{self.folder}/quarantine"
        )

    def _writers(self) -> list[DataStreamWriter]:
        """Create the table if it does not exist, and return the stream writer for each stage."""
        self._store.create(
            {self.table: self.initial or empty_table(self._store.spark, self.table)}
        )
        sinks = {
            "updates": self.updates.writeStream.outputMode("update").foreachBatch(
                self.take_batch
            )
        }
        if self.rejected is not None:
            sinks["quarantine"] = self.rejected.writeStream.format("parquet").option(
                "path", f"{self.folder}/quarantine"
            )
        return [
            *(stage.writer() for stage in self.relays),
            *(
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                for name, writer in sinks.items()
            ),
        ]

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.updates.sparkSession, self.folder)
