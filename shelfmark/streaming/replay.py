"""Replay archived batches into a live table, to backfill it or to rebuild it after a change."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfmark.ingest.restore import restore_dump
from shelfmark.model import Table
from shelfmark.sources.files import HadoopPath
from shelfmark.sources.scratch import create_scratch_folder, create_temp_folder
from shelfmark.sources.tables import read_table, read_table_stream
from shelfmark.streaming.live_table import LiveTable


class Replay:
    """Replays the tables of a data folder as streams, in ascending batch order."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        if output_dir and HadoopPath(spark, output_dir).names():
            raise FileExistsError(
                f"{output_dir} is not empty; a second replay into it would count every row twice"
            )
        self.folder = output_dir or create_scratch_folder(spark, "live")
        self._spark = spark
        self._data_dir = data_dir
        self._moves: dict[int, list[tuple[HadoopPath, HadoopPath]]] = defaultdict(list)

    def feed(self, table: Table) -> DataFrame:
        """Return a stream that will replay the rows of a staged table."""
        staging_dir = create_temp_folder(self._spark, "deliveries")
        df = read_table(self._spark, self._data_dir, table).selectExpr(
            "*", "batch_no AS delivery"
        )
        df.write.parquet(staging_dir, partitionBy="delivery")
        return read_table_stream(self._spark, self._inbox_for(staging_dir), table)

    def dump_inbox(self) -> str:
        """Return the input folder that will receive the archived dump as text files."""
        return self._inbox_for(restore_dump(self._spark, self._data_dir))

    def run(self, live_table: LiveTable, num_increments: int = 3) -> DataFrame:
        """Replay all batches in up to ``num_increments`` increments and return the final table.

        The job stops after each increment and resumes from its checkpoint for the next.
        """
        batches_per_increment = max(math.ceil(len(self._moves) / num_increments), 1)
        # Run once even if there are no batches, so that the table is created.
        for batch_numbers in list(
            batched(sorted(self._moves), batches_per_increment)
        ) or [()]:
            for batch_no in batch_numbers:
                for source, target in self._moves.pop(batch_no):
                    source.move_to(target)
            live_table.catch_up()
        return live_table.read()

    def _inbox_for(self, staging_dir: str) -> str:
        """Create an empty inbox into which ``run`` will move the ``<name>=<batch>`` partitions of ``staging_dir``."""
        staging_path = HadoopPath(self._spark, staging_dir)
        inbox = HadoopPath(self._spark, create_temp_folder(self._spark, "inbox"))
        inbox.make_folder()
        for name in staging_path.names():
            self._moves[int(name.partition("=")[2])].append(
                (staging_path / name, inbox / name)
            )
        return str(inbox)
