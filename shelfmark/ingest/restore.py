"""Restore a dump's text files from its archived table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import named
from shelfmark.functions.dump_syntax import RECORD_START
from shelfmark.model import DUMP_LINES
from shelfmark.operators.ranking import PRECEDING_FRAME, CUMULATIVE_FRAME
from shelfmark.sources.dump_files import SPLIT_SUFFIX, partition_by_block
from shelfmark.sources.scratch import create_temp_folder
from shelfmark.sources.tables import read_table


def write_dump(dump_lines: DataFrame, folder: str) -> None:
    """Write archived lines to the new ``folder``, as a dump that ``read_dump`` accepts.

    Files are written in splits, so that no task handles more than one block of lines.
    """
    lines = partition_by_block(dump_lines)
    file_stats = dump_lines.groupBy("file_name").agg(
        *named(mixed="min(batch_no) < max(batch_no)")
    )
    splits = (
        lines.selectExpr("*", "block AS piece")
        if file_stats.filter("mixed").isEmpty()
        else _split_files_by_batch(lines)
    )

    partition_columns = ["batch_no", "file", "piece"]
    named_splits = splits.selectExpr(
        "*", f"concat(url_encode(file_name), '{SPLIT_SUFFIX}') AS file"
    )
    sorted_lines = named_splits.sortWithinPartitions(
        *partition_columns, "line_no"
    ).select(*partition_columns, "line")
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_columns
    ).text(str(folder), lineSep="\n")


def restore_dump(spark: SparkSession, data_dir: str) -> str:
    """Write a data folder's ``dump_lines`` as text files to a temporary folder, and return its path."""
    folder = create_temp_folder(spark, "dump")
    write_dump(read_table(spark, data_dir, DUMP_LINES), folder)
    return folder


def _split_files_by_batch(lines: DataFrame) -> DataFrame:
    """Split files that span multiple batches, so that each batch can be read independently.

    Each line takes the batch of its record's first line. Consecutive lines in one batch form a ``piece``.
    """
    block_window = "PARTITION BY file_name, block ORDER BY line_no"
    marked_lines = lines.selectExpr(
        "*", f"if(startswith(line, '{RECORD_START}'), batch_no, NULL) AS opens"
    )
    forward_fill_expr = f"last(opens, true) OVER (PARTITION BY file_name ORDER BY block {PRECEDING_FRAME}) AS carried"
    block_start_batches = (
        marked_lines.groupBy("file_name", "block")
        .agg(*named(opens="max_by(opens, if(opens IS NULL, NULL, line_no))"))
        .selectExpr("file_name", "block", forward_fill_expr)
    )
    record_batch_expr = f"coalesce(last(opens, true) OVER ({block_window} {CUMULATIVE_FRAME}), carried, batch_no)"
    return (
        marked_lines.join(block_start_batches, ["file_name", "block"])
        .selectExpr("* EXCEPT (batch_no)", f"{record_batch_expr} AS batch_no")
        .selectExpr(
            "*", f"batch_no <=> lag(batch_no) OVER ({block_window}) AS continues"
        )
        .selectExpr(
            "*",
            f"max(if(continues, NULL, line_no)) OVER ({block_window} {CUMULATIVE_FRAME}) AS piece",
        )
    )
