"""Assemble dump lines into records within the task that reads them.

A task processes one *block* of a file, such as an input split. It cannot complete a record that
crosses a block boundary, and must not collect an oversized record into one row. It therefore emits
*fragments*: consecutive lines from a single record. Nearly all are complete records, flagged as ``whole``.

This is the library's only Python code that runs on executors. Window functions would shuffle the
entire dump to assign lines to records, and using the record start marker as the line separator
would produce rows of unbounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed
from shelfmark.functions.dump_syntax import RECORD_START

FRAGMENT_BYTES_SETTING = "spark.shelfmark.fragmentBytes"
DEFAULT_FRAGMENT_BYTES = 1 << 20


def split_into_fragments(lines: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Group the ``line`` column into fragments. Each block's rows must be contiguous and ordered within a partition.

    Each fragment has the remaining columns of its first line, plus ``text``, ``part_no`` (its index in the
    block), ``opened`` (the running count of record starts in the block, including this fragment) and
    ``whole`` (whether it is known to be a complete record).
    """
    max_bytes = int(
        lines.sparkSession.conf.get(FRAGMENT_BYTES_SETTING, str(DEFAULT_FRAGMENT_BYTES))
    )

    # The helpers are nested so Spark serializes them by value and executors do not need this package installed.
    def split_at_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in block_keys
                ],
                axis=0,
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch[start:end]

    def concat_lines(
        rows: pa.RecordBatch, offsets: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        line_groups = pa.LargeListArray.from_arrays(offsets, rows["line"])
        extra_columns["text"] = pc.binary_join(
            line_groups, pa.scalar("\n", rows["line"].type)
        )
        fragments = rows.drop_columns("line").take(offsets[:-1])
        for name, values in extra_columns.items():
            fragments = fragments.append_column(name, pa.array(values))
        return fragments

    def process_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, fragment_count, record_count = [], 0, 0
        for batch, next_batch in pairwise(chain(batches, [None])):
            rows = pa.concat_batches([*buffer, batch])
            # One flag per line, plus a False sentinel because the next line is not yet known.
            is_record_start = np.append(
                pc.starts_with(rows["line"], RECORD_START), False
            )
            offsets = np.union1d([0, len(rows)], np.flatnonzero(is_record_start))
            # The last fragment may continue in the next batch, so buffer it unless it has reached the size limit.
            last_fragment = rows[offsets[-2] :]
            buffer = (
                [last_fragment]
                if next_batch is not None and last_fragment["line"].nbytes < max_bytes
                else []
            )
            offsets = offsets[: len(offsets) - len(buffer)]
            starts, ends = offsets[:-1], offsets[1:]
            yield concat_lines(
                rows,
                offsets,
                part_no=fragment_count + np.arange(len(starts)),
                opened=record_count + np.cumsum(is_record_start[starts]),
                whole=is_record_start[starts] & is_record_start[ends],
            )
            fragment_count = fragment_count + len(starts)
            record_count = record_count + is_record_start[starts].sum()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(
            split_at_blocks(batches),
            key=lambda batch: batch[:1].select(block_keys).to_pylist(),
        ):
            yield from process_block(block)

    base_schema = listed(
        f"{name} {sql_type}" for name, sql_type in lines.dtypes if name != "line"
    )
    return lines.mapInArrow(
        process_partition,
        f"{base_schema}, part_no bigint, opened bigint, whole boolean, text string",
    )
