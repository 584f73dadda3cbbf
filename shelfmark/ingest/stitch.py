"""Propagate record-level values to dump fragments, shuffling only the few that are partial records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.operators.ranking import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
)
from shelfmark.sources.scratch import save

FRAGMENT_KEY = ["file_name", "block", "part_no"]

# Broadcast the block offsets (one small row each) up to this limit; 100 TB in 128 MB splits is 800,000 blocks.
MAX_BROADCAST_BLOCKS = 2_000_000


def merge_fragment_stats(
    fragment_stats: DataFrame,
    merge: Mapping[str, str],
    offsets: Mapping[str, str],
    by_batch: bool = False,
) -> DataFrame:
    """Replace the per-fragment values in ``fragment_stats`` with record-level aggregates.

    Every fragment gets its record's ``record_no`` and ``batch_no``. Records are numbered from 0 within
    a file, and the banner (the lines before the first record) is record -1. ``merge`` maps each
    column to the aggregate (``first``, ``sum`` or ``max``) applied over a record's fragments.
    ``offsets`` adds columns that sum an expression over the record's preceding fragments.

    The dump is scanned once and materialized, partitioned by batch if ``by_batch`` is set. Rescanning
    is unsafe because Spark's file split boundaries depend on the number of executors at the time.
    """
    partition_columns = ["batch_no"] if by_batch else []
    unnumbered = fragment_stats.selectExpr(
        "*", "bigint(NULL) AS record_no", *(f"0L AS {name}" for name in offsets)
    )
    table = save(unnumbered, partition_columns, blocks="count_if(part_no = 0)")
    partial_records = table.rows.filter("NOT whole").drop("record_no", *offsets)
    fragments = table.extended(
        _merge_partial_records(
            partial_records, {**merge, "batch_no": "first"}, offsets
        ),
        partition_columns,
    )

    # A block's last fragment is always marked partial, so every block has at least one merged fragment.
    is_merged = "record_no IS NOT NULL"
    block_offsets = (
        fragments.filter(is_merged)
        .groupBy("file_name", "block")
        .agg(*named(start="max(record_no - opened)"))
    )
    if table.totals["blocks"] <= MAX_BROADCAST_BLOCKS:
        block_offsets = block_offsets.hint("broadcast")
    return (
        fragments.filter(f"whole OR {is_merged}")
        # This is an outer join on distinct keys, so the optimizer eliminates it when record_no is unused.
        .join(block_offsets, ["file_name", "block"], "left").selectExpr(
            *fragment_stats.columns, *offsets, "start + opened AS record_no"
        )
    )


def _merge_partial_records(
    partial_records: DataFrame, merge: Mapping[str, str], offsets: Mapping[str, str]
) -> DataFrame:
    """Compute record-level values with windows over a few narrow columns, then join the text and entries back."""
    file_window = "PARTITION BY file_name ORDER BY block, part_no"
    record_window = "PARTITION BY file_name, record_no ORDER BY block, part_no"
    previous_count_expr = f"if(lag(block) OVER ({file_window}) = block, lag(opened) OVER ({file_window}), 0)"
    agg_exprs = (
        f"{agg_func}({name}) {'IGNORE NULLS' if agg_func == 'first' else ''} OVER ({record_window} {UNBOUNDED_FRAME}) AS {name}"
        for name, agg_func in merge.items()
    )
    offset_exprs = (
        f"coalesce(sum({expr}) OVER ({record_window} {PRECEDING_FRAME}), 0) AS {name}"
        for name, expr in offsets.items()
    )
    record_stats = (
        partial_records.selectExpr(
            "*", f"opened - {previous_count_expr} AS newly_opened"
        )
        .selectExpr(
            "*",
            f"sum(newly_opened) OVER ({file_window} {CUMULATIVE_FRAME}) - 1 AS record_no",
        )
        .selectExpr(*FRAGMENT_KEY, "record_no", *agg_exprs, *offset_exprs)
    )
    return partial_records.drop(*merge).join(record_stats, FRAGMENT_KEY)
