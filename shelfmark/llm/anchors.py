"""Find candidate duplicate passages and assign shard keys so that duplicates are sorted in the same shard.

A window's *anchor* (its minimizer) is the minimum hash over its substrings of about half its length. Identical
windows have identical anchors, and adjacent windows usually share one. A window whose anchor appears in no other
text cannot be a duplicate. All windows of any other anchor get the same shard key (the ``home`` column): that of
the lowest-hashing text segment containing the anchor. This keeps a copied passage contiguous and co-located with
its original.

A *hot* anchor (the ``crowded`` column) occurs in very many windows and is used as its own shard key, which spreads
heavily duplicated text over many shards. The most frequent anchors are detected by sampling and are never
collected into a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyTable,
    lengths_to_offsets,
    mix,
    is_run_start,
    sliding_window_extrema,
    run_bounds,
    stable_argsort,
)
from shelfmark.llm.tasks import (
    chunk_texts,
    packed,
    release_memory,
    broadcast_with_code,
    unpack_arrays,
)
from shelfmark.llm.words import sliding_uint64_windows

# Amount of text whose anchors are compared in one task.
BUCKET_BYTES = 16 << 20
CHUNK_BYTES = 64 << 10
# A shard key receives at most about ``HOT_ANCHOR_THRESHOLD`` times the segment size.
SEGMENT_BYTES = 16 << 10
HOT_ANCHOR_THRESHOLD = 256
# Sample one in this many texts. The sample only affects partitioning and never changes the result.
SAMPLE_SPACING = 128
SAMPLED_HOT_ANCHOR_THRESHOLD = 8
MAX_SAMPLED_ANCHORS = 200_000

# A run of windows with the same anchor, covering ``length`` bytes from offset ``start`` in the text ``key``.
_RANGE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("start", "<i4"), ("length", "<i4"), ("key", "<i8")]
)


def bucket_ranges_by_anchor(
    texts: DataFrame,
    window_size: int,
    total_bytes: int,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return byte ranges (``key``, ``start``, ``end``) with a shard key (``home``) and hot-anchor flag (``crowded``).

    Identical windows from texts with different keys always fall in ranges with the same shard key.
    """
    spark = texts.sparkSession
    num_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    frequent_anchors = broadcast_with_code(
        spark, _find_frequent_anchors(texts, window_size)
    )

    def partition_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, ranges in (
            _extract_anchor_ranges(batch, window_size) for batch in filter(len, batches)
        ):
            is_hot = frequent_anchors.value.holds(anchors)
            partition_hashes = (
                np.where(is_hot, ranges["key"].view(np.uint64), anchors) >> 32
            )
            group_ids = (
                2 * (partition_hashes * num_buckets >> 32).view(np.int64) + is_hot
            )
            order = stable_argsort(group_ids)
            bounds = run_bounds(group_ids[order])
            unique_group_ids = group_ids[order[bounds[:-1]]]
            packed_ranges = packed(ranges[order], bounds)
            yield pa.record_batch(
                {
                    "bucket": unique_group_ids >> 1,
                    "crowded": unique_group_ids % 2 == 1,
                    "ranges": packed_ranges,
                }
            )
        release_memory()

    def assign_shard_keys(bucket_table: pa.Table) -> pa.Table:
        ranges = unpack_arrays(bucket_table["ranges"], _RANGE_DTYPE)
        order = stable_argsort(ranges["anchor"])
        sizes = np.diff(run_bounds(ranges["anchor"][order]))
        is_hot = (sizes > crowd) | bucket_table["crowded"][0].as_py()
        is_repeated = (sizes > 1) | is_hot
        ranges, sizes, is_hot = (
            ranges[order[np.repeat(is_repeated, sizes)]],
            sizes[is_repeated],
            is_hot[is_repeated],
        )

        starts = lengths_to_offsets(sizes)[:-1]
        keys = ranges["key"]
        key_hashes = mix(keys.view(np.uint64)).view(np.int64) >> 1
        min_segment_ids = np.minimum.reduceat(
            key_hashes + ranges["start"] // SEGMENT_BYTES, starts
        )
        is_shared = is_hot | (
            np.minimum.reduceat(keys, starts) < np.maximum.reduceat(keys, starts)
        )
        range_cols = {
            "key": keys,
            "start": ranges["start"],
            "end": ranges["start"] + ranges["length"],
        }
        anchor_cols = {
            "home": np.where(is_hot, ranges["anchor"][starts], min_segment_ids),
            "crowded": is_hot,
        }
        table = pa.table(
            range_cols
            | {name: np.repeat(values, sizes) for name, values in anchor_cols.items()}
        )
        return table.filter(np.repeat(is_shared, sizes))

    bucketed_df = texts.select("key", "text").mapInArrow(
        partition_ranges, "bucket bigint, crowded boolean, ranges binary"
    )
    schema = "key bigint, start int, end int, home bigint, crowded boolean"
    ranges = bucketed_df.groupBy("bucket", "crowded").applyInArrow(
        lambda bucket_table: assign_shard_keys(bucket_table), schema
    )
    return (
        ranges.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_merge_overlapping_ranges, schema)
    )


def _merge_overlapping_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping ranges per text and shard key. Ranges in different batches stay unmerged, which is harmless."""
    for batch in filter(len, batches):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("key", "home", "start")]
        )
        keys, shard_keys, starts, ends = (
            batch[name].to_numpy() for name in ("key", "home", "start", "end")
        )
        run_starts = np.flatnonzero(
            is_run_start(keys) | is_run_start(shard_keys) | (starts > np.roll(ends, 1))
        )
        merged_ends = pa.array(np.maximum.reduceat(ends, run_starts))
        merged = (
            batch.take(run_starts).drop_columns("end").append_column("end", merged_ends)
        )
        yield merged.select(batch.column_names)


def _find_frequent_anchors(texts: DataFrame, window_size: int) -> KeyTable:
    def count_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            anchors, counts = np.unique(
                _extract_anchor_ranges(batch, window_size)[0], return_counts=True
            )
            yield pa.record_batch({"anchor": anchors.view(np.int64), "count": counts})

    sample = texts.filter(F.pmod("key", SAMPLE_SPACING) == 0).select("key", "text")
    partial_counts = sample.mapInArrow(count_anchors, "anchor bigint, count bigint")
    counts = partial_counts.groupBy("anchor").agg(F.sum("count").alias("count"))
    top_anchors = (
        counts.filter(F.col("count") >= SAMPLED_HOT_ANCHOR_THRESHOLD)
        .orderBy(F.desc("count"))
        .limit(MAX_SAMPLED_ANCHORS)
    )
    return KeyTable(top_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _extract_anchor_ranges(
    batch: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full 64-bit anchors of a batch of texts and their ``_RANGE_DTYPE`` records."""
    chunk_results, row_offset = [], 0
    for texts in chunk_texts(batch["text"], CHUNK_BYTES):
        anchors, starts, lengths, text_indices = _find_anchor_runs(texts, window_size)
        chunk_results.append((anchors, starts, lengths, row_offset + text_indices))
        row_offset += len(texts)
    anchors, starts, lengths, text_indices = map(np.concatenate, zip(*chunk_results))
    ranges = np.empty(len(anchors), _RANGE_DTYPE)
    ranges["anchor"], ranges["start"], ranges["length"] = anchors, starts, lengths
    ranges["key"] = batch["key"].to_numpy()[text_indices]
    return anchors, ranges


def _find_anchor_runs(texts: list[bytes], window_size: int) -> tuple[np.ndarray, ...]:
    """Return the anchor, start offset, length and text index of each run of windows with the same anchor.

    Every text must be at least ``window_size`` bytes long.
    """
    uint64_windows = np.array(
        sliding_uint64_windows(np.frombuffer(b"".join(texts), np.uint8))
    )
    ngram_size = window_size // 16 * 8 or min(window_size, 8)
    num_ngrams = len(uint64_windows) - ngram_size + 1
    hashes = (
        uint64_windows[:num_ngrams] << 8 * max(8 - ngram_size, 0)
    ) * GOLDEN_RATIO_64
    for offset in range(8, ngram_size, 8):
        hashes = (
            (hashes ^ (hashes >> 29)) + uint64_windows[offset : offset + num_ngrams]
        ) * GOLDEN_RATIO_64
    min_hashes = sliding_window_extrema(
        np.minimum, hashes, window_size - ngram_size + 1
    )

    text_offsets = lengths_to_offsets([len(text) for text in texts])
    run_start_mask = is_run_start(min_hashes)
    run_start_mask[text_offsets[:-1]] = True
    run_starts = np.flatnonzero(run_start_mask)
    text_indices = np.searchsorted(text_offsets, run_starts, "right") - 1
    lengths = (
        np.minimum(
            np.append(run_starts[1:], len(min_hashes)) + window_size - 1,
            text_offsets[text_indices + 1],
        )
        - run_starts
    )
    is_valid = lengths >= window_size
    return (
        mix(min_hashes[run_starts[is_valid]]),
        (run_starts - text_offsets[text_indices])[is_valid],
        lengths[is_valid],
        text_indices[is_valid],
    )
