"""Remove passages that also occur in an earlier document, using suffix arrays (based on Lee et al., 2022).

Spark partitions candidate passages into shards so that identical windows are always co-located (``anchors``).
Each task streams a shard to disk and sorts its suffixes there (``induced_sort``). Identical windows then form
suffix array runs with a long enough common prefix, and all but the smallest ``doc_id`` in each run are marked.

Large groups are deduplicated before sorting: for identical texts, and identical passages with a hot anchor,
only the earliest is sorted. A hot bucket (``home``) that still exceeds a shard is repartitioned by window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.llm.anchors import HOT_ANCHOR_THRESHOLD, bucket_ranges_by_anchor
from shelfmark.llm.arrays import lengths_to_offsets
from shelfmark.llm.bloom import KEYS_PER_WORD, MAX_WORDS, might_contain
from shelfmark.llm.induced_sort import BYTES_PER_TUPLE, sort_suffixes
from shelfmark.llm.spill import SpillArray
from shelfmark.llm.tasks import (
    limit_arrow_batch_size,
    release_memory,
    text_bytes,
    unpack_arrays,
    with_row_struct,
)
from shelfmark.operators.ranking import PRECEDING_FRAME, CUMULATIVE_FRAME
from shelfmark.operators.skew import salted_join
from shelfmark.sources.scratch import materialize, save, tidy

MIN_BYTES = 50
# Sorting needs about twenty times the shard size in disk space.
SHARD_BYTES = 4 << 20
MEMORY_BUDGET_BYTES = 32 << 20

# Ids may not be unique, so a document is identified by its id plus a hash of its id and text.
_DOCUMENT_KEY = ["doc_id", "key"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_PARTITION_COLUMNS = ["home", "crowded"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@tidy
def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BUDGET_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each document as a ``row`` struct, with the ``spans`` of its ``text`` found in earlier documents.

    ``n_bytes`` is the UTF-8 length of the text. A byte is removed if it lies in a substring of ``min_bytes``
    that also occurs in the original text of a document with a smaller ``doc_id``. ``spans`` are the maximal
    runs of removed bytes, sorted, with an exclusive ``end``, and ``kept`` holds the remaining bytes. The
    last three arguments only affect how the work is partitioned, never the result.

    Null text is treated as empty, and long text is not truncated. Duplicates within a document are kept.
    Rows that share an id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Other columns are not inspected. Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("a repeat needs at least two bytes")
    limit_arrow_batch_size(documents.sparkSession)
    doc_id = documents.doc_id.cast("bigint")
    text = F.coalesce(text_bytes(documents.text), F.lit(b""))
    rows = with_row_struct(
        documents, doc_id=doc_id, key=F.xxhash64(doc_id, text), text=text
    )
    texts = rows.drop("row").filter(
        f"doc_id IS NOT NULL AND length(text) >= {min_bytes}"
    )
    spans = _find_duplicate_spans(texts, min_bytes, shard_bytes, memory_bytes, crowd)

    rows = rows.drop("text")
    may_have_spans = might_contain(spans, "key")
    text = F.coalesce(text_bytes(F.col("row.text")), F.lit(b""))
    empty_spans = F.array().cast(_SPANS_TYPE)
    candidates = (
        rows.filter(may_have_spans)
        .join(spans, _DOCUMENT_KEY, "left")
        .withColumn("spans", F.coalesce("spans", empty_spans))
    )
    unchanged = rows.filter(~may_have_spans).withColumns(
        {"spans": empty_spans, "kept": text}
    )
    result = unchanged.unionByName(
        candidates.withColumn("kept", _remove_spans(text, F.col("spans")))
    )
    return result.select(
        "row", F.length(text).cast("bigint").alias("n_bytes"), "spans", "kept"
    )


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the ``find_repeats`` spans from each ``text``. Partial characters are dropped; null stays null."""

    def decode_utf8(encoded: pa.Array) -> pa.Array:
        return pa.array(
            [text.decode(errors="ignore") for text in encoded.to_pylist()], pa.string()
        )

    text = F.when(
        F.col("row.text").isNotNull(), F.arrow_udf(decode_utf8, "string")("kept")
    )
    return (
        find_repeats(documents, min_bytes)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


@tidy
def _find_duplicate_spans(
    texts: DataFrame, window: int, shard_bytes: int, memory_bytes: int, crowd: int
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any."""
    originals, duplicate_texts, total_bytes = _deduplicate_texts(texts)
    passages = _extract_passages(
        originals, bucket_ranges_by_anchor(originals, window, total_bytes, crowd)
    )
    earliest, duplicate_passages = _split_duplicates(
        passages.filter("crowded"), ["home", "text"]
    )
    passages, duplicates = passages.filter("NOT crowded").unionByName(earliest), [
        duplicate_texts,
        duplicate_passages,
    ]

    bucket_sizes = passages.groupBy(*_PARTITION_COLUMNS).agg(
        *named(load="sum(end - start)")
    )
    is_oversized = f"crowded AND load > {shard_bytes}"
    bucket_sizes = save(
        bucket_sizes,
        total="coalesce(sum(load), 0)",
        overloaded=f"count_if({is_oversized})",
    )
    shuffle_bytes = bucket_sizes.totals["total"]
    if bucket_sizes.totals["overloaded"]:
        passages = salted_join(
            passages, bucket_sizes.rows.filter(is_oversized), _PARTITION_COLUMNS, "left"
        )
        windows = save(
            _explode_windows(passages.filter("load IS NOT NULL"), window),
            count="count(*)",
        )
        earliest, duplicate_windows = _split_duplicates(windows.rows, ["text"])
        passages, duplicates = union_all([passages.filter("load IS NULL"), earliest]), [
            *duplicates,
            duplicate_windows,
        ]
        shuffle_bytes += window * windows.totals["count"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_shard(batches, window, memory_bytes)
        release_memory()

    num_shards = max(
        math.ceil(shuffle_bytes / shard_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = passages.repartition(num_shards, "home").select(
        *_DOCUMENT_KEY, "start", "text"
    )
    shard_spans = materialize(
        partitioned.mapInArrow(
            search_partition, "doc_id bigint, key bigint, start int, end int"
        )
    )
    merged = _merged(
        union_all(spans.select(*_SPAN_COLUMNS) for spans in (shard_spans, *duplicates)),
        _DOCUMENT_KEY,
    )
    return materialize(
        merged.groupBy(*_DOCUMENT_KEY).agg(
            *named(spans="sort_array(collect_list(struct(start, end)))")
        )
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the distinct rows whose text is in no earlier document, the duplicates' spans, and the total bytes.

    Bloom filter false positives may leave a few duplicates among the originals, which costs time but does
    not change the result.
    """
    digests = texts.selectExpr(
        *_DOCUMENT_KEY,
        "0 AS start",
        "length(text) AS end",
        "unhex(sha2(text, 256)) AS digest",
    )
    totals = {
        "size": "coalesce(sum(end), 0)",
        "texts": "count(*)",
        "repeated": "count_if(count > 1)",
    }
    digests = save(digests.groupBy(*digests.columns).count(), **totals)
    earliest, duplicates = _split_duplicates(digests.rows, ["digest"])
    if (
        digests.totals["repeated"]
        or digests.totals["texts"] > MAX_WORDS * KEYS_PER_WORD
    ):
        originals = materialize(
            texts.join(earliest, _DOCUMENT_KEY, "left_semi").distinct()
        )
    else:
        originals = texts.filter(might_contain(earliest, "key"))
    return originals, duplicates, digests.totals["size"]


def _split_duplicates(
    df: DataFrame, key_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with the smallest ``doc_id`` in each ``key_columns`` group and their duplicates."""
    min_doc_ids = materialize(
        df.groupBy(*key_columns).agg(*named(earliest="min(doc_id)"))
    )
    # Both join sides come directly from a shuffle, so adaptive query execution splits skewed partitions.
    joined = materialize(df.join(min_doc_ids, key_columns))
    earliest, duplicates = (
        joined.filter(f"doc_id {op} earliest").select(*df.columns) for op in "=>"
    )
    return earliest, duplicates


@tidy
def _extract_passages(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each range with the ``text`` it covers."""
    ranges_by_key = materialize(
        ranges.groupBy("key").agg(
            *named(ranges="collect_list(struct(start, end, home, crowded))")
        )
    )

    def slice_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["ranges"])
            ranges = batch["ranges"].flatten()
            starts, ends, buckets, is_hot = ranges.flatten()
            yield _slice_passages(
                batch,
                row_indices.to_numpy(),
                starts.to_numpy(),
                ends.to_numpy(),
                home=buckets,
                crowded=is_hot,
            )

    with_ranges = texts.join(ranges_by_key, "key").selectExpr("*", "0 AS start")
    schema = "doc_id bigint, key bigint, start int, end int, text binary, home bigint, crowded boolean"
    return materialize(with_ranges.mapInArrow(slice_ranges, schema), ["crowded"])


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one row per sliding window, bucketed by the hash of the window's text."""

    def slice_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() - window + 1
            )
            for block_start in range(0, offsets[-1], 1 << 16):
                window_ids = np.arange(
                    block_start, min(block_start + (1 << 16), offsets[-1])
                )
                row_indices = np.searchsorted(offsets, window_ids, "right") - 1
                yield _slice_passages(
                    batch,
                    row_indices,
                    window_ids - offsets[row_indices],
                    window_ids - offsets[row_indices] + window,
                )

    windows = passages.mapInArrow(
        slice_windows, "doc_id bigint, key bigint, start int, end int, text binary"
    )
    return windows.withColumn("home", F.xxhash64("text"))


def _slice_passages(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    """Return slices of the texts at ``row_indices``, with their byte offsets in the document."""
    texts = batch["text"].to_pylist()
    offsets = batch["start"].to_numpy()[row_indices]
    slices = [
        texts[row][start:end]
        for row, start, end in zip(row_indices.tolist(), starts.tolist(), ends.tolist())
    ]
    span_columns = {
        "start": (offsets + starts).astype(np.int32),
        "end": (offsets + ends).astype(np.int32),
    }
    key_columns = {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY}
    return pa.record_batch(
        {
            **key_columns,
            **span_columns,
            "text": pa.array(slices, batch["text"].type),
            **extra_columns,
        }
    )


def _merged(ranges: DataFrame, partition_by: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges. Each window partition holds a single document."""
    window_spec = f"PARTITION BY {listed(partition_by)} ORDER BY start"
    return (
        ranges.selectExpr(
            "*", f"start <= max(end) OVER ({window_spec} {PRECEDING_FRAME}) AS goes_on"
        )
        .selectExpr(
            *partition_by,
            "end",
            f"max(if(goes_on, NULL, start)) OVER ({window_spec} {CUMULATIVE_FRAME}) AS start",
        )
        .groupBy(*partition_by, "start")
        .agg(*named(end="max(end)"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        cleaned = [
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, None]))
            for text, starts, ends in rows
        ]
        return pa.array(cleaned, texts.type)

    return F.arrow_udf(concat_gaps, "binary")(text, spans["start"], spans["end"])


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a shard's passages. Only passage metadata, not text, is kept in memory."""
    metadata_batches: list[pa.RecordBatch] = []

    def stream_texts() -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            metadata = batch.drop_columns("text").append_column(
                "length", pc.binary_length(batch["text"])
            )
            metadata_batches.append(metadata.take(np.arange(len(batch))))
            yield unpack_arrays(batch["text"], np.uint8)

    suffixes = sort_suffixes(stream_texts(), memory_bytes)
    if not metadata_batches:
        return
    passages = pa.concat_batches(metadata_batches)
    block_size = max(memory_bytes // BYTES_PER_TUPLE, 1)
    offsets = lengths_to_offsets(passages["length"].to_numpy())
    priorities = (
        len(passages) - np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1]
    )

    # A run can span multiple blocks, so spill its members to disk until its earliest document is known.
    dtype = np.int32 if offsets[-1] < 1 << 31 else np.int64
    run_members = SpillArray(dtype, (3,))
    max_priority = SpillArray(dtype).mapped(offsets[-1] + 1)
    num_runs = 0
    for positions, lcp in suffixes:
        continues_run = lcp >= window
        candidates = np.flatnonzero(continues_run | np.append(continues_run[1:], True))
        positions = positions[candidates]
        run_ids = num_runs + np.cumsum(~continues_run[candidates])
        passage_ids = np.searchsorted(offsets, positions, "right") - 1
        num_runs = run_ids[-1]
        valid_members = np.stack([positions, run_ids, priorities[passage_ids]], axis=1)[
            positions + window <= offsets[passage_ids + 1]
        ]
        np.maximum.at(
            max_priority, valid_members[:, 1], valid_members[:, 2].astype(dtype)
        )
        run_members.append(valid_members)

    is_duplicate = SpillArray(bool).mapped(offsets[-1])
    for positions, run_ids, priority in map(
        np.transpose, run_members.blocks(block_size)
    ):
        is_duplicate[positions[priority < max_priority[run_ids]]] = True
    for block_start in range(0, offsets[-1], 64 * block_size):
        edges = block_start + np.flatnonzero(
            np.diff(
                is_duplicate[block_start : block_start + 64 * block_size],
                prepend=False,
                append=False,
            )
        )
        passage_ids = np.searchsorted(offsets, edges[::2], "right") - 1
        shift = passages["start"].to_numpy()[passage_ids] - offsets[passage_ids]
        span_columns = [
            (edges[::2] + shift).astype(np.int32),
            (edges[1::2] + shift + window - 1).astype(np.int32),
        ]
        yield pa.record_batch(
            [*passages.select(_DOCUMENT_KEY).take(passage_ids).columns, *span_columns],
            names=_SPAN_COLUMNS,
        )
