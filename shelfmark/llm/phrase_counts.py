"""Count a corpus's frequent phrases exactly, using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is written as a few shards, which are scanned round-robin. Single words are counted from the
first scan. A longer phrase is *activated* as soon as the running counts of both its subphrases reach
the threshold, even mid-cycle, and is then counted once over every shard. A single scan therefore
counts phrases of several lengths, and most rare phrases are pruned without being counted.

Candidates are never materialized. Each scan looks up in a ``ScanSchedule`` when the subphrases in its text
became frequent. Counts are shuffled as *pages*, which pack many phrases into one row, and aggregated by hash bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_offsets, mix, run_bounds, stable_argsort
from shelfmark.llm.tasks import (
    arrow_schema,
    chunk_texts,
    limit_arrow_batch_size,
    packed,
    release_memory,
    broadcast_with_code,
    text_bytes,
    unpack_arrays,
)
from shelfmark.llm.words import TokenizedTexts, build_translation_table
from shelfmark.sources.scratch import save, tidy

NO_LANGUAGE = "und"
SHARDS = 3
# Bytes of input text per hash bucket. Each bucket's counts are aggregated in one task.
BUCKET_BYTES = 16 << 20
# Caps the size of the broadcast schedule, which takes one byte per slot.
MAX_SLOTS = 64 << 20
BYTES_PER_SLOT = 64
CHUNK_BYTES = 4 << 20
PAGE_PHRASES = 8_192

# Phrases never span these delimiters. Between delimiters, words are split on spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_PHRASE_WORDS = build_translation_table(b" \t" + PHRASE_DELIMITERS)
_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))

_UNSET_SLOT = 255
# ``start`` is the first scan that counted the page's phrases. ``phrases`` is newline-delimited.
_PAGE_SCHEMA = "lang string, start int, bucket int, frequent boolean, phrases binary, counts binary"


@dataclass(frozen=True)
class ScanSchedule:
    """Counting parameters, and a lookup from phrase hash to the first scan at whose start it was known to be frequent.

    Each phrase hashes to two write-once ``slots``. Collisions may set both too early, which only
    activates a phrase unnecessarily: every phrase still has one fixed start and is counted for one cycle.
    Counts are therefore exact for any table size; a saturated table just prunes less.
    """

    max_words: int
    shards: int
    buckets: int
    slots: np.ndarray

    def slots_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            np.stack([hashes >> 32, hashes & 0xFFFFFFFF]) * len(self.slots) >> 32
        ).view(np.int64)

    def frequent_since(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(*self.slots[self.slots_of(hashes)]).astype(np.int64)


@tidy
def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    shards: int = SHARDS,
    bucket_bytes: int = BUCKET_BYTES,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of up to ``max_words`` words with a ``count`` of at least ``min_count``.

    A phrase is a sequence of consecutive words in ``text`` that spans no ``PHRASE_DELIMITERS``, joined by
    spaces, with ASCII letters lowercased. Occurrences may overlap. The empty phrase holds the total word
    count for its language, and ``first_scan`` is the scan in which a phrase was activated.

    A null ``lang`` defaults to ``und``. Null and empty texts have no words, long texts are not truncated, and
    duplicate rows are counted each time. Other columns are ignored, and empty input returns no rows.
    """
    if min(max_words, min_count, shards) < 1 or max_words * shards >= _UNSET_SLOT:
        raise ValueError(
            f"words, count and shards must be positive, and need fewer than {_UNSET_SLOT} scans"
        )
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    lang = F.coalesce(documents.lang.cast("string"), F.lit(NO_LANGUAGE))
    text = text_bytes(documents.text)
    sharded_df = documents.select(
        lang.alias("lang"),
        text.alias("text"),
        F.pmod(F.xxhash64(text), shards).alias("shard"),
    )
    sorted_df = sharded_df.dropna().sortWithinPartitions("shard", "lang")
    corpus = save(sorted_df, ["shard"], size="coalesce(sum(length(text)), 0)")
    corpus_bytes = corpus.totals["size"]
    num_buckets = max(
        math.ceil(corpus_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
    )
    slots = np.full(
        min(corpus_bytes // BYTES_PER_SLOT + (1 << 16), max_slots),
        _UNSET_SLOT,
        np.uint8,
    )
    schedule = ScanSchedule(max_words, shards, num_buckets, slots)
    schema = arrow_schema(_PAGE_SCHEMA)

    counters, scan, last_start = None, 0, 0
    while scan < last_start + shards:
        schedule_bc = broadcast_with_code(spark, schedule)
        is_active = F.col("start") > scan - shards
        shard = corpus.rows.filter(f"shard = {scan % shards}")
        pages = shard.mapInArrow(
            partial(_scan, schedule_bc, scan, schema), _PAGE_SCHEMA
        )
        if previous := counters:
            pages = pages.union(previous.rows.filter(is_active))
        pages = pages.groupBy("lang", "start", "bucket").applyInArrow(
            lambda group: _merge_bucket_counts(
                group, min_count, closing=scan - shards + 1
            ),
            _PAGE_SCHEMA,
        )
        counters = save(
            pages.union(previous.rows.filter(~is_active)) if previous else pages
        )
        if previous:
            previous.discard()
        scan += 1
        if scan <= (max_words - 1) * shards and len(
            new_slots := _find_new_slots(counters.rows.filter(is_active), schedule_bc)
        ):
            slots[new_slots] = last_start = scan
        schedule_bc.destroy()

    frequent = counters.rows.mapInArrow(
        _pages_to_rows, "lang string, phrase binary, count bigint, first_scan int"
    )
    return frequent.withColumn("phrase", frequent.phrase.cast("string"))


def _scan(
    shared: Broadcast, scan: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pages of per-chunk partial counts for the phrases active in this scan."""
    schedule: ScanSchedule = shared.value
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang)), CHUNK_BYTES
            ):
                for page_keys, phrases, counts in _count_active_phrases(
                    texts, lang, schedule, scan
                ):
                    bounds = run_bounds(page_keys)
                    start, bucket = np.divmod(page_keys[bounds[:-1]], schedule.buckets)
                    keys = [
                        [lang] * len(start),
                        start,
                        bucket,
                        np.zeros(len(start), bool),
                    ]
                    yield pa.record_batch(
                        [*keys, *_encode_pages(phrases, counts, bounds)],
                        names=schema.names,
                    ).cast(schema)
    release_memory()


def _count_active_phrases(
    texts: list[bytes], lang: str, schedule: ScanSchedule, scan: int
) -> Iterator[tuple]:
    """Yield page keys, active phrases and counts for each phrase length, sorted by page key (start scan, bucket)."""
    words = TokenizedTexts(texts, _PHRASE_WORDS)
    if not len(words):
        return
    ids, vocabulary = words.encoded()
    space = pa.scalar(b" ", vocabulary.type)
    after_delimiter = np.zeros(len(words) + 1, bool)
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(words.joined.translate(_IS_DELIMITER), bool)
    )
    after_delimiter[np.searchsorted(words.starts, delimiter_offsets)] = True
    if scan < schedule.shards:
        yield np.zeros(1, np.int64), pa.array([b""], vocabulary.type), np.array(
            [len(words)]
        )

    # ``ids[i]`` is the id of the phrase starting at word ``positions[i]``. The other arrays are indexed by phrase id.
    word_hashes = _tokenize_phrases(vocabulary).hashes()
    positions, phrase_words = np.arange(len(words)), [np.arange(len(vocabulary))]
    hashes = mix(_language_seed(lang) + word_hashes)
    start = np.zeros(len(vocabulary), np.int64)
    while True:
        active = np.flatnonzero(start > scan - schedule.shards)
        page_keys = start[active] * schedule.buckets + (
            hashes[active] % schedule.buckets
        ).view(np.int64)
        order = stable_argsort(page_keys)
        if len(active := active[order]):
            phrases = pc.binary_join_element_wise(
                *(vocabulary.take(word_ids[active]) for word_ids in phrase_words), space
            )
            yield page_keys[order], phrases, np.bincount(ids)[active]
        if len(phrase_words) == schedule.max_words:
            return

        frequent_since = np.maximum(schedule.frequent_since(hashes), start)
        is_frequent = (frequent_since <= scan)[ids]
        pairs = np.flatnonzero(
            is_frequent[:-1]
            & is_frequent[1:]
            & (np.diff(positions) == 1)
            & ~after_delimiter[positions[1:]]
        )
        if not len(pairs):
            return
        candidates = pa.array(
            ids[pairs].astype(np.int64) * len(hashes) + ids[pairs + 1]
        ).dictionary_encode()
        prefix_ids, suffix_ids = np.divmod(
            candidates.dictionary.to_numpy(), len(hashes)
        )
        positions = positions[pairs]
        ids = candidates.indices.to_numpy()
        phrase_words = [
            *(word_ids[prefix_ids] for word_ids in phrase_words),
            phrase_words[-1][suffix_ids],
        ]
        hashes = mix(hashes[prefix_ids] + word_hashes[phrase_words[-1]])
        start = np.maximum(frequent_since[prefix_ids], frequent_since[suffix_ids])


def _merge_bucket_counts(pages: pa.Table, min_count: int, closing: int) -> pa.Table:
    """Sum one bucket's counts into new pages. If counting started in scan ``closing``, keep only frequent phrases."""
    phrases, counts = _decode_pages(pages)
    encoded = phrases.dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts)

    group_key = pages.select(["lang", "start", "bucket"]).slice(0, 1)
    tables = []
    for is_frequent in (
        [True] if group_key["start"][0].as_py() == closing else [True, False]
    ):
        selected = np.flatnonzero((totals >= min_count) == is_frequent)
        bounds = np.append(np.arange(0, len(selected), PAGE_PHRASES), len(selected))
        keys = [
            *group_key.take(np.zeros(len(bounds) - 1, np.int64)).columns,
            np.full(len(bounds) - 1, is_frequent),
        ]
        columns = [
            *keys,
            *_encode_pages(encoded.dictionary.take(selected), totals[selected], bounds),
        ]
        tables.append(pa.table(columns, names=pages.column_names).cast(pages.schema))
    return pa.concat_tables(tables)


def _find_new_slots(pages: DataFrame, shared: Broadcast) -> np.ndarray:
    """Return the unset slots of frequent phrases that can be extended, collecting them to the driver as a bitmap."""

    def build_bitmap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule: ScanSchedule = shared.value
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                phrases, _ = _decode_pages(
                    pa.table(batch.filter(pc.equal(batch["lang"], lang)))
                )
                slots = schedule.slots_of(
                    _hash_phrases(phrases, lang, schedule.max_words - 1)
                ).ravel()
                slots = np.sort(slots[schedule.slots[slots] == _UNSET_SLOT])
                starts = run_bounds(slots >> 6)[:-1]
                bits = np.bitwise_or.reduceat(1 << slots % 64, starts)
                yield pa.record_batch({"word": slots[starts] >> 6, "bits": bits})

    partial_bitmaps = pages.filter("frequent").mapInArrow(
        build_bitmap, "word bigint, bits bigint"
    )
    bitmap = (
        partial_bitmaps.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(bitmap["bits"].to_numpy().view(np.uint8), bitorder="little")
    )
    return bitmap["word"].to_numpy()[set_bits >> 6] << 6 | set_bits % 64


def _hash_phrases(phrases: pa.Array, lang: str, max_words: int) -> np.ndarray:
    """Hash the phrases that have 1 to ``max_words`` words, matching the hashes computed during a scan."""
    words = _tokenize_phrases(phrases)
    bounds = np.searchsorted(
        words.starts,
        words.offsets[0] + lengths_to_offsets(pc.binary_length(phrases).to_numpy() + 1),
    )
    word_hashes = words.hashes()
    lengths = np.diff(bounds)
    hashes = np.full(len(phrases), _language_seed(lang))
    for position in range(max_words):
        remaining = np.flatnonzero(lengths > position)
        hashes[remaining] = mix(
            hashes[remaining] + word_hashes[bounds[remaining] + position]
        )
    return hashes[(lengths > 0) & (lengths <= max_words)]


def _pages_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        phrases, counts = _decode_pages(pa.table(batch))
        page_idx = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["counts"]).to_numpy() // counts.itemsize,
        )
        columns = [
            batch["lang"].take(page_idx),
            phrases.cast(batch["phrases"].type),
            counts,
            batch["start"].take(page_idx),
        ]
        yield pa.record_batch(columns, names=["lang", "phrase", "count", "first_scan"])


def _language_seed(lang: str) -> np.uint64:
    return np.uint64(zlib.crc32(lang.encode()))


def _join_phrases(phrases: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, phrases), pa.scalar(b"\n", phrases.type)
    )


def _tokenize_phrases(phrases: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        _join_phrases(phrases, np.array([0, len(phrases)])).to_pylist(), _PHRASE_WORDS
    )


def _encode_pages(
    phrases: pa.Array, counts: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    return _join_phrases(phrases, bounds), packed(counts, bounds)


def _decode_pages(pages: pa.Table) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(
        pages["phrases"].cast(pa.large_binary()).combine_chunks(), b"\n"
    )
    return lines.flatten(), unpack_arrays(pages["counts"], np.int64)
