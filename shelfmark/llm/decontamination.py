"""Find benchmark passages in training documents with suffix arrays, and remove the contaminated documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every benchmark suffix, up to the window length. Longer matches are extended
with an LCP array, so the cost per word does not grow with match length. Words are never compared by hash.
The benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block. A single
block needs no shuffle. With multiple blocks, only the hits are saved and then joined back at the end.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
*window* is ``window`` consecutive words of an item, or the whole of a shorter, non-empty item.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.llm.arrays import run_bounds, expand_runs
from shelfmark.llm.suffix_array import NO_TOKEN, SuffixArray, find_longest_matches
from shelfmark.llm.tasks import (
    map_texts,
    broadcast_with_code,
    text_bytes,
    with_row_struct,
)
from shelfmark.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts
from shelfmark.operators.ranking import PRECEDING_FRAME
from shelfmark.sources.scratch import materialize, read_saved_tables, save, tidy

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MATCHES_SCHEMA = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, item_ids: array<string>, matches: {_MATCHES_SCHEMA}>"
)

_COVERED_WORDS = """aggregate(
    matches,
    struct(0L AS words, 0L AS reach),
    (seen, next) -> struct(
        seen.words + greatest(next.start + next.length - greatest(next.start, seen.reach), 0) AS words,
        greatest(next.start + next.length, seen.reach) AS reach
    ),
    seen -> seen.words
)"""


@tidy
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``text`` overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts how many of its ``n_words`` are covered by a matching window, and ``item_ids`` lists
    the items of those windows, sorted as strings. ``matches`` holds the maximal verbatim matches: their
    ``start`` and ``length`` in words, and the ``item_id`` and ``item_start`` of their source (the
    first, if several tie).

    Null and empty texts have no words, and long texts are searched in full. Rows that share an
    ``item_id`` are one item; an item with a null id still matches but is not listed. Every document row
    produces one result row regardless of its other columns, and an empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        benchmark.item_id.cast("string"), text_bytes(benchmark.text).alias("text")
    )
    total_bytes = items.selectExpr(
        "sum(length(text) + coalesce(length(item_id), 0))"
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    blocks = [
        items.filter(
            f"text IS NOT NULL AND pmod(xxhash64(item_id, text), {num_blocks}) = {i}"
        )
        for i in range(num_blocks)
    ]

    if num_blocks == 1:
        findings = _search(
            documents.text, _broadcast_benchmark_block(blocks[0], window), shard_bytes
        )
        results = with_row_struct(documents, found=findings).select("row", "found.*")
    else:
        results = _search_block_by_block(documents, blocks, window, shard_bytes)
    return results.selectExpr(
        "row", "n_words", f"{_COVERED_WORDS} AS n_hit", "item_ids", "matches"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows of ``documents`` for which ``find_contamination`` finds no match."""
    return (
        find_contamination(documents, benchmark, window)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _broadcast_benchmark_block(block: DataFrame, window: int) -> Broadcast:
    return broadcast_with_code(
        block.sparkSession, _BenchmarkBlock(block.distinct().toArrow(), window)
    )


def _search(text: Column, shared: Broadcast, shard_bytes: int) -> Column:
    return map_texts(
        partial(_search_shard, shared), text, _FINDINGS_SCHEMA, shard_bytes
    )


def _search_block_by_block(
    documents: DataFrame, blocks: list[DataFrame], window: int, shard_bytes: int
) -> DataFrame:
    """Search each block and merge the findings. Hits are deduplicated by the digest of their text."""
    digest = F.unhex(F.sha2(F.coalesce(text_bytes(documents.text), F.lit(b"")), 256))
    saved_hits = []
    for block in blocks:
        shared = _broadcast_benchmark_block(block, window)
        findings = documents.select(
            digest.alias("digest"),
            _search(documents.text, shared, shard_bytes).alias("found"),
        )
        block_hits = findings.filter("size(found.matches) > 0").select(
            "digest", "found.item_ids", "found.matches"
        )
        saved_hits.append(save(block_hits.distinct()))
        shared.destroy()

    hits = materialize(_merge_block_hits(read_saved_tables(saved_hits)))
    n_words = F.coalesce(
        F.regexp_count(documents.text, F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    # Both join sides come directly from a shuffle, if any, so AQE can split partitions skewed by duplicate texts.
    joined = with_row_struct(documents, digest=digest, n_words=n_words).join(
        hits, "digest", "left"
    )
    return joined.selectExpr(
        "row",
        "n_words",
        *(f"nvl({name}, array()) AS {name}" for name in ("item_ids", "matches")),
    )


def _merge_block_hits(hits: DataFrame) -> DataFrame:
    """Merge hits into one row per ``digest``, dropping matches contained in a longer match from another block."""
    window_spec = "PARTITION BY digest ORDER BY start, length DESC, item_id NULLS LAST, item_start"
    max_end_expr = f"coalesce(max(start + length) OVER ({window_spec} {PRECEDING_FRAME}), 0) AS reach"
    maximal = (
        hits.selectExpr("digest", "inline(matches)")
        .selectExpr("*", max_end_expr)
        .filter("start + length > reach")
    )
    matches = named(
        matches="sort_array(collect_list(struct(start, length, item_id, item_start)))"
    )
    item_ids = named(
        item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))"
    )
    return (
        hits.groupBy("digest")
        .agg(*item_ids)
        .join(maximal.groupBy("digest").agg(*matches), "digest")
    )


class _BenchmarkBlock:
    """A block of benchmark items concatenated into one token sequence, with a separator after each item."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = TokenizedTexts(items["text"].to_pylist(), ALPHANUMERIC_TRANSLATION)
        self._codes, self._vocabulary = words.encoded()
        self._ends = words.bounds[1:]
        self.full_window = window
        self.ids = items["item_id"].to_pylist()
        self.item, self.place = (
            values.astype(np.int32) for values in expand_runs(words.counts() + 1)
        )
        # The required match length at each position. Positions near an item's end cannot reach it.
        self.window = np.minimum(words.counts(), window).astype(np.int32)[self.item]

    def in_terms_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the sequence with ``vocabulary``, using ``NO_TOKEN`` for separators and unknown words."""
        token_ids = (
            pc.index_in(self._vocabulary, value_set=vocabulary)
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        return np.insert(token_ids[self._codes], self._ends, NO_TOKEN)


def _search_shard(shared: Broadcast, texts: list[bytes]) -> list[tuple]:
    block: _BenchmarkBlock = shared.value
    words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    token_ids, vocabulary = words.encoded()
    index = SuffixArray(
        np.insert(token_ids, words.bounds[1:], len(vocabulary) + np.arange(len(texts)))
    )
    text_ids, word_offsets = expand_runs(words.counts() + 1)

    lengths = np.zeros(len(text_ids), np.int64)
    sources = np.zeros(len(text_ids), np.int64)
    items_by_text: list[set[int]] = [set() for _ in texts]
    pattern = block.in_terms_of(vocabulary)
    for length, starts, low, high in index.search(pattern, block.full_window):
        # Equal passages share a suffix array range and all other ranges are disjoint, so no position is listed twice.
        long_enough = np.flatnonzero(block.window[starts] <= length)
        distinct = long_enough[np.unique(low[long_enough], return_index=True)[1]]
        passage_ids, offsets = expand_runs(high[distinct] - low[distinct])
        positions = index.order[low[distinct][passage_ids] + offsets]
        lengths[positions], sources[positions] = length, starts[distinct][passage_ids]

        windows = np.flatnonzero(block.window[starts] == length)
        windows = windows[np.argsort(low[windows])]
        for start, end in pairwise(run_bounds(low[windows])):
            matched_items = set(block.item[starts[windows[start:end]]].tolist())
            for text_id in np.unique(
                text_ids[index.order[low[windows[start]] : high[windows[start]]]]
            ):
                items_by_text[text_id] |= matched_items
        if length == block.full_window:
            positions = np.sort(positions)
            lengths[positions], sources[positions] = _extend_matches(
                index.tokens, positions, pattern, starts, length
            )

    positions = np.flatnonzero(lengths)
    max_ends = np.maximum.accumulate(positions + lengths[positions])
    matches: list[list[tuple]] = [[] for _ in texts]
    for position in positions[run_bounds(max_ends)[:-1]]:
        source = sources[position]
        match = (
            word_offsets[position],
            lengths[position],
            block.ids[block.item[source]],
            block.place[source],
        )
        matches[text_ids[position]].append(match)
    item_ids = [
        sorted({block.ids[item] for item in items} - {None}) for items in items_by_text
    ]
    return list(zip(words.counts().tolist(), item_ids, matches))


def _extend_matches(
    tokens: np.ndarray,
    positions: np.ndarray,
    pattern: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and ``pattern`` offset of the longest match at each of ``positions``.

    Each position already matches a pattern window beginning at one of ``starts``. Longer matches consist
    of such windows, so only the words they cover are examined.
    """
    combined = np.append(tokens, pattern)
    seeds = np.append(positions, len(tokens) + starts)
    deltas = np.bincount(seeds, minlength=len(combined)) - np.bincount(
        seeds + window, minlength=len(combined)
    )
    covered = np.cumsum(deltas) > 0
    indices = np.flatnonzero(covered | np.roll(covered, 1))
    # Terminate each covered span with a unique sentinel token.
    spans = np.where(
        covered[indices],
        combined[indices],
        tokens.max() + 1 + np.cumsum(~covered[indices]),
    )
    lengths, sources = find_longest_matches(
        spans, *np.split(np.searchsorted(indices, seeds), [len(positions)])
    )
    return lengths, indices[sources] - len(tokens)
