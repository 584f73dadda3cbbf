"""Detect and mask personal data (PII) with patterns and a skip-chain conditional random field (CRF).

Patterns match email and IP addresses and card and phone numbers. The CRF adds person names, usernames, ID
numbers, and secrets such as passwords and access tokens. It shares potentials between distant occurrences
of identical or similar words, so an entity introduced once is also detected where it appears without context.
Each document is labelled within one task. Computing the common words shuffles only hashes, counts, and
texts that may be duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import KeyTable, is_run_start
from shelfmark.llm.bloom import might_contain
from shelfmark.llm.pii_graph import (
    EDGE_KINDS,
    FEATURE_COUNT,
    LABELS,
    MentionGraph,
    hash_words,
)
from shelfmark.llm.pii_patterns import Span
from shelfmark.llm.pii_surrogates import inject_surrogates
from shelfmark.llm.skip_chain import ConditionalRandomField, train
from shelfmark.llm.stop_words import STOP_WORDS
from shelfmark.llm.tasks import (
    chunk_texts,
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    text_bytes,
    with_row_struct,
)
from shelfmark.llm.words import (
    SINGLE_BYTE_TRANSLATION,
    TokenizedTexts,
    encode_single_byte,
)
from shelfmark.sources.scratch import save, tidy

# Minimum document frequency of a common word, as a fraction and as a count of distinct texts. Both must be met.
COMMON_SHARE = 0.05
COMMON_TEXTS = 10
MIN_FEATURE_TEXTS = 2

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Tagger:
    """A trained CRF (``field``), its feature vocabulary (``traits``), and words too frequent to be names (``common``)."""

    field: ConditionalRandomField
    traits: KeyTable
    common: KeyTable

    @classmethod
    def trained_on(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], common_words: KeyTable
    ) -> Tagger:
        mentions = MentionGraph([text for text, _ in examples], common_words)
        labels = mentions.labels_of([spans for _, spans in examples])
        features = mentions.shared_traits(MIN_FEATURE_TEXTS)
        crf = train(
            mentions.graph(features),
            labels,
            len(LABELS),
            FEATURE_COUNT + len(features.keys),
            len(EDGE_KINDS),
        )
        return cls(crf, features, common_words)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        mentions = MentionGraph(texts, self.common)
        return mentions.spans_of(self.field.labels(mentions.graph(self.traits)))


def fit_tagger(
    annotated: DataFrame, max_texts: int = 2000, max_characters: int = 10_000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Weights are fitted on a hash-based sample of at most ``max_texts`` untruncated texts no longer than
    ``max_characters``. Common words are computed over all texts, regardless of length. Rows with a null
    text or spans are dropped. A tagger trained on no examples detects only pattern matches.
    """
    annotated = annotated.select("text", "spans").dropna()
    sample = _sample(annotated, max_texts, max_characters)
    examples = [
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    ]
    return Tagger.trained_on(examples, _common_words(annotated))


def bootstrap_tagger(
    documents: DataFrame,
    max_texts: int = 500,
    max_characters: int = 1000,
    seed: int = 0,
) -> Tagger:
    """Train a tagger without annotations by injecting synthetic PII into texts sampled as in ``fit_tagger``."""
    base_texts = [
        text for (text,) in _sample(documents.select("text"), max_texts, max_characters)
    ]
    rng = Random(seed)
    padded = [*base_texts, *[""] * (max_texts - len(base_texts))]
    return Tagger.trained_on(
        [inject_surrogates(base_text, rng) for base_text in padded],
        _common_words(documents),
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each document as a ``row`` struct, along with the PII ``spans`` found in its full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are ordered by
    kind (email, ip, card, phone, person, handle, id, secret), then by start. Spans from different
    patterns may overlap; the CRF only labels words outside them.

    Null and empty texts have no spans. Each row is tagged independently, regardless of its other
    columns, so duplicate rows get identical spans. Empty input returns no rows.
    """
    return with_row_struct(
        documents,
        spans=map_texts(
            lambda texts: tagger.tag(_decode_texts(texts)),
            documents.text,
            _SPANS_SCHEMA,
        ),
    )


def mask_personal_data(text: Column, tagger: Tagger) -> Column:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged and nulls are preserved."""

    def mask_batch(encoded: list[bytes]) -> list[str]:
        texts = _decode_texts(encoded)
        return list(map(_mask_spans, texts, tagger.tag(texts)))

    return F.when(text.isNotNull(), map_texts(mask_batch, text, "string"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


@tidy
def _common_words(documents: DataFrame) -> KeyTable:
    """Return hashed stop words and common words. The latter are bounded by mean words per text / ``COMMON_SHARE``."""
    texts = documents.select(text_bytes(documents.text).alias("text")).dropna()
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    hash_counts = save(texts.groupBy("text_hash").count(), distinct="count(*)")
    maybe_duplicate = might_contain(hash_counts.rows.filter("count > 1"), "text_hash")
    distinct_texts = (
        texts.filter(~maybe_duplicate)
        .select("text")
        .union(texts.filter(maybe_duplicate).select("text").distinct())
    )

    limit_arrow_batch_size(documents.sparkSession)
    partial_counts = distinct_texts.mapInArrow(
        _count_texts_by_word, "word long, texts long"
    )
    min_doc_freq = max(COMMON_SHARE * hash_counts.totals["distinct"], COMMON_TEXTS)
    frequent = (
        partial_counts.groupBy("word")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= min_doc_freq)
    )
    hashes = np.array([row.word for row in frequent.collect()], np.int64).view(
        np.uint64
    )
    return KeyTable(np.append(hashes, hash_words(STOP_WORDS)))


def _count_texts_by_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies: each ``word`` hash and the number of ``texts`` containing it."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = TokenizedTexts(
                encode_single_byte(_decode_texts(chunk)), SINGLE_BYTE_TRANSLATION
            )
            hashes = words.hashes()
            for start, end in pairwise(words.bounds.tolist()):
                hashes[start:end].sort()
            is_first = is_run_start(hashes) | is_run_start(
                np.repeat(np.arange(len(chunk)), words.counts())
            )
            hashes, counts = np.unique(hashes[is_first], return_counts=True)
            yield pa.record_batch({"word": hashes.view(np.int64), "texts": counts})
    release_memory()


def _sample(df: DataFrame, max_texts: int, max_characters: int) -> list:
    """Sample rows by hash. Prefilter to about ``2 * max_texts`` rows, or every task would send its own ``max_texts``."""
    eligible = df.filter(F.length("text") <= max_characters)
    sampled = eligible.filter(
        F.pmod(F.xxhash64("text"), F.lit(max(eligible.count(), 1))) < 2 * max_texts
    )
    return sampled.distinct().orderBy(F.xxhash64("text"), *df.columns).take(max_texts)
