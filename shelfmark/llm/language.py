"""Identify the languages of a document with a mixture model.

Each language is modelled as a distribution of character n-grams, counted over all labelled documents,
which gives each word a likelihood under each language. Expectation-maximisation (EM) then fits the
mixture weights to a document's words. A language is added to the mixture only if it improves the
log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).

A uniform background component absorbs the words that no known language explains, so text in an
unknown script gets a low score instead of a confident misclassification.

The model is sparse and supports any number of languages. They are scored one at a time into a table that
spills to disk if it is large.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_offsets, stable_argsort
from shelfmark.llm.spill import SpillArray
from shelfmark.llm.tasks import (
    chunk_texts,
    limit_arrow_batch_size,
    map_texts,
    release_memory,
    broadcast_with_code,
    text_bytes,
    with_row_struct,
)
from shelfmark.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    SPACE,
    TokenizedTexts,
    code_points,
)
from shelfmark.sources.scratch import SavedTable, save, tidy

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Size limit for the broadcast model, at eight bytes per entry. Above it, adjacent buckets are merged.
MAX_ENTRIES = 8 << 20
# Number of languages whose counts a task keeps in memory, at 2 MiB each.
COUNT_BATCH_SIZE = 16
MAX_TABLE_VALUES = 1 << 21
SMOOTHING = 0.01
# Each character appears in this many n-grams but should count as evidence only once.
GRAMS_PER_CHARACTER = MAX_NGRAM_LENGTH * (MAX_NGRAM_LENGTH + 1) // 2
# Cap a single word's evidence against a language, since names and loanwords occur in any language.
MAX_WORD_EVIDENCE = 12.0

MAX_EM_STEPS = 200
EM_TOLERANCE = 1e-3

_HASH_FACTOR = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse log odds per language and hashed n-gram, relative to a uniform distribution.

    Language ``i`` uses the slice ``bounds[i] : bounds[i + 1]`` of ``buckets`` and ``log_odds``, and
    ``unseen[i]`` for all other buckets. A bucket is an n-gram's hash shifted right by ``dropped_bits``.
    """

    languages: tuple[str, ...]
    dropped_bits: int
    bounds: np.ndarray
    buckets: np.ndarray
    log_odds: np.ndarray
    unseen: np.ndarray

    def dense(self, lang_index: int) -> np.ndarray:
        """Return one language's log odds as a dense array indexed by hash."""
        values = np.full(BUCKETS >> self.dropped_bits, self.unseen[lang_index])
        lang_slice = slice(*self.bounds[lang_index:][:2])
        values[self.buckets[lang_slice]] = self.log_odds[lang_slice]
        return (
            np.repeat(values, 1 << self.dropped_bits) if self.dropped_bits else values
        )


@tidy
def fit_languages(labelled: DataFrame, max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Fit a model on the n-grams of each full ``text``, by ``lang``. Rows with no label or no letters are ignored.

    Every label is kept. If the model exceeds ``max_entries`` counts, buckets are merged for all languages.
    """
    training_df = labelled.select(
        labelled.lang.cast("string"), text_bytes(labelled.text).alias("text")
    ).dropna()
    limit_arrow_batch_size(labelled.sparkSession)

    def aggregate_counts(df: DataFrame) -> SavedTable:
        return save(
            df.groupBy("lang", "bucket").agg(F.sum("count").alias("count")),
            entries="count(*)",
        )

    counts = aggregate_counts(
        training_df.mapInArrow(_count_ngrams, "lang string, bucket int, count bigint")
    )
    dropped_bits = 0
    while counts.totals["entries"] > max_entries and dropped_bits < BUCKET_BITS:
        counts = aggregate_counts(
            counts.rows.withColumn("bucket", F.shiftright("bucket", 1))
        )
        dropped_bits = dropped_bits + 1

    counts_table = counts.rows.toArrow()
    languages = sorted(counts_table["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        counts_table["lang"], value_set=pa.array(languages, counts_table["lang"].type)
    ).to_numpy()
    order = stable_argsort(lang_indices)
    bucket_counts = counts_table["count"].to_numpy()
    means = (
        np.bincount(lang_indices, bucket_counts, len(languages))
        / (BUCKETS >> dropped_bits)
        + SMOOTHING
    )
    log_odds = np.log((bucket_counts + SMOOTHING) / means[lang_indices]).astype(
        np.float32
    )
    unseen = np.log(SMOOTHING / means).astype(np.float32)
    bounds = lengths_to_offsets(np.bincount(lang_indices))
    buckets = counts_table["bucket"].to_numpy()[order]
    return LanguageModel(
        tuple(languages), dropped_bits, bounds, buckets, log_odds[order], unseen
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return each document as a ``row`` struct with the language ``mixture`` of its ``text``, largest share first.

    ``lang_pred`` is the dominant language. ``score`` is its share of the words times the probability
    that it is not one of the excluded languages. Each additional language must improve the
    log-likelihood by ``penalty`` times the log of the word count.

    Predictions depend only on the full text, so duplicate rows get the same result. Texts that are null
    or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to
    the language that sorts first. Empty input produces empty output.
    """
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    prediction = map_texts(
        partial(_predict_languages, broadcast_model, penalty),
        documents.text,
        _PREDICTION_SCHEMA,
    )
    return with_row_struct(documents, found=prediction).select("row", "found.*")


def filter_by_predicted_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose dominant language scores at least ``min_score`` and is in ``wanted`` (default: any).

    Raises ``ValueError`` if the model has no languages or lacks a wanted one, to avoid silently dropping rows.
    """
    if not model.languages or not set(wanted or ()) <= set(model.languages):
        raise ValueError(
            f"the model cannot identify {'any language' if wanted is None else sorted(wanted)}"
        )
    predictions = identify_languages(documents, model)
    is_wanted = (
        predictions.lang_pred != UNDETERMINED
        if wanted is None
        else predictions.lang_pred.isin(list(wanted))
    )
    return predictions.filter(is_wanted & (predictions.score >= min_score)).select(
        "row.*"
    )


def fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a components-by-words matrix and return the mixture weights and their log-likelihood."""
    num_components, num_words = likelihoods.shape
    weights = np.full(num_components, 1 / num_components)
    for _ in range(MAX_EM_STEPS):
        prev_weights = weights
        weights = weights * (likelihoods @ (1 / (weights @ likelihoods))) / num_words
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights, np.log(weights @ likelihoods).sum()


def select_mixture(
    likelihoods: np.ndarray, component_logliks: np.ndarray, penalty: float
) -> dict[int, float]:
    """Return mixture weights by penalised forward selection, starting from the most likely single component."""
    min_gain = penalty * math.log(likelihoods.shape[1] + 1)
    selected = [int(component_logliks.argmax())]
    weights = [1.0]
    loglik = component_logliks.max()
    full_weights, full_loglik = fit_mixture_weights(likelihoods)
    for component in np.argsort(-full_weights, kind="stable").tolist():
        if full_loglik - loglik <= min_gain:
            break
        if component not in selected:
            candidate_weights, candidate_loglik = fit_mixture_weights(
                likelihoods[[*selected, component]]
            )
            if candidate_loglik - loglik > min_gain:
                selected = [*selected, component]
                weights = candidate_weights.tolist()
                loglik = candidate_loglik
    return dict(zip(selected, weights))


class _NgramFeatures:
    """Tokenized texts, limited to words containing a letter, with the hashed n-grams of each distinct word.

    Text ``i`` consists of the vocabulary entries ``codes[bounds[i] : bounds[i + 1]]``. Each array in
    ``buckets`` holds one n-gram per character of each entry, plus one for the end-of-word boundary.
    """

    def __init__(self, texts: list[bytes]) -> None:
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        codes, vocabulary = words.encoded()
        padding = b" " * (MAX_NGRAM_LENGTH - 1)
        entries = pa.LargeListArray.from_arrays([0, len(vocabulary)], vocabulary)
        joined = (
            padding
            + pc.binary_join(entries, pa.scalar(padding, vocabulary.type))[0].as_py()
            + b" "
        )
        codepoints = code_points(joined.decode(errors="replace").lower())

        in_word = codepoints != SPACE
        prev_in_word = np.roll(in_word, 1)
        positions = np.flatnonzero(in_word | prev_in_word)
        self.entry_starts = np.flatnonzero(~prev_in_word[positions])
        self.entry_lengths = np.diff(self.entry_starts, append=len(positions))
        self.buckets = []
        hashes = np.zeros_like(codepoints)
        for _ in range(MAX_NGRAM_LENGTH):
            hashes = (np.roll(hashes ^ (hashes >> 15), 1) + codepoints) * _HASH_FACTOR
            self.buckets.append(
                (hashes[positions] >> (32 - BUCKET_BITS)).astype(np.intp)
            )

        is_letter = np.strings.isalpha(codepoints[positions].view("<U1"))
        has_letter = np.logical_or.reduceat(is_letter, self.entry_starts)[codes]
        self.codes = codes[has_letter]
        self.bounds = lengths_to_offsets(has_letter)[words.bounds]

    def counts(self) -> np.ndarray:
        """Count the occurrences of each bucket across the texts."""
        frequencies = np.repeat(
            np.bincount(self.codes, minlength=len(self.entry_starts)),
            self.entry_lengths,
        )
        return sum(
            np.bincount(buckets, frequencies, BUCKETS) for buckets in self.buckets
        ).astype(np.int64)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over the n-grams of each vocabulary entry."""
        return np.add.reduceat(
            sum(values.take(buckets) for buckets in self.buckets), self.entry_starts
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush_counts(lang: str) -> pa.RecordBatch:
        lang_counts = counts.pop(lang)
        buckets = np.flatnonzero(lang_counts).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "count": lang_counts[buckets],
            }
        )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts[lang] = counts.pop(lang, 0) + _NgramFeatures(texts).counts()
            if len(counts) > COUNT_BATCH_SIZE:
                yield flush_counts(next(iter(counts)))
    yield from map(flush_counts, list(counts))
    release_memory()


def _table(num_components: int, num_words: int) -> np.ndarray:
    if num_components * num_words <= MAX_TABLE_VALUES:
        return np.zeros((num_components, num_words))
    return SpillArray(np.float64, (num_words,)).mapped(num_components)


def _predict_languages(
    shared: Broadcast, penalty: float, texts: list[bytes]
) -> list[tuple]:
    model: LanguageModel = shared.value
    features = _NgramFeatures(texts)
    # The last row is the background component for unknown words, whose log odds are 0 by definition.
    evidence = _table(len(model.languages) + 1, len(features.entry_starts))
    for lang_index in range(len(model.languages)):
        evidence[lang_index] = features.totals(model.dense(lang_index))
    evidence /= GRAMS_PER_CHARACTER
    evidence -= evidence.max(axis=0)
    np.maximum(evidence, -MAX_WORD_EVIDENCE, out=evidence)

    def predict(word_codes: np.ndarray) -> tuple:
        if not len(word_codes) or not model.languages:
            return UNDETERMINED, 0.0, []
        word_evidence = evidence.take(
            word_codes, axis=1, out=_table(len(evidence), len(word_codes)), mode="clip"
        )
        component_logliks = word_evidence.sum(axis=1)
        weights = select_mixture(
            np.exp(word_evidence, out=word_evidence), component_logliks, penalty
        )
        ranked = sorted(
            weights.keys() - {len(model.languages)},
            key=lambda index: (-weights[index], index),
        )
        if not ranked:
            return model.languages[component_logliks[:-1].argmax()], 0.0, []
        excluded_log_ratios = [
            loglik - component_logliks[ranked[0]]
            for index, loglik in enumerate(component_logliks)
            if index not in weights
        ]
        score = weights[ranked[0]] * math.exp(
            -np.logaddexp.reduce([0.0, *excluded_log_ratios])
        )
        return (
            model.languages[ranked[0]],
            min(score, 1.0),
            [(model.languages[index], weights[index]) for index in ranked],
        )

    return [
        predict(features.codes[start:end])
        for start, end in pairwise(features.bounds.tolist())
    ]
