"""Check phrase counts against a brute-force count, and collocations against the reference SQL."""

import re
from collections import Counter
from random import Random

import pytest

from shelfmark.llm import queries
from shelfmark.llm.collocations import MAX_SCORE, best_collocations, mine_collocations
from shelfmark.llm.phrase_counts import count_phrases
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, sample_data_dir


def brute_force(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang, _ in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in segment.split()]
            phrases = (
                words[i : i + n]
                for n in range(max_words + 1)
                for i in range(len(words) - max(n, 1) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(phrase))
                for phrase in phrases
            )
    return [(*key, count) for key, count in counts.items() if count >= min_count]


def generate_rows():
    rng = Random(1)
    words = ["a", "A", "É", "é", "\0", *(f"w{n}" for n in range(200))]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\r", "?!"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]

    def random_text():
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, weights, k=rng.randrange(150))
        )

    return [
        (doc_id, random_text(), rng.choice(["en", "en", "", "und", None]), None)
        for doc_id in range(300)
    ]


def test_ngram_lengths_are_interleaved_and_counts_are_exact(spark):
    rows = generate_rows()
    actual = count_phrases(
        create_df(spark, DOCUMENTS_SCHEMA, rows), max_words=4, min_count=4, shards=3
    ).collect()
    assert_same_rows([row[:3] for row in actual], brute_force(rows, 4, 4))
    first_scans = {(row.phrase.count(" ") + 1, row.first_scan) for row in actual}
    # Counting starts for some bigrams and even trigrams before the unigram pass ends; others start in later scans.
    assert first_scans >= {(1, 0), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (3, 4)}


def test_counts_are_exact_when_saturated_schedule_cannot_prune(spark):
    rows = generate_rows()
    counts_df = count_phrases(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        max_words=3,
        min_count=3,
        shards=2,
        max_slots=300,
    )
    assert_same_rows(counts_df.drop("first_scan").collect(), brute_force(rows, 3, 3))


def test_top_collocations_matches_sql_on_sample_data(spark):
    assert_query_matches_sql(
        spark, queries.top_collocations, sample_data_dir("sf0.01"), "documents"
    )


def test_handles_edge_case_rows_ties_and_subsumed_phrases(spark):
    texts = [*EDGE_CASE_TEXTS, *["New York City. new york, b b; c d"] * 10, "new"]
    documents_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(None, text, None, None) for text in texts])
    )
    result_df = best_collocations(mine_collocations(documents_df, shards=1), 3).drop(
        "n"
    )
    expected = [
        ("und", 1, "c d", 10, 10, 10, 1_000_000),
        ("und", 2, "ab ab ab", 399_998, 400_000, 399_999, 999_992),
        ("und", 3, "new york city", 10, 21, 10, 476_190),
    ]
    assert sorted(result_df.collect()) == expected


def test_scores_are_exact_when_products_overflow_int64(spark):
    n_docs, n_words = 8, 400_001
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "a " * n_words, "en", None) for i in range(n_docs)],
    )
    trigrams = n_docs * (n_words - 2)
    unigrams = n_docs * n_words
    bigrams = n_docs * (n_words - 1)
    assert MAX_SCORE * trigrams**2 > 2**63
    expected = (
        "en",
        "a a a",
        trigrams,
        unigrams,
        bigrams,
        unigrams,
        MAX_SCORE * trigrams**2 // (unigrams * bigrams),
    )
    assert mine_collocations(documents_df, shards=1).collect() == [expected]


def test_empty_input(spark):
    assert (
        best_collocations(
            mine_collocations(create_df(spark, DOCUMENTS_SCHEMA, []), shards=1), 5
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="scans"):
        count_phrases(
            create_df(spark, DOCUMENTS_SCHEMA, []), max_words=5, min_count=1, shards=100
        )
