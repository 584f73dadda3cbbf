"""Test substring deduplication against a brute-force index of the lowest doc_id containing each window."""

import hashlib
import re
from random import Random

import pytest

from shelfmark.llm import anchors, queries
from shelfmark.llm.repeats import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, sample_data_dir


def brute_force(rows, window):
    rows, first_doc_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        first_doc_by_window.update(
            (text[start : start + window], doc_id)
            for start in range(len(text) - window + 1)
        )
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + window]] < doc_id:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(documents_df, rows, window, **options):
    actual_df = find_repeats(documents_df, window, **options).select(
        "row.doc_id", "n_bytes", "spans", "kept"
    )
    assert_same_rows(actual_df.collect(), brute_force(rows, window))


@pytest.mark.parametrize(
    ("window", "options"),
    [(50, {}), (50, {"shard_bytes": 4000, "crowd": 5}), (7, {"memory_bytes": 200_000})],
    ids=["plain", "crowded and overloaded", "short windows in little memory"],
)
def test_overlapping_duplicate_passages_match_brute_force(spark, window, options):
    rng, texts = Random(window), []
    for _ in range(150):
        fragments = [
            " ".join(generate_words(rng, rng.randrange(9))),
            "é€😀 a line that nearly all of them have ",
        ]
        for source in rng.sample(texts, min(len(texts), 2)):
            start = rng.randrange(len(source))
            fragments.append(
                source[
                    start : start + rng.choice([window - 1, window, window + 1, 150])
                ]
            )
        texts.append("".join(rng.sample(fragments, len(fragments))))
    texts += texts[:5] * 3
    ids = [rng.randrange(-60, 60) for _ in texts]
    assert_matches_brute_force(
        create_documents_df(spark, texts, ids), zip(ids, texts), window, **options
    )


def test_sample_documents_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force(rows, 50)
    ]
    assert_same_rows(
        queries.repeated_passages(spark, sample_data_dir("sf0.01")).collect(), expected
    )


def test_hot_passage_is_detected_by_sampling_and_spread_across_buckets(spark):
    passage = " ".join(generate_words(Random(1), 100))
    texts_df = create_df(
        spark,
        "key bigint, text string",
        [(key, f"{key} {passage}") for key in range(2000)],
    )
    ranges_df = anchors.bucket_ranges_by_anchor(
        texts_df.selectExpr("key", "binary(text) AS text"),
        50,
        total_bytes=0,
        crowd=10**6,
    )
    buckets = (
        ranges_df.filter("start > 50").groupBy("home", "crowded").count().collect()
    )
    assert len(buckets) > 30 and all(row.crowded for row in buckets)


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, f"{text}!") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    passage = "".join(generate_words(Random(2), 20))
    rows += [
        (None, passage),
        (40, passage),
        (40, passage),
        (40, f"{passage}?"),
        (41, passage),
        (41, passage),
    ]
    ids, texts = zip(*rows)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids)
    ).selectExpr("*", "0 AS key")
    assert_matches_brute_force(documents_df, rows, 50)


def test_removal_respects_utf8_character_boundaries(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, ["same wordsé", "the same wordsè!", None])
    )
    deduped_df = remove_repeats(documents_df, min_bytes=8)
    assert deduped_df.columns == documents_df.columns
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "same wordsé",
        1: "the !",
        2: None,
    }


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
