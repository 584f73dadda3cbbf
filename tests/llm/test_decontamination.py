"""Check the suffix-array contamination search against a brute-force sliding-window scan."""

import os
import re
import time
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.decontamination import drop_contaminated, find_contamination
from shelfmark.llm.suffix_array import SuffixArray, find_longest_matches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, sample_data_dir, with_scratch_folder


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, window_size):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    assert SuffixArray(np.array(tokens)).order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (300, 400)]
)
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = Random(1)
    texts = [
        " ".join(generate_words(rng, rng.randrange(60), 4)) for _ in range(120)
    ] + ["W1, w2-W3!", None]
    items = [
        (i % 25, " ".join(generate_words(rng, rng.randrange(3, 20), 4)))
        for i in range(30)
    ]
    items += [
        (None, "w1 w2 w3"),
        (100, None),
        (101, "..."),
        (102, items[0][1]),
        items[1],
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        6,
        shard_bytes,
        block_bytes,
    )
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force(
            row.row.text, items, 6
        )
        for start, length, item_id, item_start in row.matches:
            sources = [
                tokenize(text)
                for source_id, text in items
                if str(source_id) == str(item_id)
            ]
            passage = tokenize(row.row.text)[start : start + length]
            assert passage in [
                source[item_start : item_start + length] for source in sources
            ]


def test_locates_longest_match(spark):
    item = generate_words(Random(2), 40)
    text = " ".join(["before"] * 7 + item[5:30] + ["after"] + item[:9])
    (row,) = find_contamination(
        create_documents_df(spark, [text]),
        create_benchmark_df(spark, [(8, " ".join(item))]),
    ).collect()
    assert [tuple(match) for match in row.matches] == [(7, 25, "8", 5)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 1), min_size=1, max_size=40),
    st.lists(st.integers(0, 1), max_size=40),
)
def test_longest_matches_return_length_and_earliest_source(text, source):
    tokens = [*text, 2, 0, 1, *source, 3]
    starts = range(len(text))
    sources = range(len(text) + 1, len(tokens) - 1)
    lcps = [
        [
            len(os.path.commonprefix([tokens[start:], tokens[other:]]))
            for other in sources
        ]
        for start in starts
    ]
    actual = find_longest_matches(np.array(tokens), np.array(starts), np.array(sources))
    assert list(zip(*actual)) == [
        (max(lengths), sources[np.argmax(lengths)]) for lengths in lcps
    ]


def test_matches_full_copy_of_long_item_within_time_limit(spark):
    items = [(1, " ".join(generate_words(Random(4), 100_000))), (2, "ab " * 100_000)]
    documents_df = create_documents_df(
        spark, [f"before {text} after" for _, text in items]
    )
    start_time = time.monotonic()
    rows = (
        find_contamination(documents_df, create_benchmark_df(spark, items))
        .select("matches")
        .collect()
    )
    assert [[tuple(match) for match in row.matches] for row in rows] == [
        [(1, 100_000, item_id, 0)] for item_id in "12"
    ]
    assert time.monotonic() - start_time < 60


def test_multiple_blocks_match_single_block_without_writing_text(spark, tmp_path):
    words = generate_words(Random(3), 60)
    spans = [(0, 40), (0, 40), (5, 20), (0, 12), (25, 40), (30, 55), (33, 45)]
    items = [
        (item_id, " ".join(words[start:end]))
        for item_id, (start, end) in enumerate(spans)
    ]
    session = with_scratch_folder(spark, tmp_path)
    documents_df = with_conflicting_columns(
        create_documents_df(session, [*[" ".join(words)] * 3, *EDGE_CASE_TEXTS])
    )
    single_block_df, multi_block_df = (
        find_contamination(
            documents_df, create_benchmark_df(session, items), block_bytes=size
        ).selectExpr("row.doc_id", "* EXCEPT (row)")
        for size in (1 << 20, 300)
    )
    rows = sorted(multi_block_df.collect())
    assert rows == sorted(single_block_df.collect())
    assert [tuple(match) for match in rows[0].matches] == [
        (0, 40, "0", 0),
        (30, 25, "5", 0),
    ]
    (hits_dir,) = tmp_path.iterdir()
    assert pq.read_table(hits_dir).shape == (1, 3)


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = create_documents_df(spark, ["a b c", "d e f"]).coalesce(1)
    assert (
        drop_contaminated(
            documents_df, create_benchmark_df(spark, [(1, "c d")])
        ).count()
        == 2
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "AB " * 12, "AB " * 12]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, [(1, "ab " * 30)])
    )
    hit_counts = [
        row.n_hit
        for row in find_contamination(documents_df, benchmark_df)
        .select("n_hit")
        .collect()
    ]
    assert hit_counts == [0] * (len(EDGE_CASE_TEXTS) - 1) + [400_000, 12, 12]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert [row.text for row in clean_df.collect()] == EDGE_CASE_TEXTS[:-1]
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a", None]), create_benchmark_df(spark, [])
        ).count()
        == 2
    )


def test_benchmark_overlap_matches_sql_on_sample_data(spark):
    assert_query_matches_sql(
        spark,
        queries.benchmark_overlap,
        sample_data_dir("sf0.01"),
        "documents",
        "benchmark",
    )
