"""Tests that check near-duplicate groups against an exact all-pairs comparison."""

import uuid
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from shelfmark.llm.shingles import SKETCH_BITS, LshScheme, sketch_distances
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan, sample_data_dir, measure_shuffle


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def brute_force(texts, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * (min_size + max_size)
        ):
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def edited(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return words


def generate_borderline_texts():
    """Generate loose clusters, a chain and shared-prefix texts, with many pairs on each side of the Jaccard threshold."""
    rng = Random(3)
    texts = []
    for _ in range(2):
        original = generate_words(rng, 100)
        texts += [edited(rng, original, rng.randrange(9)) for _ in range(30)]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 11)]
    shared_prefix = generate_words(rng, 80)
    texts += [
        shared_prefix + generate_words(rng, rng.randrange(6, 30)) for _ in range(30)
    ]
    for length in (5, 10, 50):
        exactly_at_threshold = generate_words(rng, length + 1)
        texts += [exactly_at_threshold, exactly_at_threshold[: 4 * length // 5 + 1]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + ["One", "oNE", "É", "é", "", None]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_groups_near_threshold_match_brute_force(request, session):
    texts = generate_borderline_texts()
    groups_df = group_near_duplicates(
        create_documents_df(request.getfixturevalue(session), texts), shingle_words=2
    )
    assert sorted(groups_df.drop("text_hash").collect()) == brute_force(texts, 2)


def test_sample_documents(spark):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, sample_data_dir("sf0.01")).collect()
    ) == brute_force(texts, 2)


def test_deduplicates_large_group_to_one_document(spark):
    rng = Random(4)
    original = generate_words(rng, 200)
    texts = [" ".join(edited(rng, original, i % 2)) for i in range(6000)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(create_documents_df(spark, texts)).collect()
    ] == [0]


def generate_templated_texts(num_texts, suffix_lengths):
    rng = Random(5)
    template = generate_words(rng, 160)
    return [
        " ".join(template + generate_words(rng, rng.choice(suffix_lengths)))
        for _ in range(num_texts)
    ]


def test_templated_page_groups_match_brute_force(spark):
    texts = generate_templated_texts(400, range(16, 60))
    texts += [f"{text} once more" for text in texts[:20]]
    expected = brute_force(texts, 2)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 380
    assert (
        sorted(
            group_near_duplicates(create_documents_df(spark, texts), 2)
            .drop("text_hash")
            .collect()
        )
        == expected
    )


def test_shuffle_size_scales_linearly_for_templated_pages(spark):
    def measure_grouping(num_texts):
        documents_df = create_documents_df(
            spark, generate_templated_texts(num_texts, [30, 40])
        )
        return measure_shuffle(
            spark, lambda: group_near_duplicates(documents_df, 2).filter("kept").count()
        )

    small_run = measure_grouping(1500)
    large_run = measure_grouping(6000)
    assert (small_run.result, large_run.result) == (1500, 6000)
    assert (
        large_run.bytes < 4.5 * small_run.bytes
        and large_run.rows < 4.5 * small_run.rows
    )


@pytest.mark.parametrize("shared", [160, 180, 196])
def test_odd_sketches_estimate_high_jaccard_similarity(shared):
    scheme = LshScheme.tuned(1, 0.8)
    rng = Random(shared)
    estimates = []
    for _ in range(60):
        words = [uuid.UUID(int=rng.getrandbits(128)).hex for _ in range(200)]
        left, right = (
            sketch
            for *_, sketch in scheme.sign(
                [" ".join(w).encode() for w in (words, words[:shared])]
            )
        )
        distance = sketch_distances(left[None], right[None]).item()
        assert distance <= scheme.max_distance()
        estimates.append(
            1
            + SKETCH_BITS
            / (4 * scheme.samples)
            * np.log(1 - 2 * distance / SKETCH_BITS)
        )
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.01)
    assert np.std(estimates) < 0.035


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ab " * 7),
        (21, "twice"),
        (21, "twice"),
        (21, "TWICE"),
        (21, "own text"),
    ]
    rows += [(None, "twice"), (22, None)]
    ids, texts = zip(*rows)
    documents_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert sorted(
        row.doc_id or -1 for row in deduped_df.select("doc_id").collect()
    ) == [-1, -1, *range(1, 10), 21, 21, 22]


@pytest.mark.parametrize("repeats", [1, 300])
def test_shuffles_text_only_for_duplicate_rows_after_window_group_limit(spark, repeats):
    deduped_df = drop_near_duplicates(
        create_documents_df(
            spark, ["one", "two", *["three"] * repeats], [1, 2, *[3] * repeats]
        )
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3]
    _, exchange, pre_shuffle_plan = physical_plan(deduped_df).partition(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan if repeats > 1 else not exchange


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
