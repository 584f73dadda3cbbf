"""Test spelling variant grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest

from shelfmark.llm.spelling import group_spellings, tokenize_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan


def are_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force(words, min_length, min_count, min_ratio):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


@pytest.mark.parametrize(
    ("session", "parts"), [("spark", 4), ("strained", 3), ("spark", 7)]
)
def test_dense_neighbors_anagrams_chains_and_ties_match_brute_force(
    request, session, parts
):
    rng = Random(parts)
    # The last two characters sort in opposite orders by code point and by UTF-16 code unit.
    words = [
        "".join(rng.choices("abé～\U0001f4d6", k=rng.randint(1, 6)))
        for _ in range(1500)
    ]
    words += ["".join(letters) for letters in permutations("stare")] + [
        "stares",
        "tare",
    ] * 7
    words += [word for length in range(1, 8) for word in ["z" * length] * 2**length]
    actual_df = group_spellings(
        create_df(request.getfixturevalue(session), "word string", zip(words)),
        1,
        1,
        2,
        parts,
    )
    expected = brute_force(words, 1, 1, 2)
    assert ("zz", "zzz", "z" * 7, 4, 2, 8) in expected
    assert_same_rows(actual_df.collect(), expected)
    assert "Python" not in physical_plan(actual_df)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{'x' * 299_999} " * 2,
        *["ÉCLAIRS, Éclairs9"] * 10,
        "Éclaire éclairs " * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    ).selectExpr("*", "7 AS word")
    words_df = tokenize_documents(documents_df).union(
        create_df(spark, "word string", [(None,), (None,)])
    )
    actual_df = group_spellings(
        with_conflicting_columns(words_df).selectExpr("*", "0 AS n")
    )
    expected = [
        ("Éclairs", None, "Éclairs", 20, 2, None),
        *((word, "Éclairs", "Éclairs", 2, 1, 20) for word in ("Éclaire", "éclairs")),
        *((word, None, word, 2, 1, None) for word in ("x" * 299_999, "x" * 300_000)),
    ]
    assert_same_rows(actual_df.collect(), expected)
    assert group_spellings(words_df.limit(0)).count() == 0
