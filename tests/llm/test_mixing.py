"""Tests that compare budget fitting with exhaustive search and source targets with a water-filling reference."""

from collections import Counter, defaultdict
from itertools import cycle, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.knapsack import fit_budget
from shelfmark.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sample_data_dir


def water_filling_targets(sizes, budget_ratio, max_copies):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if budget * weights[s] / sum(weights.values()) > max_copies * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_fit_budget_matches_exhaustive_search(histogram, budget_ratio):
    lengths = np.array(list(histogram), np.int64)
    counts = np.array(list(histogram.values()), np.int64)
    budget = int(budget_ratio * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ selected_counts - budget) == min(
        abs(np.dot(lengths, candidate) - budget) for candidate in candidates
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    rng = np.random.default_rng(1)
    lengths = np.arange(1, 20_001)
    counts = rng.integers(1, 10**6, 20_000)
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, rng)
    assert lengths @ selected_counts == budget
    assert selected_counts[-5000:].sum() / counts[-5000:].sum() == pytest.approx(
        1 / 3, abs=1e-4
    )


def test_sample_documents_meet_source_targets(spark):
    documents = {row["doc_id"]: row for row in read_sample_rows("documents")}
    rows = queries.source_mix(spark, sample_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row["size"] == len(documents[row.doc_id]["text"].encode().split())
        assert row.taken in (0, row["size"], 2 * row["size"])
        source_sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
    targets = water_filling_targets(source_sizes, 1.5, 2)
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=2)


def test_sampling_depends_on_seed_not_partitioning(spark, strained):
    rng = Random(5)
    rows = [
        (n, "w " * (3 if n % 2 else rng.randrange(30)), None, rng.choice("aab"))
        for n in range(600)
    ]

    def sample_doc_ids(session, num_partitions, seed):
        documents_df = create_df(session, DOCUMENTS_SCHEMA, rows).repartition(
            num_partitions
        )
        weights_df = create_df(
            session, "source string, weight int", [("a", 1), ("b", 1)]
        )
        return sorted(
            row.doc_id
            for row in apply_mix_plan(
                plan_mix(documents_df, weights_df, 0.5, seed=seed)
            ).collect()
        )

    assert (
        sample_doc_ids(spark, 1, seed=1)
        == sample_doc_ids(strained, 7, seed=1)
        != sample_doc_ids(spark, 1, seed=2)
    )


def test_sampling_with_duplicate_ids_is_order_independent(spark):
    rows = [(None, f"text {i}", None, "a") for i in range(100)]
    weights_df = create_df(spark, "source string, weight int", [("a", 1)])
    forward_sample, reversed_sample = (
        sorted(
            row.text
            for row in apply_mix_plan(
                plan_mix(
                    create_df(spark, DOCUMENTS_SCHEMA, input_rows), weights_df, 0.5
                )
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_sample == reversed_sample and len(forward_sample) == 50


def test_edge_case_rows(spark):
    rows = [
        (None, text, None, source) for text in EDGE_CASE_TEXTS for source in (None, "é")
    ]
    rows += [(7, "a b", None, "")] * 9 + [(8, None, None, "Z")]
    documents_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    plan_df = plan_mix(
        documents_df, assign_cyclic_weights(documents_df, (5, 2, 1)), 1.5, 2
    )
    rows_by_source = defaultdict(list)
    for row in plan_df.selectExpr("row.source", "size", "target", "copies").collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(rows)
    assert {
        source: rows[0].target for source, rows in rows_by_source.items()
    } == pytest.approx(water_filling_targets(sizes, 1.5, 2))
    assert [row.copies for row in rows_by_source[""]] == [2] * 9
    assert apply_mix_plan(plan_df).columns == documents_df.columns


def test_excludes_sources_without_positive_weight(spark):
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "a b", None, source) for n, source in enumerate("wxyz")],
    )
    weights_df = create_df(
        spark,
        "source string, weight int",
        [("x", 1), ("y", None), ("z", -1), ("absent", 9)],
    )
    assert [
        row.source
        for row in apply_mix_plan(plan_mix(documents_df, weights_df, 1.0, 3)).collect()
    ] == ["x"] * 3


def test_empty_input(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        apply_mix_plan(
            plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,)))
        ).count()
        == 0
    )
