"""Tests for language identification: held-out accuracy, mixture proportions and filtering."""

import math
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.language import (
    fit_languages,
    fit_mixture_weights,
    identify_languages,
    filter_by_predicted_language,
    select_mixture,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sample_data_dir


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        queries.read_corpus_table(spark, sample_data_dir("sf0.01"), "documents").filter(
            "doc_id < 600"
        )
    )


def unseen_words(lang):
    rows = [
        row
        for row in read_sample_rows("documents")
        if row["doc_id"] >= 600 and row["lang"] == lang
    ]
    return [
        word
        for row in rows
        for word in row["text"].split("\n")[0].split()
        if word.isalpha()
    ]


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.document_languages(spark, sample_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_recovers_languages_and_proportions(spark, model):
    mixtures = [
        {"en": 1.0},
        {"de": 0.7, "fr": 0.3},
        {"es": 0.5, "en": 0.3, "de": 0.2},
        {"fr": 0.95, "es": 0.05},
    ]
    texts = [
        " ".join(
            word
            for lang, proportion in mixture.items()
            for word in unseen_words(lang)[: round(600 * proportion)]
        )
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures,
        identify_languages(create_documents_df(spark, texts), model).collect(),
        strict=True,
    ):
        assert dict(row.mixture) == pytest.approx(mixture, abs=0.04)
        assert row.lang_pred == next(iter(mixture))


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 300)) ** [[3], [4]]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.stack([grid, 1 - grid], axis=1) @ likelihoods).sum(
        axis=1
    )
    weights, log_likelihood = fit_mixture_weights(likelihoods)
    assert weights[0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_select_mixture_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    subsets = [
        subset for size in range(1, 6) for subset in combinations(range(5), size)
    ]
    for _ in range(60):
        labels = rng.choice(5, 200, p=rng.dirichlet([0.4] * 5))
        likelihoods = np.exp(rng.normal(size=(5, 200)) + 4 * np.eye(5)[:, labels])
        scores = {
            subset: fit_mixture_weights(likelihoods[list(subset)])[1]
            - 2 * len(subset) * math.log(201)
            for subset in subsets
        }
        selected = select_mixture(
            likelihoods, np.log(likelihoods).sum(axis=1), penalty=2
        )
        assert tuple(sorted(selected)) == max(scores, key=scores.get)


@pytest.mark.parametrize("max_entries", [10**7, 150_000])
def test_scales_to_300_languages_and_long_text(spark, max_entries):
    rng = Random(2)
    alphabets = {
        f"l{i}": [chr(0x4E00 + offset) for offset in rng.sample(range(600), 5)]
        for i in range(300)
    }

    def generate_text(lang, num_words):
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=4)) for _ in range(num_words)
        )

    train_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, generate_text(lang, 150), lang, None) for lang in alphabets],
    )
    model = fit_languages(train_df, max_entries)
    assert len(model.languages) == 300 and len(model.buckets) <= max_entries
    texts = [
        *(generate_text(lang, 20) for lang in alphabets),
        f"{generate_text('l7', 9000)} {generate_text('l299', 3000)}",
    ]
    *short_rows, long_row = (
        identify_languages(create_documents_df(spark, texts), model)
        .select("lang_pred", "mixture")
        .collect()
    )
    assert [row.lang_pred for row in short_rows] == list(alphabets)
    assert dict(long_row.mixture) == pytest.approx({"l7": 0.75, "l299": 0.25}, abs=0.03)


def test_filter_keeps_requested_languages_and_raises_on_unknown_language(spark, model):
    documents_df = create_documents_df(
        spark, [" ".join(unseen_words(lang)[:50]) for lang in ("es", "de", "en")]
    )
    assert [
        row.doc_id
        for row in filter_by_predicted_language(
            documents_df, model, wanted=["de", "en"]
        ).collect()
    ] == [1, 2]
    with pytest.raises(ValueError, match="cannot identify"):
        filter_by_predicted_language(documents_df, model, wanted=["fi"])


def test_long_text_is_not_truncated(spark, model):
    text = " ".join(unseen_words("de")[:300] * 200 + unseen_words("fr")[:300] * 600)
    (row,) = (
        identify_languages(create_documents_df(spark, [text]), model)
        .select("lang_pred", "score")
        .collect()
    )
    assert tuple(row) == ("fr", pytest.approx(0.75, abs=0.03))


def test_filter_drops_unknown_scripts_and_non_alphabetic_texts(spark, model):
    spanish_text = " ".join(unseen_words("es")[:50])
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                spanish_text,
                "съешь ещё этих мягких булок",
                "12 + 3 = 15 …",
                None,
                spanish_text,
            ],
        )
    )
    filtered_df = filter_by_predicted_language(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [0, 4]


def test_edge_case_rows(spark):
    rows = [
        (None, text, lang, None)
        for text in EDGE_CASE_TEXTS
        for lang in ("b", "a", None)
    ]
    documents_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    for row in identify_languages(documents_df, fit_languages(documents_df)).collect():
        assert row.lang_pred == (
            "a" if any(map(str.isalpha, row.row.text or "")) else "und"
        )
        assert 0 <= row.score <= 0.5


def test_empty_input_and_empty_model(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    empty_model = fit_languages(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    assert (
        identify_languages(create_documents_df(spark, ["word"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="cannot identify"):
        filter_by_predicted_language(empty_df, empty_model)
