"""Test PII patterns against reference regexes, CRF marginals against enumeration, and the tagger on held-out text.

All names, addresses and numbers in this file are synthetic.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.pii import (
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from shelfmark.llm.pii_graph import INTRODUCED, LEARNED_KINDS, REPEATED, hash_words
from shelfmark.llm.pii_patterns import find_pattern_spans
from shelfmark.llm.pii_surrogates import inject_surrogates
from shelfmark.llm.skip_chain import ConditionalRandomField, Graph
from tests.llm import written_sentences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

FILLER = "and then the day went on as it always does " * 50


def find_regex_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        queries.read_corpus_table(spark, sample_data_dir("sf0.01"), "documents")
    )


def tag_text(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.tag([text])[0]]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é٣",
                "b.c",
                "0",
                "1.",
                "256",
                "0255.",
                "4242",
                "+49",
                "424242424242",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_regex_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([(0, 1), (1, 2), (1, 3)], 1e-4), ([(0, 1), (1, 2), (0, 2)], 0.02)],
)
def test_marginals_are_exact_on_tree_and_approximate_on_cycle(edges, tolerance):
    rng = np.random.default_rng(0)
    crf = ConditionalRandomField(
        rng.normal(size=(3, 4)), 0.7 * rng.normal(size=(3, 3, 3))
    )
    exact = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise = sum(
            crf.edge_weights[labels[src], labels[dst], kind]
            for kind, (src, dst) in enumerate(edges)
        )
        exact[labels, range(4)] += np.exp(
            crf.node_weights[labels, range(4)].sum() + pairwise
        )
    marginals, _ = crf.beliefs(
        Graph(np.arange(4)[None], *np.array(edges).T, np.arange(3))
    )
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    text = f"we saw Quillfeather in Marrowdale {FILLER} said Dr. Quillfeather {FILLER} QUILLFEATHER left Marrowdale"
    assert tag_text(tagger, text) == [
        ("person", name) for name in ("Quillfeather", "Quillfeather", "QUILLFEATHER")
    ]
    chain_only_weights = tagger.field.edge_weights.copy()
    chain_only_weights[:, :, [REPEATED, INTRODUCED]] = 0
    assert (
        len(
            tag_text(
                replace(
                    tagger, field=replace(tagger.field, edge_weights=chain_only_weights)
                ),
                text,
            )
        )
        <= 1
    )


def test_labels_propagate_to_all_mentions_but_not_across_documents(tagger):
    mentions = "then Quillfeather spoke " * 300
    spans_with_cue, spans_without_cue = tagger.tag(
        [f"{mentions} to Mrs Quillfeather", mentions]
    )
    assert (len(spans_with_cue), len(spans_without_cue)) == (301, 0)


def test_common_words_use_document_frequency_over_all_distinct_texts(spark):
    # A word is common if it occurs in at least 20 of the 400 distinct texts. Only the 12 with the name are short enough to train on.
    texts = [f"note {i} from Quillfeather" for i in range(12)]
    texts += [
        f"{i} {FILLER} {'Gewölbe ' * (i < 20)}{'ledger ' * 3 * (i < 19)}"
        for i in range(388)
    ]
    tagger = bootstrap_tagger(
        create_documents_df(spark, [*texts, *texts[12:14] * 30, None])
    )
    assert tagger.common.holds(
        hash_words(["gewölbe", "ledger", "quillfeather"])
    ).tolist() == [True, False, False]
    text = f"we saw Quillfeather {FILLER} said Dr. Quillfeather"
    assert tag_text(tagger, text) == [("person", "Quillfeather")] * 2


def test_tags_person_handle_and_id_entities(tagger):
    text = "😀 My name is Øyvind Złotny. Username: oz1987, passport no. X44120987. Later oz1987 wrote to Złotny."
    assert tag_text(tagger, text) == [
        ("person", "Øyvind Złotny"),
        ("person", "Złotny"),
        ("handle", "oz1987"),
        ("handle", "oz1987"),
        ("id", "X44120987"),
    ]


def test_tags_every_secret_occurrence_and_ignores_checksums(tagger):
    # The key, checksum and password are dummy values.
    key, checksum = "0a1b2c3d" * 4, "9f8e7d6c" * 4
    text = f'send {key} with {checksum} {FILLER} API_KEY="{key}" {FILLER} the password is Otter42 and the key is lost'
    assert tag_text(tagger, text) == [
        ("secret", key),
        ("secret", key),
        ("secret", "Otter42"),
    ]


def test_name_spans_include_initials_and_stop_at_sentence_boundary(tagger):
    text = "Ask Prof. J. Orrel or Mr O'Quill. Yesterday it rained. A dog barked."
    assert tag_text(tagger, text) == [("person", "J. Orrel"), ("person", "O'Quill")]


def test_tags_name_matching_email_local_part(tagger):
    text = f"ask Tamsin Orrel about it {FILLER} tamsin.orrel@example.com"
    assert tag_text(tagger, text) == [
        ("email", "tamsin.orrel@example.com"),
        ("person", "Tamsin Orrel"),
    ]


def test_short_and_similar_names_get_skip_edges(tagger):
    assert (
        tag_text(tagger, "Dr. Qi arrived. We then saw Qi leave.")
        == [("person", "Qi")] * 2
    )
    assert tag_text(tagger, "Dr. Li arrived. Later Li left.") == [("person", "Li")] * 2
    text = f"we saw Quillfeathers there {FILLER} said Dr. Quillfeather"
    assert tag_text(tagger, text) == [
        ("person", "Quillfeathers"),
        ("person", "Quillfeather"),
    ]


def test_tags_names_without_cues_and_ignores_non_names_after_cues(tagger):
    assert tag_text(tagger, "John Smith lives at 12 Baker Street.") == [
        ("person", "John Smith")
    ]
    assert tag_text(tagger, "Hi Anna, thanks. Best, Peter Miller") == [
        ("person", "Anna"),
        ("person", "Peter Miller"),
    ]
    for text in (
        "Contact Support",
        "Dear Customer,",
        "a file named Makefile",
        "@media (min-width: 9em) {",
    ):
        assert tag_text(tagger, text) == []


def test_precision_and_recall_on_hand_written_sentences(tagger):
    precision, recall = written_sentences.compute_precision_recall(tagger)
    assert precision >= 0.85 and recall >= 0.75


def test_held_out_precision_and_recall(tagger):
    rng = Random(99)
    base_texts = [
        row["text"]
        for row in read_sample_rows("documents")
        if 1000 < len(row["text"]) < 3000
    ]
    texts, annotations = zip(
        *(inject_surrogates(base_text, rng) for base_text in base_texts)
    )
    predicted, expected = set(), set()
    for doc_index, (predicted_spans, expected_spans) in enumerate(
        zip(tagger.tag(texts), annotations)
    ):
        for kind, start, end in expected_spans:
            expected |= {
                (doc_index, kind, pos)
                for pos in range(start, end)
                if texts[doc_index][pos].isalnum()
            }
        for kind, start, end in predicted_spans:
            if kind in LEARNED_KINDS:
                predicted |= {
                    (doc_index, kind, pos)
                    for pos in range(start, end)
                    if texts[doc_index][pos].isalnum()
                }
            else:
                expected -= set(product([doc_index], LEARNED_KINDS, range(start, end)))
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.95


def test_sample_documents_yield_only_pattern_and_secret_token_spans(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    rows = queries.personal_data(spark, sample_data_dir("sf0.01")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_regex_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        tokens = re.finditer(r'(?i)token\s=\s"(\w+)"', texts[row.doc_id])
        spans = [*spans, *(("secret", *token.span(1)) for token in tokens)]
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
    assert any("secret" in row.spans for row in rows)


def test_training_on_annotations(spark):
    rng = Random(8)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    examples = [inject_surrogates(FILLER[:200], rng) for _ in range(150)]
    annotated_df = spark.createDataFrame([*examples, (None, [])], schema)
    assert tag_text(fit_tagger(annotated_df), "ask Mr. Orrel at 10.0.0.1") == [
        ("ip", "10.0.0.1"),
        ("person", "Orrel"),
    ]
    assert tag_text(fit_tagger(annotated_df.limit(0)), "ask Mr. Orrel at 10.0.0.1") == [
        ("ip", "10.0.0.1")
    ]


def test_masks_pii_with_placeholders(spark, tagger):
    documents_df = create_documents_df(
        spark, ["Dr. Orrel, é a@10.0.0.1, or +49 30 1234567.", None]
    )
    masked_rows = documents_df.select(
        mask_personal_data(documents_df.text, tagger)
    ).collect()
    assert [text for (text,) in masked_rows] == [
        "Dr. [PERSON], é [EMAIL], or [PHONE].",
        None,
    ]


def test_handles_edge_case_rows(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 300_000,
        "@" * 100_000,
        "Word " * 50_000,
        *["x " * 300_000 + "a@b.example"] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    spans = [
        row.spans
        for row in find_personal_data(documents_df, tagger).select("spans").collect()
    ]
    assert spans == [[]] * (len(texts) - 2) + [[("email", 600_000, 600_011)]] * 2
    empty_df = documents_df.limit(0)
    assert (
        find_personal_data(empty_df, bootstrap_tagger(empty_df, max_texts=20)).count()
        == 0
    )
