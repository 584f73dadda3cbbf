"""Test the corpus pipeline end to end, checking each stage's effect on the output."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.llm.language import fit_languages
from shelfmark.model import Table
from shelfmark.sources.scratch import get_input_paths
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, write_rows

BENCHMARK = Table("benchmark", "item_id bigint, text string")


def write_input_tables(data_dir, documents, benchmark_items):
    write_rows(
        data_dir / "documents.parquet", Table("documents", DOCUMENTS_SCHEMA), documents
    )
    write_rows(data_dir / "benchmark.parquet", BENCHMARK, benchmark_items)
    return str(data_dir)


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    english_words = {
        row["text"][:20]: row["text"].split()
        for row in read_sample_rows("documents")
        if row["lang"] == "en"
    }
    benchmark_text, base_text, *clean_texts = [
        " ".join(words[:150])
        for words in english_words.values()
        if len(set(words[:150])) > 110
    ][:42]
    bad_texts = [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{base_text} {benchmark_text[100:400].upper()}",
        "12 34 !",
        None,
    ]
    documents = [
        (doc_id, text, "en", "ab"[doc_id % 2])
        for doc_id, text in enumerate([*clean_texts, *bad_texts])
    ]

    corpus_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents, [(1, benchmark_text)])
    )
    rows = corpus_df.collect()
    assert corpus_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert len(get_input_paths(corpus_df)) == 1
    copy_counts = Counter(row.doc_id for row in rows)
    assert copy_counts.keys() <= set(range(len(clean_texts)))
    # The first source has the largest weight and reaches its cap, leaving about one epoch for the other.
    assert [copy_counts[doc_id] for doc_id in range(0, len(clean_texts), 2)] == [2] * 20
    assert sum(copy_counts.values()) == pytest.approx(60, abs=1)
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, "en", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "ab ab", None, "s")] * 2
    documents_df = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    result_df = stage(
        spark, documents_df, write_input_tables(tmp_path, [], [(1, "42"), (None, None)])
    )
    assert sorted(result_df.columns) == sorted(documents_df.columns)
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None]
    expected = {
        # The labelled texts are almost entirely "x" and "ab", so other letters match no known language.
        "language_id": [8, 9, None, None],
        "near_dedup": ids[:-1],
        "decontamination": [
            doc_id for doc_id in ids if doc_id != EDGE_CASE_TEXTS.index("42")
        ],
        # After one epoch the null source is 200,003 words under budget; adding the ten words of its
        # short texts gets closer than adding 400,000.
        "mixing": [*ids, *range(3, 9), None, None],
        "sharding": ids,
    }
    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == Counter(expected[name])


def test_unlabelled_corpus_is_filtered_only_when_model_is_provided(spark):
    labelled_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, "the ferry was late", "en", None), (1, "12 34", "en", None)],
    )
    unlabelled_df = labelled_df.selectExpr("* EXCEPT (lang)", "string(NULL) AS lang")
    assert corpus_pipeline.filter_by_language(spark, unlabelled_df, "").count() == 2
    assert (
        corpus_pipeline.filter_by_language(
            spark, unlabelled_df, "", fit_languages(labelled_df)
        ).count()
        == 1
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [])).count() == 0
