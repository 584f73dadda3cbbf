"""Build a sharded training corpus from the ``documents`` table in a data directory.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the shared scratch directory and read back by the next stage, so losing an
executor never requires recomputing more than part of one stage.

Every stage processes texts without truncation and returns an empty result for empty input. Extra
columns pass through regardless of name, except that the last stage overwrites ``shard`` and ``slot``.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import mixing
from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.language import (
    LanguageModel,
    fit_languages,
    filter_by_predicted_language,
)
from shelfmark.llm.near_duplicates import drop_near_duplicates
from shelfmark.llm.queries import (
    BUDGET_SHARE,
    MAX_REPEATS,
    SHARDS,
    WEIGHT_CYCLE,
    read_corpus_table,
)
from shelfmark.llm.sharding import assign_shards
from shelfmark.session import build_session
from shelfmark.sources.scratch import save, tidy

log = logging.getLogger(__name__)


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose dominant language is in ``wanted`` (default: all languages in ``model``).

    If no model is given, one is trained on the ``lang`` labels. If there are no labels either and
    no language is requested, all documents are kept and a warning is logged.

    Documents do not need a label, id or source, and duplicate rows are kept or dropped together. Null
    texts and texts with no letters are dropped. Ties go to the language that sorts first.
    """
    model = model or fit_languages(docs)
    if not model.languages and wanted is None:
        log.warning("no document has a language label, so none is filtered by language")
        return docs
    return filter_by_predicted_language(docs, model, wanted=wanted)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8, five-word shingles).

    Null or blank texts and rows with a null id never match other rows. Ties on id are broken by a
    hash of the text, and rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter item.

    Matching uses only the text, so there are no ties and duplicate rows are kept or dropped together.
    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target.

    Null and empty texts are included once per full pass over their source. Duplicate rows and rows
    with a null id count as separate documents. Ties on id are broken by row content.
    """
    weights = mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_REPEATS)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` based on its ``doc_id`` and a unique ``slot`` within that shard.

    No rows are dropped, regardless of text. Rows with the same id, including null, get consecutive
    slots in one shard, ordered by a hash of their content.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


@tidy
def run(
    spark: SparkSession,
    sf_dir: str,
    model: LanguageModel | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages and return the corpus, with the ``documents`` columns plus ``shard`` and ``slot``."""
    stage_kwargs = {filter_by_language: {"model": model, "wanted": languages}}
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        prev_checkpoint = checkpoint
        checkpoint = save(stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})))
        docs = checkpoint.rows
        if prev_checkpoint:
            prev_checkpoint.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the finished corpus")
    parser.add_argument(
        "--languages",
        nargs="+",
        help="keep only these of the languages that the labels teach",
    )
    given = parser.parse_args()
    tidy(
        lambda: run(
            build_session(), given.data, languages=given.languages
        ).write.parquet(given.output)
    )()
