"""Queries that run each corpus operator on a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import mixing, pii, warc
from shelfmark.llm.collocations import best_collocations, mine_collocations
from shelfmark.llm.decontamination import find_contamination
from shelfmark.llm.language import fit_languages, identify_languages
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.main_text import extract_main_text
from shelfmark.llm.near_duplicates import group_near_duplicates
from shelfmark.llm.neighbours import nearest_neighbours
from shelfmark.llm.pii_patterns import PATTERN_KINDS
from shelfmark.llm.repeats import find_repeats
from shelfmark.llm.sharding import assign_shards, assign_shard
from shelfmark.sources.scratch import materialize, create_scratch_folder, tidy

# Data mix settings: source weights (assigned round-robin), budget relative to corpus size, and repeat limit.
WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

COLLOCATIONS_PER_LANGUAGE = 2_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching items."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        documents_df.select("doc_id", "text"), benchmark_df
    ).selectExpr(
        "row.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the regex matches."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return pii.find_personal_data(
        documents_df, pii.bootstrap_tagger(documents_df)
    ).selectExpr(
        "row.doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans(f'filter(spans, span -> span.kind IN {PATTERN_KINDS})')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        documents_df.select(
            "doc_id", "source", mixing.word_count(documents_df.text).alias("size")
        )
    )
    plan_df = mixing.plan_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, WEIGHT_CYCLE),
        BUDGET_SHARE,
        MAX_REPEATS,
        sizes_df["size"],
    )
    return plan_df.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "row.source",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the record metadata."""
    archive_dir = output_dir or create_scratch_folder(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_archive(spark, archive_dir, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a third of the documents from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    )
    return identify_languages(
        documents_df, fit_languages(documents_df.filter("NOT held_out"))
    ).selectExpr(
        "row.doc_id",
        "row.held_out",
        "lang_pred",
        "score",
        "array_join(mixture.lang, ',') AS languages",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a 0.8 similarity threshold."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(documents_df, shingle_words=2, threshold=0.8).drop(
        "text_hash"
    )


@tidy
def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across ``SHARDS`` shards, and its shard after adding one more."""
    metadata_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(materialize(metadata_df), SHARDS).withColumn(
        "grown_shard", assign_shard(F.col("doc_id"), SHARDS + 1)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match spans and maximum coverage."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return scan_licenses(documents_df).selectExpr(
        "row.doc_id",
        "bigint(size(matches)) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
        "coalesce(array_max(matches.coverage), 0) AS coverage",
        "array_join(transform(matches, m -> concat_ws(':', m.license, m.start, m.end)), ',') AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the deduplicated text."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return find_repeats(documents_df).selectExpr(
        "row.doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


@tidy
def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    collocations_df = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return best_collocations(collocations_df, COLLOCATIONS_PER_LANGUAGE)
