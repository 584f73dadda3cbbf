"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.registry import Query, query_sql
from tests.support import assert_same_rows, create_df, sample_data_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row found spans matches size count draw place origin target copies node label document block
    shard slot content payload score lang_pred item_ids kept asks original weight slice_no""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "42",
    "é",
    "\x00",
    "İ ß ǅ 😀 𐐀",
    "x" * 300_000,
    "ab " * 400_000,
]


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_df(spark, "doc_id bigint, text string", zip(ids, texts, strict=True))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names or types could conflict with an operator's internals."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "odd name.with dots": F.create_map(F.lit(1), F.lit(2))}
    )


def generate_words(rng: Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(scale)}/{table}.parquet").to_pylist()


def assert_query_matches_sql(
    spark: SparkSession, query: Query, data_dir: str, *tables: str
) -> None:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query_sql(query))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
