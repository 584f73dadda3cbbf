"""Check seeded ranking and quota sampling against a plain sort.

The input is skewed: one hot key and one duplicated row each account for a third of the rows.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.draws import sample_by_quota, rank_by_random_key
from shelfmark.llm.tasks import ROW_HASH, with_row_struct
from shelfmark.sources.scratch import get_input_paths
from tests.support import create_df, physical_plan

POSITION_SQL = f"row_number() OVER (PARTITION BY part ORDER BY draw, {ROW_HASH}) - 1"
SKEWED_ROWS = [
    *((n, f"text {n}") for n in range(200)),
    *((None, f"text {n}") for n in range(200)),
    *[(7, "same")] * 200,
]


def create_hashed_df(session, rows):
    documents_df = create_df(session, "doc_id bigint, text string", rows).selectExpr(
        "*", "map(1, 2) AS unhashable"
    )
    return with_row_struct(
        documents_df,
        part=F.expr("int(coalesce(doc_id, 0) % 4)"),
        draw=F.xxhash64("doc_id"),
    )


def choice(df, quotas):
    quotas = create_df(df.sparkSession, "part int, quota bigint", enumerate(quotas))
    return (
        sample_by_quota(df, ["part"], df.groupBy("part", "draw").count(), quotas),
        quotas,
    )


def count_outcomes(df, outcome_expr):
    return Counter(df.selectExpr("row.doc_id", "row.text", outcome_expr).collect())


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_ranks_match_row_number(request, session):
    df = create_hashed_df(request.getfixturevalue(session), SKEWED_ROWS)
    assert count_outcomes(rank_by_random_key(df, ["part"]), "place") == count_outcomes(
        df, POSITION_SQL
    )


def test_duplicate_rows_are_ranked_across_multiple_tasks(strained):
    (sorted_path,) = get_input_paths(
        rank_by_random_key(create_hashed_df(strained, [(7, "same")] * 300), ["part"])
    )
    assert (
        max(
            row["count"]
            for row in strained.read.parquet(sorted_path)
            .groupBy("slice_no")
            .count()
            .collect()
        )
        < 150
    )


@pytest.mark.parametrize(
    ("session", "quotas"),
    [("spark", (120, 0, 50, 130)), ("strained", (130, 1, 49, 120))],
)
def test_quota_sampling_selects_first_rows_in_sort_order(request, session, quotas):
    df = create_hashed_df(request.getfixturevalue(session), SKEWED_ROWS)
    sampled_df, quotas = choice(df, quotas)
    assert count_outcomes(sampled_df, "chosen") == count_outcomes(
        df.join(quotas, "part"), f"{POSITION_SQL} < quota"
    )


def test_rows_with_unique_keys_are_sampled_without_shuffle(spark):
    df = create_hashed_df(spark, SKEWED_ROWS[:200])
    sampled_df, quotas_df = choice(df, (0, 1, 25, 50))
    assert count_outcomes(sampled_df, "chosen") == count_outcomes(
        df.join(quotas_df, "part"), f"{POSITION_SQL} < quota"
    )
    assert "partitioning" not in physical_plan(sampled_df)
