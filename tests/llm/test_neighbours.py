"""Tests that check nearest-neighbour recall and exact scores against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import queries
from shelfmark.llm.hash_forest import build_forest, load_forest
from shelfmark.llm.neighbours import (
    partition_requests_by_range,
    nearest_neighbours,
    search_forest,
)
from shelfmark.operators.skew import ROWS_PER_TASK_SETTING
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import sample_data_dir, measure_shuffle


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def compute_recall(rows, vectors, k):
    """Return mean recall@k, asserting that each query's neighbours are scored and ranked correctly."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append(row)
    recalls = []
    for query_id, neighbours in neighbours_by_query.items():
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-(vectors @ vectors[query_id]))
            if vec_id != query_id
        ][:k]
        recalls.append(len(set(exact_top_k) & {row.vec_id for row in neighbours}) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark):
    embedding_rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    rows = queries.nearest_embeddings(spark, sample_data_dir("sf0.1")).collect()
    assert {row.query_id for row in rows} == set(range(0, len(embedding_rows), 20))
    assert (
        compute_recall(rows, np.array([row["embedding"] for row in embedding_rows]), 20)
        >= 0.95
    )


@pytest.mark.parametrize(("wanted", "least"), [(0.95, 0.95), (1.0, 1.0)])
def test_recall_with_unequal_norms_over_many_ranges(spark, wanted, least):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1200, 12)) * rng.lognormal(size=(1200, 1))
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 5, wanted, range_bytes=100_000
    )
    assert compute_recall(neighbours_df.collect(), vectors, 5) >= least


def test_stored_forest_search_prunes_ranges_and_shares_reads_across_queries(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((500, 32)), 20, axis=0
    ) + 0.1 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    build_forest(vectors_df, str(tmp_path / "forest"), trees=4, range_bytes=200_000)
    forest = load_forest(spark, str(tmp_path / "forest"))
    num_entries = forest.entries.count()
    assert num_entries == 4 * len(vectors)

    def count_shuffled_rows(condition):
        run = measure_shuffle(
            spark,
            lambda: search_forest(forest, vectors_df.filter(condition), 3).collect(),
        )
        assert compute_recall(run.result, vectors, 3) >= 0.95
        return run.rows

    assert count_shuffled_rows("vec_id = 0") < num_entries / 4
    # The top-down pass and one bottom-up pass each read every entry once, plus a few rows per query and tree.
    assert count_shuffled_rows("vec_id % 10 = 0") < 2 * num_entries + 1000 * 100


def test_skewed_range_is_spread_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    entries_df = session.range(30).selectExpr("int(id % 3) AS range_no")
    requests_df = session.range(2000).selectExpr(
        "id AS query_no", "int(if(id < 100, 2, 0)) AS range_no"
    )
    partitioned_df = partition_requests_by_range(
        entries_df, requests_df, {0: 1900, 2: 100}
    ).selectExpr("*", "spark_partition_id() AS task")
    row_counts = partitioned_df.groupBy("task", "range_no", "asks").count().collect()
    assert [row["count"] for row in row_counts if not row.asks] == [10] * 11 and len(
        {row.task for row in row_counts}
    ) == 11
    request_counts = [row["count"] for row in row_counts if row.asks]
    assert sum(request_counts) == 2000 and max(request_counts) < 250


def test_spreading_ranges_across_tasks_preserves_results(spark, tmp_path):
    vectors = list(
        enumerate(np.random.default_rng(4).standard_normal((300, 8)).tolist())
    )
    build_forest(create_vectors_df(spark, vectors), str(tmp_path / "forest"), trees=2)
    small_task_session = spark.newSession()
    small_task_session.conf.set(ROWS_PER_TASK_SETTING, "30")
    expected, actual = (
        search_forest(
            load_forest(session, str(tmp_path / "forest")),
            create_vectors_df(session, vectors[:100]),
            3,
        ).collect()
        for session in (spark, small_task_session)
    )
    assert sorted(expected) == sorted(actual) and len(expected) == 300


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
        (4, [1.0] * 3000),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 4"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 1, -1.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vector = np.random.default_rng(3).standard_normal(37).tolist()
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector) for vec_id in range(999, -1, -1)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), 4, range_bytes=150_000
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4]


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(1, [1.0])])
    assert [
        nearest_neighbours(*inputs, 3).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
