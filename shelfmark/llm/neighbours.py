"""Approximate nearest neighbour search by inner product over a persisted LSH forest.

A query first *descends* each tree to the longest hash prefix that it shares with enough vectors. It then
*ascends* all trees in lockstep, over a few rounds, until any vector as close as its last result has been
found with high probability (Aumüller et al., 2019). Hard queries therefore search more candidates than
easy ones, and no parameter needs tuning to the data. Each round routes a query only to the ranges under its
prefix and reads each of those once. Requests for a hot range are split across several tasks to limit skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, create_literal_df, named, union_all
from shelfmark.llm.arrays import run_bounds, expand_runs
from shelfmark.llm.hash_forest import (
    HASH_BITS,
    RANGE_BYTES,
    TREES,
    HashForest,
    ForestMetadata,
    as_matrix,
    build_forest,
    hash_strings,
    select_valid_vectors,
)
from shelfmark.llm.tasks import (
    release_memory,
    split_batches_by_key,
    broadcast_with_code,
)
from shelfmark.operators.ranking import top_k_per_group
from shelfmark.operators.skew import rows_per_task
from shelfmark.sources.scratch import materialize, save, create_temp_folder, tidy

# Stop descending at this many candidates per requested result, so the top scores indicate how far to ascend.
DESCENT_FACTOR = 8
# Maximum number of prefix bits dropped in the first ascent. The limit doubles each round.
FIRST_ASCENT = 6
SCORING_BATCH_SIZE = 1 << 18

_CANDIDATE_SCHEMA = (
    "query_no bigint, row_no bigint, vec_id bigint, score double, depth int"
)
_NEAREST_FIRST = "score DESC, vec_id"


@tidy
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trees: int = TREES,
    skip_own_id: bool = True,
    range_bytes: int = RANGE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Build a temporary forest from ``vectors`` and query it with ``search_forest``."""
    forest = build_forest(
        vectors,
        create_temp_folder(vectors.sparkSession, "forest"),
        trees,
        seed,
        range_bytes,
    )
    return search_forest(forest, queries, k, recall, skip_own_id)


@tidy
def search_forest(
    forest: HashForest,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries and vectors have ``vec_id`` and ``embedding`` columns. The score is the exact inner product in double
    precision, and ties go to the smaller id. Each true neighbour is found with probability at least
    ``recall``; 1 makes the search exact. A query with fewer than ``k`` candidates returns them all.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate vector rows are separate
    candidates, queries with the same id share one result list, and identical queries are searched once.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall a probability")
    metadata = forest.outline
    spark = queries.sparkSession
    fetch_k = k + skip_own_id * metadata.most_repeats
    metadata_bc = broadcast_with_code(spark, metadata)
    valid_queries = materialize(select_valid_vectors(queries).distinct())
    distinct = (
        valid_queries.select("vector", "norm")
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS query_no")
    )
    distinct = materialize(
        distinct.withColumn(
            "strings", hash_strings(distinct.vector, metadata.trees, metadata.seed)
        )
    )

    pending, top_k, step = (
        distinct.selectExpr("*", "int(NULL) AS depth", "double(NULL) AS least"),
        [],
        FIRST_ASCENT,
    )
    while True:
        matches = materialize(_probe_forest(forest, pending, metadata_bc, fetch_k))
        candidates = union_all(
            df.select("query_no", "row_no", "vec_id", "score")
            for df in (matches, *top_k)
        )
        top_k = [
            materialize(
                top_k_per_group(
                    candidates.distinct(),
                    ["query_no"],
                    _NEAREST_FIRST,
                    fetch_k,
                    "place",
                )
            )
        ]
        pending = (
            pending.drop("least")
            .join(
                top_k[0]
                .filter(f"place = {fetch_k}")
                .selectExpr("query_no", "score AS least"),
                "query_no",
                "left",
            )
            .join(
                matches.groupBy("query_no").agg(*named(reached="min(depth)")),
                "query_no",
                "left",
            )
            .selectExpr("*", f"{_depth_for_recall(metadata, recall)} AS enough")
            .filter("depth IS NULL OR depth > enough")
            .selectExpr(
                *distinct.columns,
                f"greatest(enough, coalesce(depth, reached) - {step}) AS depth",
                "least",
            )
        )
        checkpoint = save(pending, count="count(*)")
        if not checkpoint.totals["count"]:
            break
        pending, step = checkpoint.rows, 2 * step

    # Both sides of each join come straight from a shuffle, so AQE can split partitions skewed by a hot query vector.
    query_ids = materialize(
        valid_queries.join(distinct, "vector").selectExpr(
            "vec_id AS query_id", "query_no"
        )
    )
    neighbours = query_ids.join(top_k[0], "query_no").filter(
        "vec_id <> query_id" if skip_own_id else "true"
    )
    ranked = top_k_per_group(neighbours, ["query_id"], _NEAREST_FIRST, k, "rank")
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")


def _depth_for_recall(metadata: ForestMetadata, recall: float) -> str:
    """Build a SQL expression for the maximum prefix length that meets the recall target.

    A vector at the score threshold ``least`` shares that many bits with the query in some tree with
    probability at least ``recall``. The length is 0 while the query has too few results.
    """
    cosine = f"try_divide(least / norm, double(if(least > 0, '{metadata.longest}', '{metadata.shortest}')))"
    collision_prob = f"1 - acos(greatest(least({cosine}, 1 - 1e-12), -1)) / pi()"
    bits = f"{math.log(1 - (1 - recall) ** (1 / max(metadata.trees, 1)))}D / ln({collision_prob})"
    return f"if(least IS NULL, 0, int(least(coalesce({bits}, 0), {HASH_BITS})))"


def _probe_forest(
    forest: HashForest, queries: DataFrame, shared: Broadcast, wanted: int
) -> DataFrame:
    """Return each query's top candidates per range under its ``depth``-bit prefixes. Descend if ``depth`` is null."""
    request_schema = "query_no bigint, vector binary, depth int, least double, string bigint, range_no int"
    requests = queries.mapInArrow(partial(_route_queries, shared), request_schema)
    request_counts = dict(requests.groupBy("range_no").count().collect())
    entries = forest.entries.filter(
        f"range_no IN ({listed(map(str, [-1, *request_counts]))})"
    ).drop("norm")
    sorted_df = partition_requests_by_range(
        entries, requests, request_counts
    ).sortWithinPartitions("range_no", "asks", "depth", "string")
    return sorted_df.mapInArrow(partial(_search_ranges, wanted), _CANDIDATE_SCHEMA)


def partition_requests_by_range(
    entries: DataFrame, requests: DataFrame, request_counts: Mapping[int, int]
) -> DataFrame:
    """Co-partition entries and requests by range, salting hot ranges.

    Each partition holds all entries of one range and at most about ``rows_per_task`` of its requests, flagged
    by ``asks``. ``request_counts`` has one count per range, so it is no larger than the forest metadata.
    """
    spark = requests.sparkSession
    requests_per_task = rows_per_task(spark)
    task_counts = [
        math.ceil(count / requests_per_task) for count in request_counts.values()
    ]
    assignments = [
        {"range_no": range_no, "first_task": first_task, "tasks": count}
        for range_no, first_task, count in zip(
            request_counts, accumulate(task_counts, initial=0), task_counts
        )
    ]
    assignments = create_literal_df(
        spark, assignments, "range_no int, first_task int, tasks int"
    ).hint("broadcast")
    return (
        union_all(
            [
                entries.selectExpr("*", "0 AS asks"),
                requests.selectExpr("*", "1 AS asks"),
            ]
        )
        .join(assignments, "range_no")
        .selectExpr(
            "*",
            "explode(if(asks = 1, array(pmod(hash(query_no), tasks)), sequence(0, tasks - 1))) AS task",
        )
        .repartitionById(max(sum(task_counts), 1), F.expr("first_task + task"))
        .drop("first_task", "tasks", "task")
    )


def _route_queries(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one request per query, tree and range. All trees are equivalent at depth 0, so only the first is probed."""
    metadata: ForestMetadata = shared.value
    for batch in filter(len, batches):
        hashes = (
            batch["strings"].flatten().to_numpy().reshape(len(batch), metadata.trees)
        )
        is_descent = batch["depth"].is_null().to_numpy(zero_copy_only=False)[:, None]
        spans = (
            1
            << HASH_BITS
            - batch["depth"].fill_null(0).to_numpy().astype(np.int64)[:, None]
        )
        first, count = metadata.ranges_between(
            hashes & -spans, (hashes & -spans) + spans
        )
        nearest = np.clip(
            np.searchsorted(metadata.lasts, hashes), first, first + count - 1
        )
        first = np.where(is_descent, nearest, first)
        count = np.where(is_descent, np.minimum(count, 1), count)
        count[:, 1:] *= is_descent | (spans < 1 << HASH_BITS)
        for rows in np.split(
            np.arange(len(batch)), run_bounds(np.cumsum(count.sum(axis=1)) >> 13)[1:-1]
        ):
            probe_idx, range_offset = expand_runs(count[rows].ravel())
            query_idx, tree_idx = np.divmod(
                probe_idx + rows[0] * metadata.trees, max(metadata.trees, 1)
            )
            requests = batch.select(["query_no", "vector", "depth", "least"]).take(
                query_idx
            )
            range_numbers = pa.array(
                metadata.range_numbers[first[query_idx, tree_idx] + range_offset]
            )
            requests = requests.append_column(
                "string", pa.array(hashes[query_idx, tree_idx])
            )
            yield requests.append_column("range_no", range_numbers)


def _search_ranges(
    wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one range's entries into memory at a time and stream its requests against them."""
    for (_, is_request), chunks in groupby(
        split_batches_by_key(batches, ["range_no", "asks"]), key=lambda chunk: chunk[0]
    ):
        if not is_request:
            forest_range = _ForestRange(
                pa.concat_batches([batch for _, batch in chunks])
            )
        else:
            for _, requests in chunks:
                yield from forest_range.search(requests, wanted)
    release_memory()


class _ForestRange:
    """A sorted, in-memory range of forest entries."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self._strings, self._row_nos, self._ids = (
            entries[name].to_numpy() for name in ("string", "row_no", "vec_id")
        )
        self._vectors = entries["vector"]

    def search(self, requests: pa.RecordBatch, wanted: int) -> Iterator[pa.RecordBatch]:
        """Yield the top candidates in each request's node, scoring requests for the same node as a matrix product."""
        hashes = requests["string"].to_numpy()
        min_scores = requests["least"].fill_null(-math.inf).to_numpy()
        num_descents = requests["depth"].null_count
        depths = (
            self._descend(hashes, DESCENT_FACTOR * wanted)
            if num_descents
            else requests["depth"].to_numpy()
        )
        lows, highs = self._nodes(hashes, depths)
        matches = []
        for first, end in pairwise(run_bounds(lows << 32 | highs)):
            if (low := lows[first]) < (high := highs[first]):
                vectors = as_matrix(self._vectors[low:high])
                batch_size = SCORING_BATCH_SIZE // (high - low) + 1
                for start in range(first, end, batch_size):
                    batch_slice = slice(start, min(start + batch_size, end))
                    queries = as_matrix(requests["vector"][batch_slice])
                    query_idx, row_idx, scores = _top_k_neighbours(
                        queries,
                        min_scores[batch_slice],
                        vectors,
                        self._ids[low:high],
                        wanted,
                    )
                    matches.append((start + query_idx, low + row_idx, scores))
        if matches:
            query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
            columns = {
                "query_no": requests["query_no"].take(query_idx),
                "row_no": self._row_nos[row_idx],
            }
            yield pa.record_batch(
                {
                    **columns,
                    "vec_id": self._ids[row_idx],
                    "score": scores,
                    "depth": depths[query_idx],
                }
            )

    def _descend(self, hashes: np.ndarray, min_entries: int) -> np.ndarray:
        """Return the length of each hash's longest prefix shared by at least ``min_entries`` entries, or 0."""
        lows, highs = self._nodes(hashes[:, None], np.arange(1, HASH_BITS + 1))
        return (highs - lows >= min_entries).sum(axis=1, dtype=np.int32)

    def _nodes(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        spans = 1 << HASH_BITS - depths.astype(np.int64)
        prefixes = hashes & -spans
        return np.searchsorted(self._strings, prefixes), np.searchsorted(
            self._strings, prefixes + spans
        )


def _top_k_neighbours(
    queries: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query indices, vector indices and scores of each query's top ``k``, pruning any clearly below ``min_scores``."""
    approx_scores = queries @ vectors.T
    if len(vectors) > k:
        min_scores = np.maximum(
            min_scores, np.partition(approx_scores, -k, axis=1)[:, -k]
        )
    # Matrix multiplication has no fixed summation order, so rescore the top candidates left to right for determinism.
    tolerance = (
        4
        * queries.shape[1]
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(vectors).max()
    )
    query_idx, row_idx = np.nonzero(approx_scores >= (min_scores - tolerance)[:, None])
    scores = np.zeros(len(query_idx))
    for query_components, vector_components in zip(queries.T, vectors.T):
        scores += query_components[query_idx] * vector_components[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    order = order[expand_runs(np.diff(run_bounds(query_idx)))[1] < k]
    return [query_idx[order], row_idx[order], scores[order]]
