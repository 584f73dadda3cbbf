"""Similarity joins for sets small enough to fit in one row each, such as the words of a title.

Sets are joined on signatures that cover most of their members, so the join size scales with the
number of similar pairs rather than quadratically with word frequency.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, create_literal_df, named
from shelfmark.operators.overlap import SimilarSets
from shelfmark.operators.skew import many_to_many_join, join_rows_per_task, salted_join
from shelfmark.sources.scratch import materialize

# Pairs whose smaller set has at most this many members are always found. Other pairs use MinHash LSH.
MAX_SIZE_FOR_SUBSETS = 6
BAND_ROWS = 6
# LSH false negative rate for a pair exactly at the threshold.
MISS_RATE = 0.003


def find_similar_short_sets(sets: DataFrame, min_jaccard: float) -> SimilarSets:
    """Find pairs that reach ``min_jaccard``, verified exactly. Each row has a ``set_id`` and distinct ``members``."""
    sets = materialize(
        sets.selectExpr(
            "set_id", "sort_array(members) AS members", "size(members) AS size"
        )
    )
    groups = materialize(
        sets.groupBy("members").agg(*named(first_id="min(set_id)", copies="count(*)"))
    )
    pairs = find_signature_collisions(
        groups.selectExpr("first_id AS set_id", "members"), min_jaccard
    ).distinct()
    for side in ("smaller", "larger"):
        pairs = salted_join(
            materialize(pairs),
            groups.selectExpr(f"first_id AS {side}", f"members AS of_{side}"),
            side,
        )
    threshold = Fraction(str(min_jaccard))
    similar_pairs = (
        pairs.selectExpr("*", "size(array_intersect(of_smaller, of_larger)) AS shared")
        .selectExpr("*", "size(of_smaller) + size(of_larger) - shared AS in_either")
        .filter(
            f"shared * {threshold.denominator} >= in_either * {threshold.numerator}"
        )
        .selectExpr("smaller", "larger", "shared", "shared / in_either AS jaccard")
    )
    return SimilarSets(
        materialize(salted_join(sets, groups, "members").drop("members")), similar_pairs
    )


def find_signature_collisions(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the ``(smaller, larger)`` IDs of each pair of different sets, once per shared signature."""
    if not 0.5 <= min_jaccard <= 1:
        raise ValueError("signatures can tell only similarities of a half or more")
    signatures = materialize(
        _build_subset_signatures(sets, Fraction(str(min_jaccard))).union(
            _build_lsh_bands(sets, min_jaccard)
        )
    )
    smaller_tokens = signatures.filter("as_smaller").selectExpr(
        "set_id AS smaller", "token", "as_larger AS either_way"
    )
    larger_tokens = signatures.filter("as_larger").selectExpr(
        "set_id AS larger", "token"
    )
    joined = many_to_many_join(
        smaller_tokens, larger_tokens, "token", join_rows_per_task(sets.sparkSession)
    )
    return joined.filter("smaller < larger OR NOT either_way").select(
        "smaller", "larger"
    )


def _build_subset_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each feasible pair of set sizes, build a signature from every subset of the minimum overlap size."""
    subset_specs = [
        {"size": size, "sizes": [smaller_size, larger_size], "places": list(indices)}
        for smaller_size in range(1, MAX_SIZE_FOR_SUBSETS + 1)
        for larger_size in range(smaller_size, smaller_size // threshold + 1)
        for size in {smaller_size, larger_size}
        for indices in combinations(
            range(size),
            math.ceil(threshold / (1 + threshold) * (smaller_size + larger_size)),
        )
    ]
    subsets = create_literal_df(
        sets.sparkSession, subset_specs, "size int, sizes array<int>, places array<int>"
    )
    joined = sets.selectExpr("*", "size(members) AS size").join(
        subsets.hint("broadcast"), "size"
    )
    token_sql = "xxhash64(sizes, transform(places, place -> members[place])) AS token"
    return joined.selectExpr(
        "set_id",
        token_sql,
        "size = sizes[0] AS as_smaller",
        "size = sizes[1] AS as_larger",
    )


def _build_lsh_bands(sets: DataFrame, min_jaccard: float) -> DataFrame:
    band_count = math.ceil(
        math.log(MISS_RATE) / math.log1p(-min(min_jaccard, 0.99) ** BAND_ROWS)
    )
    minhashes = (
        f"array_min(transform(members, member -> xxhash64(band, {row}, member)))"
        for row in range(BAND_ROWS)
    )
    large_sets = sets.filter(f"size(members) > {MAX_SIZE_FOR_SUBSETS}")
    banded = large_sets.selectExpr("*", f"explode(sequence(1, {band_count})) AS band")
    token_sql = f"xxhash64({listed(minhashes)}) AS token"
    return banded.selectExpr(
        "set_id", token_sql, "true AS as_smaller", "true AS as_larger"
    )
