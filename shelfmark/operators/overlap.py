"""Exact set similarity joins.

Sets are passed as ``members``: distinct ``(set_id, member)`` rows. They stay in this long format, so
a single set can account for a large fraction of the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.operators.ranking import number_rows
from shelfmark.operators.skew import (
    detect_hot_keys,
    many_to_many_join,
    join_rows_per_task,
    salted_join,
)
from shelfmark.sources.scratch import materialize

# Sets up to this size are joined on two-member tokens, which are far more selective than
# single members. Larger sets have too many such combinations and use single-member tokens.
MAX_SIZE_FOR_PAIR_TOKENS = 12

# A candidate pair needs two prefix matches, plus one per this many members of required overlap.
# Otherwise most pairs of very large sets would qualify by chance and be expensive to verify.
OVERLAP_PER_PREFIX_MATCH = 16


def count_shared_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the intersection size, ``shared``, of each ``(smaller, larger)`` pair, omitting disjoint pairs.

    Members of the smaller set are looked up in the larger one, so the cost per pair is bounded by
    the smaller set, and a very large set is not rescanned for each pair it belongs to.
    """
    probes = salted_join(
        members.toDF("smaller", "member"), pairs.select("smaller", "larger"), "smaller"
    )
    matches = probes.join(
        members.toDF("larger", "member"), ["larger", "member"], "left_semi"
    )
    return matches.groupBy("smaller", "larger").agg(*named(shared="count(*)"))


def group_equal_sets(members: DataFrame) -> DataFrame:
    """Group identical sets, returning each ``set_id`` and ``size`` with its group's ``first_id`` and ``copies``.

    Sets are compared by size and an order-independent 128-bit fingerprint.
    """
    group_key = ["size", "low_bits", "high_bits"]
    fingerprints = materialize(
        members.groupBy("set_id").agg(
            *named(
                size="count(*)",
                low_bits="bit_xor(xxhash64('low', member))",
                high_bits="bit_xor(xxhash64('high', member))",
            )
        )
    )
    groups = fingerprints.groupBy(*group_key).agg(
        *named(first_id="min(set_id)", copies="count(*)")
    )
    return salted_join(fingerprints, groups, group_key).selectExpr(
        "set_id", "size", "first_id", "copies"
    )


@dataclass(frozen=True)
class SimilarSets:
    """The result of ``find_similar_sets``, stored compactly so that duplicate sets add no extra pairs.

    ``groups`` is the result of ``group_equal_sets``. ``pairs`` identifies two similar groups, ``smaller``
    and ``larger``, by their ``first_id``, with their ``shared`` member count and ``jaccard`` similarity.
    """

    groups: DataFrame
    pairs: DataFrame

    def spelled_out(self) -> DataFrame:
        """Expand to one row per pair of similar sets, with ``set_a < set_b``. Cost grows with the output size."""
        self_pairs = self.groups.filter("set_id = first_id AND copies > 1").selectExpr(
            "first_id AS smaller",
            "first_id AS larger",
            "size AS shared",
            "1D AS jaccard",
        )
        left_sets = self.groups.selectExpr("first_id AS smaller", "set_id AS one")
        right_sets = self.groups.selectExpr("first_id AS larger", "set_id AS other")
        left_expanded = materialize(
            salted_join(left_sets, self.pairs.unionByName(self_pairs), "smaller")
        )
        expanded = many_to_many_join(
            left_expanded,
            right_sets,
            "larger",
            join_rows_per_task(right_sets.sparkSession),
        )
        return expanded.filter("smaller <> larger OR one < other").selectExpr(
            "least(one, other) AS set_a",
            "greatest(one, other) AS set_b",
            "shared",
            "jaccard",
        )


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int
) -> SimilarSets:
    """Find all pairs of sets of at least ``min_size`` that share two or more members and reach ``min_jaccard``.

    Uses prefix filtering: two sets can reach the threshold only if their *prefixes*, their rarest members,
    overlap (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Only prefix
    members generate candidates, so very frequent members rarely do. There are no false negatives,
    and each candidate is verified against the full sets. Identical sets are deduplicated first.
    """
    threshold = Fraction(str(min_jaccard))
    members = materialize(members)
    groups = materialize(group_equal_sets(members).filter(f"size >= {min_size}"))
    distinct_sets = groups.filter("set_id = first_id").select("set_id", "size")

    frequencies = members.groupBy("member").agg(*named(frequency="count(*)"))
    hot_sets = detect_hot_keys(members, "set_id")
    with_size = salted_join(members, distinct_sets, "set_id", hot=hot_sets)
    with_frequency = salted_join(
        with_size, frequencies, "member", hot=detect_hot_keys(members, "member")
    )
    ranked = number_rows(
        with_frequency, ["set_id"], "frequency, member", "place", hot=hot_sets
    )
    prefixes = materialize(
        ranked.filter(
            f"frequency > 1 AND {_prefix_filter_sql('place', 'size', _ceil_fraction_sql(threshold, 'size'))}"
        )
    )
    candidates = materialize(_find_candidate_pairs(prefixes, threshold))
    pairs = (
        candidates.join(
            count_shared_members(candidates, members), ["smaller", "larger"]
        )
        .filter(
            f"shared >= 2 AND shared >= {_ceil_fraction_sql(threshold, 'both_sizes - shared')}"
        )
        .selectExpr(
            "smaller", "larger", "shared", "shared / (both_sizes - shared) AS jaccard"
        )
    )
    return SimilarSets(groups, pairs)


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets with enough prefix matches. ``x`` is the larger set of a pair, and ``y`` the smaller."""
    tokens = _build_pair_tokens(prefixes, threshold).unionByName(
        _build_single_tokens(prefixes)
    )
    # A set needs more overlap to match a larger set than to match a smaller one.
    smaller_min_overlap = _ceil_fraction_sql(2 * threshold / (1 + threshold), "size")
    smaller_tokens = tokens.filter(
        _prefix_filter_sql("place", "size", smaller_min_overlap, "counts")
    )
    # The smaller set's size determines the token type, so that no pair matches on both types.
    smaller_tokens = smaller_tokens.filter(
        f"worth = if(size <= {MAX_SIZE_FOR_PAIR_TOKENS}, 2, 1)"
    )
    larger_tokens = tokens.filter(
        _prefix_filter_sql(
            "place", "size", _ceil_fraction_sql(threshold, "size"), "counts"
        )
    )
    token_matches = many_to_many_join(
        larger_tokens.selectExpr(
            "token", "struct(size, set_id, place, counts) AS x", "worth"
        ),
        smaller_tokens.selectExpr("token", "struct(size, set_id, place, counts) AS y"),
        "token",
        join_rows_per_task(prefixes.sparkSession),
    )
    min_overlap = _ceil_fraction_sql(threshold / (1 + threshold), "both_sizes")
    return (
        token_matches.selectExpr("*", "x.size + y.size AS both_sizes")
        .filter("(y.size, y.set_id) < (x.size, x.set_id)")
        .filter(
            " AND ".join(
                _prefix_filter_sql(f"{side}.place", f"{side}.size", min_overlap)
                for side in "xy"
            )
        )
        .groupBy(
            "both_sizes",
            *named(
                smaller="y.set_id", larger="x.set_id", counts="x.counts AND y.counts"
            ),
        )
        .agg(*named(found="sum(worth)"))
        .filter(f"found >= {_required_matches_sql(min_overlap, 'counts')}")
        .select("smaller", "larger", "both_sizes")
    )


def _build_pair_tokens(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a token for each pair of prefix members in every set that could match a small set."""
    return (
        prefixes.filter(f"size <= {MAX_SIZE_FOR_PAIR_TOKENS // threshold}")
        .groupBy("set_id", "size")
        .agg(*named(picks="sort_array(collect_list(struct(place, member)))"))
        .selectExpr("*", "posexplode(picks) AS (earlier, second)")
        .selectExpr(
            "set_id", "size", "second", "explode(slice(picks, 1, earlier)) AS first"
        )
        .selectExpr(
            "xxhash64(first.member, second.member) AS token",
            "set_id",
            "size",
            "second.place",
            "2 AS worth",
            "true AS counts",
        )
    )


def _build_single_tokens(prefixes: DataFrame) -> DataFrame:
    """Build a token for each prefix member of each large set.

    Requiring multiple matches needs an extended prefix. If that prefix includes a frequent member,
    which would join with every other set containing it, the set falls back to requiring one match.
    """
    large_sets = prefixes.filter(f"size > {MAX_SIZE_FOR_PAIR_TOKENS}")
    all_rare_sql = f"max(frequency) <= {join_rows_per_task(prefixes.sparkSession)}"
    flagged = salted_join(
        large_sets,
        large_sets.groupBy("set_id").agg(*named(counts=all_rare_sql)),
        "set_id",
    )
    return flagged.selectExpr(
        "xxhash64(member) AS token", "set_id", "size", "place", "1 AS worth", "counts"
    )


def _ceil_fraction_sql(fraction: Fraction, count: str) -> str:
    """Return SQL for ``ceil(fraction * count)``. Integer arithmetic keeps pairs exactly at the threshold."""
    return f"(({fraction.numerator} * ({count}) + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _required_matches_sql(min_overlap: str, use_extended_prefix: str) -> str:
    """Return SQL for the number of prefix matches required of a pair that must share ``min_overlap`` members."""
    return f"if({use_extended_prefix}, 2 + {min_overlap} DIV {OVERLAP_PER_PREFIX_MATCH}, 1)"


def _prefix_filter_sql(
    position: str, size: str, min_overlap: str, use_extended_prefix: str = "true"
) -> str:
    """Return a SQL predicate for whether ``position`` is in the prefix that must contain the required matches."""
    return f"{position} <= {size} - {min_overlap} + {_required_matches_sql(min_overlap, use_extended_prefix)}"
