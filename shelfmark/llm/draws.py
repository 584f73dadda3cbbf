"""Rank or sample the rows of each group in a seeded random order, for groups of any size.

Each row has its values in the struct ``row``, and a ``draw``: a uniform 64-bit hash of its key. The
top bits of the draw split a group into even slices, which are deterministic across retries. Ties on
the draw are broken by a hash of the row's values. Results do not depend on the number of slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, named
from shelfmark.llm.tasks import ROW_HASH
from shelfmark.operators.ranking import (
    PRECEDING_FRAME,
    number_rows,
    sliced_running_total,
)
from shelfmark.operators.skew import detect_hot_keys, salted_join, shuffle_partitions
from shelfmark.sources.scratch import materialize, save

SLICES_PER_PARTITION = 4


def rank_by_random_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's 0-based rank within its group. The ``group_cols`` must not contain nulls.

    The rank is the number of rows in earlier slices plus the row's rank within its slice, so the rows are
    shuffled once. Only slices that a hot key makes too large for one task are sorted across multiple tasks.
    """
    sliced = _with_draw_slice(df)
    slice_keys = [*group_cols, "draw_slice"]
    counts = sliced.groupBy(*slice_keys).count()
    offsets = counts.selectExpr(
        *slice_keys, f"{_preceding_row_count_expr(group_cols, 'draw_slice')} AS earlier"
    )

    hot_keys = detect_hot_keys(sliced, *slice_keys)
    is_hot = hot_keys.is_hot(slice_keys)
    row_no_expr = f"row_number() OVER (PARTITION BY {listed(slice_keys)} ORDER BY draw, {ROW_HASH})"
    numbered = (
        sliced.filter(f"NOT {is_hot}")
        .join(offsets, slice_keys)
        .selectExpr("*", f"{row_no_expr} AS row_no")
    )
    if hot_keys.salts:
        hot_rows = _number_skewed_groups(sliced.filter(is_hot), slice_keys)
        numbered = numbered.unionByName(
            salted_join(hot_rows, offsets, slice_keys, hot=hot_keys.salted_by("row_no"))
        )
    return numbered.selectExpr(*df.columns, "earlier + row_no - 1 AS place")


def sample_by_quota(
    df: DataFrame, group_cols: Sequence[str], draw_counts: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Add the columns of ``quotas`` and a ``chosen`` flag marking the first ``quota`` rows of each group.

    ``draw_counts`` has the row ``count`` per group and draw. ``quotas`` has one row per group, and a quota
    must not exceed the group's size. Together they determine each group's cutoff draw, so the
    rows only need to be compared with the cutoff rather than sorted.
    """
    sliced = _with_draw_slice(draw_counts)
    slice_keys = [*group_cols, "draw_slice"]
    slice_counts = sliced.groupBy(*slice_keys).agg(*named(count="sum(count)"))
    slice_counts = slice_counts.join(
        quotas.selectExpr("*", "quota AS unfilled"), list(group_cols)
    )
    cutoff_slices = _find_quota_cutoffs(slice_counts, group_cols, "draw_slice")
    cutoff_draws = _find_quota_cutoffs(
        sliced.join(cutoff_slices.drop("count"), slice_keys), group_cols, "draw"
    )
    cutoffs = save(
        cutoff_draws.selectExpr(
            *quotas.columns,
            "draw AS cut",
            "unfilled",
            "unfilled NOT IN (0, count) AS splits",
        ),
        splits="count_if(splits)",
    )

    # Both join sides come directly from a shuffle, if any, so AQE can split partitions skewed by a large group.
    joined = df.join(cutoffs.rows, list(group_cols))
    needs_tiebreak = "splits AND draw = cut"
    flagged = joined.selectExpr(
        "*", "draw < cut OR draw = cut AND unfilled > 0 AS chosen"
    )
    if cutoffs.totals["splits"]:
        ranked_ties = _number_skewed_groups(joined.filter(needs_tiebreak), group_cols)
        flagged_ties = ranked_ties.selectExpr(
            *joined.columns, "row_no <= unfilled AS chosen"
        )
        flagged = flagged.filter(f"NOT ({needs_tiebreak})").unionByName(flagged_ties)
    return flagged.drop("cut", "unfilled", "splits")


def _with_draw_slice(df: DataFrame) -> DataFrame:
    slice_bits = (
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    return df.selectExpr("*", f"shiftright(draw, {64 - slice_bits}) AS draw_slice")


def _preceding_row_count_expr(group_cols: Sequence[str], order_by: str) -> str:
    return f"coalesce(sum(count) OVER (PARTITION BY {listed(group_cols)} ORDER BY {order_by} {PRECEDING_FRAME}), 0)"


def _find_quota_cutoffs(
    buckets: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the bucket that exhausts each group's ``unfilled`` quota, with the quota remaining for that bucket.

    A group with a zero quota returns its first bucket.
    """
    with_offsets = buckets.selectExpr(
        "*", f"{_preceding_row_count_expr(group_cols, order_by)} AS earlier"
    )
    cutoffs = with_offsets.filter("greatest(unfilled, 1) - earlier BETWEEN 1 AND count")
    return cutoffs.selectExpr(
        "* EXCEPT (unfilled, earlier)", "unfilled - earlier AS unfilled"
    )


def _number_skewed_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` within groups that may contain any number of tied draws or duplicate rows.

    A unique id lets a range sort spread duplicates across partitions. Their relative order does not matter.
    """
    with_ids = materialize(
        df.withColumns(
            {"content": F.expr(ROW_HASH), "serial": F.monotonically_increasing_id()}
        )
    )
    order_by = "draw, content, serial"
    hot_keys = detect_hot_keys(with_ids, *group_cols)
    if hot_keys.salts:
        # Slice all groups so that only one copy of the rows has to be stored.
        return sliced_running_total(
            with_ids, group_cols, order_by, "1L", "row_no"
        ).drop("content", "serial")
    return number_rows(with_ids, group_cols, order_by, "row_no", hot_keys).drop(
        "content", "serial"
    )
