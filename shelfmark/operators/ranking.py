"""Ranking within groups without shuffling an entire large group to a single task.

``order`` is always a SQL ``ORDER BY`` list, such as ``"review_count DESC, asin"``.
It should break all ties, or the result is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named
from shelfmark.operators.skew import HotKeys, detect_hot_keys
from shelfmark.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def order_by_sql(df: DataFrame, order: str) -> DataFrame:
    """Sort ``df`` by a SQL ``ORDER BY`` list."""
    return df.sparkSession.sql(f"SELECT * FROM {{rows}} ORDER BY {order}", rows=df)


def top_k_per_group(
    df: DataFrame, key: Sequence[str], order: str, k: int, alias: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in the new column ``alias``.

    Spark limits each map task to ``k`` rows per group before the shuffle, provided the filter is on the
    raw row number and ``k`` is within the window group limit. Larger ``k`` falls back to ``number_rows``.
    """
    k = int(k)
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        return number_rows(df, key, order, alias).filter(f"{alias} <= {k}")
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {listed(key)} ORDER BY {order}) AS _place",
    )
    return ranked.filter(f"_place <= {k}").selectExpr(
        "* EXCEPT (_place)", f"bigint(_place) AS {alias}"
    )


def assign_range_slices(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Add ``slice_no``, a range partition ID that splits large groups into task-sized slices of consecutive rows.

    The partitions come from a distributed sort, whose range boundaries are sampled. The result is
    materialized so that every reader and every retry sees the same boundaries.
    """
    sorted_df = order_by_sql(df, listed([*key, order]))
    return materialize(sorted_df.selectExpr("*", "spark_partition_id() AS slice_no"))


def running_total(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    value_sql: str,
    alias: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the column ``alias`` with the cumulative sum of ``value_sql`` within each group.

    Groups too large for one task are split into slices, each summed independently and then offset by the
    totals of the group's preceding slices. All other groups use a regular window. Pass ``hot`` if the hot
    keys are already known. An empty ``key`` treats the whole table as one group, which is always sliced.
    """
    if not key:
        return sliced_running_total(df, key, order, value_sql, alias)
    hot = hot or detect_hot_keys(df, *key)
    window_sql = f"sum({value_sql}) OVER (PARTITION BY {listed(key)} ORDER BY {order} {CUMULATIVE_FRAME}) AS {alias}"
    if not hot.salts:
        return df.selectExpr("*", window_sql)
    hot_totals = sliced_running_total(
        df.filter(hot.is_hot(key)), key, order, value_sql, alias
    )
    return (
        df.filter(f"NOT {hot.is_hot(key)}")
        .selectExpr("*", window_sql)
        .union(hot_totals)
    )


def sliced_running_total(
    df: DataFrame, key: Sequence[str], order: str, value_sql: str, alias: str
) -> DataFrame:
    """Compute a ``running_total``, slicing every group. The result reads the materialized slices, not ``df``."""
    # Wrap the group key in a struct to make the join null-safe.
    sliced = assign_range_slices(df, key, order).selectExpr(
        "*", f"struct({listed(['0', *key])}) AS _group"
    )
    offsets = (
        sliced.groupBy("_group", "slice_no")
        .agg(*named(total=f"sum({value_sql})"))
        .selectExpr(
            "_group",
            "slice_no",
            f"coalesce(sum(total) OVER (PARTITION BY _group ORDER BY slice_no {PRECEDING_FRAME}), 0) AS _before",
        )
    )
    window_sql = f"sum({value_sql}) OVER (PARTITION BY _group, slice_no ORDER BY {order} {CUMULATIVE_FRAME})"
    return sliced.join(offsets, ["_group", "slice_no"]).selectExpr(
        *df.columns, f"_before + {window_sql} AS {alias}"
    )


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    alias: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the column ``alias`` with the 1-based row number within each group."""
    return running_total(df, key, order, "1L", alias, hot)
