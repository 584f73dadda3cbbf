"""Skew-resistant joins for data in which a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly
from a shuffle. That excludes the most common pattern here: a table joined to its own per-key
aggregates. These joins instead detect hot keys from a sample and salt only those keys. Sampling
affects only how the work is partitioned, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed

# Target number of rows per task for a single key.
ROWS_PER_TASK_SETTING = "spark.shelfmark.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

SAMPLED_ROWS_PER_TASK = 100
# Any key outside the top 1,000 holds less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 10_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task for a key that is hot on both join sides, where work grows quadratically."""
    return math.isqrt(rows_per_task(spark))


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    salts: Mapping[int, int]
    column: str = "_salt"
    salt_source: str = "*"

    def salted_by(self, column: str) -> HotKeys:
        """Return a copy salted by ``column``, which should vary within a key. Other columns need not be hashable."""
        return replace(self, salt_source=column)

    def is_hot(self, key_columns: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows with a hot key."""
        hashes = listed(f"{key_hash}L" for key_hash in self.salts)
        return (
            f"(xxhash64({listed(key_columns)}) IN ({hashes}))"
            if self.salts
            else "false"
        )

    def join_columns(self, key_columns: Sequence[str]) -> list[str]:
        return [*key_columns, self.column] if self.salts else list(key_columns)

    def scatter(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Add a salt column. The salt is a hash of the row's values, so it is deterministic across task retries."""
        if not self.salts:
            return df
        salt_expr = (
            f"int(pmod(xxhash64({self.salt_source}), {self._salt_count(key_columns)}))"
        )
        return df.selectExpr("*", f"{salt_expr} AS {self.column}")

    def replicate(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt value of its key.

        Spark estimates the result to be as small as ``df``, so a merge hint prevents it from being broadcast.
        """
        if not self.salts:
            return df
        replicated_df = df.selectExpr(
            "*",
            f"explode(sequence(0, {self._salt_count(key_columns)} - 1)) AS {self.column}",
        )
        return replicated_df.hint("merge")

    def grouped(
        self, df: DataFrame, key_columns: Sequence[str], item_column: str
    ) -> GroupedData:
        """Group by key, salt and ``item_column``, keeping each key in a single partition unless it is hot.

        Ranking items within a key then needs either no second shuffle or a shuffle of only the top rows.
        """
        columns = self.join_columns(key_columns)
        return (
            self.salted_by(item_column)
            .scatter(df, key_columns)
            .repartition(*columns)
            .groupBy(*columns, item_column)
        )

    def _salt_count(self, key_columns: Sequence[str]) -> str:
        map_entries = listed(
            f"{key_hash}L, {count}" for key_hash, count in self.salts.items()
        )
        return f"if({self.is_hot(key_columns)}, map({map_entries})[xxhash64({listed(key_columns)})], 1)"


def detect_hot_keys(
    df: DataFrame,
    *key_columns: str,
    share: int | None = None,
    at_most: int | None = None,
) -> HotKeys:
    """Sample ``df`` to find keys with more than ``share`` rows, the per-task target.

    Callers that already have row counts can pass ``at_most``, an upper bound per key, which may avoid the scan.
    """
    share = share or rows_per_task(df.sparkSession)
    if at_most is not None and at_most <= share:
        return HotKeys({})
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / share)
    sample_df = (
        df.select(*key_columns)
        .sample(fraction=fraction, seed=0)
        .selectExpr("xxhash64(*) AS key_hash")
    )
    counts_df = (
        sample_df.groupBy("key_hash").count().filter(F.col("count") > share * fraction)
    )
    top_keys = counts_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return HotKeys(
        {
            key_hash: min(math.ceil(count / fraction / share), MAX_SALTS)
            for key_hash, count in top_keys
        }
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``skewed.join(other, on, how)``, spreading the hot keys of ``skewed`` across multiple tasks.

    Pass ``hot``, detected from a stored table, when ``skewed`` is too expensive to compute twice.
    Semi and anti joins need no salt: hot rows are joined to a broadcast of just the hot keys, without a shuffle.
    The remaining rows use a regular join, so nothing is shuffled if ``other`` is small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched rows")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = detect_hot_keys(skewed, *keys)
    if not hot.salts:
        return skewed.join(other, keys, how)
    if skewed.select(*keys).dtypes != other.select(*keys).dtypes:
        raise ValueError(f"both sides must have the same types in {listed(keys)}")
    if how in ("left_semi", "left_anti"):
        is_hot = hot.is_hot(keys)
        hot_keys_df = other.select(*keys).filter(is_hot).distinct().hint("broadcast")
        return (
            skewed.filter(f"NOT {is_hot}")
            .join(other, keys, how)
            .union(skewed.filter(is_hot).join(hot_keys_df, keys, how))
        )
    return (
        hot.scatter(skewed, keys)
        .join(hot.replicate(other, keys), hot.join_columns(keys), how)
        .drop(hot.column)
    )


def merge_join(
    skewed: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner ``salted_join`` as a sort-merge join, so neither side is broadcast.

    Spark estimates table size from file size, but low-cardinality data is many times larger in memory.
    """
    return salted_join(skewed, other.hint("merge"), on)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, share: int
) -> DataFrame:
    """Inner join with both sides salted, splitting hot keys into buckets of up to about ``share`` rows per side.

    The partition count is fixed because AQE would otherwise coalesce the partitions: it sees the
    join's small input, not its large output. Neither side is ever broadcast.
    """
    hot_left = detect_hot_keys(left, on, share=share)
    hot_right = replace(detect_hot_keys(right, on, share=share), column="_right_salt")
    if not hot_left.salts and not hot_right.salts:
        return left.join(right.hint("merge"), on)
    join_keys = hot_right.join_columns(hot_left.join_columns([on]))
    left, right = (
        other_hot.replicate(hot.scatter(df, [on]), [on]).repartition(
            shuffle_partitions(df.sparkSession), *join_keys
        )
        for df, hot, other_hot in (
            (left, hot_left, hot_right),
            (right, hot_right, hot_left),
        )
    )
    return left.join(right, join_keys).drop(hot_left.column, hot_right.column)


def explode_range(df: DataFrame, end_column: str, output_column: str) -> DataFrame:
    """Repeat each row with ``output_column`` from 1 to ``end_column``, splitting long ranges across tasks."""
    spark = df.sparkSession
    chunk_size = rows_per_task(spark)
    chunks_df = df.filter(f"{end_column} > 0").selectExpr(
        "*", f"explode(sequence(1L, {end_column}, {chunk_size}L)) AS _start"
    )
    chunks_df = chunks_df.repartition(shuffle_partitions(spark), *chunks_df.columns)
    sequence_expr = f"sequence(_start, least(_start + {chunk_size - 1}, {end_column}))"
    return chunks_df.selectExpr(
        *df.columns, f"explode({sequence_expr}) AS {output_column}"
    )


@contextmanager
def repeated_join(
    skewed: DataFrame, on: str
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a reusable salted join for loops: ``skewed`` is salted, shuffled and sorted once, then cached.

    ``skewed`` should be a materialized table, from which Spark can recompute any lost cached partition.
    """
    hot = detect_hot_keys(skewed, on)
    join_keys = hot.join_columns([on])
    salted_df = (
        hot.scatter(skewed, [on])
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda other, how: salted_df.join(
            hot.replicate(other, [on]), join_keys, how
        ).drop(hot.column)
    finally:
        salted_df.unpersist()
