"""Set-based inserts and upserts. Each returns the updated table contents without writing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import listed, named

# Maximum number of keys to push down to the scan as an IN filter.
MAX_FILTER_KEYS = 200
# Larger key sets use a broadcast Bloom filter of at most this many 64-bit words.
BITMAP_WORDS = 1 << 20


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest value of the SQL expression ``order``.

    Unlike a window function, the aggregate reduces hot keys before the shuffle.
    """
    value_columns = listed(column for column in df.columns if column not in key)
    latest = df.groupBy(*key).agg(
        *named(latest=f"max_by(struct({value_columns}), {order})")
    )
    return latest.selectExpr(*key, "latest.*")


def semi_join_null_safe(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``existing`` whose key occurs in ``incoming``, using null-safe equality."""
    return _filter_by_key(
        existing, incoming.selectExpr(*key).distinct(), key, "left_semi"
    )


def find_missing_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming`` whose key is not in ``existing``. Assumes few incoming rows per key.

    An anti-join cannot broadcast its left side, so it would shuffle all of ``existing`` for any
    batch. Semi-joining first means that a small batch needs only a scan of ``existing``.
    """
    matched_keys = _filter_by_key(existing.selectExpr(*key), incoming, key, "left_semi")
    return _filter_by_key(incoming, matched_keys, key, "left_anti")


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the keys in ``incoming``, allowing false positives but no false negatives.

    Small key sets use predicate pushdown, so Parquet skips most pages of sorted files. Larger ones use
    a bounded-size Bloom filter, which drops most unmatched rows during the scan, before any shuffle.
    """
    hex_keys = incoming.selectExpr(
        *(f"hex(string({column})) AS {column}" for column in key)
    ).take(MAX_FILTER_KEYS + 1)
    if len(hex_keys) > MAX_FILTER_KEYS:
        word_index = f"pmod(xxhash64({listed(key)}), {BITMAP_WORDS})"
        mask = " | ".join(
            f"shiftleft(1L, pmod(hash({seed}, {listed(key)}), 64))" for seed in range(3)
        )
        bitmap = (
            incoming.groupBy(*named(_word=word_index))
            .agg(*named(_bits=f"bit_or({mask})"))
            .hint("broadcast")
        )
        return existing.join(
            bitmap,
            F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
            "left_semi",
        )
    types = dict(existing.dtypes)
    for column in key:
        values = {row[column] for row in hex_keys}
        literals = listed(
            f"CAST(string(X'{value}') AS {types[column]})"
            for value in sorted(values - {None})
        )
        existing = existing.filter(
            f"{column} IN ({literals or 'NULL'}) OR {column} IS NULL AND {None in values}"
        )
    return existing


def append(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append ``incoming`` to ``target``, dropping columns that are not in the target schema."""
    return target.unionByName(incoming.selectExpr(*target.columns))


def insert_missing(
    target: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, leaving existing rows unchanged. ``incoming`` must have one row per key."""
    return append(target, find_missing_rows(incoming, target, key))


def upsert(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], order: str | None = None
) -> DataFrame:
    """Insert rows with new keys and overwrite every column of matched rows, even with nulls.

    Incoming rows are deduplicated by key, keeping the highest ``order``. Omit ``order`` only
    if ``incoming`` has one row per key.
    """
    deduplicated = latest_per_key(incoming, key, order) if order else incoming
    return append(_filter_by_key(target, deduplicated, key, "left_anti"), deduplicated)


def build_placeholder_products(products: DataFrame, links: DataFrame) -> DataFrame:
    """Build an ASIN-only placeholder row for each link target missing from ``products``."""
    targets = (
        links.filter("similar_asin IS NOT NULL")
        .selectExpr("similar_asin AS asin")
        .distinct()
    )
    return products.limit(0).unionByName(
        find_missing_rows(targets, products, ["asin"]), allowMissingColumns=True
    )


def add_placeholders(products: DataFrame, links: DataFrame) -> DataFrame:
    """Append placeholders to ``products`` so that every link target exists. A later upsert populates them."""
    return append(products, build_placeholder_products(products, links))


def _filter_by_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"{column} AS _other_{column}" for column in key))
    return left.join(
        right_keys,
        F.expr(" AND ".join(f"{column} <=> _other_{column}" for column in key)),
        how,
    )
