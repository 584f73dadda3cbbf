"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no lookup table is needed. When
shards are added, rows move only to the new shards, and only as many as are needed to balance them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.draws import rank_by_random_key
from shelfmark.llm.tasks import with_row_struct
from shelfmark.sources.scratch import tidy

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Each key takes about ``ln(shards)`` iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active] + 1.0) * (float(1 << 31) / ((keys >> 33) + 1.0))
        in_range = targets < shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def assign_shard(key: Column, shards: int) -> Column:
    """Return the key's zero-based shard. Keys are hashed as strings, so 7 and "7" match; null is a valid key."""
    if not 0 < shards < 1 << 31:
        raise ValueError(f"cannot make {shards} shards")

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    # The result is never null. Marking it non-nullable stops a join on it from rerunning the UDF for a null check.
    return F.coalesce(
        F.arrow_udf(jump_hash_batch, "int")(F.xxhash64(key.cast("string"))), F.lit(0)
    )


@tidy
def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard in seeded random order.

    Rows with the same key, including null, share a shard and get consecutive slots, ordered by a hash
    of their values; a hot key is spread across tasks. Existing ``shard`` and ``slot`` columns are
    replaced, and all others pass through. Empty input produces empty output.
    """
    rows = rows.drop("shard", "slot")
    keyed = with_row_struct(
        rows,
        shard=assign_shard(rows[key], shards),
        draw=F.xxhash64(F.lit(f"slot {seed}"), rows[key].cast("string")),
    )
    return rank_by_random_key(keyed, ["shard"]).selectExpr(
        "row.*", "shard", "place AS slot"
    )


def find_shard_moves(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the ``key``, ``shard`` and ``new_shard`` of the rows that must move when the shard count changes.

    Rows with the same key, including null, move together, and each is listed. Other columns are not
    read. Empty input produces empty output.
    """
    assignments = rows.select(
        rows[key].alias("key"),
        assign_shard(rows[key], shards).alias("shard"),
        assign_shard(rows[key], new_shards).alias("new_shard"),
    )
    return assignments.filter("shard <> new_shard")
