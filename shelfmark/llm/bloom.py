"""A size-bounded Bloom filter for dropping wide, non-matching rows before a join's shuffle.

All bits of a key lie in one 64-bit word, so Spark builds the filter with a plain aggregate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.tasks import broadcast_with_code

# Caps the broadcast filter at 32 MiB.
MAX_WORDS = 1 << 22
# The false positive rate is about 0.5% at the target load and about 50% at the maximum load.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 28

# Offsets of the fields in a key's hash that select its four bits.
_BIT_FIELDS = np.array([[40], [46], [52], [58]])


def might_contain(
    keys_df: DataFrame, key_col: str, max_words: int = MAX_WORDS
) -> Column:
    """Build a predicate matching every ``key_col`` value in ``keys_df``, including null, with few false positives.

    The predicate is never null. It is always true if there are too many keys for a filter of ``max_words`` words.
    """
    num_keys = keys_df.count()
    if num_keys > max_words * MAX_KEYS_PER_WORD:
        return F.lit(True)
    size = min(num_keys // KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(key_col)

    def to_masks(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bitwise_or.reduce(1 << ((hashes.to_numpy() >> _BIT_FIELDS) & 63))
        )

    masks = keys_df.select(
        F.pmod(key_hash, size).alias("word"),
        F.arrow_udf(to_masks, "bigint")(key_hash).alias("bits"),
    )
    merged_masks = masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.int64)
    words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    broadcast_filter = broadcast_with_code(keys_df.sparkSession, words)

    def probe_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(
            (
                to_masks(hashes).to_numpy()
                & ~broadcast_filter.value[hashes.to_numpy() % size]
            )
            == 0
        )

    return F.arrow_udf(probe_filter, "boolean")(key_hash)
